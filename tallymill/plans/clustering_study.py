"""Clustering study: four analyses of a file of labeled 2D points and a file of 3D points.

The tasks find the 2D centers, the 3D centers, the clusters with the most ``Fatal`` points, and the
silhouette score for each k. Each task depends only on its input, so they can run in any order.
Point files are CSV with a header, read by position as ``a,b,label`` or ``a,b,c``. Parquet is also supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill import folders
from tallymill.ml.fatal_model import FatalModel
from tallymill.ml.kmeans import (
    DEFAULT_K,
    DEFAULT_SEED,
    Clustering,
    PointCloud,
    point_cloud,
)
from tallymill.ml.silhouette import clustering_silhouettes
from tallymill.plans.ingest import load_point_files
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LABELLED_POINT_FILE_SCHEMA,
    FEATURES_2D,
    POINT_3D_FILE_SCHEMA,
    FEATURES_3D,
    columns,
)
from tallymill.sources.tables import TableSource, as_table, read_table, table_path
from tallymill.workspace import cached, new_output_path

LOWEST_K, HIGHEST_K = 2, 13

TASKS = ("centers_2d", "centers_3d", "fatal_centers", "silhouettes")

_FATAL_RANKING_SCHEMA = """position int, chosen boolean, a_scaled double, b_scaled double, label_scaled double,
    a double, b double, points bigint, fatal_points bigint"""
_STUDY_RESULT_SCHEMA = "task string, k int, position int, center array<double>, points bigint, silhouette double"


def build_centers_table(cloud: PointCloud, clustering: Clustering) -> DataFrame:
    """Return one row per cluster with its ID, its center in scaled and original units, and its point count."""
    centers = zip(clustering.centers.tolist(), clustering.sizes.tolist())
    rows = [
        (cluster_id, *center, *cloud.scaling.restore(center), size)
        for cluster_id, (center, size) in enumerate(centers)
    ]
    coordinate_types = dict.fromkeys([*cloud.columns, *cloud.scaling.columns], DOUBLE)
    return from_records(
        cloud.points.sparkSession,
        rows,
        columns(cluster=INT, **coordinate_types, points=BIGINT),
    )


def find_centers(
    points: DataFrame, features: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Fit ``k`` clusters on ``features`` and return their centers (see :func:`build_centers_table`)."""
    with point_cloud(points, features) as cloud:
        return build_centers_table(cloud, cloud.fit(k))


def rank_fatal_clusters(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Cluster labeled points with the label index as a third feature, and rank the clusters by Fatal point count.

    ``chosen`` flags the top two clusters, excluding any without Fatal points.
    """
    return _build_fatal_ranking_table(points.sparkSession, FatalModel.fit(points, k))


def train_fatal_model(
    spark: SparkSession, points: TableSource, model: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit a Fatal model on labeled points, save it to the new directory ``model``, and return its ranked clusters."""
    folders.require_path_absent(spark, model)
    fitted_model = FatalModel.fit(
        as_table(spark, points, LABELLED_POINT_FILE_SCHEMA), k
    )
    fitted_model.save(spark, model)
    return _build_fatal_ranking_table(spark, fitted_model)


def score_point_files(
    spark: SparkSession, model: str, folder: str, archive: str | None = None
) -> DataFrame:
    """Score points from CSV files with a saved Fatal model, flagging those in one of its chosen clusters."""
    points = load_point_files(spark, folder, archive)
    return (
        FatalModel.load(spark, model)
        .score(points)
        .drop(*LABELLED_POINT_FILE_SCHEMA.names)
    )


def fit_and_score_k_range(
    cloud: PointCloud, low: int, high: int
) -> list[tuple[Clustering, float]]:
    """Return a clustering and its silhouette score for each k from ``low`` to ``high``, inclusive.

    Values of k with too few distinct points are skipped.
    """
    if not 2 <= low <= high:
        raise ValueError("the lowest k must be at least 2 and no more than the highest")
    clusterings = cloud.fit_many((k, DEFAULT_SEED) for k in range(low, high + 1))
    valid_clusterings = [
        clustering
        for k, clustering in enumerate(clusterings, low)
        if len(clustering.centers) == k
    ]
    return list(
        zip(valid_clusterings, clustering_silhouettes(cloud, valid_clusterings))
    )


def build_k_sweep_table(
    spark: SparkSession, scored_clusterings: Sequence[tuple[Clustering, float]]
) -> DataFrame:
    """Convert the result of :func:`fit_and_score_k_range` to a ``(k, silhouette, centers)`` DataFrame."""
    rows = [
        (len(clustering.centers), score, clustering.centers.tolist())
        for clustering, score in scored_clusterings
    ]
    return from_records(
        spark, rows, "k int, silhouette double, centers array<array<double>>"
    )


def centers_2d(spark: SparkSession, path: str, k: int = DEFAULT_K) -> DataFrame:
    """Find the k-means centers for a file of 2D points."""
    return find_centers(
        read_table(spark, path, LABELLED_POINT_FILE_SCHEMA), FEATURES_2D, k
    )


def centers_3d(spark: SparkSession, path: str, k: int = DEFAULT_K) -> DataFrame:
    """Find the k-means centers for a file of 3D points."""
    return find_centers(read_table(spark, path, POINT_3D_FILE_SCHEMA), FEATURES_3D, k)


def fatal_centers(spark: SparkSession, path: str, k: int = DEFAULT_K) -> DataFrame:
    """Find the two clusters with the most Fatal points in a file of labeled points."""
    return rank_fatal_clusters(read_table(spark, path, LABELLED_POINT_FILE_SCHEMA), k)


def sweep_k(
    spark: SparkSession, path: str, low: int = LOWEST_K, high: int = HIGHEST_K
) -> DataFrame:
    """Cluster a file of 2D points for every k in a range and compute each silhouette score."""
    with point_cloud(
        read_table(spark, path, LABELLED_POINT_FILE_SCHEMA), FEATURES_2D
    ) as cloud:
        return build_k_sweep_table(spark, fit_and_score_k_range(cloud, low, high))


def run_study(
    spark: SparkSession,
    path_2d: str,
    path_3d: str,
    k: int = DEFAULT_K,
    low: int = LOWEST_K,
    high: int = HIGHEST_K,
    tasks: Sequence[str] = TASKS,
) -> DataFrame:
    """Load both point files once and run the study's tasks in the order given.

    The result has one row per center (in original units), per chosen Fatal cluster and per k evaluated.
    """
    if unknown_tasks := set(tasks) - set(TASKS):
        raise ValueError(f"unknown tasks {sorted(unknown_tasks)}; choose from {TASKS}")
    with (
        cached(read_table(spark, path_2d, LABELLED_POINT_FILE_SCHEMA)) as points_2d,
        cached(read_table(spark, path_3d, POINT_3D_FILE_SCHEMA)) as points_3d,
    ):
        cloud_2d = PointCloud.of(points_2d, FEATURES_2D)
        cloud_3d = PointCloud.of(points_3d, FEATURES_3D)
        task_handlers = {
            "centers_2d": lambda: _get_center_rows(cloud_2d, k),
            "centers_3d": lambda: _get_center_rows(cloud_3d, k),
            "fatal_centers": lambda: _get_fatal_cluster_rows(points_2d, k),
            "silhouettes": lambda: _get_silhouette_rows(cloud_2d, low, high),
        }
        return from_records(
            spark,
            [(task, *row) for task in tasks for row in task_handlers[task]()],
            _STUDY_RESULT_SCHEMA,
        )


def _build_fatal_ranking_table(spark: SparkSession, model: FatalModel) -> DataFrame:
    rows = []
    for position, is_chosen, cluster_id, *counts in model.ranking:
        center = model.clusters.centers[cluster_id].tolist()
        rows.append(
            (
                position,
                is_chosen,
                *center,
                *model.clusters.scaling.restore(center)[: len(FEATURES_2D)],
                *counts,
            )
        )
    return from_records(spark, rows, _FATAL_RANKING_SCHEMA)


def _get_center_rows(cloud: PointCloud, k: int) -> list[tuple]:
    clustering = cloud.fit(k)
    clusters = enumerate(zip(clustering.centers.tolist(), clustering.sizes.tolist()), 1)
    return [
        (k, position, cloud.scaling.restore(center), size, None)
        for position, (center, size) in clusters
    ]


def _get_fatal_cluster_rows(points: DataFrame, k: int) -> list[tuple]:
    chosen_clusters = rank_fatal_clusters(points, k).filter("chosen").collect()
    return [
        (k, row.position, [row.a, row.b], row.points, None) for row in chosen_clusters
    ]


def _get_silhouette_rows(cloud: PointCloud, low: int, high: int) -> list[tuple]:
    return [
        (len(clustering.centers), None, None, None, score)
        for clustering, score in fit_and_score_k_range(cloud, low, high)
    ]


def clustering_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full clustering study on the stored point tables."""
    return run_study(
        spark, table_path(data_dir, "points_2d"), table_path(data_dir, "points_3d")
    )


def fatal_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Fatal model on the stored points, save and reload it, and score the archived point files."""
    model_path = new_output_path(spark, "fatal-model")
    train_fatal_model(spark, table_path(data_dir, "points_2d"), model_path)
    return score_point_files(
        spark, model_path, "points/", archive=table_path(data_dir, "csv_lines")
    )
