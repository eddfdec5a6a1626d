"""Clustering evaluation: selection of k, sensitivity to initialization, and silhouette scores for existing labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import report
from tallymill.ml.agreement import rand_indexes
from tallymill.ml.features import MinMaxScaling
from tallymill.ml.kmeans import DEFAULT_K, point_cloud
from tallymill.ml.silhouette import euclidean_silhouettes, squared_silhouettes
from tallymill.plans.clustering_study import (
    HIGHEST_K,
    LOWEST_K,
    fit_and_score_k_range,
    build_k_sweep_table,
)
from tallymill.plans.clusters import train_model
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import FEATURES_2D, FEATURES_3D
from tallymill.sources.tables import load_table
from tallymill.workspace import materialize


def choose_k(
    points: DataFrame,
    features: Sequence[str],
    low: int = LOWEST_K,
    high: int = HIGHEST_K,
) -> DataFrame:
    """Return the centers, in original units, for the k with the highest silhouette score. Ties go to the smaller k."""
    spark = points.sparkSession
    with point_cloud(points, features) as cloud:
        scored_clusterings = fit_and_score_k_range(cloud, low, high)
    report.preview(
        "Silhouette by k",
        build_k_sweep_table(spark, scored_clusterings).select("k", "silhouette"),
        rows=len(scored_clusterings),
    )
    rows = []
    if scored_clusterings:
        best, silhouette = max(scored_clusterings, key=lambda candidate: candidate[1])
        for cluster_id, (center, size) in enumerate(
            zip(best.centers.tolist(), best.sizes.tolist())
        ):
            rows.append(
                (
                    cluster_id,
                    len(best.centers),
                    silhouette,
                    *cloud.scaling.restore(center),
                    size,
                )
            )
    coordinates_ddl = ", ".join(f"`{name}` double" for name in features)
    return from_records(
        spark,
        rows,
        f"cluster int, k int, silhouette double, {coordinates_ddl}, points bigint",
    )


def seed_stability(
    points: DataFrame,
    features: Sequence[str],
    k: int = DEFAULT_K,
    seeds: Sequence[int] = range(1, 9),
) -> DataFrame:
    """Run k-means with one initialization per seed and return each run's cost and Rand index against the best run."""
    with point_cloud(points, features) as cloud:
        runs = cloud.fit_many([(k, seed) for seed in seeds], attempts=1)
        best_run = min(runs, key=lambda run: run.cost)
        rand_scores = rand_indexes(
            cloud, [run.centers for run in runs], best_run.centers
        )
    rows = [
        (seed, run.centers.tolist(), run.cost, run is best_run, rand_score)
        for seed, run, rand_score in zip(seeds, runs, rand_scores)
    ]
    schema = "seed int, centers array<array<double>>, cost double, best boolean, agreement double"
    return from_records(points.sparkSession, rows, schema)


def label_silhouettes(
    points: DataFrame, features: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute squared Euclidean silhouette scores on scaled features, per label and over all labeled points."""
    scaling = MinMaxScaling.fit(points, features)
    return _with_overall_silhouette(
        squared_silhouettes(scaling.transform(points), scaling.scaled_columns, label)
    )


def silhouettes_per_cluster(
    points: DataFrame, features: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Fit k-means and compute squared Euclidean silhouette scores, per cluster and overall."""
    model = train_model(points, features, k)
    return _with_overall_silhouette(
        squared_silhouettes(
            model.assign(points), model.scaling.scaled_columns, "cluster"
        )
    )


def euclidean_label_silhouettes(
    points: DataFrame, features: Sequence[str], label: str = "label"
) -> DataFrame:
    """Estimate the Euclidean silhouette score of each label on scaled features."""
    scaling = MinMaxScaling.fit(points, features)
    return euclidean_silhouettes(
        scaling.transform(points), scaling.scaled_columns, label
    )


def _with_overall_silhouette(group_scores: DataFrame) -> DataFrame:
    group_scores = materialize(group_scores, "silhouettes")
    overall_score = group_scores.agg(
        F.sum(F.col("points") * F.col("silhouette")) / F.sum("points")
    )
    return group_scores.withColumn("overall_silhouette", overall_score.scalar())


def best_k_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster centers of the 3D points for the best-scoring k."""
    return choose_k(load_table(spark, data_dir, "points_3d"), FEATURES_3D)


def cluster_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive the clustering of the 2D points is to random initialization."""
    return seed_stability(load_table(spark, data_dir, "points_2d"), FEATURES_2D)


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each of the five clusters of the 2D points."""
    return silhouettes_per_cluster(
        load_table(spark, data_dir, "points_2d"), FEATURES_2D
    )


def silhouette_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared Euclidean silhouette score for each label of the 2D points."""
    return label_silhouettes(load_table(spark, data_dir, "points_2d"), FEATURES_2D)


def approx_euclidean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Euclidean silhouette score for each label of the 2D points."""
    return euclidean_label_silhouettes(
        load_table(spark, data_dir, "points_2d"), FEATURES_2D
    )
