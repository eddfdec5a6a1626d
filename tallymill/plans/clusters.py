"""K-means jobs: cluster assignment, label distributions, outlier detection, warm starts and segmentation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import all_finite, is_finite
from tallymill.ml.cluster_model import ClusterModel
from tallymill.ml.kmeans import DEFAULT_K, PointCloud, point_cloud
from tallymill.operators.ranking import top_rows_by_score
from tallymill.plans.clustering_study import build_centers_table
from tallymill.sinks.files import write_parquet
from tallymill.sources.schemas import FEATURES_2D, FEATURES_3D
from tallymill.sources.tables import as_table, load_table
from tallymill.workspace import materialize, create_scratch_folder

# Five initial centers spaced along the diagonal of the unit cube.
DIAGONAL_INITIAL_CENTERS = [
    [coordinate] * len(FEATURES_3D) for coordinate in (0.1, 0.3, 0.5, 0.7, 0.9)
]


def train_model(
    points: DataFrame, features: Sequence[str], k: int = DEFAULT_K
) -> ClusterModel:
    """Fit a scaler and a k-means model with ``k`` clusters on ``features``."""
    with point_cloud(points, features) as cloud:
        return cloud.fit_model(k)


def train_clusters(
    spark: SparkSession,
    points: DataFrame | str,
    model: str,
    features: Sequence[str] = FEATURES_2D,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Fit a scaler and a k-means model, save them to the new directory ``model``, and return the centers."""
    with point_cloud(as_table(spark, points), features) as cloud:
        clustering = cloud.fit(k)
    ClusterModel(cloud.scaling, clustering.centers).save(spark, model)
    return build_centers_table(cloud, clustering)


def store_assignments(
    spark: SparkSession, points: DataFrame | str, model: str, output: str
) -> DataFrame:
    """Assign points to clusters using a saved model, write the result to Parquet, and return it.

    The model's feature columns are replaced by their scaled values; other columns are preserved.
    """
    loaded_model = ClusterModel.load(spark, model)
    assignments = loaded_model.assign(as_table(spark, points), keep_unusable=True)
    return write_parquet(assignments.drop(*loaded_model.scaling.columns), output)


def compute_label_distribution(
    points: DataFrame, model: ClusterModel, label: str = "label"
) -> DataFrame:
    """Count points per cluster and label, including null labels, and compute each label's share of its cluster."""
    label_counts = (
        model.assign(points)
        .groupBy("cluster", label, *model.center_columns)
        .agg(F.count("*").alias("points"))
    )
    cluster_sizes = label_counts.groupBy("cluster").agg(F.sum("points").alias("size"))
    # Safe to broadcast: there is only one row per cluster.
    shares = label_counts.join(F.broadcast(cluster_sizes), "cluster").withColumn(
        "share", F.col("points") / F.col("size")
    )
    return shares.drop("size")


def find_farthest_points(
    points: DataFrame, model: ClusterModel, top_n: int = 10, key: str = "point_id"
) -> DataFrame:
    """Return the ``top_n`` points in each cluster that are farthest from its center."""
    assignments = model.assign(points).select(
        "cluster", key, "distance", *model.center_columns
    )
    return top_rows_by_score(
        assignments, ["cluster"], "distance", tiebreak=[key], count=top_n
    )


def refine_centers(
    points: DataFrame,
    features: Sequence[str],
    initial_centers: Sequence[Sequence[float]],
    tolerance: float = 1e-4,
    max_iterations: int = 20,
) -> DataFrame:
    """Run k-means from ``initial_centers``, given in scaled units. Cluster IDs are preserved, even if empty."""
    if not len(initial_centers) or any(
        len(center) != len(features) for center in initial_centers
    ):
        raise ValueError(
            f"give at least one centre, each with {len(features)} coordinates"
        )
    with point_cloud(points, features) as cloud:
        clustering, iterations = cloud.refine(
            np.array(initial_centers, dtype=float), tolerance, max_iterations
        )
        return (
            build_centers_table(cloud, clustering)
            .drop(*features)
            .withColumn("rounds", F.lit(iterations))
        )


def with_segments(
    profiles: DataFrame, features: Sequence[str], order_by: str, output_col: str, k: int
) -> DataFrame:
    """Add each row's k-means cluster as ``output_col``, numbered from 0 by ascending mean of feature ``order_by``."""
    profiles = materialize(profiles, "profiles")
    cloud = PointCloud.of(profiles, features)
    clustering = cloud.fit(k)
    ranks = (
        clustering.means[:, features.index(order_by)].argsort(kind="stable").argsort()
    )
    assignments = ClusterModel(cloud.scaling, clustering.centers).assign(
        profiles, keep_unusable=True
    )
    return assignments.select(
        *profiles.columns,
        F.get(F.lit(ranks.tolist()), "cluster").cast("int").alias(output_col),
    )


def segment_customers(orders: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Segment customers by order line count, average quantity and average unit price.

    The line count is log-transformed so that one very large customer doesn't dominate the scaled range.
    """
    valid_orders = orders.filter(
        F.isnotnull("customername")
        & F.isnotnull("quantityordered")
        & is_finite("priceeach")
    )
    profiles = valid_orders.groupBy("customername").agg(
        F.count("*").alias("lines"),
        F.ln(F.count("*")).alias("log_lines"),
        F.avg("quantityordered").alias("avg_quantity"),
        F.avg("priceeach").alias("avg_price"),
    )
    features = ["log_lines", "avg_quantity", "avg_price"]
    return with_segments(profiles, features, "avg_quantity", "segment", k).drop(
        "log_lines"
    )


def cluster_stations_by_climate(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Cluster weather stations by mean temperatures and wind speed, numbering clusters from coldest to warmest."""
    source_cols = {
        "avg_minimum": "temperaturemin",
        "avg_maximum": "temperaturemax",
        "avg_wind_speed": "avgwindspeed",
    }
    valid_readings = readings.filter(all_finite(source_cols.values()))
    profiles = valid_readings.groupBy("station_id").agg(
        *(F.avg(source).alias(name) for name, source in source_cols.items())
    )
    return with_segments(profiles, list(source_cols), "avg_maximum", "cluster", k)


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 2D point to a cluster using a saved and reloaded model."""
    points = load_table(spark, data_dir, "points_2d")
    scratch_dir = create_scratch_folder(spark, "assignments")
    train_clusters(spark, points, f"{scratch_dir}/model")
    return store_assignments(
        spark,
        points.drop("label"),
        f"{scratch_dir}/model",
        f"{scratch_dir}/assignments",
    )


def cluster_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution for each cluster of the 2D points."""
    points = load_table(spark, data_dir, "points_2d")
    return compute_label_distribution(points, train_model(points, FEATURES_2D))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten points farthest from the center in each cluster of the 3D points."""
    points = load_table(spark, data_dir, "points_3d")
    return find_farthest_points(points, train_model(points, FEATURES_3D))


def kmeans_from_given_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 3D points from five fixed initial centers on the diagonal."""
    return refine_centers(
        load_table(spark, data_dir, "points_3d"), FEATURES_3D, DIAGONAL_INITIAL_CENTERS
    )


def retail_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segment_customers(load_table(spark, data_dir, "order_lines"))


def weather_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each weather station to one of five climate clusters."""
    return cluster_stations_by_climate(load_table(spark, data_dir, "weather_days"))
