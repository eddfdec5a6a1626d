"""Feature engineering: vector assembly, min-max scaling and label indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.ml.features import MinMaxScaling, assemble
from tallymill.operators.indexing import build_frequency_index, with_index
from tallymill.sources.schemas import FEATURES_3D
from tallymill.sources.tables import load_table

ORDER_CATEGORICAL_COLUMNS = ("status", "productline", "productcode", "customername")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each 3D point, or list the point's invalid columns."""
    return assemble(load_table(spark, data_dir, "points_3d"), FEATURES_3D).drop(
        *FEATURES_3D
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each feature of the valid 3D points to [0, 1]."""
    points = load_table(spark, data_dir, "points_3d")
    return MinMaxScaling.fit(points, FEATURES_3D).transform(points).drop(*FEATURES_3D)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a label index to each 2D point, where 0 is the most frequent label."""
    return with_index(
        load_table(spark, data_dir, "points_2d").select("point_id", "label"),
        "label",
        "label_num",
    )


def order_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency-ordered index for each categorical column of the order lines."""
    return build_frequency_index(
        load_table(spark, data_dir, "order_lines"), ORDER_CATEGORICAL_COLUMNS
    )
