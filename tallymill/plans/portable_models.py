"""Linear regression and clustering as standard Spark ML models that Scala and Java applications can load.

The other jobs train with :mod:`tallymill.ml`, which needs fewer scans but saves models in a custom
format. The jobs here use only built-in Spark ML stages and save a standard ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import folders, report
from tallymill.functions.numeric import all_finite
from tallymill.ml.features import MinMaxScaling
from tallymill.ml.kmeans import DEFAULT_K, DEFAULT_SEED
from tallymill.operators.splitting import TRAIN, random_split
from tallymill.plans.regression import ELASTIC_NET, load_valid_samples
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    FEATURES_2D,
    columns,
    build_double_schema,
    concat_schemas,
)
from tallymill.sources.tables import TableSource, as_table, load_table
from tallymill.workspace import cached, new_output_path


def export_line(
    spark: SparkSession,
    samples: TableSource,
    model: str,
    penalty: float = ELASTIC_NET.penalty,
    l1_share: float = ELASTIC_NET.l1_share,
) -> DataFrame:
    """Fit a linear regression on 70% of the samples and save it as a Spark ML model in the new folder ``model``.

    Returns every valid sample with its ``split``, ``prediction`` and ``residual``.
    """
    folders.require_path_absent(spark, model)
    split_samples = random_split(load_valid_samples(spark, samples), "sample_id")
    regression = LinearRegression(regParam=penalty, elasticNetParam=l1_share)
    report.text("Model parameters", regression.explainParams())
    stages = [VectorAssembler(inputCols=["x"], outputCol="features"), regression]
    pipeline_model = _fit_pipeline(
        stages, split_samples.filter(F.col("split") == TRAIN)
    )
    pipeline_model.save(model)
    return (
        pipeline_model.transform(split_samples)
        .drop("features")
        .withColumn("residual", F.col("label") - F.col("prediction"))
    )


def export_clusters(
    spark: SparkSession,
    points: DataFrame | str,
    model: str,
    features: Sequence[str] = FEATURES_2D,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Scale and cluster points, and save the pipeline as a Spark ML model in the new folder ``model``.

    Returns one row per ``cluster`` that the model can predict: its centroid in original units, its
    number of ``points`` and the overall silhouette score.
    """
    folders.require_path_absent(spark, model)
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="unscaled"),
        MinMaxScaler(inputCol="unscaled", outputCol="features"),
        KMeans(k=k, seed=DEFAULT_SEED),
    ]
    with cached(
        as_table(spark, points).select(*features).filter(all_finite(features))
    ) as valid_points:
        pipeline_model = _fit_pipeline(stages, valid_points)
        _, scaler, kmeans = pipeline_model.stages
        sizes = kmeans.summary.clusterSizes
        silhouette = (
            ClusteringEvaluator().evaluate(pipeline_model.transform(valid_points))
            if sum(map(bool, sizes)) > 1
            else None
        )
    pipeline_model.save(model)
    scaling = MinMaxScaling(
        tuple(features),
        tuple(scaler.originalMin.tolist()),
        tuple(scaler.originalMax.tolist()),
    )
    centers = [scaling.restore(center.tolist()) for center in kmeans.clusterCenters()]
    rows = [
        (cluster, *center, sizes[cluster], silhouette)
        for cluster, center in enumerate(centers)
    ]
    schema = concat_schemas(
        columns(cluster=INT),
        build_double_schema(features),
        columns(points=BIGINT, overall_silhouette=DOUBLE),
    )
    return from_records(spark, rows, schema)


def _fit_pipeline(stages: list, training_data: DataFrame) -> PipelineModel:
    if training_data.isEmpty():
        raise ValueError("there are no usable rows to fit, so no model was saved")
    return Pipeline(stages=stages).fit(training_data)


def portable_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an elastic-net regression as a Spark ML model and return its training and test predictions."""
    return export_line(
        spark,
        load_table(spark, data_dir, "xy_samples"),
        new_output_path(spark, "line-model"),
    )


def portable_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a Spark ML k-means model of the two-dimensional points and return its clusters."""
    return export_clusters(
        spark,
        load_table(spark, data_dir, "points_2d"),
        new_output_path(spark, "cluster-model"),
    )
