"""Streaming ML jobs: inference with a fixed model and incremental model updates.

The ``model`` argument accepts either a model instance or the path of a saved model.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import all_finite
from tallymill.ml.cluster_model import ClusterModel
from tallymill.ml.drift import update_centers
from tallymill.ml.features import MinMaxScaling
from tallymill.ml.kmeans import DEFAULT_K, PointCloud
from tallymill.ml.linear import LinearModel, trend_line
from tallymill.plans.clusters import train_model
from tallymill.plans.regression import LEAST_SQUARES
from tallymill.sinks.batch_log import BatchLog
from tallymill.sources.delimited import RecordFormat
from tallymill.sources.inbox import Inbox
from tallymill.sources.lines import read_lines, stream_lines
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LINE_KEY_SCHEMA,
    FEATURES_2D,
    TABLE_SCHEMAS,
    columns,
    build_double_schema,
    concat_schemas,
)
from tallymill.sources.tables import load_table, stream_table, table_path
from tallymill.streaming.job import (
    StreamJob,
    append_job,
    build_batch_writer,
    snapshot_job,
)
from tallymill.streaming.replay import (
    Replay,
    assign_deliveries_by_range,
    assign_deliveries_by_file,
)

# Fraction of a cluster's weight retained after each micro-batch.
DECAY = 0.5

_DRIFT_DELIVERIES = 5


def scoring_job(
    spark: SparkSession, inbox: Inbox | str, output: str, model: LinearModel | str
) -> StreamJob:
    """Build a job that appends a prediction for each incoming ``input_id,x`` row to the output folder."""
    if isinstance(model, str):
        model = LinearModel.load(spark, model)
    return append_job(
        model.transform(stream_table(spark, inbox, TABLE_SCHEMAS["x_inputs"])), output
    )


def refit_job(spark: SparkSession, inbox: Inbox | str, output: str) -> StreamJob:
    """Publish the least-squares line through all ``sample_id,x,label`` so far after every batch.

    The state is one row of running moments, so earlier samples are never read again.
    """
    schema = TABLE_SCHEMAS["xy_samples"]
    job = snapshot_job(_fit_least_squares(stream_table(spark, inbox, schema)), output)

    def get_latest_fit() -> DataFrame:
        snapshot_df = job.result()
        return (
            _fit_least_squares(from_records(spark, [], schema))
            if snapshot_df.isEmpty()
            else snapshot_df
        )

    return replace(job, result=get_latest_fit)


def assignment_job(
    spark: SparkSession, inbox: Inbox | str, output: str, model: ClusterModel | str
) -> StreamJob:
    """Build a job that appends the cluster assignment of each parseable CSV point to the output folder.

    The leading CSV fields are the model's features. The trained scaling and centers are not updated.
    """
    if isinstance(model, str):
        model = ClusterModel.load(spark, model)
    scaling = model.scaling
    schema = concat_schemas(
        LINE_KEY_SCHEMA,
        build_double_schema(scaling.scaled_columns),
        columns(cluster=INT),
        build_double_schema(model.center_columns),
    )
    assignments = BatchLog(spark, f"{output}/assignments", schema)

    def write_batch(lines: DataFrame, batch_id: int) -> bool:
        points = RecordFormat(build_double_schema(scaling.columns)).read(lines)
        return assignments.publish(model.assign(points).select(*schema.names), batch_id)

    writer = build_batch_writer(stream_lines(spark, inbox), write_batch)
    return StreamJob(spark, output, writer, lambda: assignments.read().drop("batch"))


def moving_centers_job(
    spark: SparkSession,
    inbox: Inbox | str,
    output: str,
    model: ClusterModel | str,
    decay: float = DECAY,
    k: int = 0,
) -> StreamJob:
    """Build a streaming k-means job that updates the cluster centers per micro-batch to track data drift.

    Each center becomes the weighted mean of its previous value and its new points. Its ``weight`` is its
    cumulative point count, multiplied by ``decay`` per batch: 1 keeps all history and 0 only the last batch.
    When a new cluster appears, the least useful center is reassigned to it. If the model has fewer than ``k``
    centers, the rest are initialized from incoming points. The scaling stays fixed. The result contains the
    centers after each ``batch``.
    """
    if not 0 <= decay <= 1:
        raise ValueError("decay must lie between 0 and 1")
    if isinstance(model, str):
        model = ClusterModel.load(spark, model)
    scaling = model.scaling
    coordinate_schema = build_double_schema([*scaling.scaled_columns, *scaling.columns])
    schema = concat_schemas(
        columns(cluster=INT), coordinate_schema, columns(points=BIGINT, weight=DOUBLE)
    )
    centers_log = BatchLog(spark, f"{output}/centers", schema)

    def load_latest_state() -> tuple[np.ndarray, np.ndarray]:
        rows = sorted(centers_log.latest().collect())
        if not rows:
            return model.centers, np.zeros(len(model.centers))
        centers = [[row[name] for name in scaling.scaled_columns] for row in rows]
        return np.array(centers), np.array([row.weight for row in rows])

    def write_batch(points: DataFrame, batch_id: int) -> bool:
        centers, weights = load_latest_state()
        update = update_centers(
            PointCloud(points, scaling),
            centers,
            decay * weights,
            max(k, len(centers), 1),
        )
        clusters = enumerate(
            zip(
                update.centers.tolist(),
                update.new_points.tolist(),
                update.weights.tolist(),
            )
        )
        rows = [
            (cluster_id, *center, *scaling.restore(center), *counts)
            for cluster_id, (center, *counts) in clusters
        ]
        return centers_log.publish(from_records(spark, rows, schema), batch_id)

    points = stream_table(spark, inbox, build_double_schema(scaling.columns))
    return StreamJob(
        spark,
        output,
        build_batch_writer(points, write_batch),
        lambda: centers_log.read().select("batch", *schema.names),
    )


def _fit_least_squares(samples: DataFrame) -> DataFrame:
    sample_count = F.count("*")
    slope = F.coalesce(
        trend_line(F.col("x"), F.col("label"))["slope"], F.when(sample_count > 0, 0.0)
    )
    intercept = F.avg("label") - slope * F.avg("x")
    valid_df = samples.filter(all_finite(["x", "label"]))
    return valid_df.agg(
        sample_count.alias("samples"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def stream_regression_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all inputs with a mid-stream restart and return their least-squares predictions."""
    model = LEAST_SQUARES.fit(load_table(spark, data_dir, "xy_samples"))
    inputs = load_table(spark, data_dir, "x_inputs")
    replay = Replay.stage(inputs, assign_deliveries_by_range(inputs, "input_id"))
    return replay.run(partial(scoring_job, model=model), restart=True)


def stream_regression_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all samples and return the final least-squares fit."""
    samples = load_table(spark, data_dir, "xy_samples")
    return Replay.stage(samples, assign_deliveries_by_range(samples, "sample_id")).run(
        refit_job
    )


def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived point files and assign their points to clusters trained on ``points_2d``."""
    model = train_model(load_table(spark, data_dir, "points_2d"), FEATURES_2D)
    lines = read_lines(spark, "points/", archive=table_path(data_dir, "csv_lines"))
    return Replay.stage(lines, assign_deliveries_by_file()).run(
        partial(assignment_job, model=model)
    )


def stream_cluster_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the points in ID order and return the history of five centers, with scaling fit on all points."""
    points = load_table(spark, data_dir, "points_2d").filter(all_finite(FEATURES_2D))
    untrained_model = ClusterModel(
        MinMaxScaling.fit(points, FEATURES_2D), np.empty((0, len(FEATURES_2D)))
    )
    replay = Replay.stage(
        points, assign_deliveries_by_range(points, "point_id", _DRIFT_DELIVERIES)
    )
    return replay.run(partial(moving_centers_job, model=untrained_model, k=DEFAULT_K))
