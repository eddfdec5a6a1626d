"""Fitting lines to samples ``(sample_id, x, label)``, judging them, and scoring new inputs with them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import folders, report
from tallymill.functions.numeric import all_finite
from tallymill.ml.linear import (
    LinearEstimator,
    LinearModel,
    cross_validated_rmse,
    prediction_errors,
)
from tallymill.ml.moments import compute_moments, compute_fold_moments
from tallymill.operators.ranking import number_rows
from tallymill.operators.splitting import (
    TRAIN,
    assign_fold,
    random_split,
    systematic_split,
)
from tallymill.sinks.files import write_csv
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.tables import (
    TableSource,
    is_parquet,
    load_table,
    read_csv,
    read_csv_by_name,
)
from tallymill.workspace import create_scratch_folder

LEAST_SQUARES = LinearEstimator()
ELASTIC_NET = LinearEstimator(penalty=0.3, l1_share=0.8)

# Values of x used to spot-check a newly trained model.
AD_HOC_VALUES = (-0.5, 3.14, 7.5)

# Hyperparameter grid for cross-validation.
PENALTIES = (0.03, 0.1, 0.3, 1.0)
L1_RATIOS = (0.0, 0.8, 1.0)

# Below this fraction of unexplained variance, the MSE derived from moments loses too much precision.
_NEAR_PERFECT_FIT_THRESHOLD = 1e-4


def load_valid_samples(spark: SparkSession, samples: TableSource) -> DataFrame:
    """Load finite samples from a DataFrame, a path, or a list of ``(x, label)`` pairs, which get IDs starting at 1.

    Columns are resolved by name. If ``sample_id`` is missing, IDs are assigned in value order, so duplicate
    samples get distinct IDs and no ID depends on how the samples are partitioned across files.
    """
    schema = TABLE_SCHEMAS["xy_samples"]
    if isinstance(samples, str):
        is_csv = not is_parquet(spark, samples)
        samples = (
            read_csv_by_name(spark, samples, schema, ["sample_id"])
            if is_csv
            else spark.read.parquet(samples)
        )
    elif not isinstance(samples, DataFrame):
        samples = from_records(
            spark,
            [(sample_id, *pair) for sample_id, pair in enumerate(samples, 1)],
            schema,
        )
    valid_samples = samples.filter(all_finite(LEAST_SQUARES.columns))
    if "sample_id" in map(str.lower, valid_samples.columns):
        return valid_samples
    numbered = number_rows(
        valid_samples.select(*LEAST_SQUARES.columns).withColumn("tie", F.rand(1)),
        ["x", "label", "tie"],
    )
    return numbered.select(F.col("position").alias("sample_id"), *LEAST_SQUARES.columns)


def read_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(input_id, x)`` from CSV files whose header contains ``X`` and, optionally, ``input_id``."""
    inputs = read_csv_by_name(spark, path, TABLE_SCHEMAS["x_inputs"], ["input_id"])
    return (
        inputs
        if "input_id" in inputs.columns
        else inputs.selectExpr("bigint(NULL) AS input_id", "x")
    )


def score_samples(
    spark: SparkSession, samples: TableSource, seed: int = 1
) -> DataFrame:
    """Fit a least-squares model on 70% of the samples and score them all. Only ``X`` and ``label`` are required."""
    split_samples = _with_training_flag(load_valid_samples(spark, samples), seed)
    scored = LEAST_SQUARES.fit(split_samples.filter("in_training")).transform(
        split_samples.select("x", "label", "in_training")
    )
    report.schema("Scored samples", scored)
    report.preview("Scored samples", scored)
    return scored


def predict_values(
    spark: SparkSession, model: LinearModel, values: Sequence[float] = AD_HOC_VALUES
) -> DataFrame:
    """Return ``(input_no, x, prediction)`` for each ad-hoc value."""
    return model.transform(
        from_records(spark, enumerate(values, 1), "input_no int, x double")
    )


def train_score_export(
    spark: SparkSession,
    samples: TableSource,
    inputs: str,
    output: str,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    seed: int = 1,
    values: Sequence[float] = AD_HOC_VALUES,
) -> DataFrame:
    """Fit a linear model on 70% of the samples, score a CSV file of inputs and export those predictions.

    Writes a CSV folder with the header ``X,prediction`` to ``output``, which must not already exist. Returns
    the predictions for all samples, the ad-hoc ``values`` and the inputs, with each row's source in ``origin``.
    """
    folders.require_path_absent(spark, output)
    split_samples = _with_training_flag(load_valid_samples(spark, samples), seed)
    model = _fit_and_report(
        LinearEstimator(penalty=penalty, l1_share=l1_share),
        split_samples.filter("in_training"),
    )

    scored_inputs = model.transform(read_inputs(spark, inputs))
    report.schema("Scored inputs", scored_inputs)
    write_csv(scored_inputs.select(F.col("x").alias("X"), "prediction"), output)

    null_sample_cols = ["double(NULL) AS label", "boolean(NULL) AS in_training"]
    return (
        model.transform(split_samples)
        .selectExpr(
            "'sample' AS origin",
            "sample_id AS id",
            "x",
            "label",
            "in_training",
            "prediction",
        )
        .union(
            predict_values(spark, model, values).selectExpr(
                "'value'", "input_no", "x", *null_sample_cols, "prediction"
            )
        )
        .union(
            scored_inputs.selectExpr(
                "'file'", "input_id", "x", *null_sample_cols, "prediction"
            )
        )
    )


def summarize_least_squares(samples: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit and its in-sample ``rmse`` and ``r2``, normally from one scan."""
    moments = compute_moments(samples, LEAST_SQUARES.columns)
    model = LEAST_SQUARES.solve(moments)
    rmse = r2 = None
    if model.is_trained:
        mse = model.mean_squared_error(moments)
        label_variance = moments.deviations[-1] ** 2
        if mse < _NEAR_PERFECT_FIT_THRESHOLD * label_variance:
            mse = prediction_errors(samples, {"line": model}).first().rmse ** 2
        rmse, r2 = (
            (math.sqrt(mse), 1 - mse / label_variance)
            if label_variance
            else (0.0, None)
        )
    row = (moments.count, model.coefficients[0], model.intercept, rmse, r2)
    schema = "samples bigint, slope double, intercept double, rmse double, r2 double"
    return from_records(samples.sparkSession, [row], schema)


def fit_and_predict_values(
    samples: DataFrame,
    estimator: LinearEstimator = ELASTIC_NET,
    values: Sequence[float] = AD_HOC_VALUES,
) -> DataFrame:
    """Fit a linear model and return its ``slope``, ``intercept`` and prediction for each of ``values``."""
    model = _fit_and_report(estimator, samples)
    slope, intercept = (
        F.lit(term).cast("double") for term in (model.coefficients[0], model.intercept)
    )
    predictions = predict_values(samples.sparkSession, model, values)
    return predictions.select(
        "input_no",
        "x",
        slope.alias("slope"),
        intercept.alias("intercept"),
        "prediction",
    )


def train_line(
    spark: SparkSession,
    samples: TableSource,
    model: str,
    penalty: float = ELASTIC_NET.penalty,
    l1_share: float = ELASTIC_NET.l1_share,
) -> DataFrame:
    """Fit a linear model on all samples, save it in the new folder ``model``, and return its terms."""
    linear_model = _fit_and_report(
        LinearEstimator(penalty=penalty, l1_share=l1_share),
        load_valid_samples(spark, samples),
    )
    linear_model.save(spark, model)
    return linear_model.terms(spark)


def score_with_saved_model(
    spark: SparkSession, inputs: DataFrame | str, model: str, output: str
) -> DataFrame:
    """Score a DataFrame or CSV files with a saved linear model, write the predictions as CSV, and read them back."""
    if isinstance(inputs, str):
        inputs = read_inputs(spark, inputs)
    predictions = LinearModel.load(spark, model).transform(inputs)
    write_csv(predictions, output)
    return read_csv(spark, output, predictions.schema)


def evaluate_on_holdout(samples: DataFrame) -> DataFrame:
    """Compute training and test errors for the least-squares and elastic-net models on a 70/30 split."""
    split_samples = systematic_split(samples, "sample_id")
    moments = compute_moments(
        split_samples.filter(F.col("split") == TRAIN), LEAST_SQUARES.columns
    )
    models = {
        "least_squares": LEAST_SQUARES.solve(moments),
        "elastic_net": ELASTIC_NET.solve(moments),
    }
    return prediction_errors(split_samples, models, by=["split"])


def select_penalty(
    samples: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    l1_ratios: Sequence[float] = L1_RATIOS,
    num_folds: int = 5,
) -> DataFrame:
    """Compute the cross-validated ``rmse`` of each hyperparameter combination in one scan, and flag the ``best``."""
    moments = compute_fold_moments(
        samples, LEAST_SQUARES.columns, assign_fold("sample_id", num_folds)
    )
    grid = list(product(penalties, l1_ratios)) if len(moments) > 1 else []
    errors = [
        cross_validated_rmse(
            LinearEstimator(penalty=p, l1_share=ratio), moments.values()
        )
        for p, ratio in grid
    ]
    best_index = min(range(len(grid)), key=errors.__getitem__, default=None)
    rows = [
        (index + 1, *params, errors[index], index == best_index)
        for index, params in enumerate(grid)
    ]
    schema = "setting int, penalty double, l1_share double, rmse double, best boolean"
    return from_records(samples.sparkSession, rows, schema)


def _with_training_flag(samples: DataFrame, seed: int) -> DataFrame:
    return random_split(samples, "sample_id", seed=seed).withColumn(
        "in_training", F.col("split") == TRAIN
    )


def _fit_and_report(estimator: LinearEstimator, samples: DataFrame) -> LinearModel:
    report.preview("Model parameters", estimator.parameters(samples.sparkSession))
    model = estimator.fit(samples)
    report.preview("Predictions for the training samples", model.transform(samples))
    return model


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to ``train`` (70%) or ``test`` using a reproducible random split."""
    return random_split(load_table(spark, data_dir, "xy_samples"), "sample_id")


def regression_least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on all samples and return its coefficients and goodness of fit."""
    return summarize_least_squares(load_table(spark, data_dir, "xy_samples"))


def regression_elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net model on all samples and score the three ad-hoc values."""
    return fit_and_predict_values(load_table(spark, data_dir, "xy_samples"))


def regression_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload an elastic-net model, then score all inputs with it."""
    folder = create_scratch_folder(spark, "scoring")
    model = f"{folder}/model"
    output = f"{folder}/predictions"
    train_line(spark, load_table(spark, data_dir, "xy_samples"), model)
    return score_with_saved_model(
        spark, load_table(spark, data_dir, "x_inputs"), model, output
    )


def regression_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout errors for the least-squares and elastic-net models."""
    return evaluate_on_holdout(load_table(spark, data_dir, "xy_samples"))


def regression_penalty_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the elastic-net penalty and L1 ratio by five-fold cross-validation."""
    return select_penalty(load_table(spark, data_dir, "xy_samples"))


def regression_multi_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net predicting daily maximum temperature from minimum temperature, precipitation and wind."""
    estimator = replace(
        ELASTIC_NET,
        features=("temperaturemin", "precipitation", "avgwindspeed"),
        label="temperaturemax",
    )
    return estimator.fit(load_table(spark, data_dir, "weather_days")).terms(spark)
