"""Linear regression with optional elastic-net regularisation.

Spark aggregates the samples into moments in one scan. Every penalty and cross-validation fold is then
solved from these sufficient statistics, without rescanning the samples. The objective and results
match Spark ML's ``LinearRegression``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import all_finite
from tallymill.ml.moments import Moments, compute_moments, merge_moments
from tallymill.sinks.files import write_files
from tallymill.sources.memory import from_records

_MODEL_SCHEMA = "features array<string>, coefficients array<double>, intercept double"


@dataclass(frozen=True)
class LinearModel:
    """The model ``intercept + sum(coefficient * feature)``. Coefficients and intercept are None if fitted on no rows."""

    features: tuple[str, ...]
    coefficients: tuple[float | None, ...]
    intercept: float | None

    @property
    def is_trained(self) -> bool:
        """Whether the model was fitted on at least one row."""
        return self.intercept is not None

    def prediction(self) -> Column:
        """Return the prediction expression; null if a feature isn't finite or the model isn't trained."""
        terms = (
            F.col(name) * F.lit(weight)
            for name, weight in zip(self.features, self.coefficients)
        )
        return F.when(
            all_finite(self.features), sum(terms, F.lit(self.intercept).cast("double"))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        return df.withColumn("prediction", self.prediction())

    def mean_squared_error(self, moments: Moments) -> float:
        """Compute the mean squared error from ``moments``, whose last column must be the label."""
        weights = np.array([*self.coefficients, -1.0])
        bias = self.intercept + weights @ moments.means
        return float(max(weights @ moments.covariance @ weights, 0.0) + bias**2)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return ``(term, coefficient)`` for each feature and the intercept; empty if the model isn't trained."""
        rows = (
            [*zip(self.features, self.coefficients), ("intercept", self.intercept)]
            if self.is_trained
            else []
        )
        return from_records(spark, rows, "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row Parquet table. Fails if ``path`` already exists."""
        record = (self.features, self.coefficients, self.intercept)
        write_files(from_records(spark, [record], _MODEL_SCHEMA), path, "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        features, coefficients, intercept = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(tuple(features), tuple(coefficients), intercept)


def _parameter_field(default, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class LinearEstimator:
    """Linear regression estimator. Defaults to ordinary least squares of ``label`` on ``x``."""

    features: tuple[str, ...] = _parameter_field(
        ("x",), "columns to predict from; each is standardised"
    )
    label: str = _parameter_field("label", "column to predict")
    penalty: float = _parameter_field(
        0.0, "strength of the elastic-net penalty; the intercept is free of it"
    )
    l1_share: float = _parameter_field(
        0.0, "share of the penalty that is L1 (lasso) rather than L2 (ridge)"
    )
    max_iterations: int = _parameter_field(
        100_000, "most sweeps of coordinate descent under an L1 penalty"
    )
    tolerance: float = _parameter_field(
        1e-14, "change in standardised weights at which the descent stops"
    )

    def __post_init__(self) -> None:
        if self.penalty < 0 or not 0 <= self.l1_share <= 1:
            raise ValueError("penalty must be at least 0, and l1_share between 0 and 1")

    @property
    def columns(self) -> list[str]:
        """The feature columns followed by the label column."""
        return [*self.features, self.label]

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return each parameter's name, default, current value and description."""
        rows = [
            (p.name, str(p.default), str(getattr(self, p.name)), p.metadata["meaning"])
            for p in fields(self)
        ]
        return from_records(
            spark,
            rows,
            "parameter string, default string, current string, meaning string",
        )

    def fit(self, samples_df: DataFrame) -> LinearModel:
        """Fit a model on the rows whose features and label are all finite."""
        return self.solve(compute_moments(samples_df, self.columns))

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model from precomputed ``moments``. A constant feature or label gives a coefficient of 0."""
        if not moments.count:
            return LinearModel(self.features, (None,) * len(self.features), None)
        feature_stds = moments.deviations[:-1]
        label_std = moments.deviations[-1]
        coefficients = np.zeros(len(self.features))
        non_constant = np.flatnonzero(feature_stds)
        if label_std and non_constant.size:
            scale = feature_stds[non_constant]
            weights = self._standardised_weights(
                among_features=moments.covariance[np.ix_(non_constant, non_constant)]
                / np.outer(scale, scale),
                with_label=moments.covariance[non_constant, -1] / (scale * label_std),
                penalty=self.penalty / label_std,
            )
            coefficients[non_constant] = weights * label_std / scale
        intercept = moments.means[-1] - coefficients @ moments.means[:-1]
        return LinearModel(
            self.features, tuple(coefficients.tolist()), float(intercept)
        )

    def _standardised_weights(
        self, among_features: np.ndarray, with_label: np.ndarray, penalty: float
    ) -> np.ndarray:
        """Solve for weights from correlations, using coordinate descent for L1 (Friedman, Hastie and Tibshirani, 2010)."""
        l1 = penalty * self.l1_share
        gram_matrix = among_features + (penalty - l1) * np.eye(len(with_label))
        if not l1:
            return np.linalg.lstsq(gram_matrix, with_label, rcond=1e-12)[0]
        weights = np.zeros(len(with_label))
        for _ in range(self.max_iterations):
            previous_weights = weights.copy()
            for index, row in enumerate(gram_matrix):
                residual_corr = (
                    with_label[index] - row @ weights + row[index] * weights[index]
                )
                weights[index] = (
                    (residual_corr - math.copysign(l1, residual_corr)) / row[index]
                    if abs(residual_corr) > l1
                    else 0.0
                )
            if np.abs(weights - previous_weights).max() <= self.tolerance:
                return weights
        raise ArithmeticError(
            f"the fit had not converged after {self.max_iterations} sweeps; allow more"
        )


def cross_validated_rmse(estimator: LinearEstimator, folds: Iterable[Moments]) -> float:
    """Compute the RMSE over all rows, scoring each fold with a model trained on the other folds."""
    folds = list(folds)
    errors = [
        estimator.solve(
            merge_moments(other for other in folds if other is not fold)
        ).mean_squared_error(fold)
        for fold in folds
    ]
    return math.sqrt(np.average(errors, weights=[fold.count for fold in folds]))


def prediction_errors(
    samples_df: DataFrame,
    models: Mapping[str, LinearModel],
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``(model, *by, samples, rmse, mae)`` in one scan, over the rows that each model can score."""
    errors = [
        F.struct(
            F.lit(name).alias("model"),
            (model.prediction() - F.col(label)).alias("error"),
        )
        for name, model in models.items()
    ]
    error = F.col("error")
    scored_df = (
        samples_df.filter(all_finite([label]))
        .select(F.inline(F.array(*errors)), *by)
        .filter(error.isNotNull())
    )
    return scored_df.groupBy("model", *by).agg(
        F.count("*").alias("samples"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def trend_line(x: Column, y: Column) -> Column:
    """Aggregate to the least-squares ``(slope, intercept)`` of ``y`` on ``x``; both are null if ``x`` is constant.

    Fits one line per group, scales to any number of groups, and supports streaming DataFrames.
    """
    slope = F.when(F.min(x) < F.max(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return F.struct(
        slope.alias("slope"), (F.avg(y) - slope * F.avg(x)).alias("intercept")
    )
