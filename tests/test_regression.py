"""Tests for linear regression, the train/test split and the scoring jobs."""

import csv
import math

import numpy as np
import pytest
from pytest import approx

from tallymill.ml.linear import LinearEstimator, LinearModel
from tallymill.operators.splitting import random_split
from tallymill.plans import regression
from tallymill.sources.memory import from_records
from tallymill.sources.tables import load_table, table_path
from tests import brute_force as brute
from tests.support import assert_same_rows, read_rows, collect_rows, write_file

XY_SCHEMA = "x double, label double"

# Reference dataset with known least-squares and elastic-net solutions.
SEVEN_SAMPLES = [
    (0.3, 0.5),
    (1.0, 0.8),
    (1.2, 1.1),
    (1.5, 1.4),
    (2.0, 2.2),
    (3.0, 3.7),
    (4.0, 4.3),
]


def test_fits_match_reference_solutions(spark, reports):
    samples_df = from_records(spark, SEVEN_SAMPLES, XY_SCHEMA)

    ols_summary = regression.summarize_least_squares(samples_df).first()
    elastic_net_predictions = [
        row.prediction
        for row in regression.fit_and_predict_values(samples_df).collect()
    ]

    assert (ols_summary.slope, ols_summary.intercept) == approx(
        (1.1486806996738, -0.1332641565372), abs=1e-12
    )
    assert elastic_net_predictions == approx(
        [-0.1318904662448, 3.1602652355684, 7.1036165707073], abs=1e-12
    )
    assert "l1_share 0.0 0.8" in " ".join(reports.text.split())


@pytest.mark.parametrize(
    ("samples", "expected"),
    [
        pytest.param(
            [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)],
            (3, 0.0, 2.0, math.sqrt(2 / 3), 0.0),
            id="constant x",
        ),
        pytest.param(
            [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)],
            (3, 0.0, 0.1, 0.0, None),
            id="constant label",
        ),
        pytest.param(
            [(x / 7, 3 * x / 7 + 1) for x in range(99)],
            (99, 3.0, 1.0, 0.0, 1.0),
            id="perfect line",
        ),
    ],
)
def test_least_squares_handles_degenerate_samples(spark, samples, expected):
    assert_same_rows(
        regression.summarize_least_squares(from_records(spark, samples, XY_SCHEMA)),
        [expected],
    )


def test_fit_is_numerically_stable_with_large_feature_offset(spark):
    samples_df = from_records(
        spark, [(1e9 + x, 2.0 * x + x % 2) for x in range(100)], XY_SCHEMA
    )
    expected = np.polyfit(range(100), [2.0 * x + x % 2 for x in range(100)], 1)[0]

    assert regression.LEAST_SQUARES.fit(samples_df).coefficients == approx([expected])


def test_multi_feature_fit_satisfies_optimality_conditions(spark, filled_dir):
    indices = [2, 4, 5, 3]
    readings = brute.coordinates(
        brute.filter_finite_rows(read_rows(filled_dir, "weather_days"), indices),
        indices,
    )
    means = readings.mean(axis=0)
    stddevs = readings.std(axis=0)
    standardised = (readings - means) / stddevs

    terms = dict(
        collect_rows(regression.regression_multi_feature_fit(spark, filled_dir))
    )

    coefficients = np.array(
        [terms[name] for name in ("temperaturemin", "precipitation", "avgwindspeed")]
    )
    weights = coefficients * stddevs[:3] / stddevs[3]
    residuals = standardised[:, 3] - standardised[:, :3] @ weights
    neg_gradients = (
        residuals @ standardised[:, :3] / len(readings) * stddevs[3] - 0.06 * weights
    )
    for weight, neg_gradient in zip(weights, neg_gradients):
        assert (
            neg_gradient == approx(math.copysign(0.24, weight))
            if weight
            else abs(neg_gradient) <= 0.24
        )
    assert terms["intercept"] == approx(means[3] - coefficients @ means[:3])


def test_multi_feature_fit_returns_no_rows_for_empty_input(spark, empty_dir):
    assert regression.regression_multi_feature_fit(spark, empty_dir).collect() == []


def test_split_preserves_rows_and_is_uniform_over_each_column(spark, filled_dir):
    result = regression.train_test_split(spark, filled_dir)

    assert_same_rows(result.drop("split"), read_rows(filled_dir, "xy_samples"))
    for column in ("sample_id", "x", "label"):
        train_mask = np.array(
            [row.split == "train" for row in result.orderBy(column).collect()]
        )
        for bucket in (train_mask, *np.array_split(train_mask, 10)):
            assert abs(bucket.sum() - 0.7 * len(bucket)) <= 2.5 * math.sqrt(len(bucket))


def test_split_depends_on_seed_but_not_partitioning(spark, stored_dir):
    samples_df = load_table(spark, stored_dir, "xy_samples").select("sample_id")

    baseline = set(collect_rows(random_split(samples_df, "sample_id")))

    assert (
        set(collect_rows(random_split(samples_df.repartition(7), "sample_id")))
        == baseline
    )
    assert set(collect_rows(random_split(samples_df, "sample_id", seed=2))) != baseline


def test_predictions_match_model_fitted_on_training_set(spark, filled_dir, tmp_path):
    inputs_path = write_file(
        tmp_path / "inputs.csv", "X", "10.1", "NaN", "unreadable", "-2"
    )
    samples_path = table_path(filled_dir, "xy_samples")
    output_dir = tmp_path / "predictions"

    result = regression.train_score_export(
        spark, samples_path, inputs_path, str(output_dir)
    ).collect()

    slope, intercept = np.polyfit(
        *zip(*((row.x, row.label) for row in result if row.in_training)), 1
    )
    for row in result:
        is_valid = row.x is not None and math.isfinite(row.x)
        assert row.prediction == (
            approx(intercept + slope * row.x) if is_valid else None
        )
    valid_rows = brute.filter_finite_rows(read_rows(filled_dir, "xy_samples"), [1, 2])
    assert_same_rows([row[1:4] for row in result if row.origin == "sample"], valid_rows)
    assert [row[1:3] for row in result if row.origin == "value"] == [
        (1, -0.5),
        (2, 3.14),
        (3, 7.5),
    ]

    header, *exported_rows = csv.reader(
        next(output_dir.glob("*.csv")).read_text().splitlines()
    )
    assert header == ["X", "prediction"]
    parsed_rows = [
        tuple(float(field) if field else None for field in record)
        for record in exported_rows
    ]
    assert_same_rows(
        parsed_rows, [(row.x, row.prediction) for row in result if row.origin == "file"]
    )
    assert len(exported_rows) == 4
    with pytest.raises(FileExistsError):
        regression.train_score_export(spark, samples_path, inputs_path, str(output_dir))


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = regression.ELASTIC_NET.fit(from_records(spark, SEVEN_SAMPLES, XY_SCHEMA))
    path = str(tmp_path / "model")

    model.save(spark, path)

    assert LinearModel.load(spark, path) == model
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_sample_files_require_only_x_and_label_in_any_order(spark, tmp_path, reports):
    lines = [f"{2 * (n % 4) + 1},{n % 4}" for n in range(400)]
    write_file(tmp_path / "one" / "all.csv", "label,X", *lines, "NaN,1", "?,2")
    for file_index in range(4):
        write_file(
            tmp_path / "many" / f"{file_index}.csv", "label,X", *lines[file_index::4]
        )

    scored_df = regression.score_samples(spark, str(tmp_path / "one"))

    rows = scored_df.collect()
    assert len(rows) == 400 and all(row.prediction == approx(row.label) for row in rows)
    assert all(
        47 < sum(row.in_training for row in rows if row.x == x) < 93 for x in range(4)
    )
    assert_same_rows(regression.score_samples(spark, str(tmp_path / "many")), scored_df)
    assert "prediction: double" in reports.text


def test_sample_file_without_label_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks label"):
        regression.score_samples(
            spark, write_file(tmp_path / "samples.csv", "X,y", "1,2")
        )


def test_fit_raises_when_not_converged(spark):
    rows = [(1.0, 1.1, 1.0), (2.0, 1.9, 3.0), (3.0, 3.2, 4.0)]
    samples_df = from_records(spark, rows, "x double, z double, label double")

    with pytest.raises(ArithmeticError, match="not converged"):
        LinearEstimator(("x", "z"), penalty=0.01, l1_share=0.5, max_iterations=1).fit(
            samples_df
        )
