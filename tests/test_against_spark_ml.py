"""Test that the package's estimators match Spark ML and that exported models need only Spark ML to run."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinMaxScaler, StringIndexer
from pyspark.ml.regression import LinearRegression
from pytest import approx

from tallymill.functions.numeric import all_finite
from tallymill.ml.features import MinMaxScaling, assemble
from tallymill.ml.linear import LinearEstimator
from tallymill.operators.indexing import with_index
from tallymill.plans import portable_models
from tallymill.plans.regression import ELASTIC_NET
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import FEATURES_2D, FEATURES_3D
from tallymill.sources.tables import load_table
from tests import brute_force as brute
from tests.support import assert_same_rows, read_rows, collect_rows


@pytest.mark.parametrize(
    ("penalty", "l1_share"), [(0.0, 0.0), (0.3, 0.0), (0.3, 0.8), (2.0, 1.0)]
)
def test_linear_estimator_matches_spark_ml(spark, stored_dir, penalty, l1_share):
    estimator = LinearEstimator(
        ("temperaturemin", "precipitation", "avgwindspeed"),
        "temperaturemax",
        penalty,
        l1_share,
    )
    readings_df = load_table(spark, stored_dir, "weather_days").filter(
        all_finite(estimator.columns)
    )
    spark_estimator = LinearRegression(
        labelCol=estimator.label, regParam=penalty, elasticNetParam=l1_share, tol=1e-15
    )

    model = estimator.fit(readings_df)
    spark_model = spark_estimator.fit(
        assemble(readings_df, estimator.features, as_vector=True)
    )

    assert [*model.coefficients, model.intercept] == approx(
        [*spark_model.coefficients, spark_model.intercept], abs=1e-6
    )


def test_min_max_scaling_matches_spark_ml(spark, filled_dir):
    points_df = assemble(
        load_table(spark, filled_dir, "points_3d"), FEATURES_3D, as_vector=True
    ).dropna(subset="features")
    spark_scaled_df = (
        MinMaxScaler(inputCol="features", outputCol="stock")
        .fit(points_df)
        .transform(points_df)
    )

    for row in (
        MinMaxScaling.fit(points_df, FEATURES_3D).transform(spark_scaled_df).collect()
    ):
        assert [row.a_scaled, row.b_scaled, row.c_scaled] == approx(
            row.stock.toArray().tolist()
        )


def test_label_indices_match_string_indexer(spark, filled_dir):
    labels_df = (
        load_table(spark, filled_dir, "points_2d").select("point_id", "label").dropna()
    )
    expected = (
        StringIndexer(inputCol="label", outputCol="label_num")
        .fit(labels_df)
        .transform(labels_df)
    )

    assert_same_rows(with_index(labels_df, "label", "label_num"), expected)


def test_portable_regression_matches_model_fit_on_training_split(spark, filled_dir):
    result = portable_models.portable_regression_model(spark, filled_dir)

    samples_df = result.select("sample_id", "x", "label", "split")
    expected = ELASTIC_NET.fit(samples_df.filter("split = 'train'")).transform(
        samples_df
    )
    assert_same_rows(
        result, expected.selectExpr("*", "label - prediction"), tolerance=1e-6
    )
    assert_same_rows(
        samples_df.drop("split"),
        brute.filter_finite_rows(read_rows(filled_dir, "xy_samples"), [1, 2]),
    )


@pytest.mark.parametrize(
    "query",
    [portable_models.portable_regression_model, portable_models.portable_cluster_model],
)
def test_export_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(ValueError, match="no usable rows"):
        query(spark, empty_dir)


def test_exported_linear_model_loads_in_spark_ml(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    portable_models.export_line(
        spark, [(float(x), 2.0 * x + 1) for x in range(30)], model_dir, penalty=0.0
    )

    predictions_df = PipelineModel.load(model_dir).transform(
        from_records(spark, [(100.0,)], "x double")
    )

    assert predictions_df.first().prediction == approx(201)


def test_exported_cluster_model_loads_in_spark_ml(spark, filled_dir, tmp_path):
    rows, points = brute.load_valid_points(filled_dir, 2)
    model_dir = str(tmp_path / "model")

    result = portable_models.export_clusters(
        spark, load_table(spark, filled_dir, "points_2d"), model_dir
    ).collect()

    predictions_df = PipelineModel.load(model_dir).transform(
        from_records(spark, [row[1:3] for row in rows], "a double, b double")
    )
    assignments = np.ravel(collect_rows(predictions_df.select("prediction")))
    assert [row.points for row in result] == np.bincount(assignments).tolist()
    centers = np.array([[row[name] for name in FEATURES_2D] for row in result])
    assert centers == approx(
        brute.means(brute.coordinates(rows, [1, 2]), assignments), abs=0.01
    )
    assert result[0].overall_silhouette == approx(
        brute.silhouettes(points, assignments).mean()
    )
