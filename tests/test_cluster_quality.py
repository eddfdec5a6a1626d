"""Test silhouette scores, k selection and seed stability against brute-force pairwise calculations."""

import numpy as np
import pytest
from pytest import approx

from tallymill.ml.silhouette import euclidean_silhouettes, squared_silhouettes
from tallymill.plans import cluster_quality, clustering_study
from tallymill.sources.memory import from_records
from tallymill.sources.tables import table_path
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows

LABELLED_POINT_SCHEMA = "a double, b double, label string"


def silhouette_per_group(points, labels, squared=True):
    labels, scores = np.array(labels), brute.silhouettes(points, labels, squared)
    return [
        (label, int((labels == label).sum()), scores[labels == label].mean())
        for label in set(labels.tolist())
    ]


def with_overall_score(rows):
    overall_score = np.average(
        [score for *_, score in rows], weights=[size for _, size, _ in rows]
    )
    return [(*row, overall_score) for row in rows]


def load_labelled_points(data_dir):
    rows, points = brute.load_valid_points(data_dir, 2)
    return points[[row[3] is not None for row in rows]], [
        row[3] for row in rows if row[3] is not None
    ]


def test_sweep_scores_converged_clustering_for_each_k(spark, filled_dir):
    _, points = brute.load_valid_points(filled_dir, 2)

    result = collect_rows(
        clustering_study.sweep_k(spark, table_path(filled_dir, "points_2d"))
    )

    assert [k for k, *_ in result] == list(
        range(2, min(13, len(np.unique(points, axis=0))) + 1)
    )
    for k, silhouette, centers in result:
        assert len(centers) == k and centers == sorted(centers)
        brute.assert_converged(points, centers)
        assert silhouette == approx(
            brute.silhouettes(points, brute.nearest(points, centers)).mean()
        )
    brute.assert_good_clustering(points, result[3][2], k=5)


def test_best_k_has_the_highest_silhouette(spark, filled_dir, reports):
    rows, points = brute.load_valid_points(filled_dir, 3)
    unscaled_points = brute.coordinates(rows, [1, 2, 3])

    result = cluster_quality.best_k_centers(spark, filled_dir).collect()

    centers = brute.min_max_scale(
        np.vstack([unscaled_points, [row[3:6] for row in result]])
    )[len(points) :]
    brute.assert_good_clustering(points, centers, k=result[0].k)
    assignments = brute.nearest(points, centers)
    assert [row.points for row in result] == np.bincount(assignments).tolist()
    assert result[0].silhouette == approx(brute.silhouettes(points, assignments).mean())
    for k in range(2, 14):
        reference_assignments = brute.nearest(
            points, brute.find_best_centers(points, k, starts=5)
        )
        assert (
            brute.silhouettes(points, reference_assignments).mean()
            <= result[0].silhouette + 0.02
        )
    assert "Silhouette by k" in reports.text


def test_seed_stability_reports_cost_and_rand_index_against_best_run(spark, filled_dir):
    _, points = brute.load_valid_points(filled_dir, 2)

    def build_comembership_matrix(centers):
        assignments = brute.nearest(points, centers)
        return np.equal.outer(assignments, assignments)

    result = cluster_quality.cluster_seed_stability(spark, filled_dir).collect()

    best_run = min(result, key=lambda run: (run.cost, run.seed))
    assert [(run.seed, run.best) for run in result] == [
        (seed, seed == best_run.seed) for seed in range(1, 9)
    ]
    for run in result:
        brute.assert_converged(points, run.centers)
        assert run.cost == approx(brute.cost(points, run.centers))
        n_discordant_pairs = (
            build_comembership_matrix(run.centers)
            != build_comembership_matrix(best_run.centers)
        ).sum()
        assert run.agreement == approx(
            1 - n_discordant_pairs / (len(points) * (len(points) - 1))
        )


def test_clustering_varies_by_seed_on_uniform_data(spark):
    df = from_records(
        spark, np.random.default_rng(0).random((500, 2)).tolist(), "a double, b double"
    )

    agreements = [
        run.agreement
        for run in cluster_quality.seed_stability(df, ["a", "b"]).collect()
    ]

    assert min(agreements) < 0.95 and max(agreements) == 1


def test_label_silhouettes_are_exact(spark, filled_dir):
    expected = with_overall_score(
        silhouette_per_group(*load_labelled_points(filled_dir))
    )

    assert_same_rows(cluster_quality.silhouette_by_label(spark, filled_dir), expected)


def test_cluster_silhouettes_are_exact(spark, filled_dir):
    _, points = brute.load_valid_points(filled_dir, 2)
    centers_df = clustering_study.centers_2d(
        spark, table_path(filled_dir, "points_2d")
    ).select("a_scaled", "b_scaled")
    expected = with_overall_score(
        silhouette_per_group(points, brute.nearest(points, collect_rows(centers_df)))
    )

    assert_same_rows(cluster_quality.silhouette_by_cluster(spark, filled_dir), expected)


def test_euclidean_silhouettes_are_within_tolerance(spark, filled_dir):
    expected = silhouette_per_group(*load_labelled_points(filled_dir), squared=False)

    assert_same_rows(
        cluster_quality.approx_euclidean_silhouette(spark, filled_dir),
        expected,
        tolerance=0.01,
    )


def test_euclidean_silhouettes_stay_accurate_with_outlier(spark):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [rng.normal(0, 1, (900, 2)), rng.normal(3, 1, (600, 2)), [[1e7, 1e7]]]
    )
    labels = ["near"] * 900 + ["other"] * 600 + ["far"]
    df = from_records(
        spark,
        [(*point, label) for point, label in zip(points.tolist(), labels)],
        LABELLED_POINT_SCHEMA,
    )

    result = cluster_quality.euclidean_label_silhouettes(df, ["a", "b"])

    assert_same_rows(
        result,
        silhouette_per_group(brute.min_max_scale(points), labels, squared=False),
        tolerance=0.01,
    )


@pytest.mark.parametrize(
    ("score", "squared"), [(squared_silhouettes, True), (euclidean_silhouettes, False)]
)
def test_silhouettes_when_groups_span_multiple_broadcasts(spark, score, squared):
    points = np.random.default_rng(5).random((60, 2))
    labels = [f"group {i % 25}" for i in range(60)]
    df = from_records(
        spark,
        [(*point, label) for point, label in zip(points.tolist(), labels)],
        LABELLED_POINT_SCHEMA,
    )

    result = score(df, ["a", "b"], "label", cells_per_page=15)

    assert_same_rows(
        result,
        silhouette_per_group(points, labels, squared),
        tolerance=1e-9 if squared else 0.01,
    )


@pytest.mark.parametrize(
    "job",
    [cluster_quality.label_silhouettes, cluster_quality.euclidean_label_silhouettes],
)
def test_silhouette_is_null_for_single_label(spark, job):
    df = from_records(
        spark,
        [(0.0, 0.0, "only"), (1.0, 2.0, "only"), (3.0, 3.0, None)],
        LABELLED_POINT_SCHEMA,
    )

    assert collect_rows(
        job(df, ["a", "b"]).select("label", "points", "silhouette")
    ) == [("only", 2, None)]


@pytest.mark.parametrize(
    "query",
    [
        cluster_quality.best_k_centers,
        cluster_quality.silhouette_by_cluster,
        cluster_quality.approx_euclidean_silhouette,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_seed_stability_reports_full_agreement_on_empty_input(spark, empty_dir):
    expected = [(seed, [], 0.0, seed == 1, 1.0) for seed in range(1, 9)]

    assert (
        collect_rows(cluster_quality.cluster_seed_stability(spark, empty_dir))
        == expected
    )


@pytest.mark.parametrize("spread", [0.002, 0.03, 0.3])
def test_euclidean_silhouettes_with_many_separated_or_overlapping_groups(spark, spread):
    rng = np.random.default_rng(6)
    label_ids = np.repeat(np.arange(60), rng.choice([1, 2, 10, 120], 60))
    points = rng.random((60, 2))[label_ids] + rng.normal(0, spread, (len(label_ids), 2))
    labels = label_ids.astype(str).tolist()
    df = from_records(
        spark,
        [(*point, label) for point, label in zip(points.tolist(), labels)],
        LABELLED_POINT_SCHEMA,
    )

    result = cluster_quality.euclidean_label_silhouettes(df, ["a", "b"])

    assert_same_rows(
        result,
        silhouette_per_group(brute.min_max_scale(points), labels, squared=False),
        tolerance=0.02,
    )


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_squared_silhouettes_stay_exact_when_distant_groups_are_pruned(spark, spread):
    rng = np.random.default_rng(7)
    label_ids = rng.integers(0, 300, 1500)
    points = rng.random((300, 2))[label_ids] + rng.normal(0, spread, (1500, 2))
    labels = label_ids.astype(str).tolist()
    df = from_records(
        spark,
        [(*point, label) for point, label in zip(points.tolist(), labels)],
        LABELLED_POINT_SCHEMA,
    )

    assert_same_rows(
        squared_silhouettes(df.coalesce(1), ["a", "b"], "label"),
        silhouette_per_group(points, labels),
    )
