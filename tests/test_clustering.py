"""Tests for the k-means jobs against brute-force reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from tallymill.ml import grid, kmeans
from tallymill.ml.cluster_model import ClusterModel
from tallymill.plans import clustering_study, clusters
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import build_double_schema
from tallymill.sources.tables import table_path
from tests import brute_force as brute
from tests.support import assert_same_rows, read_rows, collect_rows, write_file


@pytest.mark.parametrize(
    ("job", "dimensions"),
    [(clustering_study.centers_2d, 2), (clustering_study.centers_3d, 3)],
)
def test_centers_are_sorted_and_near_optimal_with_correct_counts(
    spark, filled_dir, job, dimensions
):
    rows, points = brute.load_valid_points(filled_dir, dimensions)
    unscaled = brute.coordinates(rows, range(1, dimensions + 1))

    result = np.array(
        collect_rows(job(spark, table_path(filled_dir, f"points_{dimensions}d")))
    )

    centers = result[:, 1 : 1 + dimensions]
    brute.assert_good_clustering(points, centers)
    assert result[:, 0].tolist() == list(range(len(centers)))
    assert centers.tolist() == sorted(centers.tolist())
    assert result[:, 1 + dimensions : -1] == approx(
        unscaled.min(axis=0) + centers * np.ptp(unscaled, axis=0)
    )
    assert (
        result[:, -1].tolist() == np.bincount(brute.nearest(points, centers)).tolist()
    )


def test_fatal_clusters_are_ranked_by_fatal_point_count(spark, filled_dir):
    rows = [row for row in brute.load_valid_points(filled_dir, 2)[0] if row[3]]
    label_counts = Counter(label for *_, label in rows)
    labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))
    points = brute.min_max_scale(
        np.array([(a, b, labels.index(label)) for _, a, b, label in rows])
    )
    is_fatal = np.array([label == "Fatal" for *_, label in rows])

    result = clustering_study.fatal_centers(
        spark, table_path(filled_dir, "points_2d")
    ).collect()

    centers = [(row.a_scaled, row.b_scaled, row.label_scaled) for row in result]
    brute.assert_good_clustering(points, centers)
    assignments = brute.nearest(points, centers)
    assert [row.points for row in result] == np.bincount(assignments).tolist()
    assert [row.fatal_points for row in result] == np.bincount(
        assignments, is_fatal
    ).tolist()
    ranking = [(-row.fatal_points, center) for row, center in zip(result, centers)]
    assert ranking == sorted(ranking)
    assert [(row.position, row.chosen) for row in result] == list(
        enumerate([True, True, False, False, False], 1)
    )


def test_cluster_without_fatal_points_is_not_chosen(spark, tmp_path):
    path = write_file(
        tmp_path / "points.csv",
        "a,b,LABEL",
        "0,0,Minor",
        "1,1,Fatal",
        "?,1,Fatal",
        "5,5,",
    )

    result = clustering_study.fatal_centers(spark, path).select("chosen", "a", "points")

    assert collect_rows(result) == [(True, 1.0, 1), (False, 0.0, 1)]


def test_study_results_are_independent_of_task_order(spark, filled_dir):
    paths = [table_path(filled_dir, name) for name in ("points_2d", "points_3d")]

    default_order_rows = collect_rows(
        clustering_study.clustering_study_run(spark, filled_dir)
    )
    reverse_order_df = clustering_study.run_study(
        spark, *paths, tasks=clustering_study.TASKS[::-1]
    )

    assert {task for task, *_ in default_order_rows} == set(clustering_study.TASKS)
    assert_same_rows(reverse_order_df, default_order_rows)
    standalone_df = clustering_study.centers_2d(spark, paths[0]).select(
        "a", "b", "points"
    )
    assert_same_rows(
        standalone_df,
        [(*row[3], row[4]) for row in default_order_rows if row[0] == "centers_2d"],
    )


def test_valid_points_are_assigned_to_nearest_center(spark, filled_dir):
    rows, points = brute.load_valid_points(filled_dir, 2)

    result = clusters.cluster_assignments(spark, filled_dir)

    centers = np.array(
        sorted(collect_rows(result.select("center_a", "center_b").dropna().distinct()))
    )
    brute.assert_good_clustering(points, centers)
    expected = {row[0]: (None,) * 6 for row in read_rows(filled_dir, "points_2d")}
    for row, point, cluster in zip(
        rows, points, brute.nearest(points, centers).tolist()
    ):
        expected[row[0]] = (
            *point,
            cluster,
            *centers[cluster],
            np.linalg.norm(point - centers[cluster]),
        )
    assert_same_rows(result, [(key, *values) for key, values in expected.items()])


def test_label_profile_counts_labels_per_cluster(spark, filled_dir):
    rows, points = brute.load_valid_points(filled_dir, 2)

    result = collect_rows(clusters.cluster_label_profile(spark, filled_dir))

    centers = sorted({row[2:4] for row in result})
    brute.assert_good_clustering(points, centers)
    assignments = brute.nearest(points, centers).tolist()
    counts = Counter(zip(assignments, (row[3] for row in rows)))
    expected = [
        (i, label, *centers[i], count, count / assignments.count(i))
        for (i, label), count in counts.items()
    ]
    assert_same_rows(result, expected)


def test_outliers_are_farthest_points_per_cluster(spark, filled_dir):
    rows, points = brute.load_valid_points(filled_dir, 3)

    result = collect_rows(clusters.cluster_outliers(spark, filled_dir))

    centers = sorted({row[4:] for row in result})
    brute.assert_good_clustering(points, centers)
    members = defaultdict(list)
    for row, point, cluster in zip(
        rows, points, brute.nearest(points, centers).tolist()
    ):
        members[cluster].append((-np.linalg.norm(point - centers[cluster]), row[0]))
    expected = [
        (cluster, rank, key, -neg_distance, *centers[cluster])
        for cluster in members
        for rank, (neg_distance, key) in enumerate(sorted(members[cluster])[:10], 1)
    ]
    assert_same_rows(result, expected)


def test_kmeans_from_given_centers_matches_lloyds_algorithm(spark, any_data_dir):
    _, points = brute.load_valid_points(any_data_dir, 3)
    centers = np.array(clusters.DIAGONAL_INITIAL_CENTERS)
    for iteration in range(1, 21):
        assignments = brute.nearest(points, centers)
        previous_centers = centers.copy()
        centers[np.unique(assignments)] = brute.means(points, assignments).reshape(
            -1, 3
        )
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= 1e-4:
            break
    sizes = np.bincount(brute.nearest(points, centers), minlength=5).tolist()

    result = clusters.kmeans_from_given_centers(spark, any_data_dir)

    assert_same_rows(
        result,
        [
            (cluster, *centers[cluster], sizes[cluster], iteration)
            for cluster in range(5)
        ],
    )


def assert_segments_converged(profiles, segments, ordered_by):
    points = brute.min_max_scale(np.array(profiles))
    segments = np.array(segments)
    centers = brute.means(points, segments)
    assert set(segments) == set(range(min(5, len(np.unique(points, axis=0)))))
    assert (np.diff(centers[:, ordered_by]) >= 0).all()
    assert (
        brute.cost(points, centers) >= 0.99 * ((points - centers[segments]) ** 2).sum()
    )


def test_customer_segments(spark, filled_dir):
    purchases = defaultdict(list)
    for row in brute.filter_finite_rows(read_rows(filled_dir, "order_lines"), [1, 2]):
        purchases[row[13]].append(row[1:3])
    expected = [
        (name, len(lines), *np.mean(lines, axis=0))
        for name, lines in purchases.items()
        if name is not None
    ]

    result = collect_rows(clusters.retail_customer_segments(spark, filled_dir))

    assert_same_rows([row[:-1] for row in result], expected)
    assert_segments_converged(
        [(np.log(row[1]), *row[2:4]) for row in result],
        [row[4] for row in result],
        ordered_by=1,
    )


def test_weather_station_clusters(spark, filled_dir):
    readings = defaultdict(list)
    for station, _, low, high, _, wind, _ in brute.filter_finite_rows(
        read_rows(filled_dir, "weather_days"), [2, 3, 5]
    ):
        readings[station].append((low, high, wind))

    result = collect_rows(clusters.weather_station_clusters(spark, filled_dir))

    assert_same_rows(
        [row[:-1] for row in result],
        [(key, *np.mean(days, axis=0)) for key, days in readings.items()],
    )
    assert_segments_converged(
        [row[1:4] for row in result], [row[4] for row in result], ordered_by=1
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering_study.clustering_study_run,
        clusters.cluster_assignments,
        clusters.cluster_label_profile,
        clusters.cluster_outliers,
        clusters.retail_customer_segments,
        clusters.weather_station_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def make_blobs(dimensions, sizes):
    rng = np.random.default_rng(3)
    return np.vstack(
        [
            rng.uniform(0, 10, dimensions) + rng.normal(0, 0.1, (size, dimensions))
            for size in sizes
        ]
    )


@pytest.mark.parametrize(
    ("points", "k"),
    [
        pytest.param(
            np.vstack([make_blobs(2, [300] * 4), [[1e9, 1e9]]]),
            5,
            id="one far point squeezes the others",
        ),
        pytest.param(
            np.vstack([make_blobs(2, [200] * 4), np.zeros((400, 2))]),
            5,
            id="a third are copies",
        ),
        pytest.param(make_blobs(3, [2000, 2000, 5, 5, 5]), 5, id="rare groups"),
        pytest.param(np.random.default_rng(1).random((2000, 2)), 5, id="no groups"),
        pytest.param(
            np.array([[0.0], [1e-9], [2e-9], *[[1.0]] * 40]),
            5,
            id="distinct points share a cell",
        ),
        pytest.param(
            make_blobs(20, [100] * 3), 3, id="more features than a grid has axes"
        ),
        pytest.param(make_blobs(20, [10]), 1, id="one cluster of many features"),
    ],
)
def test_find_centers_handles_edge_case_distributions(spark, points, k):
    features = [f"x{axis}" for axis in range(points.shape[1])]
    df = from_records(spark, points.tolist(), build_double_schema(features))

    result = np.array(collect_rows(clustering_study.find_centers(df, features, k)))

    brute.assert_good_clustering(
        brute.min_max_scale(points), result[:, 1 : 1 + len(features)], k
    )


def test_centers_are_independent_of_partitioning(spark):
    df = from_records(
        spark,
        np.random.default_rng(2).random((3000, 2)).tolist(),
        build_double_schema("ab"),
    )

    expected, result = (
        clustering_study.find_centers(df.repartition(count), ["a", "b"], k=7)
        for count in (1, 13)
    )

    assert_same_rows(expected, result)


def test_saved_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    df = from_records(
        spark, make_blobs(2, [20] * 3).tolist(), build_double_schema("ab")
    )
    model = clusters.train_model(df, ["a", "b"], k=3)
    model_path = str(tmp_path / "model")

    model.save(spark, model_path)

    loaded = ClusterModel.load(spark, model_path)
    assert (loaded.scaling, loaded.centers.tolist()) == (
        model.scaling,
        model.centers.tolist(),
    )
    with pytest.raises(FileExistsError):
        model.save(spark, model_path)


def test_finds_clusters_separated_only_by_seventh_feature(spark):
    points = np.random.default_rng(3).normal(0, 0.01, (900, 7))
    points[:, 6] += np.repeat([0, 1, 2], 300)
    points[:2, :6] = [[-1] * 6, [1] * 6]
    df = from_records(spark, points.tolist(), build_double_schema("abcdefg"))

    for clustering in kmeans.PointCloud.of(df, "abcdefg").fit_many(
        (3, seed) for seed in range(5)
    ):
        assert clustering.sizes.tolist() == [300] * 3


def test_fit_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 2)
    monkeypatch.setattr(kmeans, "SETTLED_SHIFT", -1)

    with pytest.raises(ArithmeticError, match="not settled"):
        kmeans.PointCloud.of(
            from_records(spark, [(0.0,), (1.0,)], "a double"), ["a"]
        ).fit(1)


def test_grid_refines_until_no_dense_cells_remain(spark):
    points_df = from_records(
        spark, [(10.0 ** (-3 * n),) for n in range(13)], "a double"
    )

    assert [
        row.weight for row in grid.summarize_grid(points_df, ["a"], 16, 0.1).collect()
    ] == [1] * 13
