"""Tests for the streaming jobs using real file sources, covering restarts, failures and late data.

All file contents here, including the malformed lines, are synthetic test data.
"""

import os
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill import folders
from tallymill.ml.cluster_model import ClusterModel
from tallymill.ml.features import MinMaxScaling
from tallymill.ml.linear import LinearModel
from tallymill.plans import ingest, retail, statements
from tallymill.session import get_shuffle_partitions, temporary_settings
from tallymill.sources.inbox import Inbox
from tallymill.sources.memory import from_records
from tallymill.sources.order_files import stream_order_files
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.tables import load_table
from tallymill.streaming import late_orders, models, sales, weather, words
from tallymill.streaming.ingest import ingest_job, get_ingest_log
from tallymill.streaming.job import append_job
from tallymill.streaming.replay import Replay
from tests import brute_force as brute
from tests.support import (
    ORDER_HEADER,
    assert_same_rows,
    order_line,
    order_row,
    read_rows,
    collect_rows,
    write_file,
    write_tables,
)

MAY = "5/1/2021 0:00"
JUNE = "6/1/2021 0:00"
JULY = "7/3/2021 0:00"

TWO_CLUSTER_MODEL = ClusterModel(
    MinMaxScaling(("a", "b"), (0.0, 0.0), (10.0, 100.0)),
    np.array([[0.0, 0.0], [1.0, 1.0]]),
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def write_order_file(path, *orders, header=ORDER_HEADER, modified=None):
    write_file(path, header, *(order_line(*order) for order in orders))
    if modified is not None:
        os.utime(path, (modified, modified))


def test_best_days_are_published_after_every_batch(spark, inbox, output, reports):
    write_order_file(inbox / "a", (MAY, 2, 5.0), modified=1000)
    write_order_file(
        inbox / "b",
        (JUNE, 1, 30.0),
        header=ORDER_HEADER.replace("PRICEEACH", "PRICE"),
        modified=2000,
    )
    write_order_file(inbox / "c", (JUNE, -1, 25.0), modified=3000)

    result = sales.best_days_job(
        spark, Inbox(str(inbox), files_per_batch=1), output, top=1, history=True
    ).catch_up()

    assert_same_rows(result, [(1, MAY, 10.0, 0), (1, JUNE, 30.0, 1), (1, MAY, 10.0, 2)])
    assert [message.splitlines()[0] for message in reports.messages] == [
        "Batch 0",
        "Batch 1",
        "Batch 2",
    ]


def test_running_job_processes_pending_input_before_stopping(spark, inbox, output):
    job = sales.best_days_job(spark, str(inbox), output)

    with job.running() as query:
        write_order_file(inbox.parent / "unfinished", (MAY, 2, 5.0))
        (inbox.parent / "unfinished").rename(inbox / "a.csv")

    assert not query.isActive
    assert collect_rows(job.result()) == [(1, MAY, 10.0)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_restarted_job_processes_old_files_exactly_once(spark, inbox, output):
    create_job = partial(sales.daily_totals_job, spark, str(inbox), output)
    write_order_file(inbox / "new.csv", (MAY, 1, 1.0), (JUNE, 1, 2.0))
    create_job().catch_up()

    write_order_file(inbox / "old.csv", (MAY, 1, 4.0), modified=1000)

    for _ in range(2):
        assert_same_rows(create_job().catch_up(), [(MAY, 2, 5.0), (JUNE, 1, 2.0)])


def fail_before_batch_commit(job, num_published):
    """Let ``job`` publish ``num_published`` directories, then inject a failure before Spark commits the batch."""
    completed_renames = []

    def rename_then_fail(*args, original_rename=folders.rename):
        if num_published:
            completed_renames.append(original_rename(*args))
        if len(completed_renames) == num_published:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "rename", rename_then_fail)
        job.catch_up()


@pytest.mark.parametrize("published", [0, 1])
@pytest.mark.parametrize(
    ("build_job", "expected"),
    [
        (sales.best_days_job, [(1, MAY, 9.0)]),
        (sales.daily_totals_job, [(MAY, 4, 9.0)]),
        (sales.deduplicated_totals_job, [(MAY, 3, 7.0)]),
    ],
)
def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, inbox, output, build_job, expected, published
):
    create_job = partial(build_job, spark, str(inbox), output)
    write_order_file(inbox / "a.csv", (MAY, 1, 1.0))
    create_job().catch_up()
    write_order_file(inbox / "b.csv", (MAY, 1, 2.0))
    fail_before_batch_commit(create_job(), published)

    write_order_file(inbox / "c.csv", (MAY, 1, 2.0), (MAY, 1, 4.0))

    assert collect_rows(create_job().catch_up()) == expected


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_late_records_are_separated_regardless_of_batch_boundaries(
    spark, inbox, output, files_per_batch
):
    write_order_file(inbox / "chunk=0" / "a.csv", (JUNE, 1, 1.0), modified=1000)
    write_order_file(inbox / "chunk=1" / "a.csv", (JULY, 1, 4.0), modified=2000)
    write_order_file(inbox / "chunk=1" / "b.csv", (MAY, 1, 2.0), modified=2500)
    write_order_file(
        inbox / "chunk=2" / "a.csv", (MAY, 1, 8.0), (JUNE, 1, 16.0), modified=3000
    )

    result = late_orders.late_orders_job(
        spark, Inbox(str(inbox), files_per_batch=files_per_batch), output
    ).catch_up()

    assert [row[1:] for row in sorted(collect_rows(result))] == [
        (1, 2.0, 1, 8.0),
        (1, 1.0, 1, 16.0),
        (1, 4.0, 0, 0.0),
    ]
    late_df = late_orders.late_lines(spark, output).read().drop("batch")
    assert_same_rows(
        late_df, [order_row(MAY, 1, 8.0, chunk=2), order_row(JUNE, 1, 16.0, chunk=2)]
    )


@pytest.mark.parametrize("published", [0, 1, 2, 3])
def test_late_records_are_counted_exactly_once_after_batch_failure(
    spark, inbox, output, published
):
    create_job = partial(late_orders.late_orders_job, spark, str(inbox), output)
    write_order_file(inbox / "chunk=0" / "a.csv", (JULY, 1, 1.0), (MAY, 1, 2.0))
    write_order_file(inbox / "chunk=1" / "a.csv", (MAY, 1, 4.0))
    fail_before_batch_commit(create_job(), published)

    write_order_file(inbox / "chunk=2" / "a.csv", (JULY, 1, 8.0))

    assert_same_rows(
        create_job().catch_up(),
        [(date(2021, 5, 1), 1, 2.0, 1, 4.0), (date(2021, 7, 3), 2, 9.0, 0, 0.0)],
    )
    assert_same_rows(
        late_orders.late_lines(spark, output).read().drop("batch"),
        [order_row(MAY, 1, 4.0, chunk=1)],
    )


def test_lateness_is_evaluated_per_batch_without_chunk_partitions(spark, inbox, output):
    write_order_file(inbox / "a.csv", (JULY, 1, 1.0), (MAY, 1, 2.0), modified=1000)
    write_order_file(inbox / "b.csv", (MAY, 1, 4.0), modified=2000)

    result = late_orders.late_orders_job(
        spark, Inbox(str(inbox), files_per_batch=1), output
    ).catch_up()

    assert [row[1:] for row in sorted(collect_rows(result))] == [
        (1, 2.0, 1, 4.0),
        (1, 1.0, 0, 0.0),
    ]


def test_reconciliation_reports_mismatched_and_missing_days(spark, reports):
    totals = [(MAY, 10.004), (JUNE, 10.01), ("extra", 1.0)]
    streamed_df = from_records(spark, totals, "orderdate string, total_sales double")
    orders_df = from_records(
        spark,
        [order_row(day, 2, 5.0) for day in (MAY, JUNE, JULY)],
        TABLE_SCHEMAS["order_lines"],
    )

    result = sales.reconcile(streamed_df, orders_df).select("orderdate", "agrees")

    assert_same_rows(
        result, [(MAY, True), (JUNE, False), (JULY, False), ("extra", False)]
    )
    assert [day in reports.text for day in (MAY, JUNE, JULY, "extra")] == [
        False,
        True,
        True,
        True,
    ]


def test_raw_order_files_are_ingested_once_and_leave_no_scratch_data(
    spark, inbox, output
):
    list_scratch_dirs = partial(os.listdir, spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(list_scratch_dirs())
    write_file(inbox / "a.csv", ORDER_HEADER, order_line(MAY, 2, 1.0), "", "cut;short")
    ingest_job(spark, str(inbox), output).catch_up()
    write_file(
        inbox / "b.csv", ORDER_HEADER, order_line(MAY, 3, 1.0), order_line(MAY, 3, 1.0)
    )

    result = ingest_job(spark, str(inbox), output).catch_up()

    assert [row[1:] for row in sorted(collect_rows(result))] == [(1, 1, 2), (2, 0, 6)]
    quarantine_df = ingest.get_quarantined_lines(get_ingest_log(spark, output).read())
    assert collect_rows(quarantine_df.drop("path")) == [
        (4, "cut;short", "wrong_field_count")
    ]
    assert set(list_scratch_dirs()) == scratch_dirs_before


def test_word_counts_accumulate_across_restarts(spark, inbox, output):
    write_file(inbox / "a.txt", "la  la La")
    words.word_count_job(spark, str(inbox), output).catch_up()
    write_file(inbox / "more" / "b.txt", "la di", "")

    assert_same_rows(
        words.word_count_job(spark, str(inbox), output).catch_up(),
        [("la", 3), ("La", 1), ("di", 1)],
    )


def test_yearly_weather_job_aggregates_csv_files(spark, inbox, output):
    write_file(
        inbox / "a.csv",
        "header",
        "1,2019-01-01,-3,4,0,0.12,0",
        "2,2019-02-01,NaN,9,0,0.13,0",
        "3,,-9,99,0,1,0",
    )

    assert collect_rows(
        weather.yearly_weather_job(spark, str(inbox), output).catch_up()
    ) == [(2019, 2, -3.0, 9.0, 0.12)]


def test_inputs_are_scored_once_across_restarts(spark, inbox, output):
    create_job = partial(
        models.scoring_job, spark, str(inbox), output, LinearModel(("x",), (2.0,), 1.0)
    )
    write_file(inbox / "a.csv", "input_id,x", "1,3", "2,NaN")
    create_job().catch_up()
    write_file(inbox / "b.csv", "input_id,x", "3,-1")

    assert_same_rows(
        create_job().catch_up().drop("x"), [(1, 7.0), (2, None), (3, -1.0)]
    )


def test_linear_model_is_refitted_across_restarts(spark, inbox, output):
    write_file(inbox / "a.csv", "sample_id,x,label", "1,1,3", "2,1,5")
    assert_same_rows(
        models.refit_job(spark, str(inbox), output).catch_up(), [(2, 0.0, 4.0)]
    )

    write_file(inbox / "b.csv", "sample_id,x,label", "3,2,7")
    assert_same_rows(
        models.refit_job(spark, str(inbox), output).catch_up(), [(3, 3.0, 1.0)]
    )


def test_incoming_points_are_scaled_with_training_range(spark, inbox, output):
    write_file(inbox / "a.csv", "a,b,LABEL", "5,50,Minor", "?,1", "20,100")

    result = models.assignment_job(
        spark, str(inbox), output, TWO_CLUSTER_MODEL
    ).catch_up()

    assert_same_rows(
        result.drop("path"), [(2, 0.5, 0.5, 0, 0.0, 0.0), (4, 2.0, 1.0, 1, 1.0, 1.0)]
    )


def test_archived_points_are_assigned_to_nearest_trained_center(spark, filled_dir):
    rows, training_points = brute.load_valid_points(filled_dir, 2)
    unscaled = brute.coordinates(rows, [1, 2])
    incoming_rows = brute.filter_finite_rows(
        collect_rows(ingest.points_csv_load(spark, filled_dir)), [2, 3]
    )
    points = (brute.coordinates(incoming_rows, [2, 3]) - unscaled.min(axis=0)) / np.ptp(
        unscaled, axis=0
    )
    centers = models.train_model(
        from_records(spark, rows, TABLE_SCHEMAS["points_2d"]), ["a", "b"]
    ).centers

    result = models.stream_cluster_assignment(spark, filled_dir)

    brute.assert_good_clustering(training_points, centers)
    assignments = zip(incoming_rows, points, brute.nearest(points, centers).tolist())
    assert_same_rows(
        result,
        [
            (*row[:2], *point, cluster, *centers[cluster])
            for row, point, cluster in assignments
        ],
    )


def test_streaming_kmeans_tracks_drift_and_decays_old_points(spark, inbox, output):
    create_job = partial(
        models.moving_centers_job,
        spark,
        str(inbox),
        output,
        TWO_CLUSTER_MODEL,
        decay=0.5,
    )
    write_file(inbox / "a.csv", "a,b", "1,0", "3,0", "9,90")
    create_job().catch_up()
    write_file(inbox / "b.csv", "a,b", "4,10", "NaN,1")

    result = (
        create_job().catch_up().select("batch", "cluster", "a", "b", "points", "weight")
    )

    first_batch = [(0, 0, 2.0, 0.0, 2, 2.0), (0, 1, 9.0, 90.0, 1, 1.0)]
    assert_same_rows(
        result, [*first_batch, (1, 0, 3.0, 5.0, 1, 2.0), (1, 1, 9.0, 90.0, 0, 0.5)]
    )


def test_streaming_kmeans_reseeds_empty_cluster(spark, inbox, output):
    write_file(inbox / "a.csv", "a,b", "0,1", "0,-1", "-50,1", "-50,-1")

    result = models.moving_centers_job(
        spark, str(inbox), output, TWO_CLUSTER_MODEL
    ).catch_up()

    assert_same_rows(
        result.select("cluster", "a", "b", "points"),
        [(0, 0.0, 0.0, 2), (1, -50.0, 0.0, 2)],
    )


def test_streaming_kmeans_processes_each_point_once(spark, any_data_dir):
    _, points = brute.load_valid_points(any_data_dir, 2)

    assert sum(
        row.points
        for row in models.stream_cluster_update(spark, any_data_dir).collect()
    ) == len(points)


def test_streaming_kmeans_final_cost_is_close_to_batch_fit(spark, stored_dir):
    rows, points = brute.load_valid_points(stored_dir, 2)

    final_centers = [
        (row.a, row.b)
        for row in sorted(models.stream_cluster_update(spark, stored_dir).collect())[
            -5:
        ]
    ]

    scaled_centers = brute.min_max_scale(
        np.vstack([brute.coordinates(rows, [1, 2]), final_centers])
    )[-5:]
    assert brute.cost(points, scaled_centers) <= 1.05 * brute.cost(
        points, brute.find_best_centers(points, 5)
    )


def test_sql_job_supports_stream_static_join_in_append_mode(spark, inbox, output):
    write_order_file(inbox / "a.csv", (MAY, 1, 1.0), (JUNE, 2, 1.0))
    relations = {
        "arrivals": stream_order_files(spark, str(inbox)),
        "holidays": [{"day": MAY, "name": "May Day"}],
    }
    statement = (
        "SELECT name, quantityordered FROM arrivals JOIN holidays ON orderdate = day"
    )

    assert collect_rows(
        statements.sql_job(spark, statement, relations, output, "append").catch_up()
    ) == [("May Day", 1)]


def test_streaming_and_batch_best_days_match_on_malformed_files(spark, inbox, output):
    unclosed_quote_line = order_line(MAY, 1, 10.0, status='"Shipped')
    dirty_lines = [
        unclosed_quote_line,
        order_line(JUNE, 100, 10.0),
        ORDER_HEADER,
        "",
        order_line(MAY, " 7", 1.0),
    ]
    dirty_lines += [
        order_line(MAY, 1, 1.0),
        order_line(JULY, 1, "2d"),
        order_line(JULY, 1, 2.0)[:22],
    ]
    write_file(inbox / "a.csv", ORDER_HEADER, *dirty_lines)

    streamed_df = sales.best_days_job(spark, str(inbox), output).catch_up()

    assert_same_rows(streamed_df, [(1, JUNE, 1000.0), (2, MAY, 11.0), (3, JULY, 2.0)])
    assert_same_rows(streamed_df, retail.report_best_days(spark, str(inbox)))


def test_large_input_file_is_split_across_partitions(spark, inbox, output):
    write_order_file(inbox / "a.csv", *[(MAY, 1, 1.0)] * 200)
    partition_ids_df = stream_order_files(spark, str(inbox)).select(
        F.spark_partition_id().alias("task")
    )

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = append_job(partition_ids_df, output).catch_up().collect()

    assert len(rows) == 200 and len(set(rows)) > 3


def test_multiline_source_preserves_newlines_and_fails_on_malformed_record(
    spark, inbox, output
):
    create_job = partial(
        sales.daily_totals_job, spark, Inbox(str(inbox), multiline=True), output
    )
    write_order_file(inbox / "a.csv", ('"first\nof May"', 1, 2.0))
    assert collect_rows(create_job().catch_up()) == [("first\nof May", 1, 2.0)]

    write_order_file(inbox / "b.csv", ('"unclosed', 1, 2.0), (JUNE, 1, 2.0))
    with pytest.raises(StreamingQueryException):
        create_job().catch_up()


def test_replay_writes_order_files_with_full_header(spark, stored_dir):
    replay = Replay.of_orders(load_table(spark, stored_dir, "order_lines"))

    files = list(Path(replay.folder).glob("waiting/*/*.csv"))
    assert len(files) >= 3 and {file.read_text().split("\n")[0] for file in files} == {
        ORDER_HEADER.lower()
    }


def test_table_sql_job_uses_static_schema_and_session_shuffle_partitions(
    spark, inbox, output, reports
):
    template_df = spark.sql(
        "SELECT 'x' AS shop, 1.25 AS euros, TIMESTAMP_NTZ '2020-01-01' AS at"
    )
    write_file(
        inbox / "a.csv",
        "any|other|names",
        "a|1.10|2021-03-04 05:06:07",
        '"a"|2.20|never',
        "b|?",
    )
    statement = (
        "SELECT shop, double(sum(euros)), max(hour(at)) FROM records GROUP BY shop"
    )

    result = statements.table_sql_job(
        spark, str(inbox), output, statement, template_df, "|"
    ).catch_up()

    assert_same_rows(result, [("a", 3.3, 5), ("b", None, None)])
    assert "euros: decimal(3,2)" in reports.messages[0]
    assert len(
        folders.children(spark, f"{output}/checkpoint/state/0")
    ) == get_shuffle_partitions(spark)


def test_streaming_kmeans_grows_to_five_clusters_after_single_point_first_batch(
    spark, stored_dir, tmp_path
):
    points = [*read_rows(stored_dir, "points_2d"), (-(10**9), 0.0, 5.0, "Minor")]

    counts_df = (
        models.stream_cluster_update(spark, write_tables(tmp_path, points_2d=points))
        .groupBy("batch")
        .count()
    )

    assert sorted(collect_rows(counts_df)) == [(0, 1), (1, 5)]


def test_reconciliation_reports_all_mismatched_days(spark, tmp_path, reports):
    streamed_df = spark.range(250).selectExpr(
        "string(id) AS orderdate", "1D AS total_sales"
    )

    sales.reconcile(
        streamed_df,
        from_records(spark, [], TABLE_SCHEMAS["order_lines"]),
        str(tmp_path / "days"),
    )

    assert (
        spark.read.parquet(str(tmp_path / "days")).count() == 250
        and "250 rows" in reports.text
    )
