"""Tests for file-based jobs: results must match those from archive tables, however Spark splits the input files.

All file contents, including the malformed lines, are synthetic test data.
"""

import gzip
from collections import defaultdict
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill import report
from tallymill.ml.features import assemble
from tallymill.plans import corpus, ingest, retail, weather
from tallymill.session import temporary_settings
from tallymill.sinks.files import write_csv
from tallymill.sources.inference import UntypedFiles
from tallymill.sources.lines import (
    get_first_lines,
    number_lines,
    read_lines,
    read_record_lines,
)
from tallymill.sources.memory import from_records
from tallymill.sources.order_files import read_order_files
from tallymill.sources.schemas import ORDER_FILE_SCHEMA
from tallymill.sources.tables import is_multiline, read_csv, read_table, table_path
from tests import awkward_tables
from tests.support import (
    ORDER_HEADER,
    assert_same_rows,
    batched_hypothesis_settings,
    order_line,
    order_row,
    collect_rows,
    write_file,
)

# Split input files into partitions of only a few lines each.
TINY_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}

SPECIAL_CHAR_TEXT = st.text('a;"\\ \t\r\n#\0é🎵\ufeff', max_size=6)


@pytest.fixture(scope="module")
def files_dir(tmp_path_factory):
    """Return a temporary directory of files extracted from the edge-case archive tables."""
    base_dir = tmp_path_factory.mktemp("files")
    lines_by_path = defaultdict(list)
    for path, _, line in (
        awkward_tables.ROWS_BY_TABLE["csv_lines"]
        + awkward_tables.ROWS_BY_TABLE["text_lines"]
    ):
        lines_by_path[path].append(line)
    for path, lines in lines_by_path.items():
        write_file(base_dir / path, *lines)
    return base_dir


def relative_to(base_dir, df):
    if "path" not in df.columns:
        return df
    return df.withColumn("path", F.substring_index("path", f"{base_dir}/", -1))


def numbered_lines(spark, pattern, archive=None):
    return number_lines(read_lines(spark, pattern, archive))


def first_five_lines(spark, pattern, archive=None):
    return get_first_lines(read_lines(spark, pattern, archive), 5)


@pytest.mark.parametrize(
    "blocks", [{}, TINY_PARTITION_SETTINGS], ids=["whole files", "tiny blocks"]
)
@pytest.mark.parametrize(
    ("job", "pattern", "archive"),
    [
        (numbered_lines, "orders", "csv_lines"),
        (ingest.infer_schema, "weather", "csv_lines"),
        (ingest.load_point_files, "points/", "csv_lines"),
        (ingest.validate_order_files, "orders", "csv_lines"),
        (retail.report_best_days, "orders", "csv_lines"),
        (weather.report_weather_files, "weather/?.csv", "csv_lines"),
        (first_five_lines, "articles", "text_lines"),
        (corpus.report_corpus, "articles", "text_lines"),
        (corpus.count_words, "lyrics/s*.txt", "text_lines"),
        (corpus.count_words, "articles/*", "text_lines"),
        (corpus.count_words, "ly*/deep/", "text_lines"),
    ],
)
def test_file_results_match_archive_results(
    spark, files_dir, awkward_dir, blocks, job, pattern, archive
):
    expected = job(spark, pattern, archive=table_path(awkward_dir, archive))

    with temporary_settings(spark, blocks):
        result = collect_rows(
            relative_to(files_dir, job(spark, f"{files_dir}/{pattern}"))
        )

    assert result
    assert_same_rows(result, expected)


def test_reads_crlf_and_gzip_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a,b,LABEL\r\n1,2,Minor\r\n\r\n3,4,Fatal")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"a,b,LABEL\n5,6,Minor\n"))

    result = relative_to(tmp_path, ingest.load_point_files(spark, str(tmp_path)))

    expected = [
        ("a.csv", 2, 1.0, 2.0, "Minor"),
        ("a.csv", 4, 3.0, 4.0, "Fatal"),
        ("b.csv.gz", 2, 5.0, 6.0, "Minor"),
    ]
    assert_same_rows(result, expected)


def test_record_lines_are_read_verbatim(spark, tmp_path):
    records = [
        "header",
        '"open, quote',
        '"a""b",\\"',
        "# no comment",
        "  padded\t ",
        "nul\0inside",
        "x" * 100_000,
    ]
    write_file(tmp_path / "a b%.csv", "header", *records, "", "  ")

    assert [
        line for (line,) in read_record_lines(spark, str(tmp_path)).collect()
    ] == records


def test_schema_inference_widens_types_for_late_values_and_deduplicates_column_names(
    spark, tmp_path
):
    write_file(tmp_path / "a empty.csv")
    write_file(
        tmp_path / "b 100%.csv",
        "n,N,,day,late,never",
        *["1,2,3,2020-01-01,,"] * 1500,
        "1.5,2,3,,,",
    )
    write_file(tmp_path / "c.csv", "other,names", "1,3000000000,x,,true")

    df = UntypedFiles(spark, str(tmp_path)).read()

    assert df.columns == ["n", "N_2", "_3", "day", "late", "never"]
    assert [data_type for _, data_type in df.dtypes] == [
        "double",
        "bigint",
        "string",
        "date",
        "boolean",
        "string",
    ]
    assert df.count() == 1502


def test_every_record_is_loaded_or_quarantined(spark, tmp_path):
    valid_line = order_line("1/1/2021 0:00", 2, 3.5)
    bad_number_line = order_line("1/1/2021 0:00", 2, "3,5")
    path = write_file(
        tmp_path / "orders.csv",
        ORDER_HEADER,
        valid_line,
        "",
        bad_number_line,
        "cut;short",
        valid_line,
    )
    output_dir = str(tmp_path / "output")

    loaded_df = ingest.load_order_files(spark, path, output_dir)

    assert_same_rows(loaded_df.select("line_no", "priceeach"), [(2, 3.5), (6, 3.5)])
    quarantine_df = ingest.read_quarantine(spark, output_dir).drop("path")
    assert_same_rows(
        quarantine_df,
        [(4, bad_number_line, "bad_number"), (5, "cut;short", "wrong_field_count")],
    )


def test_best_days_reports_inferred_schema_and_registers_views(
    spark, stored_dir, reports
):
    retail.retail_best_days(spark, stored_dir)

    dtypes = dict(spark.sql("SELECT * FROM retail_orders").dtypes)
    assert [name.lower() for name in dtypes] == ORDER_FILE_SCHEMA.names
    assert (dtypes["quantityordered"], dtypes["priceeach"], dtypes["CITY"]) == (
        "int",
        "double",
        "string",
    )
    assert "DEALSIZE: string" in reports.text
    assert spark.sql("SELECT max(sales) FROM retail_orders_typed").first()[0] > 0


def test_weather_report_logs_each_step_and_sorts_by_year(spark, files_dir, reports):
    result = weather.report_weather_files(spark, f"{files_dir}/weather")

    assert [row.year for row in result.collect()] == [None, 2019, 2020, 2022, 2023]
    schema_before, preview, schema_after, extremes, aggregate = reports.messages
    assert "year: integer" not in schema_before and "year: integer" in schema_after
    assert len(preview.splitlines()) == 2 + 3
    assert (
        "lowest -40.0, highest 50.0" in extremes
        and "avg_wind_speed: double" in aggregate
    )


def test_jobs_report_by_default_and_can_be_silenced(spark, stored_dir, capsys):
    weather.weather_yearly_report(spark, stored_dir)
    assert "avgwindspeed: double" in capsys.readouterr().err

    with report.sent_to(None):
        weather.weather_yearly_report(spark, stored_dir)
    assert capsys.readouterr().err == ""


def test_weather_columns_can_be_resolved_by_name(spark, tmp_path):
    header = "Date,temperaturemin,temperaturemax,avgwindspeed"
    path = write_file(
        tmp_path / "one-station.csv",
        header,
        "2020-01-01,-1,3,0.37",
        "2020-07-01,12,28,0.38",
    )

    assert collect_rows(weather.report_weather_files(spark, path, by_name=True)) == [
        (2020, 28.0, -1.0, 2, 0.38)
    ]


@batched_hypothesis_settings
@given(
    values=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, st.floats()), min_size=150, max_size=150
    )
)
def test_export_round_trips_arbitrary_text_and_numbers(spark, tmp_path_factory, values):
    def make_rows(normalize):
        return [
            order_row(
                normalize(text), key, number, key % 3, dealsize=normalize(text[::-1])
            )
            for key, (text, number) in enumerate(values)
        ]

    result = ingest.export_orders(
        spark, make_rows(str), str(tmp_path_factory.mktemp("export") / "orders")
    )

    assert_same_rows(result, make_rows(lambda text: text or None), tolerance=0)


def test_export_partitions_by_chunk_and_rejects_overwrite(spark, tmp_path):
    orders = [order_row("1/1/2021 0:00", 1, 1.0, chunk) for chunk in (0, 0, 7)]
    export = partial(ingest.export_orders, spark, orders, str(tmp_path / "orders"))

    export()

    files = list(tmp_path.glob("orders/*/*.csv"))
    assert {file.parent.name for file in files} == {"chunk=0", "chunk=7"}
    assert {file.read_text().splitlines()[0] for file in files} == {
        ORDER_HEADER.lower()
    }
    with pytest.raises(FileExistsError):
        export()


def test_order_files_support_crlf_line_endings(spark, tmp_path):
    write_file(
        tmp_path / "chunk=3" / "a.csv",
        ORDER_HEADER + "\r",
        order_line("1/1/2021 0:00", 1, 1, dealsize="S\r"),
    )

    assert collect_rows(
        read_order_files(spark, str(tmp_path)).select("dealsize", "chunk")
    ) == [("S", 3)]


def test_write_csv_drops_vector_columns(spark, tmp_path):
    df = assemble(
        from_records(spark, [(1.5, 2)], "x double, n int"), ["x"], as_vector=True
    )

    write_csv(df.drop("invalid_columns"), str(tmp_path / "plain"))

    result = read_csv(spark, str(tmp_path / "plain"))
    assert (result.dtypes, collect_rows(result)) == (
        [("x", "double"), ("n", "int")],
        [(1.5, 2)],
    )


def test_readings_are_partitioned_by_year(spark, awkward_dir):
    partition_dirs = {
        file.split("/")[-2]
        for file in weather.weather_with_year(spark, awkward_dir).inputFiles()
    }

    assert partition_dirs == {
        f"year={year}"
        for year in (2018, 2019, 2020, 2021, "__HIVE_DEFAULT_PARTITION__")
    }


@pytest.mark.parametrize(
    "label", ["Fatal\nnot", 'x\r\n9,9,"Fatal"', "plain, with a comma"]
)
def test_csv_round_trips_and_is_multiline_only_when_needed(spark, tmp_path, label):
    points_df = from_records(
        spark,
        [(1.0, 2.0, "Minor"), (3.0, 4.0, label)],
        "a double, b double, label string",
    )

    write_csv(points_df, str(tmp_path / "points"))

    assert_same_rows(
        read_table(spark, str(tmp_path / "points"), points_df.schema), points_df
    )
    assert is_multiline(spark, str(tmp_path / "points")) == ("\n" in label)


def test_read_table_detects_parquet_for_glob_patterns(spark, tmp_path):
    spark.range(6).withColumn("day", F.col("id") % 2).write.partitionBy("day").parquet(
        str(tmp_path / "table")
    )

    for pattern in ("table/day=*", "t?ble/*", "table/day={0,1}"):
        assert sorted(
            row.id for row in read_table(spark, f"{tmp_path}/{pattern}").collect()
        ) == list(range(6))


@pytest.mark.parametrize("part", ["", "/day=*", "/day=1/", "/day=1/*.csv"])
def test_multiline_csv_round_trips_from_any_subpath(spark, tmp_path, part):
    notes_df = spark.createDataFrame(
        [(7, "two\n8,lines", 1)], "id int, note string, day int"
    )
    write_csv(notes_df, f"{tmp_path}/notes", partition_by=["day"])

    result = read_csv(spark, f"{tmp_path}/notes{part}", notes_df.drop("day").schema)

    assert result.select("id", "note").collect() == [(7, "two\n8,lines")]
