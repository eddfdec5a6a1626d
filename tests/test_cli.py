"""End-to-end CLI tests covering argument parsing, printed output and saved results."""

import pytest

from tallymill.catalog import BATCH_JOBS, STREAM_JOBS, discover_queries
from tallymill.cli import main
from tests.support import ORDER_HEADER, order_line, collect_rows, write_file


@pytest.fixture
def run(spark, capsys, reports):
    """Provide a function that runs a CLI command and returns the printed table rows, header first."""

    def run_command(*args):
        main([str(arg) for arg in args])
        lines = capsys.readouterr().out.splitlines()
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in lines
            if line.startswith("|")
        ]

    return run_command


@pytest.mark.parametrize(
    "command", [[], *([name] for name in [*BATCH_JOBS, *STREAM_JOBS])], ids=" ".join
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])

    assert "usage: tallymill" in capsys.readouterr().out


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(len(line.split()) > 3 for line in lines)


def test_query_saves_full_result_and_rejects_overwrite(run, awkward_dir, tmp_path):
    command = [
        "query",
        "text_file_stats",
        awkward_dir,
        "--rows",
        2,
        "--save",
        tmp_path / "stats",
    ]

    assert len(run(*command)) == 1 + 2
    assert run("sql", "SELECT count(*) FROM saved", f"saved={tmp_path}/stats")[1] == [
        "11"
    ]
    with pytest.raises(SystemExit, match="2"):
        run(*command)


@pytest.mark.parametrize(
    "command",
    [["word-count"], ["query", "no_such_query"], ["sql", "SELECT 1"]],
    ids=" ".join,
)
def test_invalid_arguments_exit_with_error_message(run, capsys, tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        run(*command, tmp_path / "missing")

    assert capsys.readouterr().err.startswith("tallymill: ")


def test_accepts_multiple_sources_and_typed_option(run, tmp_path):
    ledger_path = write_file(tmp_path / "ledger.csv", "year,euros", "2020,5", "2021,6")
    web_path = write_file(tmp_path / "web.csv", "shop_id,year,euros", "3,2020,2")

    result = run("revenue-report", ledger_path, web_path, "--year", 2021)

    assert result[1:] == [["year_2021", "2021", "6"], ["highest", "2020", "7"]]


def test_sql_over_named_files(run, tmp_path):
    numbers_path = write_file(tmp_path / "numbers.csv", "n", "1", "2")

    assert run(
        "sql", "SELECT sum(n) AS total FROM numbers", f"numbers={numbers_path}"
    ) == [["total"], ["3"]]


def test_trains_linear_model_and_scores_batch_and_stream(run, tmp_path):
    samples_path = write_file(
        tmp_path / "samples.csv", "sample_id,x,label", "1,0,1", "2,2,5"
    )
    inputs_path = write_file(tmp_path / "inbox" / "inputs.csv", "input_id,X", "7,10")
    expected = [["input_id", "x", "prediction"], ["7", "10.0", "21.0"]]

    run("train-line", samples_path, tmp_path / "model", "--penalty", 0)

    assert (
        run("score", inputs_path, tmp_path / "model", tmp_path / "scores") == expected
    )
    assert (
        run(
            "watch-scores",
            tmp_path / "inbox",
            tmp_path / "stream",
            tmp_path / "model",
            "--once",
        )
        == expected
    )


def test_accepts_numeric_list_option(run, tmp_path):
    samples_path = write_file(
        tmp_path / "samples.csv",
        "sample_id,x,label",
        *(f"{x},{x},{2 * x}" for x in range(9)),
    )
    inputs_path = write_file(tmp_path / "inputs.csv", "X", "10")

    result = run(
        "regression",
        samples_path,
        inputs_path,
        tmp_path / "predictions",
        "--values",
        -1.5,
        4,
    )

    assert [
        float(row[-1]) for row in result[1:] if row[0] != "sample"
    ] == pytest.approx([-3, 8, 20])


def test_trains_on_named_features_and_assigns_clusters(spark, run, tmp_path):
    points_path = write_file(
        tmp_path / "points.csv", "name,height,weight", "p,1,10", "q,2,11", "r,9,90"
    )

    run(
        "train-clusters",
        points_path,
        tmp_path / "model",
        "--features",
        "height",
        "weight",
        "--k",
        2,
    )
    run("assign-clusters", points_path, tmp_path / "model", tmp_path / "assigned")

    assignments_df = spark.read.parquet(str(tmp_path / "assigned"))
    assert collect_rows(assignments_df.select("name", "cluster")) == [
        ("p", 0),
        ("q", 0),
        ("r", 1),
    ]


def test_compares_integers_exactly_and_doubles_within_tolerance(run, tmp_path):
    candidate_path = write_file(
        tmp_path / "candidate.csv", "k,score", "30,0.50", "20,0.90"
    )
    different_k_path = write_file(
        tmp_path / "other.csv", "k,score", "20,0.90", "31,0.50"
    )
    close_scores_path = write_file(
        tmp_path / "close.csv", "k,score", "20,0.99", "30,0.41"
    )
    command = [
        "compare",
        candidate_path,
        different_k_path,
        "--second",
        close_scores_path,
    ]

    assert run(*command)[1] == ["2", "false", "false", "false"]
    assert run(*command, "--tolerance", 0.25)[1] == ["2", "false", "true", "true"]


def test_watch_once_processes_available_files(run, tmp_path):
    write_file(
        tmp_path / "inbox" / "a.csv",
        ORDER_HEADER,
        order_line("day", 2, 3.0),
        order_line("day", 1, 4.0),
    )

    result = run(
        "watch-best-days",
        tmp_path / "inbox",
        tmp_path / "output",
        "--measure",
        "largest_line",
        "--once",
    )

    assert result == [["position", "orderdate", "largest_line"], ["1", "day", "6.0"]]


def test_sql_over_file_stream(run, tmp_path):
    write_file(
        tmp_path / "inbox" / "a.csv",
        ORDER_HEADER,
        order_line("day", 2, 3.0, dealsize="M"),
    )
    statement = "SELECT name, count(*) FROM order_records JOIN deal_sizes ON dealsize = code GROUP BY name"

    assert run(
        "watch-sql", tmp_path / "inbox", tmp_path / "output", statement, "--once"
    )[1:] == [["medium", "1"]]
