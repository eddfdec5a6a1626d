import pytest

from tallymill import cli
from tallymill.llm.jobs import JOBS
from tests.llm.corpora import documents, generate_words


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write three documents (two with identical text), labels, and a benchmark containing the third document."""
    data_dir = tmp_path_factory.mktemp("corpus")
    duplicate = " ".join(generate_words("copied", 50))
    unique = " ".join(generate_words("single", 50))
    documents(
        spark, [(1, duplicate, "a"), (2, duplicate, "b"), (3, unique, "a")]
    ).write.parquet(f"{data_dir}/documents")
    spark.sql("SELECT 1 AS doc_id, 0 AS toxic, 1 AS quality").write.parquet(
        f"{data_dir}/labels"
    )
    spark.createDataFrame([(1, unique)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark"
    )
    return data_dir


@pytest.mark.parametrize(
    ("command", "figure", "expected"),
    [
        ("drop-toxic {0}/labels --threshold 0.3", "count(*)", 0),
        ("score-quality {0}/labels", "count_if(score > 0.5)", 3),
        ("strip-boilerplate --min-sites 2", "sum(doc_id)", 3),
        ("strip-repeats", "sum(n_removed)", 50),
        ("drop-near-duplicates", "sum(doc_id)", 4),
        ("match-fingerprints", "sum(component_id)", 5),
        ("decontaminate {0}/benchmark", "max(doc_id)", 2),
        ("count-tokens", "count_if(n_tokens > 50)", 3),
        ("encode", "count(DISTINCT ids)", 2),
        ("write-tokens {0}/tokens", "sum(n_docs)", 3),
    ],
)
def test_commands_save_their_results(
    spark, tables, tmp_path, command, figure, expected
):
    name, *args = command.format(tables).split()
    cli.run_jobs(
        JOBS,
        "corpus",
        "",
        [name, f"{tables}/documents", *args, "--save", str(tmp_path / "result")],
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).selectExpr(figure).first()[0]
        == expected
    )


def test_downstream_commands_read_upstream_outputs(spark, tables, tmp_path):
    commands = [
        f"train-toxicity {tables}/documents {tables}/labels {tmp_path}/model",
        f"score-toxicity {tables}/documents {tmp_path}/model --save {tmp_path}/scores",
        f"encode {tables}/documents --save {tmp_path}/ids",
        f"decode {tmp_path}/ids --save {tmp_path}/texts",
    ]
    for command in commands:
        cli.run_jobs(JOBS, "corpus", "", command.split())

    assert [
        row.score for row in spark.read.parquet(f"{tmp_path}/scores").collect()
    ] == pytest.approx([1 / 3] * 3)
    original_df = spark.read.parquet(f"{tables}/documents").select("doc_id", "text")
    assert sorted(spark.read.parquet(f"{tmp_path}/texts").collect()) == sorted(
        original_df.collect()
    )
