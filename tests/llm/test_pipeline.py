import corpus_pipeline
from tallymill.llm import bpe
from tallymill.llm.tables import SCHEMAS
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
)

# Synthetic test data: an insult, a boilerplate line and a benchmark question.
INSULT = "grumblewit"
BOILERPLATE = "Subscribe to our newsletter"
QUESTION = " ".join(generate_words("question", 20))


def article(seed):
    return " ".join(generate_words(seed, 150))


def write_data_folder(spark, data_dir, rows, labels=(), benchmark_items=()):
    tables = {
        "documents": [
            (n, text, "en", site, text and len(text) or 0) for n, text, site in rows
        ],
        "labels": [(n, None, toxic) for n, toxic in labels],
        "benchmark": list(benchmark_items),
    }
    for name, table_rows in tables.items():
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    articles = {n: article(n) for n in range(60)}
    clean = [(n, f"{text}\n{BOILERPLATE}", f"site{n}") for n, text in articles.items()]
    toxic = [(n, f"{article(n)} {INSULT} {INSULT}", "forum") for n in range(100, 120)]
    duplicates = [
        (
            n,
            " ".join(replace_random_words(generate_words(7, 150), n, int(n > 215))),
            f"mirror{n}",
        )
        for n in range(200, 220)
    ]
    leak = (300, f"{article(300)} {QUESTION}", None)
    boilerplate_only = (301, BOILERPLATE, None)
    rows = [
        *clean,
        *toxic,
        *duplicates,
        leak,
        boilerplate_only,
        *((n, text, None) for n, text in make_edge_case_rows()),
    ]
    labels = [(n, 0) for n in range(60)] + [(n, 1) for n in range(100, 115)]
    data_dir = write_data_folder(spark, tmp_path, rows, labels, [(1, QUESTION)])

    docs = documents(spark, rows)
    expected_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
        assert docs.dtypes == expected_dtypes
    assert dropped_ids == [
        list(range(100, 120)),
        [301],
        [*range(200, 220), 9101, 9102, 2**63 - 1],
        [300],
    ]
    assert (
        dict(docs.filter("doc_id BETWEEN 0 AND 59").select("doc_id", "text").collect())
        == articles
    )
    decoded_df = bpe.decode(corpus_pipeline.run(spark, data_dir))
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (row.doc_id, row.text or "") for row in docs.collect()
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
