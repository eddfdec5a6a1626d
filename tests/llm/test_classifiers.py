import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from tallymill.llm import queries
from tallymill.llm.block_max import BlockMaxIndex, SparseRows
from tallymill.llm.blocks import sizes_to_offsets, offsets_to_segment_ids
from tallymill.llm.labelled import sample_labelled_docs
from tallymill.llm.lasso import fit_lasso, logistic
from tallymill.llm.quality import RuleEnsemble
from tallymill.llm.tables import load
from tallymill.llm.text_statistics import with_statistics
from tallymill.llm.toxicity import ToxicityModel, count_terms
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_words,
    uses_python_workers,
)

# Synthetic insults used as toxic terms.
INSULTS = ["grumblewit", "snarfhead", "blunderoaf"]


def labels(spark, rows):
    return spark.createDataFrame(
        [(n, label, label) for n, label in rows], "doc_id long, quality int, toxic int"
    )


def insulting(n):
    return " ".join(
        generate_words(n, 60) + [INSULTS[n % 3]] * (1 + n % 4)
        if n % 5 == 0
        else generate_words(n, 60)
    )


def spoiled(n):
    """Return synthetic low-quality text if ``n`` is a multiple of 4, otherwise prose."""
    words = generate_words(n, 40 + n % 50)
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "\n".join([" ".join(words[:5])] * 12),
    ]
    return low_quality_texts[n % 3] if n % 4 == 0 else " ".join(words) + "."


def to_sparse_rows(matrix):
    return SparseRows(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        sizes_to_offsets((matrix > 0).sum(axis=1)),
    )


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(0, 200),
    st.integers(1, 12),
    st.sampled_from([1, 4, 64]),
)
def test_index_returns_exact_top_k_with_ties_broken_by_row_order(
    seed, n_rows, k, block_size
):
    rng = np.random.default_rng(seed)
    rows, query_vectors = (
        rng.integers(1, 4, (n, 9)) * (rng.random((n, 9)) < 0.3) / 4
        for n in (n_rows, 30)
    )
    indices, scores = BlockMaxIndex(to_sparse_rows(rows), block_size).search(
        to_sparse_rows(query_vectors), k
    )
    for query, products in enumerate(query_vectors @ rows.T):
        top_k = [
            row for row in np.argsort(-products, kind="stable")[:k] if products[row] > 0
        ]
        assert indices[query].tolist() == top_k + [-1] * (k - len(top_k))
        assert scores[query, : len(top_k)].tolist() == products[top_k].tolist()


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.linspace(0.1, 1, 6400)[:, None]))
    visited = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda query, blocks: visited.extend(blocks) or original_score(query, blocks),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist() == [
        [6399, 6398, 6397]
    ]
    assert visited == [99]


def test_count_terms_counts_words_and_prefixes():
    result = count_terms(pa.array(["", "Éclat, éclat! écl"]))
    counts = dict(zip(result.vocabulary.take(result.term).to_pylist(), result.count))
    assert counts == {
        "éclat": 2,
        "écla*": 2,
        "écl*": 2,
        "écl": 1,
    } and result.n_words.tolist() == [0, 3]


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [(n, f"text {n}") for n in range(50)]
        + [(1, "a second text"), (None, "nameless")],
    )
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (4, 0), (4, 0), (None, 1), (999, 1)]
    )
    assert sort_rows(sample_labelled_docs(docs, labels_df, "toxic", 10).collect()) == [
        (1, 1, "a second text"),
        (4, 0, "text 4"),
    ]
    assert (
        sample_labelled_docs(
            docs, labels(spark, [(n, 0) for n in range(500)]), "toxic", 10
        ).count()
        == 10
    )


def test_sample_deduplicates_texts_per_label(spark):
    docs = documents(
        spark,
        [(n, "a much copied text" if n >= 3 else f"text {n}") for n in range(300)],
    )
    sample = sample_labelled_docs(
        docs, labels(spark, [(n, int(n < 200)) for n in range(300)]), "toxic", 10
    )
    assert sorted(sample.select("doc_id", "label").collect()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (200, 0),
    ]


def test_toxicity_score_uses_cosine_nearest_neighbours(spark):
    docs = documents(spark, [(n, insulting(n)) for n in range(400)])
    model = ToxicityModel.fit(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    )
    scored = model.score(docs).orderBy("doc_id").collect()
    assert all(
        (row.score > 0.9) if row.doc_id % 5 == 0 else (row.score < 0.1)
        for row in scored[300:]
    )
    assert INSULTS[0] in scored[300].terms and scored[301].terms == []

    doc_freq = sum(INSULTS[0] in insulting(n) for n in range(400))
    idf = dict(zip(model.space.terms.to_pylist(), model.space.idf))
    assert idf[INSULTS[0]] == pytest.approx(1 + math.log(401 / (1 + doc_freq)))
    vectors = model.space.vectors(pa.array([insulting(n) for n in range(400)]))
    dense = np.zeros((400, len(model.space.terms) + 1))
    dense[offsets_to_segment_ids(vectors.bounds), vectors.terms] = vectors.weights
    for row, cosines in zip(scored, dense @ dense[:300].T):
        assert [neighbour.cosine for neighbour in row.nearest] == pytest.approx(
            sorted(cosines)[:-4:-1]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
            for neighbour in row.nearest
        )

    inflected = (1, "Such GRUMBLEWITS and snarfheaded folk")
    test_docs = documents(
        spark,
        [
            inflected,
            (None, insulting(5)),
            (9101, insulting(10)),
            *make_edge_case_rows(),
        ],
    )
    assert sort_rows(model.drop_toxic(test_docs, 0.7).collect()) == sort_rows(
        documents(spark, make_edge_case_rows()).collect()
    )


def test_repeated_rare_term_is_learned_from_two_toxic_examples_but_not_one(spark):
    # Two rare synthetic insults.
    shared_term_rows = [
        (n, " ".join(generate_words(n, 60) + ["klotzbrumm"] * 6))
        for n in (300, 305, 1000)
    ]
    unique_term_row = (310, " ".join(generate_words(310, 60) + ["zigglepuff"] * 500))
    docs = documents(
        spark,
        [*((n, insulting(n)) for n in range(300)), *shared_term_rows, unique_term_row],
    )
    model = ToxicityModel.fit(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    )
    assert (
        "klotzbrumm" in model.space.terms.to_pylist()
        and "zigglepuff" not in model.space.terms.to_pylist()
    )
    assert model.score(docs).filter("doc_id = 1000").first().score > 0.7


def test_example_index_respects_max_postings(spark):
    docs = documents(spark, [(n, insulting(n)) for n in range(300)])
    model = ToxicityModel.fit(
        docs,
        labels(spark, [(n, int(n % 5 == 0)) for n in range(300)]),
        max_postings=100,
    )
    vectors = model.space.vectors(
        pa.array([insulting(n) for n in model.example_ids.tolist()])
    )
    assert 90 < len(vectors.terms) <= 100


def test_text_statistics_match_hand_computed_values(spark):
    texts = spark.createDataFrame([("Go 2 | é!\nGo 2 | é!\n\nEnd  it",)], "text string")
    assert with_statistics(texts).first().asDict() == pytest.approx(
        {
            "n_words": 10,
            "word_length": 2.8,
            "words_per_line": 10 / 3,
            "distinct_words": 0.6,
            "distinct_lines": 2 / 3,
            "distinct_line_chars": 17 / 28,
            "ended_lines": 2 / 3,
            "bytes_per_char": 30 / 28,
            "capitals_per_word": 0.3,
            "digits_per_word": 0.2,
            "symbols_per_word": 0.2,
            "exclamations_per_word": 0.2,
            "stops_per_word": 0,
        }
    )


def test_rule_ensemble_classifies_quality_without_python_workers(spark):
    docs = documents(
        spark, [(n, spoiled(n)) for n in range(400)] + make_edge_case_rows()
    )
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(300)])
    model = RuleEnsemble.fit(docs, labels_df)
    scores_df = model.score(docs)
    scored = scores_df.collect()
    assert not uses_python_workers(scores_df) and len(scored) == 400 + len(
        make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 > 0)
        for row in scored
        if row.doc_id in range(300, 400)
    )
    assert RuleEnsemble.fit(docs.repartition(7), labels_df) == model
    assert RuleEnsemble.fit(docs, labels_df, penalty=1.0).rules == {}


def test_lasso_matches_spark_ml(spark):
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.random((400, 6)) < 0.4, np.ones(400)]).astype(float)
    targets = (
        rng.random(400) < logistic(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(float)
    train_df = spark.createDataFrame(
        zip(targets.tolist(), map(Vectors.dense, features)), ["label", "features"]
    )
    spark_model = LogisticRegression(regParam=0.04, elasticNetParam=1.0, tol=1e-12).fit(
        train_df.coalesce(1)
    )

    unique_features, inverse = np.unique(features, axis=0, return_inverse=True)
    weights = fit_lasso(
        unique_features, np.bincount(inverse, targets), np.bincount(inverse), 0.04
    )
    assert weights == pytest.approx(
        [spark_model.intercept, *spark_model.coefficients], abs=1e-3
    )
    assert np.count_nonzero(weights) == 3


def test_score_sums_weights_of_matching_rules(spark):
    model = RuleEnsemble(
        0.5,
        {"n_words > 1.5D": -2.0, "digits_per_word > 0.0D AND n_words > 1.5D": 1e-05},
    )
    scores = (
        model.score(documents(spark, [(1, "one"), (2, "one two"), (3, "one 2")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in (0.5, -1.5, -1.49999)]
    )


@pytest.mark.parametrize("classifier", [ToxicityModel, RuleEnsemble])
@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0.5), ([(9000, 1), (9004, 1)], 0.75), ([(9100, 0)], 1 / 3)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, classifier, marks, score
):
    docs = documents(spark, make_edge_case_rows())
    model = classifier.fit(docs, labels(spark, marks))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * len(make_edge_case_rows())
    )


@pytest.mark.parametrize("n_labels", [0, 150])
@pytest.mark.parametrize(
    ("classifier", "text", "every"),
    [(ToxicityModel, insulting, 5), (RuleEnsemble, spoiled, 4)],
)
def test_save_and_load_preserves_scores(
    spark, tmp_path, classifier, text, every, n_labels
):
    docs = documents(spark, [(n, text(n)) for n in range(200)] + [(None, None)])
    model_dir = str(tmp_path / "model")
    model = classifier.fit(
        docs, labels(spark, [(n, int(n % every == 0)) for n in range(n_labels)])
    )
    model.save(spark, model_dir)
    assert sort_rows(
        classifier.load(spark, model_dir).score(docs).collect()
    ) == sort_rows(model.score(docs).collect())
    with pytest.raises(FileExistsError):
        model.save(spark, model_dir)


@pytest.mark.parametrize("classifier", [ToxicityModel, RuleEnsemble])
def test_empty_table_returns_no_scores(spark, classifier):
    docs = documents(spark, [])
    assert classifier.fit(docs, labels(spark, [(1, 1)])).score(docs).collect() == []


@pytest.mark.parametrize(
    ("query", "column", "fold", "folds", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
        (queries.quality_scores, "quality", 0, 5, 0.3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, stored_dir, tmp_path, query, column, fold, folds, threshold
):
    scored = query(spark, stored_dir).orderBy("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored
    )
    assert all(row.predicted == (row.score >= threshold) for row in scored)
    true_labels = dict(
        load(spark, stored_dir, "labels").select("doc_id", column).collect()
    )
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in true_labels
    }
    assert (
        np.mean(
            [true_labels[doc_id] == predicted for doc_id, predicted in held_out.items()]
        )
        > 0.95
    )

    load(spark, stored_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    assert query(spark, str(tmp_path)).orderBy("doc_id").collect() == scored
