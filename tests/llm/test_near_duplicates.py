import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.components import connected_components
from tallymill.llm.minhash import MinHash
from tallymill.llm.tables import load
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
)


def expected_clusters(rows, threshold):
    return sort_rows(
        brute_force.classes(
            [n for n, _ in rows],
            [brute_force.shingles(text) for _, text in rows],
            threshold,
        )
    )


def make_near_duplicate_rows():
    """Build near-threshold duplicates, their variants, a chain of sliding windows, and texts sharing a passage."""
    rng = random.Random(1)
    original = generate_words("original", 200)
    passage = generate_words("passage", 80)
    texts = [replace_random_words(original, n, rng.randrange(1, 6)) for n in range(60)]
    texts += [
        replace_random_words(rng.choice(texts), 100 + n, rng.randrange(4))
        for n in range(60)
    ]
    texts += [generate_words("chain", 400)[step * 8 :][:150] for step in range(25)]
    texts += [passage + generate_words(n, 12) for n in range(30)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_components_match_brute_force(spark, many_partitions):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    components_df = MinHash(0.85, tile_items=10_000).components(documents(spark, rows))
    assert sort_rows(components_df.collect()) == expected_clusters(rows, 0.85)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = generate_words("words", 24)
    other_words = generate_words("others", 25)
    texts = [
        " ".join(words),
        " ".join(words[:21]),
        " ".join(other_words),
        " ".join(other_words[:21]),
    ]
    texts += ["Few Words", "few\t\nwords ", "few words more", "Été", "été"]
    result = (
        MinHash(0.85)
        .components(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert [row.n_shingles for row in result] == [20, 17, 21, 17, 1, 1, 1, 1, 1]


def test_deduplicate_keeps_one_document_per_component_with_all_columns(spark):
    words = generate_words("kept", 300)
    rows = [(n, " ".join(replace_random_words(words, n, n % 2))) for n in range(3, 400)]
    rows += [(1, "alone"), (1, "alone"), (2, None), (400, ""), (None, " ".join(words))]
    docs = documents(spark, rows)
    expected_df = docs.filter("doc_id IN (1, 2, 3, 400) OR doc_id IS NULL").distinct()
    deduped_df = MinHash().deduplicate(docs)
    assert deduped_df.columns == docs.columns and sort_rows(
        deduped_df.collect()
    ) == sort_rows(expected_df.collect())


def test_empty_table_returns_no_components(spark):
    assert MinHash().components(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force_on_stored_corpus(spark, stored_dir):
    rows = load(spark, stored_dir, "documents").select("doc_id", "text").collect()
    assert sort_rows(
        queries.near_duplicates(spark, stored_dir).collect()
    ) == expected_clusters(rows, 0.85)


@pytest.mark.parametrize("n_words", [8, 44, 2004])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    minhash = MinHash()
    n_shared = (n_words - 4) * 3 // 4 + 4
    texts = [
        " ".join(generate_words(seed, n_words, 10**9)[:length])
        for seed in range(100)
        for length in (n_words, n_shared)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)


def test_connected_components_handles_long_chains_large_stars_and_pairs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 3000)]
        + [(5000, 5001), (5001, 5000)]
    )
    result = connected_components(
        spark.createDataFrame([*edges, (7000, 7000)], "a long, b long")
    ).collect()
    components = {}
    for node, component in result:
        components.setdefault(component, set()).add(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(301)),
        list(range(1000, 3000)),
        [5000, 5001],
    ]
    assert all(component in nodes for component, nodes in components.items())
