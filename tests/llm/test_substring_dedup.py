import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries, substring_dedup
from tallymill.llm.recompression import find_window_anchors
from tallymill.llm.substring_dedup import SubstringDedup
from tallymill.llm.tables import select_keyed_texts, load
from tallymill.llm.words import mix_hashes
from tallymill.session import temporary_settings
from tests.llm.brute_force import find_repeated_word_positions, spaced_words
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    sha256,
)


def remove_words(text, positions):
    """Remove the words at ``positions`` from ``text``, along with whitespace between two removed words.

    The split yields alternating whitespace and word tokens.
    """
    tokens = re.split(r"([^\x20\x09-\x0D]+)", text)
    return "".join(
        token
        for i, token in enumerate(tokens)
        if not {(i - 1) // 2, i // 2} <= positions
    )


def expected_dedup_results(docs, window):
    """Yield the expected ``(doc_id, n_words, n_removed, deduplicated text, removed positions)`` for each row."""
    rows = [
        (row.key.doc_id, row.text)
        for row in select_keyed_texts(docs).orderBy("key").collect()
    ]
    unique_rows = list(dict.fromkeys(rows))
    removed_by_row = dict(
        zip(
            unique_rows,
            find_repeated_word_positions([text for _, text in unique_rows], window),
        )
    )
    for row in rows:
        positions = removed_by_row[row]
        yield row[0], len(spaced_words(row[1])), len(positions), remove_words(
            row[1], positions
        ), sorted(positions)


def assert_matches_brute_force(docs, window):
    result = SubstringDedup(window).remove_repeats(docs).collect()
    actual = [
        (*row[:4], [pos for start, end in row.removed for pos in range(start, end)])
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(expected_dedup_results(docs, window))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=20, max_size=50),
    st.lists(st.lists(st.integers(1, 4), max_size=9), min_size=2, max_size=8),
    st.sampled_from([1, 2, 5, 20]),
    st.integers(0, 1000),
)
def test_equal_windows_have_equal_anchors_regardless_of_context(
    passage, prefixes, window, seed
):
    words = [word for prefix in prefixes for word in prefix + passage]
    anchors, anchor_hashes = find_window_anchors(
        mix_hashes(np.array(words, np.uint64) + np.uint64(4 * seed)), window
    )
    assert len(anchors) == len(words) - window + 1
    first_seen = {}
    for start, anchor_hash in enumerate(anchor_hashes[anchors]):
        assert (
            first_seen.setdefault(tuple(words[start : start + window]), anchor_hash)
            == anchor_hash
        )


def test_anchors_are_sparse_and_rarely_collide():
    words = mix_hashes(np.random.default_rng(1).zipf(1.3, 100_000).astype(np.uint64))
    anchors, anchor_hashes = find_window_anchors(words, 20)
    selected = np.unique(anchors)
    assert len(selected) < len(words) / 5 and len(
        np.unique(anchor_hashes[selected])
    ) > 0.8 * len(selected)


@pytest.mark.parametrize("window", [3, 20])
def test_matches_brute_force_on_varied_passage_lengths_runs_and_periodic_text(
    spark, many_partitions, window
):
    rng = random.Random(window)
    shared = generate_words("stock", 300)
    texts = [
        generate_words(n, 30)
        + shared[n : n + window - 3 + n % 7]
        + generate_words(-n, n % 30)
        for n in range(1, 120)
    ]
    texts += [
        generate_words(1000 + n, 25) + shared[:19] + generate_words(2000 + n, 25)
        for n in range(60)
    ]
    texts += [replace_random_words(shared, n, 8) for n in range(10)]
    texts += [rng.choices("ab", weights=[6, 1], k=200) for _ in range(20)]
    texts += [
        list("abc" * 30),
        list("ab" * 11),
        ["z"] * window,
        ["z"] * (window + 1),
        shared[:10],
        shared[10:20],
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        documents(spark, enumerate(map(" ".join, texts)), partitions=5), window
    )


def test_preserves_newlines_and_spacing_outside_repeats(spark):
    original = " one two\tthree\n\nfour  é\n"
    docs = documents(
        spark,
        [
            (1, original),
            (2, "Title\n  one two\nthree\n\tlast  line"),
            (3, "two three four"),
        ],
    )
    result = (
        SubstringDedup(window=3).remove_repeats(docs).select("doc_id", "text").collect()
    )
    assert sort_rows(result) == [(1, original), (2, "Title\n  \n\tlast  line"), (3, "")]


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(documents(spark, make_edge_case_rows()), 20)


def test_hot_passage_is_deduplicated_across_batches_before_shuffle(spark, monkeypatch):
    hot_rows = [(n * 7 % 200, " ".join(generate_words("hot", 100))) for n in range(200)]
    docs = documents(spark, hot_rows + make_edge_case_rows(), partitions=1)
    shuffle_inputs = []
    original_judged = substring_dedup._judged
    monkeypatch.setattr(
        substring_dedup,
        "_judged",
        lambda spans, by: shuffle_inputs.append(spans) or original_judged(spans, by),
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        assert_matches_brute_force(docs, 20)
        duplicates = (
            shuffle_inputs[0]
            .filter("doc_id BETWEEN 1 AND 199")
            .select("start", "windows", "verdict")
            .collect()
        )
    assert duplicates == [(0, 81, substring_dedup._REPEAT)] * 199


def test_handles_empty_table_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(documents(spark, []), 20)
    assert_matches_brute_force(
        documents(spark, [(1, None), (2, "too short"), (3, "too short")]), 20
    )


def test_repeated_passages_query_on_stored_corpus(spark, stored_dir):
    reference_rows = expected_dedup_results(load(spark, stored_dir, "documents"), 20)
    expected = [
        (*fields, sha256(" ".join(spaced_words(deduped_text))))
        for *fields, deduped_text, _ in reference_rows
    ]
    assert sort_rows(
        queries.repeated_passages(spark, stored_dir).collect()
    ) == sort_rows(expected)
