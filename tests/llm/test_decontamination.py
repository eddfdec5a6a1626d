from itertools import combinations, product

import pytest

from tallymill.llm import decontamination, queries
from tallymill.llm.decontamination import Decontaminator
from tallymill.llm.tables import load
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
)

# A synthetic benchmark question.
QUESTION = [f"q{n}" for n in range(30)]


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_matches_two_substitutions_at_any_position_but_not_three(spark):
    changes = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = [
        ["other" if i in changed else word for i, word in enumerate(QUESTION[7:20])]
        for changed in changes
    ]
    texts = [
        " ".join(generate_words(n, n % 9) + words + generate_words(n, n % 4))
        for n, words in enumerate(passages)
    ]
    docs = documents(spark, enumerate(texts))
    overlaps = (
        Decontaminator()
        .overlaps(docs, benchmark(spark, [(4, " ".join(QUESTION))]))
        .collect()
    )
    assert sorted((row.doc_id, row.item_id, row.substitutions) for row in overlaps) == [
        (n, 4, 2) for n in range(78)
    ]


def test_short_items_match_in_full_and_allow_one_substitution_from_eight_words(spark):
    items = {size: [f"i{size}w{n}" for n in range(size)] for size in range(1, 13)}
    cases = [
        (size, changed)
        for size in items
        for count in range(3)
        for changed in combinations(range(size), count)
    ]
    texts, expected = [], []
    for n, (size, changed) in enumerate(cases):
        words = [
            "other" if i in changed else word for i, word in enumerate(items[size])
        ]
        texts.append(
            " ".join(generate_words(n, n % 9) + words + generate_words(n, n % 4))
        )
        if len(changed) <= (size >= 8):
            expected.append((n, size, n % 9, n % 9 + size, len(changed)))
    texts += [
        " ".join(part)
        for words in items.values()
        if words[1:]
        for part in (words[:-1], words[-1:])
    ]
    benchmark_df = benchmark(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    assert sort_rows(
        Decontaminator()
        .overlaps(documents(spark, enumerate(texts)), benchmark_df)
        .collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("bits", [1 << 28, 64])
def test_overlaps_match_brute_force_even_with_saturated_filter(
    spark, many_partitions, monkeypatch, bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", bits)
    items = [generate_words(f"item {n}", n) for n in (5, 7, 8, 10, 12, 13, 14, 25, 40)]
    texts = [
        generate_words(n, n % 5)
        + replace_random_words(items[n % 9], n, n // 9 % 5)[n % 2 :]
        + generate_words(-n, n % 3)
        for n in range(180)
    ]
    items, texts = (
        [" ".join(words) for words in word_lists] for word_lists in (items, texts)
    )
    overlaps_df = Decontaminator().overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        if brute_force.has_overlap(text, item)
    ]
    assert 30 < len(expected) < 150
    assert sort_rows(overlaps_df.select("doc_id", "item_id").collect()) == sort_rows(
        expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = " ".join(QUESTION)
    reformatted = "!!\n".join(QUESTION).upper()
    leaks = [
        (1, "Some start: " + reformatted),
        (None, question),
        (9101, question),
        (2, "filler " * 200_000 + question),
    ]
    fragments = [(3, " ".join(QUESTION[:10])), (4, " ".join(QUESTION[10:20]))]
    items = benchmark(
        spark,
        [
            (1, question),
            (1, question),
            (None, question),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
    )
    docs = documents(spark, leaks + fragments + make_edge_case_rows(), partitions=1)

    report = Decontaminator().report(docs, items).collect()
    clean_rows = [
        row for row in fragments + make_edge_case_rows() if row != (9004, "one")
    ]
    expected = (
        [(n, True, 2) for n, _ in leaks]
        + [(9004, True, 1)]
        + [(n, False, 0) for n, _ in clean_rows]
    )
    assert sort_rows(row[:3] for row in report) == sort_rows(expected)
    assert sort_rows(next(row.overlaps for row in report if row.doc_id == 1)) == [
        (1, 2, 32, 0),
        (None, 2, 32, 0),
    ]
    decontaminated_df = Decontaminator().drop_contaminated(docs, items)
    assert sort_rows(decontaminated_df.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )


def test_empty_tables(spark):
    assert (
        Decontaminator()
        .report(documents(spark, []), benchmark(spark, [(1, " ".join(QUESTION))]))
        .collect()
        == []
    )
    report = Decontaminator().report(
        documents(spark, [(1, " ".join(QUESTION))]), benchmark(spark, [])
    )
    assert sort_rows(report.collect()) == [(1, False, 0, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        Decontaminator(masks=("########",))
    with pytest.raises(ValueError, match="no mask fits a window of 8"):
        Decontaminator(short_masks=("######",))


def test_benchmark_leaks_query_flags_all_verbatim_items_without_false_positives(
    spark, stored_dir
):
    items = [
        " ".join(row.text.split())
        for row in load(spark, stored_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(row.text.split())
        for row in load(spark, stored_dir, "documents").collect()
    }
    verbatim = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, stored_dir).collect()
        if row.contaminated
    }
    assert verbatim and verbatim <= flagged
    assert all(
        any(brute_force.has_overlap(texts[doc_id], item) for item in items)
        for doc_id in flagged - verbatim
    )
