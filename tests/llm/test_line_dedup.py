import hashlib
import random
from collections import defaultdict

import pytest

from tallymill.llm import queries
from tallymill.llm.line_dedup import LineDedup
from tallymill.llm.tables import load
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    uses_python_workers,
)

PADDING = " \t\r\x0b\x0c"


def expected_report(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(PADDING)] |= {site} - {None}
    sites_by_line[""] = set()
    report = []
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(PADDING)]) < min_sites
        ]
        report.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(report)


def test_removes_lines_by_distinct_site_count_not_frequency(spark, many_partitions):
    rng = random.Random(1)
    lines = ["", "  ", "one", " one\r", *(f"line {n}" for n in range(60))]
    sites = [None, "", *"abcdef", *["busy"] * 6]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(8))), rng.choice(sites))
        for n in range(120)
    ]
    rows += [(200 + n, "our own footer\nour own footer", "busy") for n in range(100)]
    rows += [(300, "one\ntwo\n" * 30_000, "a"), (None, "one\nrest", "a")]
    rows += [(7, "first\none", "a"), (7, "first\none", "b")]
    rows += [(doc_id, text, "odd") for doc_id, text in make_edge_case_rows()]
    report = LineDedup(min_sites=5).report(documents(spark, rows))
    assert sort_rows(report.collect()) == expected_report(rows, 5)
    assert not uses_python_workers(report)


@pytest.mark.parametrize("sketch_bits", [7, 12])
def test_estimates_near_the_threshold_are_replaced_by_exact_counts(spark, sketch_bits):
    site_counts = [*range(590, 611), 3, 2000]
    rows = [
        (
            n,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if n < n_sites),
            f"site{n}",
        )
        for n in range(2000)
    ]
    result = (
        LineDedup(min_sites=600, sketch_bits=sketch_bits)
        .boilerplate(documents(spark, rows))
        .collect()
    )
    n_sites_by_hash = {
        hashlib.md5(f"on {n_sites}".encode()).digest(): n_sites
        for n_sites in site_counts
    }
    assert {n_sites_by_hash[row.line]: row.n_sites for row in result if row.exact} == {
        n: n for n in range(600, 611)
    }
    assert [n_sites_by_hash[row.line] for row in result if not row.exact] == [2000]


def test_clean_preserves_schema_and_optionally_duplicate_articles(spark):
    rows = [
        (1, "a copied story\nad", "a"),
        (2, "a copied story\nad\nmore", "b"),
        (3, "ad", "b"),
        (4, None, "d"),
    ]
    unique_rows = [(n, f"é, a story of site {n}", f"site {n}") for n in range(5, 10)]
    docs = documents(
        spark,
        rows
        + [(n, f"ad\n{text}", site) for n, text, site in unique_rows]
        + [(0, "", None)],
    )
    other_rows = [
        (0, "", 0),
        (4, None, None),
        *((n, text, len(text)) for n, text, _ in unique_rows),
    ]

    def collect_cleaned_rows(cleaner):
        cleaned_df = cleaner.clean(docs)
        assert (
            cleaned_df.dtypes == docs.dtypes
            and cleaned_df.first().removed == "extra removed"
        )
        return sort_rows(cleaned_df.select("doc_id", "text", "n_chars").collect())

    duplicates = [(1, "a copied story", 14), (2, "a copied story\nmore", 19)]
    assert collect_cleaned_rows(LineDedup(min_sites=2, spare_copies=True)) == sort_rows(
        duplicates + other_rows
    )
    assert collect_cleaned_rows(LineDedup(min_sites=2)) == sort_rows(
        [(2, "more", 4), *other_rows]
    )


def make_paragraph(seed, n_words=60):
    return " ".join(generate_words(seed, n_words))


def dedup_preserving_copies(spark, rows):
    return sort_rows(
        LineDedup(spare_copies=True)
        .clean(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("n_others", [3, 12])
def test_footer_of_large_duplicate_group_is_removed_from_other_documents(
    spark, many_partitions, n_others
):
    article = make_paragraph("article")
    footer = make_paragraph("footer", 12)
    other_rows = [
        *((1000 + n, make_paragraph(n)) for n in range(n_others)),
        (None, "brief"),
        (None, "brief"),
    ]
    rows = [(n, f"{article}\n{footer}", f"mirror{n % 20}") for n in range(200)]
    rows += [
        (n, f"{text}\n{footer}", f"site{i}") for i, (n, text) in enumerate(other_rows)
    ] + [(2000, footer, None)]
    expected_text = article if n_others >= 10 else f"{article}\n{footer}"
    assert dedup_preserving_copies(spark, rows) == sort_rows(
        [(n, expected_text) for n in range(200)] + other_rows
    )


def test_boilerplate_only_pages_do_not_prevent_removal(spark):
    footer = make_paragraph("footer", 12)
    articles = [*((1000 + n, make_paragraph(n)) for n in range(12)), (2000, "brief")]
    rows = [(n, footer, f"site{n % 20}") for n in range(200)]
    assert dedup_preserving_copies(
        spark, rows + [(n, f"{text}\n{footer}", f"site{n}") for n, text in articles]
    ) == sort_rows(articles)


def test_preserves_copies_with_most_lines_edited_but_removes_quoted_line(spark):
    lines = [make_paragraph(n) for n in range(5)]
    edited_lines = [
        " ".join(replace_random_words(line.split(), line, 1)) for line in lines[:3]
    ]
    copies = [
        *((n, "\n".join(lines)) for n in range(20)),
        (20, "\n".join(edited_lines + lines[3:])),
    ]
    rows = [(n, text, f"site{n}") for n, text in copies] + [
        (21, f"{make_paragraph('own', 300)}\n{lines[0]}", "other")
    ]
    assert dedup_preserving_copies(spark, rows) == sort_rows(
        [*copies, (21, make_paragraph("own", 300))]
    )


def test_empty_table_returns_no_rows(spark):
    assert LineDedup().report(documents(spark, [])).collect() == []


def test_boilerplate_removal_query_on_stored_corpus(spark, stored_dir):
    rows = (
        load(spark, stored_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert sort_rows(
        queries.boilerplate_removal(spark, stored_dir).collect()
    ) == expected_report(rows, 10)
