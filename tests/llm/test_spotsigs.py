import pytest

from tallymill.llm.spotsigs import SpotSigs
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    uses_python_workers,
)


def get_spot_signatures(text, fingerprinter):
    """Return the spot signatures of an ASCII text as word tuples instead of hashes."""
    words = text.lower().split()
    anchors = fingerprinter.anchors
    step = fingerprinter.spot_distance

    def build_chain(start):
        content_words = [word for word in words[start:] if word not in anchors]
        return tuple(content_words[step - 1 :: step][: fingerprinter.chain_length])

    signatures = {
        (word, *build_chain(i)) for i, word in enumerate(words) if word in anchors
    }
    return (
        signatures | {build_chain(0)}
        if signatures
        else {build_chain(i) for i in range(len(words))}
    )


@pytest.mark.parametrize(
    "fingerprinter",
    [SpotSigs(), SpotSigs(0.5, ("the", "of"), chain_length=3, spot_distance=2)],
)
def test_compare_returns_jaccard_similarity_of_signatures(spark, fingerprinter):
    pairs = [
        (
            " ".join(generate_words(n, 120)),
            " ".join(replace_random_words(generate_words(n, 120), n, n)[n:]),
        )
        for n in range(30)
    ]
    pairs += [
        ("of the big cat sat", "Of The big dog sat"),
        ("no common words here", "no common words there"),
    ]
    df = spark.createDataFrame(pairs, "text string, other string")
    result = fingerprinter.compare(df, "other").collect()
    for row in result:
        left = get_spot_signatures(row.text, fingerprinter)
        right = get_spot_signatures(row.other, fingerprinter)
        assert row.near_other == len(left & right) / len(left | right)
        assert row.matches_other == (row.near_other >= fingerprinter.threshold)
        assert (len(row.fingerprint), len(row.other_fingerprint)) == (
            16 * len(left),
            16 * len(right),
        )
    assert {row.matches_other for row in result} == {True, False}


def test_menu_without_stopwords_does_not_affect_similarity(spark):
    article = " ".join(generate_words("article", 200)) + " last words"
    df = spark.createDataFrame(
        [(article, article + "\nHome | News | Login")], "text string, framed string"
    )
    assert SpotSigs().compare(df, "framed").first().near_framed == 1


def test_fingerprints_edge_case_rows_without_python_workers(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    compared_df = SpotSigs().compare(docs, "source")
    result = compared_df.collect()
    assert not uses_python_workers(compared_df)
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(rows) and {
        row.row for row in result
    } == {"extra row"}
    assert len({(row.text, row.fingerprint) for row in result}) == len(
        {text for _, text in rows}
    )
    assert {row.text for row in result if row.fingerprint == ""} == {
        None,
        "",
        " ",
        "\n\n\t \r\n",
        "?!...",
    }
    assert all(row.near_source == (row.fingerprint == "") for row in result)
    fingerprints_df = SpotSigs().fingerprints(docs).select("doc_id", "fingerprint")
    assert sort_rows(fingerprints_df.collect()) == sort_rows(
        (row.doc_id, row.fingerprint) for row in result
    )


def test_components_match_brute_force(spark):
    texts = [
        replace_random_words(generate_words(n % 4, 200), n, n % 13)[: 200 - n]
        for n in range(80)
    ]
    docs = documents(spark, [*enumerate(map(" ".join, texts)), *make_edge_case_rows()])
    fingerprints = SpotSigs().fingerprints(docs).collect()
    expected = brute_force.classes(
        [row.doc_id for row in fingerprints],
        [set(row.signatures) for row in fingerprints],
        0.8,
    )
    assert 10 < sum(is_retained for *_, is_retained in expected) < 90
    assert sort_rows(SpotSigs().components(docs).collect()) == sort_rows(expected)


def test_empty_table_returns_no_rows(spark):
    docs = documents(spark, [])
    for result in (
        SpotSigs().fingerprints(docs),
        SpotSigs().compare(docs, "source"),
        SpotSigs().components(docs),
    ):
        assert result.collect() == []
