"""Language-agnostic text statistics, computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regular expressions whose match counts are divided by the word count.
_PER_WORD_PATTERNS = {
    "capitals_per_word": r"\p{Lu}",
    "digits_per_word": r"[0-9]",
    "symbols_per_word": r"[#$%&*+<=>@\\^_`{|}~]",
    "exclamations_per_word": r"[!?]",
    "stops_per_word": r"[.,;:]",
}


def with_statistics(texts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, followed by one finite double per statistic of the non-null ``text`` column.

    Ratios of 0 to 0, as in an empty text, evaluate to 0.
    """
    words = F.array_remove(F.split("text", r"\s"), "")
    lines = F.array_remove(F.split("text", "\n"), "")
    tokenized = texts.select(
        *passthrough_columns, "text", words.alias("words"), lines.alias("lines")
    )
    n_words = F.size("words")
    n_lines = F.size("lines")
    n_chars = F.length("text")
    punctuated_lines = F.filter(
        "lines", lambda line: F.right(F.rtrim(line), F.lit(1)).isin(*'.!?"')
    )
    statistics = {
        "n_words": n_words,
        "word_length": _share(n_chars, n_words),
        "words_per_line": _share(n_words, n_lines),
        "distinct_words": _share(
            F.size(F.array_distinct(F.transform("words", lambda w: F.xxhash64(w)))),
            n_words,
        ),
        "distinct_lines": _share(F.size(F.array_distinct("lines")), n_lines),
        "distinct_line_chars": _share(
            F.length(F.array_join(F.array_distinct("lines"), "\n")), n_chars
        ),
        "ended_lines": _share(F.size(punctuated_lines), n_lines),
        "bytes_per_char": _share(F.octet_length("text"), n_chars),
        **{
            name: _share(F.regexp_count("text", F.lit(pattern)), n_words)
            for name, pattern in _PER_WORD_PATTERNS.items()
        },
    }
    return tokenized.select(
        *passthrough_columns,
        *(value.cast("double").alias(name) for name, value in statistics.items()),
    )


def _share(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))
