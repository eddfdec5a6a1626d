"""Text file statistics: line, token, character and five-letter word counts.

Tokenization follows :func:`tallymill.functions.text.tokens`: consecutive spaces produce empty tokens,
which are included in the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import report
from tallymill.functions import text
from tallymill.operators.ranking import number_rows
from tallymill.sources.lines import get_first_lines, split_texts_into_lines, read_lines
from tallymill.sources.tables import load_table, table_path

ARTICLES_PREFIX = "articles/"
LYRICS_PREFIX = "lyrics/"

WORD_LENGTH = 5
# Excluded from the five-letter word counts (case-sensitive).
EXCLUDED_TERM = "DisCo"


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Count lines, words, non-space characters and digits per file."""
    return lines.groupBy("path").agg(
        *(F.sum(expr).alias(name) for name, expr in _line_stat_exprs().items())
    )


def count_tokens(lines: DataFrame) -> DataFrame:
    """Return ``(word, occurrences)`` for each distinct token, without normalization."""
    tokens = lines.select(F.explode(text.tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def count_fixed_length_words(
    lines: DataFrame, length: int = WORD_LENGTH, excluded: str = EXCLUDED_TERM
) -> DataFrame:
    """Return ``(word, occurrences)`` for tokens of ``length`` characters that begin and end with a letter.

    ``excluded`` is filtered out before lowercasing, so its other case variants are still counted.
    """
    tokens = lines.select(F.explode(F.split("line", " ")).alias("token"))
    words = tokens.filter(_is_counted_word(length, excluded))
    return words.groupBy(F.lower("token").alias("word")).agg(
        F.count("*").alias("occurrences")
    )


def count_characters(lines: DataFrame) -> DataFrame:
    """Return ``(code_point, char_class, occurrences)``. Each character is classified once, after aggregation."""
    characters = lines.filter(F.col("line") != "").select(
        F.explode(F.split("line", "")).alias("character")
    )
    counts = characters.groupBy("character").agg(F.count("*").alias("occurrences"))
    char_class = text.character_class(F.col("character"))
    return counts.select(
        F.ascii("character").alias("code_point"),
        char_class.alias("char_class"),
        "occurrences",
    )


def summarize_corpus(lines: DataFrame, excluded: str = EXCLUDED_TERM) -> DataFrame:
    """Return one row with the :func:`compute_file_stats` totals, five-letter word count and top five-letter word.

    Everything is computed in a single scan: line-level stats are summed only on each line's first token,
    and all tokens other than five-letter words are grouped under a null word.
    """
    stat_exprs = _line_stat_exprs()
    tokens = lines.withColumns(stat_exprs).select(
        *stat_exprs, F.posexplode(F.split("line", " ")).alias("index", "token")
    )
    word = F.when(_is_counted_word(WORD_LENGTH, excluded), F.lower("token"))
    line_stat_aggs = (
        F.sum(F.when(F.col("index") == 0, F.col(name))).alias(name)
        for name in stat_exprs
    )
    word_stats = (
        tokens.withColumn("word", word)
        .groupBy("word")
        .agg(*line_stat_aggs, F.count("word").alias("occurrences"))
    )
    summary = word_stats.agg(
        *(F.sum(name).alias(name) for name in stat_exprs),
        F.sum("occurrences").alias("five_letter_words"),
        F.min_by("word", F.struct(-F.col("occurrences"), "word")).alias("top_word"),
        F.max("occurrences").alias("top_word_count"),
    )
    return summary.fillna(0)


def report_corpus(
    spark: SparkSession,
    pattern: str,
    excluded: str = EXCLUDED_TERM,
    archive: str | None = None,
) -> DataFrame:
    """Count the lines, words, characters and five-letter words in the text files that match a pattern."""
    lines = read_lines(spark, pattern, archive)
    report.preview("First lines", get_first_lines(lines))
    return summarize_corpus(lines, excluded)


def count_words(
    spark: SparkSession, pattern: str, archive: str | None = None
) -> DataFrame:
    """Count how often each word occurs in the text files that match a pattern."""
    return count_tokens(read_lines(spark, pattern, archive))


def _is_counted_word(length: int, excluded: str) -> Column:
    return text.is_word_of_length(F.col("token"), length) & (F.col("token") != excluded)


def _line_stat_exprs() -> dict[str, Column]:
    line = F.col("line")
    return {
        "lines": F.lit(1),
        "words": text.token_count(line),
        "non_space_chars": text.non_space_count(line),
        "digit_chars": text.digit_count(line),
    }


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(
        spark, ARTICLES_PREFIX, archive=table_path(data_dir, "text_lines")
    )


def article_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the article corpus and its most frequent five-letter word."""
    return report_corpus(
        spark, ARTICLES_PREFIX, archive=table_path(data_dir, "text_lines")
    )


def article_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines of the article corpus in deterministic order."""
    return get_first_lines(_read_articles(spark, data_dir))


def article_character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each character occurs in the articles."""
    return count_characters(_read_articles(spark, data_dir))


def five_letter_word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all five-letter words in the articles by frequency."""
    return number_rows(
        count_fixed_length_words(_read_articles(spark, data_dir)),
        [F.desc("occurrences"), "word"],
    )


def lyrics_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word frequencies for the ``.txt`` files in the lyrics directory."""
    return count_words(
        spark, f"{LYRICS_PREFIX}*.txt", archive=table_path(data_dir, "text_lines")
    )


def text_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, words, non-space characters and digits in each text file."""
    return compute_file_stats(load_table(spark, data_dir, "text_lines"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into numbered lines."""
    return split_texts_into_lines(
        load_table(spark, data_dir, "documents"), key="doc_id", text="text"
    )
