"""Word frequencies within and across corpora.

A word is a non-empty, space-delimited token, with no normalization. A corpus is a top-level
directory. Counts are partially aggregated before any shuffle, so frequent words cause no skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.ml.linear import trend_line
from tallymill.operators.ranges import expand_ranges
from tallymill.operators.ranking import top_rows_per_group
from tallymill.operators.sketches import (
    distinct_sketch,
    frequent_items,
    limit_partitions,
    sketch_estimate,
)
from tallymill.plans.corpus import ARTICLES_PREFIX, LYRICS_PREFIX
from tallymill.sources.tables import load_table
from tallymill.workspace import materialize


def words(lines_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Tokenize lines into one row per ``word`` occurrence, retaining ``keep_cols``."""
    return lines_df.select(
        *keep_cols, F.explode(F.split("line", " ")).alias("word")
    ).filter(F.col("word") != "")


def count_words(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count word occurrences per group, returning ``(*group_cols, word, occurrences)``."""
    return (
        words(lines_df, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def get_top_words_per_file(lines_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent words in each file, breaking ties lexicographically."""
    return top_rows_per_group(
        count_words(lines_df, "path"), ["path"], [F.desc("occurrences"), "word"], top_n
    )


def compare_vocabularies(lines_df: DataFrame, corpora: Mapping[str, str]) -> DataFrame:
    """Return each word's ``<name>_count`` and ``<name>_share`` per corpus. ``corpora`` maps names to path prefixes."""
    corpus_flags = {
        f"in_{name}": F.col("path").startswith(prefix)
        for name, prefix in corpora.items()
    }
    matched_df = lines_df.withColumns(corpus_flags).filter(
        " OR ".join(f"`{flag}`" for flag in corpus_flags)
    )
    count_columns = {name: f"{name}_count" for name in corpora}
    count_aggs = [
        F.count_if(f"in_{name}").alias(column) for name, column in count_columns.items()
    ]
    counts_df = words(matched_df, *corpus_flags).groupBy("word").agg(*count_aggs)
    # The totals subquery reads every count column so that Spark can reuse the shuffle from counts_df.
    totals = counts_df.agg(
        F.struct(*(F.sum(column).alias(name) for name, column in count_columns.items()))
    ).scalar()
    shares = {
        f"{name}_share": F.try_divide(column, totals[name])
        for name, column in count_columns.items()
    }
    return counts_df.withColumns(shares)


def fit_rank_frequency(lines_df: DataFrame) -> DataFrame:
    """Fit a least-squares line of log frequency on log rank per corpus. Zipf's law predicts a slope of -1.

    The vocabulary is never sorted. Words with equal frequency occupy a contiguous range of ranks, so
    only the distinct frequencies need sorting, and N occurrences yield at most sqrt(2N) of those.
    """
    frequency_counts_df = (
        count_words(_with_folder(lines_df), "folder")
        .groupBy("folder", "occurrences")
        .agg(F.count("*").alias("tied"))
    )
    last_rank = F.sum("tied").over(
        Window.partitionBy("folder").orderBy(F.desc("occurrences"))
    )
    rank_ranges_df = frequency_counts_df.withColumn("last_rank", last_rank).withColumn(
        "first_rank", F.col("last_rank") - F.col("tied") + 1
    )
    ranked_df = expand_ranges(rank_ranges_df, "first_rank", "last_rank", "rank")
    trend = trend_line(F.ln("rank"), F.ln("occurrences"))
    fits_df = ranked_df.groupBy("folder").agg(
        F.count("*").alias("distinct_words"), trend.alias("line")
    )
    return fits_df.select("folder", "distinct_words", "line.*")


def estimate_vocabulary_sizes(lines_df: DataFrame) -> DataFrame:
    """Compute word counts per corpus and approximate distinct counts per corpus and overall, in a single scan."""
    by_folder = limit_partitions(words(_with_folder(lines_df), "folder")).groupBy(
        "folder"
    )
    aggregated_df = by_folder.agg(
        F.count("*").alias("words"), distinct_sketch("word").alias("sketch")
    )
    sketches_df = materialize(aggregated_df, "vocabularies")
    overall_estimate = sketches_df.agg(
        sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    estimates = {
        "distinct_words": sketch_estimate("sketch"),
        "distinct_words_overall": overall_estimate,
    }
    return sketches_df.withColumns(estimates).drop("sketch")


def find_frequent_words(lines_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the words that make up at least ``min_share`` of the text, with estimated counts."""
    return frequent_items(words(lines_df), "word", min_share).toDF(
        "word", "estimated_count", "total_words"
    )


def _with_folder(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("folder", F.substring_index("path", "/", 1))


def text_top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each text file."""
    return get_top_words_per_file(load_table(spark, data_dir, "text_lines"))


def corpus_vocabulary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word frequencies between the articles and lyrics corpora."""
    return compare_vocabularies(
        load_table(spark, data_dir, "text_lines"),
        {"article": ARTICLES_PREFIX, "lyrics": LYRICS_PREFIX},
    )


def word_rank_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit word frequency against rank on a log-log scale for each corpus."""
    return fit_rank_frequency(load_table(spark, data_dir, "text_lines"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words in each corpus."""
    return estimate_vocabulary_sizes(load_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of all text."""
    return find_frequent_words(load_table(spark, data_dir, "text_lines"))
