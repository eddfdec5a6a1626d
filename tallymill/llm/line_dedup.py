"""Removal of boilerplate (lines that appear on many distinct sites) using only DataFrame operations.

Raw line counts are a poor signal because one site can repeat its own text any number of times, so boilerplate is
identified by distinct site count. The count for each line hash is estimated with a HyperLogLog sketch. Sketches are
built map-side and merged after the shuffle, so even the most common line shuffles only one small sketch per task.
Exact counts are computed only for lines whose estimate is near the threshold.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import bind_once
from tallymill.llm.tables import (
    select_keyed_rows,
    select_keyed_texts,
    row_key,
    sanitize_text,
)
from tallymill.operators.broadcasting import split_by_key_bitmap
from tallymill.workspace import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 8

# The fraction of a document or article that must be exceeded to count as a majority.
_MAJORITY_THRESHOLD = 0.5

_TRIM_CHARS = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class LineDedup:
    """Removes frequent lines: those that occur with at least ``min_sites`` distinct values of the ``site`` column.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace. Blank lines are kept and
    null sites are not counted. Null and empty texts are unchanged, and texts are never truncated. Duplicate rows do
    not increase the site count and are treated identically regardless of ``doc_id``. Empty input produces no rows.

    The lines of a widely syndicated article are also frequent. With ``spare_copies`` they are kept in copies of the
    article, so near-duplicate detection can retain an intact one, and removed from all other documents. A copy
    contains most of the article's bigrams and consists mostly of those bigrams or of frequent lines. A line found
    on at least ``min_sites`` sites outside the copies is always boilerplate and is removed from the copies too.
    """

    min_sites: int = 10
    site: str = "source"
    spare_copies: bool = False
    sketch_bits: int = 12

    def boilerplate(self, docs: DataFrame) -> DataFrame:
        """Return each frequent ``line`` (as an MD5 hash), its ``n_sites``, and whether that count is ``exact``."""
        lines = _explode_line_hashes(
            docs, F.col(self.site).cast("string").alias("site")
        )
        # Hash the site first because HLL sketches ignore empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull("site"), F.xxhash64("site")), self.sketch_bits
        )
        approx_counts = lines.groupBy("line").agg(
            F.hll_sketch_estimate(sketch).alias("n_sites")
        )
        margin = (
            self.min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (self.sketch_bits / 2) + 1
        )
        candidates = materialize(
            approx_counts.filter(F.col("n_sites") >= self.min_sites - margin),
            "line-spread",
        )

        is_above_margin = F.col("n_sites") > self.min_sites + margin
        borderline = candidates.filter(~is_above_margin).drop("n_sites")
        # Aggregate before the join to avoid skew from lines that a few sites repeat many times.
        exact_counts = (
            split_by_key_bitmap(lines, borderline, ["line"])[0]
            .groupBy("line")
            .agg(F.count_distinct("site").alias("n_sites"))
        )
        confirmed = exact_counts.filter(F.col("n_sites") >= self.min_sites).join(
            borderline, "line"
        )
        estimated = candidates.filter(is_above_margin).withColumn("exact", F.lit(False))
        return materialize(
            estimated.unionByName(confirmed.withColumn("exact", F.lit(True))),
            "boilerplate",
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, cleaned ``text``, original line count (``n_lines``) and ``n_removed``."""
        return self._cleaned(docs).select("key.doc_id", "text", "n_lines", "n_removed")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Strip boilerplate from ``text``, update ``n_chars`` if present, and drop boilerplate-only documents."""
        updated_columns = {
            "text": F.col("text"),
            "n_chars": F.length("text").cast("long"),
        }
        columns = [
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
        return (
            self._cleaned(docs)
            .filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
            .select(columns)
        )

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        site = F.col(self.site).cast("string").alias("site")
        line_hashes = _explode_line_hashes(
            docs,
            row_key().alias("key"),
            site,
            F.octet_length(sanitize_text()).alias("text_bytes"),
        )
        frequent_lines = line_hashes.join(self.boilerplate(docs), "line", "left_semi")
        if self.spare_copies:
            frequent_lines = self._outside_copies(
                docs, materialize(frequent_lines, "widespread-lines")
            )
        removals = materialize(
            frequent_lines.groupBy("key").agg(
                F.collect_set("position").alias("removed")
            ),
            "removals",
        )

        def rebuild_text(lines: Column) -> Column:
            retained_positions = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), "removed"
            )
            return F.array_join(
                F.transform(retained_positions, lambda position: lines[position]), "\n"
            )

        lines = F.split(sanitize_text("row.text"), "\n")
        is_unchanged = F.isnull("removed")
        return (
            select_keyed_rows(docs)
            .join(removals, "key", "left")
            .select(
                "key",
                "row",
                F.when(is_unchanged, F.col("row.text"))
                .otherwise(bind_once(lines, rebuild_text))
                .alias("text"),
                F.when(F.col("row.text") != "", F.size(lines))
                .otherwise(0)
                .cast("long")
                .alias("n_lines"),
                F.when(is_unchanged, 0)
                .otherwise(F.size("removed"))
                .cast("long")
                .alias("n_removed"),
            )
        )

    def _outside_copies(self, docs: DataFrame, frequent_lines: DataFrame) -> DataFrame:
        """Return ``frequent_lines``, excluding an article's lines in documents that are copies of that article."""
        candidates = _find_article_candidates(frequent_lines)
        flagged_lines = materialize(
            candidates.join(
                _find_article_copies(docs, candidates), ["key", "article"], "left"
            ),
            "judged-lines",
        )
        non_copy_counts = (
            flagged_lines.filter(F.isnull("is_copy"))
            .groupBy("line")
            .agg(F.count_distinct("site").alias("n_sites"))
        )
        boilerplate_lines = materialize(
            non_copy_counts.filter(F.col("n_sites") >= self.min_sites), "framing-lines"
        )
        exempt_lines = flagged_lines.filter("is_copy").join(
            boilerplate_lines, "line", "left_anti"
        )
        return frequent_lines.join(
            exempt_lines.select("key", "position"), ["key", "position"], "left_anti"
        )


def _find_article_candidates(frequent_lines: DataFrame) -> DataFrame:
    """Return candidate ``article`` lines with ``share``, the fraction of their document's bytes in frequent lines.

    A line is a candidate if the documents containing it consist, on average, mostly of frequent lines. Its article
    is the most common set of candidate lines that includes it, identified by the key of a row with that set.
    """
    key_window = Window.partitionBy("key")
    # Duplicate rows share a key but may have different sites.
    grouped_lines = frequent_lines.groupBy(
        "key", "text_bytes", "position", "line", "line_bytes"
    )
    share = F.sum("line_bytes").over(key_window) / F.col("text_bytes")
    line_shares = materialize(
        grouped_lines.agg(F.collect_set("site").alias("sites")).withColumn(
            "share", share
        ),
        "line-shares",
    )
    copied_lines = (
        line_shares.groupBy("line")
        .agg(F.avg("share").alias("share"))
        .filter(F.col("share") > _MAJORITY_THRESHOLD)
    )
    candidates = materialize(
        line_shares.join(
            materialize(copied_lines, "copied-lines"), "line", "left_semi"
        ),
        "line-holders",
    )

    lines = F.sort_array(F.collect_set("line")).alias("lines")
    line_sets = (
        candidates.filter(F.col("share") > _MAJORITY_THRESHOLD)
        .groupBy("key")
        .agg(lines)
    )
    versions = line_sets.groupBy("lines").agg(
        F.count("*").alias("n"), F.min("key").alias("key")
    )
    line_versions = versions.select(
        F.explode("lines").alias("line"), F.struct("n", "key").alias("version")
    )
    articles = materialize(
        line_versions.groupBy("line").agg(F.max("version")["key"].alias("article")),
        "line-articles",
    )
    columns = [
        "key",
        "position",
        "line",
        "share",
        "article",
        F.explode_outer("sites").alias("site"),
    ]
    return materialize(
        candidates.join(articles, "line").select(columns), "article-lines"
    )


def _find_article_copies(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``key``, ``article`` and an ``is_copy`` flag for the ``candidates`` that are copies of their article.

    Compares word bigrams rather than lines, because a few scattered edits can change almost every line of a copy.
    """
    candidate_docs = candidates.groupBy("key", "share").agg(
        F.collect_set("article").alias("articles"),
        F.sort_array(F.collect_set("position")).alias("positions"),
        F.bool_or(F.col("key") == F.col("article")).alias("is_article"),
    )
    texts = materialize(
        split_by_key_bitmap(select_keyed_texts(docs), candidates, ["key"])[0].join(
            candidate_docs, "key"
        ),
        "holder-texts",
    )

    lines = bind_once(
        F.split("text", "\n"),
        lambda lines: F.transform("positions", lambda position: lines[position]),
    )
    canonical_docs = texts.filter("is_article").dropDuplicates(["key"])
    article_bigrams = canonical_docs.select(
        F.col("key").alias("article"),
        _hash_bigrams(F.array_join(lines, "\n")).alias("theirs"),
    )
    doc_bigrams = texts.select(
        "key", "share", "articles", _hash_bigrams(F.col("text")).alias("ours")
    )
    pairs = doc_bigrams.withColumn("article", F.explode("articles")).join(
        materialize(article_bigrams, "articles"), "article"
    )

    effective_doc_size = F.when(F.col("share") > _MAJORITY_THRESHOLD, 0).otherwise(
        F.size("ours")
    )
    is_copy = F.size(
        F.array_intersect("ours", "theirs")
    ) > _MAJORITY_THRESHOLD * F.greatest(F.size("theirs"), effective_doc_size)
    return materialize(
        pairs.filter(is_copy)
        .select("key", "article", F.lit(True).alias("is_copy"))
        .distinct(),
        "copies",
    )


def _hash_bigrams(text: Column) -> Column:
    """Return the distinct hashes of the text's word bigrams, plus the hash of the last word alone."""

    def hash_adjacent_words(words: Column) -> Column:
        return F.zip_with(
            words,
            F.slice(words, 2, F.size(words)),
            lambda word, next_word: F.xxhash64(word, next_word),
        )

    return F.array_distinct(
        bind_once(F.array_remove(F.split(text, r"\s+"), ""), hash_adjacent_words)
    )


def _explode_line_hashes(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return one row per non-blank line with ``columns``, ``position``, ``line_bytes`` and the hash in ``line``."""
    # Project the columns in a separate select; alongside the generator they would be recomputed for every line.
    texts = docs.select(*columns, sanitize_text().alias("text"))
    lines = texts.select(
        *texts.columns[:-1],
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    line = F.col("line")
    # Trimming a set of characters is slow, and few lines need it.
    is_padded = reduce(
        operator.or_,
        (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS),
    )
    trimmed_line = F.when(is_padded, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)
    line_columns = {
        "line": F.unhex(F.md5(trimmed_line)),
        "line_bytes": F.octet_length(line),
    }
    return lines.filter(trimmed_line != "").withColumns(line_columns)
