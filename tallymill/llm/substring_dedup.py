"""Exact substring deduplication, using recompression symbols as blocking keys.

:mod:`~tallymill.llm.recompression` assigns each sliding window of words an anchor, a high-level symbol shared by
identical windows. Consecutive windows with the same anchor form a run, and only runs are shuffled, about one per
seven words.

1. Runs are grouped by anchor. If a run has the same words as an earlier one, all its windows are duplicates, as
   happens throughout a long copied passage. If no other run has its anchor, its windows are unique.
2. Different runs that share an anchor are ambiguous (``_CONTESTED``), as at the boundaries of a copied passage.
   Only these are verified window by window.

Before each shuffle, tasks resolve what they can map-side, a million spans at a time, and resolved spans are salted
to avoid skew. An anchor that occurs in every document therefore sends two rows per 50 MB of text to its partition,
not one per document, and a duplicate of any length found within a task is shuffled as a single row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.blocks import (
    sizes_to_offsets,
    flatten_strings,
    build_list_array,
    map_blocks,
    concat_ranges,
    mark_run_starts,
    build_string_array,
    find_true_runs,
)
from tallymill.llm.recompression import find_window_anchors
from tallymill.llm.tables import select_keyed_texts
from tallymill.llm.words import is_not_space, split_on_whitespace, hash_spans

_OPEN, _REPEAT, _CONTESTED = range(3)

# A span is ``windows`` consecutive windows beginning at word ``start``; ``name`` is a hash of the words they cover.
_SPAN_SCHEMA = "anchor long, name long, version long, doc_id long, start int, windows int, verdict byte"
_CORPUS_ORDER = ("doc_id", "version", "start")
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by position in the text. Words are split on ASCII whitespace without
    normalization, and windows are compared on the original input, before any removal. A null or empty text has no
    words; long texts are never truncated. Null ids sort first. Different texts with the same id are ordered by
    hash, and a duplicate row gets the same result as if it appeared once. An empty input returns no rows.
    """

    window: int = 20

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed``, deduplicated ``text`` and ``removed`` word ranges per row.

        Ranges are half-open, from word ``start`` to ``end``. Each is removed from its first character to its last;
        all other whitespace is preserved, so a document without duplicates is unchanged.
        """
        texts = select_keyed_texts(docs)
        runs = map_blocks(
            texts,
            self._stretches,
            _SPAN_SCHEMA,
            partial(_resolve_spans, crowded=_CONTESTED),
        )
        runs = _judged(runs, by=["anchor"])
        by_anchor = Window.partitionBy("anchor", "salt")
        is_ambiguous = (F.col("verdict") == _OPEN) & (
            F.min("name").over(by_anchor) != F.max("name").over(by_anchor)
        )
        runs = runs.withColumn(
            "verdict", F.when(is_ambiguous, _CONTESTED).otherwise(F.col("verdict"))
        )
        span_aggs = [
            _collect_spans(_REPEAT).alias("repeats"),
            _collect_spans(_CONTESTED, "anchor").alias("contested"),
        ]

        # Both consumers of this join reuse the same two shuffles, so the texts are only shuffled once.
        annotated = texts.join(_group_spans_by_row(runs, *span_aggs), "key", "left")
        windows = _judged(
            map_blocks(
                annotated, self._contested_windows, _SPAN_SCHEMA, _resolve_spans
            ),
            by=["anchor", "name"],
        )
        verified = annotated.join(
            _group_spans_by_row(windows, _collect_spans(_REPEAT).alias("verified")),
            "key",
            "left",
        )
        return map_blocks(verified, self._remainders, _RESULT_SCHEMA)

    def _stretches(self, block: pa.RecordBatch) -> list:
        words = split_on_whitespace(block["text"])
        word_hashes = words.hashes()
        anchors, anchor_hashes = find_window_anchors(word_hashes, self.window)
        windows = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - self.window + 1, 0)
        )
        run_starts = np.flatnonzero(mark_run_starts(anchors[windows]))
        starts = windows[run_starts]
        counts = np.diff(run_starts, append=len(windows))
        anchors = anchor_hashes[anchors[starts]]
        span_hashes = hash_spans(word_hashes, starts, counts + self.window - 1)
        return _build_unresolved_spans(
            block, words.bounds, anchors, span_hashes, starts, counts
        )

    def _contested_windows(self, block: pa.RecordBatch) -> list:
        block = block.filter(pc.greater(pc.list_value_length(block["contested"]), 0))
        words = split_on_whitespace(block["text"])
        starts, counts = _locate_spans(block["contested"], words.bounds)
        anchors = np.repeat(
            block["contested"].flatten().field("anchor").to_numpy(), counts
        )
        starts = concat_ranges(starts, counts)
        span_hashes = hash_spans(words.hashes(), starts, self.window)
        return _build_unresolved_spans(
            block, words.bounds, anchors, span_hashes, starts, np.ones_like(starts)
        )

    def _remainders(self, block: pa.RecordBatch) -> list:
        text_bytes, text_offsets = flatten_strings(block["text"])
        word_starts, word_ends = find_true_runs(is_not_space(text_bytes), text_offsets)
        doc_offsets = np.searchsorted(word_starts, text_offsets)
        starts, ends = find_true_runs(self._covered(block, doc_offsets), doc_offsets)
        range_offsets = np.searchsorted(starts, doc_offsets)

        removed_sizes = word_ends[ends - 1] - word_starts[starts]
        retained_bytes = np.delete(
            text_bytes, concat_ranges(word_starts[starts], removed_sizes)
        )
        texts = build_string_array(
            retained_bytes,
            text_offsets - sizes_to_offsets(removed_sizes)[range_offsets],
            pa.large_string(),
        )
        doc_starts = np.repeat(doc_offsets[:-1], np.diff(range_offsets))
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        n_removed = np.diff(sizes_to_offsets(ends - starts)[range_offsets])
        return [
            block["key"].field("doc_id"),
            np.diff(doc_offsets),
            n_removed,
            texts,
            build_list_array(removed, range_offsets),
        ]

    def _covered(self, block: pa.RecordBatch, doc_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words in the block that are covered by a duplicate window."""
        coverage_deltas = np.zeros(doc_offsets[-1] + 1, np.int64)
        for column in ("repeats", "verified"):
            starts, counts = _locate_spans(block[column], doc_offsets)
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, starts + counts + self.window - 1, -1)
        return np.cumsum(coverage_deltas[:-1]) > 0


def _judged(spans: DataFrame, by: list[str]) -> DataFrame:
    """Co-locate unresolved spans on the ``by`` columns and mark all but the earliest per hash as duplicates."""
    salt = F.when(F.col("verdict") == _OPEN, 0).otherwise(
        F.hash(*_CORPUS_ORDER).bitwiseOR(1)
    )
    by_hash = Window.partitionBy("anchor", "salt", "name").orderBy(*_CORPUS_ORDER)
    verdict = F.when(F.rank().over(by_hash) > 1, _REPEAT).otherwise(F.col("verdict"))
    return (
        spans.withColumn("salt", salt)
        .repartition(*by, "salt")
        .withColumn("verdict", verdict)
    )


def _group_spans_by_row(spans: DataFrame, *aggs: Column) -> DataFrame:
    return (
        spans.filter(F.col("verdict") != _OPEN)
        .groupBy(F.struct("doc_id", "version").alias("key"))
        .agg(*aggs)
    )


def _collect_spans(verdict: int, *fields: str) -> Column:
    """Build an aggregate expression that collects the spans with the given verdict, sorted by position."""
    return F.sort_array(
        F.collect_set(
            F.when(F.col("verdict") == verdict, F.struct("start", "windows", *fields))
        )
    )


def _build_unresolved_spans(
    block: pa.RecordBatch,
    doc_offsets: np.ndarray,
    anchors: np.ndarray,
    span_hashes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> list:
    row_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    keys = block["key"].take(row_indices)
    location_columns = [
        keys.field("version"),
        keys.field("doc_id"),
        starts - doc_offsets[row_indices],
    ]
    return [
        anchors.view(np.int64),
        span_hashes.view(np.int64),
        *location_columns,
        counts,
        np.full(len(starts), _OPEN, np.int8),
    ]


def _resolve_spans(spans: pa.Table, crowded: int = _OPEN) -> pa.Table:
    """Assign the verdicts that can be determined map-side. Spans from duplicate rows are kept only once.

    Two distinct runs are enough for other tasks to detect that an anchor is ambiguous. Any further distinct runs
    with that anchor get the verdict passed as ``crowded``.
    """
    sort_keys = [(column, "ascending") for column in ("anchor", "name", *_CORPUS_ORDER)]
    order = pc.sort_indices(spans, sort_keys, null_placement="at_start").to_numpy()
    anchors, span_hashes, starts = (
        spans[column].to_numpy()[order] for column in ("anchor", "name", "start")
    )
    group_starts = np.flatnonzero(mark_run_starts(anchors, span_hashes))
    verdicts = np.full(len(spans), _REPEAT, np.int8)
    verdicts[order[group_starts]] = _OPEN
    verdicts[
        order[group_starts[2:][anchors[group_starts[2:]] == anchors[group_starts[:-2]]]]
    ] = crowded
    is_distinct = np.zeros(len(spans), bool)
    is_distinct[order] = mark_run_starts(
        starts, *(key_array[order] for key_array in _get_key_arrays(spans))
    )
    return _merge_adjacent_repeats(
        _with_column(spans, "verdict", verdicts).filter(is_distinct)
    )


def _merge_adjacent_repeats(spans: pa.Table) -> pa.Table:
    """Merge adjacent duplicate spans of the same text into a single span."""
    starts = spans["start"].to_numpy()
    counts = spans["windows"].to_numpy()
    is_duplicate = spans["verdict"].to_numpy() == _REPEAT
    is_group_start = mark_run_starts(*_get_key_arrays(spans))
    is_group_start[1:] |= (
        ~is_duplicate[1:]
        | ~is_duplicate[:-1]
        | (starts[1:] != starts[:-1] + counts[:-1])
    )
    merged_counts = np.add.reduceat(
        counts, np.flatnonzero(is_group_start), dtype=counts.dtype
    )
    return _with_column(spans.filter(is_group_start), "windows", merged_counts)


def _get_key_arrays(spans: pa.Table) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in (
            spans["version"],
            spans["doc_id"].fill_null(0),
            spans["doc_id"].is_valid(),
        )
    ]


def _with_column(table: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, pa.array(values))


def _locate_spans(
    span_lists: pa.Array, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's starting word index within the block and its window count."""
    spans = span_lists.flatten()
    spans_per_row = pc.list_value_length(span_lists).fill_null(0).to_numpy()
    return (
        np.repeat(doc_offsets[:-1], spans_per_row) + spans.field("start").to_numpy(),
        spans.field("windows").to_numpy(),
    )
