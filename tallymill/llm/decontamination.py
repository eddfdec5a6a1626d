"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words at a mask's ``#`` positions; ``.`` positions are wildcards. The masks are chosen so
that at least one still matches wherever the allowed substitutions fall in a window. The corpus and benchmark are
joined on seed, and each candidate match is verified by comparing the surrounding words. Items shorter than the
window use separate masks, which are applied to the corpus only if the benchmark contains such items.

Almost no corpus seeds have a match, so they are prefiltered with a Bloom filter of benchmark seeds before the join.
The filter size is capped: a very large benchmark raises the false positive rate, affecting runtime but not results.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.blocks import map_blocks
from tallymill.llm.tables import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    sanitize_text,
)
from tallymill.llm.words import HASH_MULTIPLIER, mix_hashes, extract_normalized_words
from tallymill.operators.broadcasting import split_by_key_bitmap
from tallymill.workspace import materialize

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_FILTER_PROBES = 3


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that overlap benchmark items.

    A document overlaps an item if ``window`` consecutive words of each differ in at most ``substitutions`` positions.
    Words are lowercased alphanumeric runs, so case, punctuation and whitespace are ignored. An item shorter than
    the window must match in full: with ``substitutions`` capped at one if it has at least ``tolerant_from`` words,
    and exactly otherwise. A single-word item therefore overlaps every document containing that word; only items
    with no words are ignored.

    Texts are never truncated. Null or empty texts are never flagged, and an empty benchmark flags nothing. Each row
    is checked on its own text, even if its ``doc_id`` is null or duplicated. Items with the same ``item_id``,
    including null, are treated as one item. Empty input produces no rows.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####.###", "###.##..##", "##.#..#.###")
    tolerant_from: int = 8
    short_masks: tuple[str, ...] = ("######", "##..####", "####..##")

    def __post_init__(self) -> None:
        _validate_mask_coverage(self.masks, self.window, self.substitutions)
        if self.tolerant_from < self.window:
            _validate_mask_coverage(
                self.short_masks, self.tolerant_from, self._short_substitutions
            )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per overlapping (document, item) pair.

        Columns are ``doc_id``, ``item_id``, the document word range [``start``, ``end``) spanning all matching
        windows, and the minimum number of ``substitutions`` across those windows.
        """
        return self._overlaps(docs, benchmark).select(
            "key.doc_id", "item_id", "start", "end", "substitutions"
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, matched item count (``n_items``) and ``overlaps``."""
        sorted_overlaps = F.array_sort(
            F.collect_list(F.struct("item_id", "start", "end", "substitutions"))
        )
        overlaps_by_key = materialize(
            self._overlaps(docs, benchmark)
            .groupBy("key")
            .agg(sorted_overlaps.alias("found")),
            "leaks",
        )
        overlaps = F.coalesce("found", F.array())
        return (
            select_keyed_texts(docs)
            .join(overlaps_by_key, "key", "left")
            .select(
                "key.doc_id",
                F.isnotnull("found").alias("contaminated"),
                F.size(overlaps).cast("long").alias("n_items"),
                overlaps.alias("overlaps"),
            )
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that overlap any benchmark item, preserving all columns. Most clean rows avoid the shuffle."""
        contaminated_keys = materialize(
            self._overlaps(docs, benchmark).select("key").distinct(), "leaks"
        )
        candidate_rows, clean_rows = split_by_key_bitmap(
            select_keyed_rows(docs), contaminated_keys, ["key"]
        )
        return clean_rows.unionByName(
            candidate_rows.join(contaminated_keys, "key", "left_anti")
        ).select("row.*")

    @property
    def _short_substitutions(self) -> int:
        return min(self.substitutions, 1)

    @property
    def _all_masks(self) -> list[tuple[str, range]]:
        """Each mask and the item widths it applies to. An item's width is its word count, capped at ``window``."""
        mask_widths = [
            (mask, range(self.window, self.window + 1)) for mask in self.masks
        ]
        mask_widths += [
            (mask, range(self.tolerant_from, self.window)) for mask in self.short_masks
        ]
        mask_widths += [
            ("#" * width, range(width, width + 1))
            for width in range(1, min(self.tolerant_from, self.window))
        ]
        return [(mask, widths) for mask, widths in mask_widths if widths]

    @property
    def _lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window containing it."""
        return max(widths[-1] - len(mask) for mask, widths in self._all_masks)

    def _overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = benchmark.select(
            F.col("item_id").cast("long").alias("key"), sanitize_text().alias("text")
        )
        schema = "item_id long, seed long, item_position int, item_words int, item_context array<long>"
        item_seeds = materialize(
            map_blocks(items, self._seeds, schema).distinct(), "benchmark-seeds"
        )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds)
        )
        item_widths = item_seeds.select(
            F.least("item_words", F.lit(self.window))
        ).distinct()
        target_widths = {width for (width,) in item_widths.collect()} or {self.window}

        def extract_candidate_seeds(block: pa.RecordBatch) -> list:
            return self._seeds(
                block,
                target_widths,
                lambda seeds: _probe_bloom_filter(bloom_filter.value, seeds),
            )

        schema = (
            f"key {KEY_TYPE}, seed long, position int, words int, context array<long>"
        )
        seed_matches = map_blocks(
            select_keyed_texts(docs), extract_candidate_seeds, schema
        ).join(item_seeds, "seed")
        return (
            self._verified(seed_matches)
            .groupBy("key", "item_id")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.min("substitutions").alias("substitutions"),
            )
        )

    def _seeds(
        self,
        block: pa.RecordBatch,
        target_widths: Collection[int] | None = None,
        seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> list:
        """Return each selected seed with its row key, position, text word count and surrounding word hashes.

        Uses the masks for ``target_widths`` if given; otherwise treats each text as an item and uses its own width.
        """
        words = extract_normalized_words(block["text"])
        n_words = len(words.codes)
        hashes = np.pad(
            words.hashes(),
            (self._lead, max(self.window, *map(len, self.masks + self.short_masks))),
        )
        mask_results = []
        for mask_index, (mask, widths) in enumerate(self._all_masks):
            if target_widths is not None and not any(
                width in target_widths for width in widths
            ):
                continue
            seeds = np.full(n_words, mask_index, np.uint64)
            for offset in _get_mask_positions(mask):
                seeds *= HASH_MULTIPLIER
                seeds += hashes[self._lead + offset :][:n_words]
            seeds = mix_hashes(seeds).view(np.int64)
            starts = seed_filter(seeds) if seed_filter else np.arange(n_words)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            is_valid = starts + len(mask) <= words.bounds[rows + 1]
            if target_widths is None:
                is_valid &= np.isin(
                    np.minimum(np.diff(words.bounds), self.window), widths
                )[rows]
            mask_results.append(
                (rows[is_valid], starts[is_valid], seeds[starts[is_valid]])
            )
        rows, starts, seeds = map(np.concatenate, zip(*mask_results))
        width = self._lead + self.window
        context_hashes = hashes.view(np.int64)[starts[:, None] + np.arange(width)]
        context = pa.FixedSizeListArray.from_arrays(context_hashes.ravel(), width)
        return [
            block["key"].take(rows),
            seeds,
            starts - words.bounds[rows],
            np.diff(words.bounds)[rows],
            context,
        ]

    def _verified(self, seed_matches: DataFrame) -> DataFrame:
        """Return the windows around each seed match that fit in both texts and are within the substitution limit."""
        width = F.least("item_words", F.lit(self.window))
        short_item_limit = F.when(
            width >= self.tolerant_from, self._short_substitutions
        ).otherwise(0)
        max_mismatches = F.when(width == self.window, self.substitutions).otherwise(
            short_item_limit
        )
        word_matches = F.zip_with(
            "context", "item_context", lambda doc_hash, item_hash: doc_hash == item_hash
        )
        shifts = F.explode(F.sequence(F.lit(0), F.lit(self._lead)))
        windows = seed_matches.withColumn("agreeing", word_matches).withColumn(
            "shift", shifts
        )

        def is_in_bounds(position_col: str, length_col: str) -> Column:
            return (F.col(position_col) - F.col("shift")).between(
                0, F.col(length_col) - width
            )

        start = F.col("position") - F.col("shift")
        n_mismatches = F.size(
            F.array_remove(
                F.slice("agreeing", self._lead + 1 - F.col("shift"), width), True
            )
        )
        valid_windows = windows.filter(
            is_in_bounds("position", "words")
            & is_in_bounds("item_position", "item_words")
            & (n_mismatches <= max_mismatches)
        )
        return valid_windows.withColumns(
            {"start": start, "end": start + width, "substitutions": n_mismatches}
        )


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


def _validate_mask_coverage(
    masks: tuple[str, ...], width: int, substitutions: int
) -> None:
    placements = [
        {shift + offset for offset in _get_mask_positions(mask)}
        for mask in masks
        for shift in range(width - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(width), substitutions):
        if not any(
            placement.isdisjoint(substituted_positions) for placement in placements
        ):
            raise ValueError(
                f"no mask fits a window of {width} words with substitutions at {substituted_positions}"
            )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds, packed into a byte array whose length is a power of two."""
    n_bits = min(
        1 << ((seeds.count() + 1) * _FILTER_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS,
    )
    low = F.col("seed").bitwiseAND(0xFFFFFFFF)
    high = F.shiftright("seed", 32)
    probes = [
        (low + probe * high).bitwiseAND(n_bits - 1) for probe in range(_FILTER_PROBES)
    ]
    bits = seeds.select(F.explode(F.array(*probes)).alias("bit"))
    bitmap_words = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap.view(np.uint8)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that pass the Bloom filter, which may include false positives."""
    positions = np.arange(len(seeds))
    for probe in range(_FILTER_PROBES):
        bit = (seeds + probe * (seeds >> 32)) & (8 * len(bloom_filter) - 1)
        hit_indices = np.flatnonzero(
            bloom_filter[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        )
        positions = positions[hit_indices]
        seeds = seeds[hit_indices]
    return positions
