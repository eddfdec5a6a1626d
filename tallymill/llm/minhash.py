"""Near-duplicate detection with MinHash: one-permutation hashing, optimal densification and LSH banding.

Each shingle is hashed once. The hash range is split into bins, and the signature holds the minimum hash of each.
An empty bin copies the first non-empty bin in its own random probe order (Shrivastava, 2017). Documents that
match on a whole band share a bucket, and :mod:`~tallymill.llm.linking` verifies candidates on the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import linking
from tallymill.llm.blocks import (
    sizes_to_offsets,
    build_list_array,
    map_blocks,
    offsets_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    flatten_lists,
)
from tallymill.llm.tables import KEY_TYPE, select_keyed_texts
from tallymill.llm.words import mix_hashes, split_on_whitespace, hash_spans

_ITEMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class MinHash:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle yields one
    shingle; a null text or one without words yields none and is never linked. Texts are never truncated.
    Each input row produces one output row, and rows with the same ``doc_id`` are compared by their own texts.
    Rows with a null id are kept and never linked. Empty input produces empty output.

    A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands: by default 3 in 10 million
    at 0.85 and 6 in 100,000 at 0.8. Pairs below the threshold are never directly linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_items: int = linking.TILE_ITEMS

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (minimum connected id) and ``kept`` (true for that id)."""
        return self._classes(docs).select(
            "key.doc_id", F.col("size").alias("n_shingles"), "component_id", "kept"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each component, with all columns. Duplicate rows are kept once."""
        return linking.keep_representatives(docs, self._classes(docs))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        counts = np.maximum(n_words - self.shingle_words + 1, np.minimum(n_words, 1))
        widths = np.repeat(np.minimum(n_words, self.shingle_words), counts)
        shingles = hash_spans(
            words.hashes(), concat_ranges(words.bounds[:-1], counts), widths
        )
        offsets = sizes_to_offsets(counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        distinct_indices = np.flatnonzero(
            mark_run_starts(offsets_to_segment_ids(offsets), shingles)
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute ``bands * band_rows`` min-hashes per set from :meth:`shingle_sets`. Empty sets get a row of zeros."""
        n_bins = self.bands * self.band_rows
        doc_indices = offsets_to_segment_ids(offsets)
        bins = ((shingles >> 32) * n_bins >> 32).astype(np.int64)
        is_bin_min = mark_run_starts(doc_indices, bins)
        min_hashes = np.zeros((len(offsets) - 1, n_bins), np.uint64)
        filled = np.zeros(min_hashes.shape, bool)
        min_hashes[doc_indices[is_bin_min], bins[is_bin_min]] = shingles[is_bin_min]
        filled[doc_indices[is_bin_min], bins[is_bin_min]] = True

        doc_indices, empty_bins = np.nonzero(
            ~filled & filled.any(axis=1, keepdims=True)
        )
        probe_orders = (
            mix_hashes(np.arange(1, n_bins**2 + 1, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .argsort(axis=0)
        )
        for probes in probe_orders:
            found = filled[doc_indices, probes[empty_bins]]
            min_hashes[doc_indices[found], empty_bins[found]] = min_hashes[
                doc_indices[found], probes[empty_bins[found]]
            ]
            doc_indices = doc_indices[~found]
            empty_bins = empty_bins[~found]
        return min_hashes

    def _classes(self, docs: DataFrame) -> DataFrame:
        texts = select_keyed_texts(docs)
        schema = f"key {KEY_TYPE}, size long, digest binary, buckets array<long>"

        def load_sets(nodes: DataFrame) -> DataFrame:
            node_texts = linking.rows_of_nodes(texts, nodes)
            return map_blocks(
                node_texts,
                self._sets,
                f"{node_texts.drop('text').schema.toDDL()}, items array<long>",
            )

        threshold = linking.as_threshold(self.threshold)
        sketches = map_blocks(texts, self._sketches, schema)
        return linking.link_sets(
            sketches, load_sets, _link_tiles, threshold, self.tile_items
        )

    def _sketches(self, batch: pa.RecordBatch) -> list:
        shingles, offsets = self.shingle_sets(batch["text"])
        buckets = mix_hashes(np.arange(1, self.bands + 1, dtype=np.uint64))
        for band_row in np.split(
            self.signatures(shingles, offsets), self.band_rows, axis=1
        ):
            buckets = mix_hashes(buckets + band_row)
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
            mix_hashes(shingles)
        )
        digests = [pair.tobytes() for pair in np.diff(prefix_sums[offsets], axis=0)]
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.view(np.int64).ravel(), self.bands
        )
        return [batch["key"], np.diff(offsets), digests, bucket_lists]

    def _sets(self, batch: pa.RecordBatch) -> list:
        shingles, offsets = self.shingle_sets(batch["text"])
        return [
            *batch.drop_columns("text").columns,
            build_list_array(shingles.view(np.int64), offsets),
        ]


def _link_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        items, offsets = flatten_lists(tile["items"].combine_chunks())
        sizes = np.diff(offsets)
        is_probe = tile["probe"].to_numpy()
        is_match = linking.meets_threshold(
            _overlaps(items, offsets, is_probe), sizes[is_probe, None], sizes, threshold
        )
        component_ids, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        probe_indices, match_indices = np.nonzero(is_match)
        roots = component_ids[
            _find_component_roots(
                len(component_ids),
                component_indices[is_probe][probe_indices],
                component_indices[match_indices],
            )
        ]
        return pa.table(
            {
                "a": component_ids[roots != component_ids],
                "b": roots[roots != component_ids],
            }
        )

    return tiles.groupBy("tile").applyInArrow(link_tile, "a long, b long")


def _overlaps(
    items: np.ndarray, offsets: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each probe with every other set by multiplying binary incidence matrices."""
    set_indices = offsets_to_segment_ids(offsets)
    codes = pa.array(items).dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(codes) > 1) & (
        np.bincount(codes, is_probe[set_indices]) > 0
    )
    set_indices = set_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((is_probe.sum(), len(is_probe)), np.int64)
    for chunk_start in range(0, is_shared.sum(), _ITEMS_PER_PRODUCT):
        in_chunk = (columns >= chunk_start) & (
            columns < chunk_start + _ITEMS_PER_PRODUCT
        )
        incidence = np.zeros(
            (len(is_probe), min(_ITEMS_PER_PRODUCT, is_shared.sum() - chunk_start)),
            np.float32,
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlaps += (incidence[is_probe] @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node to its component's minimum node, so a tile emits a forest instead of all its edges."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
