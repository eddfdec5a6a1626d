"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011).

Indexed rows are split into blocks, and each term's posting list stores its maximum weight per block. This gives
an upper bound on the score of any row in a block. A query visits blocks in descending order of upper bound and
terminates early once no block can beat its k-th best row. Queries are batched so that each step is vectorized.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallymill.llm.blocks import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)

_QUERY_TERMS_PER_BATCH = 4096
_MAX_BLOCKS_PER_STEP = 16


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has ``terms[bounds[i]:bounds[i + 1]]`` in ascending order, with positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            self.terms[indices], self.weights[indices], sizes_to_offsets(sizes)
        )


class BlockMaxIndex:
    """An inverted index with postings grouped by term and block. Pruning works best when similar rows are adjacent."""

    def __init__(self, rows: SparseRows, block_size: int = 64) -> None:
        self._block_size = block_size
        self._n_blocks = -(-rows.n_rows // block_size)
        block_ids, slots = np.divmod(offsets_to_segment_ids(rows.bounds), block_size)
        cell_keys = rows.terms.astype(np.int64) * self._n_blocks + block_ids
        order = np.argsort(cell_keys, kind="stable")
        starts = np.flatnonzero(mark_run_starts(cell_keys[order]))
        self._slots = slots[order]
        self._weights = rows.weights[order]
        self._cells = cell_keys[order][starts]
        self._cell_bounds = np.append(starts, len(order))
        self._cell_maxima = np.maximum.reduceat(self._weights, starts)

    def rows(self) -> SparseRows:
        """Reconstruct the indexed rows, omitting trailing empty rows."""
        terms, block_ids = np.divmod(
            self._cells[offsets_to_segment_ids(self._cell_bounds)], self._n_blocks
        )
        rows = block_ids * self._block_size + self._slots
        order = np.argsort(rows, kind="stable")
        return SparseRows(
            terms[order], self._weights[order], sizes_to_offsets(np.bincount(rows))
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their scores for each query, by descending score, then ascending row index.

        If fewer than ``k`` rows share a term with the query, the result is padded with row -1 and score 0.
        """
        rows = np.full((queries.n_rows, k), -1)
        scores = np.zeros((queries.n_rows, k))
        batch_starts = np.flatnonzero(
            mark_run_starts(queries.bounds[:-1] // _QUERY_TERMS_PER_BATCH)
        )
        for query_ids in np.split(np.arange(queries.n_rows), batch_starts[1:]):
            rows[query_ids], scores[query_ids] = self._search(
                queries.take(query_ids), k
            )
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = self._ceilings(queries)
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)
        rows = np.full((queries.n_rows, k), -1)
        scores = np.zeros((queries.n_rows, k))
        pos = 0
        while pos < self._n_blocks:
            wins_tie = (upper_bounds[:, pos] == scores[:, -1]) & (
                block_order[:, pos] * self._block_size < rows[:, -1]
            )
            active = np.flatnonzero((upper_bounds[:, pos] > scores[:, -1]) | wins_tie)
            if not len(active):
                break
            block_ids = block_order[
                active, pos : pos + min(pos + 1, _MAX_BLOCKS_PER_STEP)
            ]
            new_scores = self._score(
                queries.take(np.repeat(active, block_ids.shape[1])), block_ids.ravel()
            )
            new_rows = block_ids[:, :, None] * self._block_size + np.arange(
                self._block_size
            )
            all_scores = np.hstack(
                [scores[active], new_scores.reshape(len(active), -1)]
            )
            all_rows = np.hstack([rows[active], new_rows.reshape(len(active), -1)])
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            rows[active], scores[active] = (
                np.take_along_axis(a, top_k, axis=1) for a in (all_rows, all_scores)
            )
            pos += block_ids.shape[1]
        return rows, scores

    def _ceilings(self, queries: SparseRows) -> np.ndarray:
        """Compute the score upper bound for each query and block.

        Terms are summed in the same order as when scoring, so rounding can't push a bound below an actual score.
        """
        base_keys = queries.terms.astype(np.int64) * self._n_blocks
        starts = np.searchsorted(self._cells, base_keys)
        sizes = np.searchsorted(self._cells, base_keys + self._n_blocks) - starts
        cell_indices = concat_ranges(starts, sizes)
        bins = (
            np.repeat(
                offsets_to_segment_ids(queries.bounds) * self._n_blocks - base_keys,
                sizes,
            )
            + self._cells[cell_indices]
        )
        products = np.repeat(queries.weights, sizes) * self._cell_maxima[cell_indices]
        return np.bincount(bins, products, queries.n_rows * self._n_blocks).reshape(
            queries.n_rows, self._n_blocks
        )

    def _score(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Score each query ``i`` against all rows in block ``block_ids[i]``, returning a flat array."""
        query_ids = offsets_to_segment_ids(queries.bounds)
        cell_keys = (
            queries.terms.astype(np.int64) * self._n_blocks + block_ids[query_ids]
        )
        starts, ends = (
            self._cell_bounds[np.searchsorted(self._cells, cell_keys, side)]
            for side in ("left", "right")
        )
        postings = concat_ranges(starts, ends - starts)
        bins = (
            np.repeat(query_ids * self._block_size, ends - starts)
            + self._slots[postings]
        )
        products = np.repeat(queries.weights, ends - starts) * self._weights[postings]
        return np.bincount(bins, products, queries.n_rows * self._block_size)
