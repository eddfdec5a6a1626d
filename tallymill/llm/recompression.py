"""Select anchors for sliding windows by recompressing word sequences.

Run and pair compression alternate (Jeż, 2016): each run of one symbol is replaced by a new symbol, then symbols
are split into left and right sets and each adjacent left-right pair is replaced by a new symbol. A new symbol's name
is a hash of its parts, and one bit of the name determines its side, so all tasks agree without a shared dictionary.
Identical substrings therefore get identical symbols, except near their boundaries, where adjacent words matter.

To track these boundary effects exactly, each symbol stores its context: the range of words read by all decisions
that produced it. Symbols whose context lies inside a window depend only on that window's words, and the
highest-ranked one is the window's anchor. Identical windows have identical anchors regardless of position.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tallymill.llm.blocks import mark_run_starts
from tallymill.llm.words import HASH_MULTIPLIER, mix_hashes

# Symbols spanning this fraction of a window are long enough to be rare. Beyond that, prefer a narrower context
# to a longer symbol, because it fits in more windows.
_ANCHOR_LEVEL_THRESHOLD = 0.2

_INDEX_MASK = np.uint64((1 << 32) - 1)


class Symbols(NamedTuple):
    """Symbols that each span the words in ``[start, end)`` and depend on the context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(field[indices] for field in self))


def find_window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor index and the array of symbol names that those indices refer to.

    Adjacent windows usually share an anchor. Texts can be concatenated, since a window's anchor never depends on
    words outside it.
    """
    if len(word_hashes) < window_size:
        return np.zeros(0, np.int64), word_hashes
    # The first and last symbols lack a neighbour. Pad both ends to keep them out of all windows.
    word_hashes = np.pad(word_hashes, 1)
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    levels = [symbols]
    for round_number in range(math.ceil(math.log(window_size, 4 / 3))):
        symbols, runs = _compress_runs(symbols, word_hashes)
        symbols, pairs = _compress_pairs(symbols, round_number)
        levels += [
            merged.take(np.flatnonzero(merged.high - merged.low <= window_size))
            for merged in (runs, pairs)
        ]
    candidates = Symbols(*map(np.concatenate, zip(*levels)))
    return (
        _select_anchor_symbols(candidates, len(word_hashes), window_size)[1:-1],
        candidates.name,
    )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Apply one round of run compression. Return the compressed sequence and the newly created symbols."""
    name, start, end, low, high = symbols
    low, high = low.copy(), high.copy()
    # One extra word usually distinguishes a symbol from its neighbour. Otherwise, add the neighbour's full context.
    low[1:], high[:-1] = np.minimum(low[1:], start[1:] - 1), np.maximum(
        high[:-1], end[:-1] + 1
    )
    first_words = word_hashes[start]
    last_words = word_hashes[end - 1]
    depends_on_right = np.flatnonzero(first_words[:-1] == first_words[1:])
    depends_on_left = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    for indices, neighbours in (
        (depends_on_right, depends_on_right + 1),
        (depends_on_left, depends_on_left - 1),
    ):
        low[indices] = np.minimum(low[indices], symbols.low[neighbours])
        high[indices] = np.maximum(high[indices], symbols.high[neighbours])

    is_run_start = mark_run_starts(name)
    result = Symbols(name, start, end, low, high).take(np.flatnonzero(is_run_start))
    repeat_indices = np.flatnonzero(~is_run_start)
    run_ids = repeat_indices - np.arange(len(repeat_indices)) - 1
    np.minimum.at(result.low, run_ids, low[repeat_indices])
    np.maximum.at(result.high, run_ids, high[repeat_indices])
    np.maximum.at(result.end, run_ids, end[repeat_indices])
    unique_run_ids, repeat_counts = np.unique(run_ids, return_counts=True)
    result.name[unique_run_ids] = mix_hashes(
        result.name[unique_run_ids] * HASH_MULTIPLIER + repeat_counts.astype(np.uint64)
    )
    return result, result.take(unique_run_ids)


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    """Apply one round of pair compression. Return the compressed sequence and the newly created symbols."""
    name, start, end, low, high = symbols
    is_left = name & np.uint64(1 << round_number) != 0
    neighbours = np.clip(np.arange(-1, len(name) - 1) + 2 * is_left, 0, len(name) - 1)
    result = Symbols(
        name.copy(),
        start,
        end.copy(),
        np.minimum(low, low[neighbours]),
        np.maximum(high, high[neighbours]),
    )
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    pair_ends = np.flatnonzero(is_pair_end)
    result.name[pair_ends - 1] = mix_hashes(
        name[pair_ends - 1] * HASH_MULTIPLIER + name[pair_ends]
    )
    result.end[pair_ends - 1] = end[pair_ends]
    return result.take(np.flatnonzero(~is_pair_end)), result.take(pair_ends - 1)


def _select_anchor_symbols(
    symbols: Symbols, n_words: int, window_size: int
) -> np.ndarray:
    """Return the index of the highest-priority symbol whose context fits inside each window.

    The first ``n_words`` symbols are the words. Ties break by earliest level, then position, so identical windows agree.
    """
    context_width = symbols.high - symbols.low
    length_score = np.minimum(
        symbols.end - symbols.start,
        min(255, math.ceil(window_size * _ANCHOR_LEVEL_THRESHOLD)),
    ).astype(np.uint64)
    context_score = (255 - np.minimum(context_width, 255)).astype(np.uint64)
    tiebreaker = _INDEX_MASK - np.arange(len(context_width), dtype=np.uint64)
    priority = (
        length_score << 56 | context_score << 48 | symbols.name >> 48 << 32 | tiebreaker
    )

    max_priority = priority[:n_words]
    for width in range(2, window_size + 1):
        max_priority = np.maximum(max_priority[:-1], max_priority[1:])
        indices = np.flatnonzero(context_width == width)
        np.maximum.at(max_priority, symbols.low[indices], priority[indices])
    return (_INDEX_MASK - (max_priority & _INDEX_MASK)).astype(np.int64)
