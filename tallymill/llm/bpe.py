"""BPE encoding and decoding using an inverted index of pair positions.

Each task concatenates the distinct pre-tokens of its texts and indexes the positions of every symbol pair that
has a merge rule. It then processes the indexed ranks in ascending order, applies each merge at all its positions
at once, and indexes the resulting pairs by rank. No shuffle is required.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.blocks import (
    sizes_to_offsets,
    flatten_strings,
    build_list_array,
    map_blocks,
    prepare_workers,
    mark_run_starts,
    build_string_array,
)
from tallymill.llm.tables import select_texts
from tallymill.llm.vocabulary import Encoder, Vocabulary, read_tokenizer_json

# Marks a symbol that was merged into its predecessor, or a missing neighbour at a pre-token boundary.
_SENTINEL = -1


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, matching the tokenizers library's output.

    If ``decoded`` is set, a ``decoded`` column holds the ids decoded back to text. Special tokens are not added,
    but any that appear in a text are encoded to their ids. Null or empty texts have no ids. Each input row produces
    one output row, even if its ``doc_id`` is null or duplicated, and empty input produces no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def encode_block(block: pa.RecordBatch) -> list:
        encoder = indexed_encoder(definition.value)
        ids = encoder.encode(block["text"])
        return [
            block["doc_id"],
            ids,
            *([decode_ids(encoder.vocabulary, ids)] if decoded else []),
        ]

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_blocks(select_texts(docs), encode_block, schema)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    definition = encoded.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def decode_batches(batches):
        vocabulary = indexed_encoder(definition.value).vocabulary
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": decode_ids(vocabulary, batch["ids"]),
                }
            )

    ids_df = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = id_lists.flatten().fill_null(_SENTINEL).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    data, token_offsets = flatten_strings(
        vocabulary.tokens.take(valid_ids).fill_null(b"")
    )
    texts = build_string_array(
        data,
        token_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


@lru_cache(maxsize=1)
def indexed_encoder(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer. The encoder and its cache are reused across tasks."""
    vocabulary = Vocabulary(definition)
    return Encoder(vocabulary, MergeTable(vocabulary).merge)


class MergeTable:
    """Lookup table of a vocabulary's merge rules, keyed by token pair."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        left, right, merged = vocabulary.merges.T
        ranks = np.arange(len(merged))
        rank_by_token = np.full(len(vocabulary.tokens), _SENTINEL)
        rank_by_token[merged] = ranks
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "the tokenizer has a merge that ranks before one that makes its parts"
            )
        order = np.argsort(left << 32 | right)
        self._pairs = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _SENTINEL)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)

    def merge(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Apply the merge rules to each non-empty pre-token and return its token ids."""
        data, offsets = flatten_strings(pretokens)
        index = _PairIndex(self, self._vocabulary.byte_ids[data], offsets)
        while index.active_ranks:
            rank = heapq.heappop(index.active_ranks)
            index.apply(rank, *self._vocabulary.merges[rank].tolist())
        token_positions = np.flatnonzero(index.symbols != _SENTINEL)
        return build_list_array(
            index.symbols[token_positions], np.searchsorted(token_positions, offsets)
        )


class _PairIndex:
    """Doubly linked lists of symbols, with an index from each active rank to the positions where its pair was seen.

    Each array ends with a sentinel slot, so position -1 (a missing neighbour) is safe to index.
    """

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._table = table
        self.symbols = np.append(symbols, np.int32(_SENTINEL))
        self._next = np.arange(1, len(symbols) + 2)
        self._previous = np.arange(-1, len(symbols))
        self._next[offsets - 1] = self._previous[offsets] = _SENTINEL
        self._positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._file(np.arange(len(symbols)))

    def apply(self, rank: int, left: int, right: int, merged: int) -> None:
        """Merge all remaining occurrences of a pair and index the pairs formed by the new symbols."""
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _SENTINEL
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._file(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._table.ranks(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        mergeable = (ranks != _SENTINEL).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = mark_run_starts(ranks).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self.active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])
