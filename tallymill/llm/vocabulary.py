"""Byte-level BPE tokenizer definitions: vocabulary, merge rules and pre-tokenization."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tallymill.llm.blocks import (
    flatten_strings,
    build_list_array,
    build_string_array,
    flatten_lists,
)
from tallymill.llm.words import CharacterClassifier, TokenizedTexts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size of each worker's LRU cache of token IDs. Holds about 300,000 typical pre-tokens.
CACHE_BYTES = 12 << 20

# Printable bytes map to themselves in a tokenizer file. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_ALPHABET = "".join(
    chr(b if b in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(256)
)

# English contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example per character class: letter, digit and symbol. A character that groups with none is whitespace.
_CLASS_EXAMPLES = "a1!"
_SPACE_CLASS = len(_CLASS_EXAMPLES)


def read_tokenizer_json(path: str | None = None, any_kind: bool = False) -> str:
    """Read a tokenizer file as a JSON string, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Raises :class:`ValueError` if the tokenizer is not plain byte-level BPE, unless ``any_kind`` is set.
    """
    tokenizer_json = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    if not (any_kind or is_byte_level(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def is_byte_level(tokenizer_json: str) -> bool:
    """Return whether a tokenizer applies only standard byte-level pre-tokenization and BPE merges."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and model["vocab"].keys() >= set(BYTE_ALPHABET)
    )


class Vocabulary:
    """Lookup tables parsed from a tokenizer's JSON definition.

    ``tokens`` maps token IDs to bytes, and ``byte_ids`` maps single bytes to token IDs. ``merges`` has one
    (left, right, merged) row of IDs per rank. ``special`` maps special tokens, which are never split, to their IDs.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        self.byte_ids = np.array([vocab[char] for char in BYTE_ALPHABET], np.int32)
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in self.special.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        self.tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._classes = CharacterClassifier(_character_class)

    def pretokenize(self, texts: pa.Array) -> TokenizedTexts:
        """Split ``texts`` into pre-tokens exactly as the tokenizers library does. Merges never span pre-tokens."""
        data, offsets = flatten_strings(texts)
        special_spans = self._special_spans(data, offsets)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[offsets] = boundary_mask[special_spans.ravel()] = True

        classes = self._classes.of_bytes(data)
        split_mask = boundary_mask.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        _split_off_last_spaces(split_mask, data, boundary_mask, classes == _SPACE_CLASS)
        _join_contractions(split_mask, data, boundary_mask)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False

        starts = np.flatnonzero(split_mask)
        return TokenizedTexts.of(
            build_string_array(data, starts), np.searchsorted(starts, offsets)
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        ranges = (
            zip(offsets[:-1], offsets[1:]) if self._special_pattern.search(data) else ()
        )
        spans = [
            match.span()
            for start, end in ranges
            for match in self._special_pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _character_class(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    matches = (
        len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
        for example in _CLASS_EXAMPLES
    )
    return next(
        (class_id for class_id, is_match in enumerate(matches) if is_match),
        _SPACE_CLASS,
    )


def _split_off_last_spaces(
    split_mask: np.ndarray,
    data: np.ndarray,
    boundary_mask: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching it to the word if it is a plain space."""
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~boundary_mask[1:-1])
    is_plain_space = data[last_spaces] == 0x20
    leading = last_spaces[is_plain_space]
    standalone = last_spaces[~is_plain_space]
    while (is_continuation_byte := data[standalone] & 0xC0 == 0x80).any():
        standalone -= is_continuation_byte
    split_mask[leading] = split_mask[standalone] = True
    split_mask[leading + 1] = False


def _join_contractions(
    split_mask: np.ndarray, data: np.ndarray, boundary_mask: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~boundary_mask[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True


class Encoder:
    """Encodes texts as token IDs, calling ``merge_fn`` only for pre-tokens missing from the cache.

    ``merge_fn`` takes an array of distinct pre-tokens and returns a list of 32-bit token IDs for each.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        merge_fn: Callable[[pa.Array], pa.Array],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self.vocabulary = vocabulary
        self._merge = merge_fn
        self._capacity = capacity
        schema = pa.schema(
            {"piece": pa.large_binary(), "ids": pa.large_list(pa.int32())}
        )
        special_rows = [
            {"piece": token, "ids": [token_id]}
            for token, token_id in vocabulary.special.items()
        ]
        self._special = pa.Table.from_pylist(special_rows, schema)
        self._recent = schema.empty_table()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs for each text."""
        pretokens = self.vocabulary.pretokenize(texts)
        ids, offsets = flatten_lists(
            self.encode_pretokens(pretokens.distinct).take(pretokens.codes)
        )
        return build_list_array(ids, offsets[pretokens.bounds])

    def encode_pretokens(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Return the token IDs for each pre-token. ``pretokens`` must not contain duplicates."""
        lookup = pa.concat_tables([self._special, self._recent])
        input_indices = pc.index_in(lookup["piece"], pretokens).fill_null(-1).to_numpy()
        row_indices = np.full(len(pretokens), -1)
        row_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_cache_miss = row_indices < 0
        row_indices[is_cache_miss] = len(lookup) + np.arange(is_cache_miss.sum())
        ids = pa.concat_arrays(
            [*lookup["ids"].chunks, self._merge(pretokens.filter(is_cache_miss))]
        ).take(row_indices)

        unused_entries = self._recent.filter(
            input_indices[len(self._special) :] < 0
        ).combine_chunks()
        self._remember(
            pa.concat_tables(
                [pa.table([pretokens, ids], lookup.schema.names), unused_entries]
            )
        )
        return ids

    def _remember(self, newest_first: pa.Table) -> None:
        n_bytes = pc.binary_length(newest_first["piece"])
        n_ids = pc.list_value_length(newest_first["ids"])
        cumulative_bytes = np.cumsum(n_bytes.to_numpy() + 4 * n_ids.to_numpy() + 16)
        self._recent = newest_first[: np.searchsorted(cumulative_bytes, self._capacity)]
