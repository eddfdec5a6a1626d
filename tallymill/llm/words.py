"""Word tokenization for blocks of texts, and hashing of words and n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.blocks import flatten_strings, build_string_array

# An odd 64-bit multiplier (the golden ratio), and the shifts and multipliers of the SplitMix64 finalizer.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

_UNCLASSIFIED = 255


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, in text order."""
        distinct = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


class CharacterClassifier:
    """Labels UTF-8 bytes with their character class, calling ``classify`` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        self._known = np.full(0x110000, _UNCLASSIFIED, np.uint8)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._known[code_points] == _UNCLASSIFIED]
        ):
            self._known[code_point] = self._classify(chr(code_point))
        classes[non_ascii_indices] = self._known[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return classes


_WORD_CHARACTERS = CharacterClassifier(
    lambda character: unicodedata.category(character)[0] in "LMN"
)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the tokens."""
    data, offsets = flatten_strings(texts)
    return _tokenize_by_mask(data, offsets, is_not_space(data))


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Extract runs of Unicode letters, marks and digits as lowercase words."""
    data, offsets = flatten_strings(texts)
    cased = _tokenize_by_mask(data, offsets, _WORD_CHARACTERS.of_bytes(data).view(bool))
    lowercased = TokenizedTexts.of(pc.utf8_lower(cased.distinct), cased.bounds)
    return TokenizedTexts(
        lowercased.distinct, lowercased.codes[cased.codes], cased.bounds
    )


def _tokenize_by_mask(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> TokenizedTexts:
    prev_in_word = np.zeros(len(data) + 1, bool)
    prev_in_word[1:] = mask
    prev_in_word[offsets] = False
    is_start = mask & ~prev_in_word[:-1]
    word_bytes = data[mask]
    words = build_string_array(
        word_bytes,
        np.append(np.flatnonzero(is_start[mask]), len(word_bytes)),
        pa.large_string(),
    )
    return TokenizedTexts.of(words, np.searchsorted(np.flatnonzero(is_start), offsets))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on all input bits."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Return a position-independent rolling hash of each short span ``hashes[start:start + size]``."""
    powers = np.cumprod(np.full(len(hashes), HASH_MULTIPLIER))
    inverse_powers = np.cumprod(
        np.full(len(hashes), np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64)))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )
