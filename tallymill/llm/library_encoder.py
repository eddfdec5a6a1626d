"""Batch text encoding with the tokenizers library."""

from __future__ import annotations

import codecs
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tallymill.llm.blocks import sizes_to_offsets, flatten_strings, build_list_array
from tallymill.llm.vocabulary import BYTE_ALPHABET, Encoder, Vocabulary, is_byte_level

_PRETOKENS_PER_CALL = 512


class LibraryEncoder:
    """Encodes text with any tokenizer the library supports, without added special tokens, truncation or padding.

    For byte-level BPE tokenizers, pre-tokens are deduplicated and each is encoded once, which is several times
    faster. Other tokenizers encode the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._by_pretoken = (
            Encoder(Vocabulary(definition), self._merge)
            if is_byte_level(definition)
            else None
        )
        if self._by_pretoken:
            self._tokenizer = Tokenizer(self._tokenizer.model)
            self._tokenizer.pre_tokenizer = CharDelimiterSplit(" ")

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        if self._by_pretoken:
            return self._by_pretoken.encode(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.large_list(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        """Encode a single text. A batch size of one limits the library to the task's own core."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _merge(self, pretokens: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_strings(pretokens)
        byte_level_text, _ = codecs.charmap_decode(data, "strict", BYTE_ALPHABET)
        words = list(
            map(
                byte_level_text.__getitem__,
                map(slice, offsets[:-1].tolist(), offsets[1:].tolist()),
            )
        )
        chunks = (
            " ".join(words[i : i + _PRETOKENS_PER_CALL])
            for i in range(0, len(words), _PRETOKENS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.int32)
        token_sizes = pc.binary_length(self._by_pretoken.vocabulary.tokens).to_numpy()
        return build_list_array(
            ids, np.searchsorted(sizes_to_offsets(token_sizes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> LibraryEncoder:
    """Return the per-process encoder for a tokenizer. The encoder and its cache are reused across tasks."""
    return LibraryEncoder(definition)
