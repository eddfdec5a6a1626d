"""Token counting with a fast path for pre-tokens that encode to a single token.

Most pre-tokens in ordinary text are vocabulary entries. That alone doesn't guarantee a single token, since the
BPE merges may split them differently, so each entry is verified before the job starts. Tasks count each verified
pre-token as one token and run BPE only on the rest. There is no shuffle, and per-text token ids are never built.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.blocks import sizes_to_offsets, map_blocks
from tallymill.llm.bpe import indexed_encoder
from tallymill.llm.tables import select_texts
from tallymill.llm.vocabulary import read_tokenizer_json


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, matching the tokenizers library.

    No special tokens are added, but one that appears in a text counts as one token. A null or empty text has zero
    bytes and tokens. Returns exactly one row per input row, even if its ``doc_id`` is null or duplicated.
    """
    definition = read_tokenizer_json(tokenizer_path)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(definition))
    )

    def count_block_tokens(block: pa.RecordBatch) -> list:
        encoder = indexed_encoder(broadcast_tokenizer.value[0])
        single_tokens = broadcast_tokenizer.value[1]
        pretokens = encoder.vocabulary.pretokenize(block["text"])
        needs_encoding = ~pc.is_in(pretokens.distinct, single_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pretokens.distinct), np.int64)
        counts[needs_encoding] = pc.list_value_length(
            encoder.encode_pretokens(pretokens.distinct.filter(needs_encoding))
        ).to_numpy()
        totals = np.diff(sizes_to_offsets(counts[pretokens.codes])[pretokens.bounds])
        return [block["doc_id"], pc.binary_length(block["text"]), totals]

    return map_blocks(
        select_texts(docs),
        count_block_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


@lru_cache(maxsize=1)
def whole_tokens(definition: str) -> pa.Array:
    """Return the vocabulary entries that encode to a single token in isolation."""
    encoder = indexed_encoder(definition)
    entries = pc.unique(encoder.vocabulary.tokens)
    entries = entries.filter(pc.not_equal(entries, b""))
    return entries.filter(
        pc.equal(pc.list_value_length(encoder.encode_pretokens(entries)), 1)
    )
