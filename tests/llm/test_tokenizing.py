import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import bpe, queries
from tallymill.llm.blocks import iter_text_blocks
from tallymill.llm.library_encoder import library_encoder
from tallymill.llm.tables import load
from tallymill.llm.token_counts import count_tokens, whole_tokens
from tallymill.llm.token_files import (
    Shard,
    TokenFiles,
    read_token_files,
    write_token_files,
)
from tallymill.llm.vocabulary import (
    BYTE_ALPHABET,
    Encoder,
    Vocabulary,
    read_tokenizer_json,
)
from tests.llm.corpora import sort_rows, documents, make_edge_case_rows, sha256

FRAGMENTS = [
    *"ab sStvmd'  \n\t\r1.!é中  \x85\x1c😀́٣",
    "<|endoftext|>",
    "<|end",
    "'ll",
    "'re",
    "aaaa",
    "....",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    min_size=1,
    max_size=8,
)


@cache
def definition():
    return read_tokenizer_json()


@cache
def library():
    return Tokenizer.from_str(definition())


def reference_token_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


def write_tiny_tokenizer(directory, merges, **overrides):
    """Write a synthetic tokenizer file with single-byte tokens and the given merges, and return its path."""
    config = json.loads(definition()) | {"added_tokens": []} | overrides
    tokens = [*BYTE_ALPHABET, *(left + right for left, right in merges)]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (directory / "tiny.json").write_text(json.dumps(config))
    return str(directory / "tiny.json")


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(texts):
    encoder = bpe.indexed_encoder(definition())
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [reference_token_ids(text) for text in texts]
    assert library_encoder(definition()).encode(pa.array(texts)).equals(ids)
    assert bpe.decode_ids(encoder.vocabulary, ids).to_pylist() == texts


def test_pretoken_cache_eviction_does_not_change_ids():
    vocabulary = Vocabulary(definition())
    encoder = Encoder(vocabulary, bpe.MergeTable(vocabulary).merge, capacity=80)
    for text in [
        "one two three four five",
        "five six one",
        "<|endoftext|> two two",
        "one two three four five",
    ]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(text)
        ]


def test_text_blocks_contain_each_row_once_without_splitting():
    texts = ["", "abc", "x" * 50, "", "de", "fgh", "y" * 11]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(blocks, []) == texts and len(blocks) > 2


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), decoded=True)
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in rows
    )
    assert sort_rows(bpe.decode(encoded_df).collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_invalid_utf8_encodes_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert bpe.encode(docs_df).first().ids == reference_token_ids("a�b")


def test_decoding_invalid_ids_matches_reference(spark):
    partial_char_ids = reference_token_ids("😀")[:1]
    rows = [
        (1, partial_char_ids),
        (2, None),
        (3, [None, 10**6, -1, *reference_token_ids("ok")]),
    ]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert sort_rows(decoded_df.collect()) == [
        (1, library().decode(partial_char_ids)),
        (2, ""),
        (3, "ok"),
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    ]
    assert sort_rows(count_tokens(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_whole_tokens_excludes_entries_unreachable_by_merges(spark, tmp_path):
    path = write_tiny_tokenizer(tmp_path, [["b", "c"], ["a", "b"], ["ab", "c"]])
    reachable_tokens = whole_tokens(read_tokenizer_json(path)).to_pylist()
    assert b"ab" in reachable_tokens and b"abc" not in reachable_tokens
    counts_df = count_tokens(documents(spark, [(1, "abc"), (2, "ab")]), path)
    assert sort_rows(counts_df.collect()) == [(1, 3, 2), (2, 2, 1)]


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(
            write_tiny_tokenizer(tmp_path, [], normalizer={"type": "Lowercase"})
        )
    with pytest.raises(ValueError, match="ranks before"):
        bpe.MergeTable(
            Vocabulary(
                read_tokenizer_json(
                    write_tiny_tokenizer(tmp_path, [["ab", "c"], ["a", "b"]])
                )
            )
        )


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, many_partitions, end_id, dtype
):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "tokens of é"
    manifest = (
        write_token_files(documents(spark, rows), str(output_dir), end_id)
        .orderBy("name")
        .collect()
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        (doc_id, [*reference_token_ids(text), end_id]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in stored_rows
    )

    assert len(manifest) > 1 and {entry.dtype for entry in manifest} == {dtype}
    flat_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{entry.name}.tokens", dtype, "r")
            for entry in manifest
        ]
    )
    assert flat_ids.tolist() == [
        token_id for row in stored_rows for token_id in row.ids
    ]
    assert (
        Shard(str(output_dir), manifest[-1].name, dtype)[-1].tolist()
        == stored_rows[-1].ids
    )


def test_reads_documents_and_sequences_across_shards(spark, tmp_path, many_partitions):
    texts = [None, *(f"text number {n} " * (n % 4) for n in range(40))]
    output_dir = str(tmp_path / "tokens")
    assert (
        write_token_files(documents(spark, enumerate(texts)), output_dir, 0).count() > 2
    )
    files = TokenFiles(output_dir)
    expected = [[*reference_token_ids(text), 0] for text in texts]
    flat_ids = sum(expected, [])

    assert [ids.tolist() for ids in files] == expected and files[
        -1
    ].tolist() == expected[-1]
    assert files.ids(0, files.n_tokens).tolist() == flat_ids
    assert all(
        files.ids(offset, offset + 9).tolist() == flat_ids[offset : offset + 9]
        for offset in range(len(flat_ids) - 8)
    )
    with pytest.raises(IndexError):
        files.ids(5, len(flat_ids) + 1)


def test_token_files_support_any_hugging_face_tokenizer(spark, tmp_path):
    path = write_tiny_tokenizer(
        tmp_path, [["a", "b"]], normalizer={"type": "Lowercase"}
    )
    write_token_files(
        documents(spark, [(2, "ABab"), (1, None)]), str(tmp_path / "tokens"), 300, path
    )
    stored_df = read_token_files(spark, str(tmp_path / "tokens")).select(
        "doc_id", "start", "ids"
    )
    assert sort_rows(stored_df.collect()) == [(1, 0, [300]), (2, 1, [256, 256, 300])]


def test_token_files_reject_overwrite_and_detect_truncation(spark, tmp_path):
    docs_df = documents(spark, [(1, "some words")])
    output_dir = tmp_path / "tokens"
    (entry,) = write_token_files(docs_df, str(output_dir), 0).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), 0)
    (output_dir / f"{entry.name}.tokens").write_bytes(b"\x01\x00")
    with pytest.raises(Exception, match="cut short"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs_df = documents(spark, [])
    assert write_token_files(docs_df, str(tmp_path / "none"), 0).isEmpty()
    assert list(TokenFiles(str(tmp_path / "none"))) == []
    for result in (
        read_token_files(spark, str(tmp_path / "none")),
        count_tokens(docs_df),
        bpe.decode(bpe.encode(docs_df)),
    ):
        assert result.collect() == []


def test_queries_match_reference_on_stored_corpus(spark, stored_dir):
    texts = dict(
        load(spark, stored_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    ids_by_doc = {doc_id: reference_token_ids(text) for doc_id, text in texts.items()}
    digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert sort_rows(queries.bpe_round_trip(spark, stored_dir).collect()) == sort_rows(
        digests
    )
    counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert sort_rows(queries.token_counts(spark, stored_dir).collect()) == sort_rows(
        counts
    )
    offsets = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    index = [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert sort_rows(
        queries.token_file_index(spark, stored_dir).collect()
    ) == sort_rows(index)
