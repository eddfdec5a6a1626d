"""Read and write token ids as flat binary files that can be memory-mapped for training.

A folder contains numbered shards, with documents sorted by ascending ``doc_id`` across shards. Each shard consists
of three headerless little-endian files:

- ``shard-N.tokens``: the token ids, as unsigned 16-bit integers, or 32-bit if the vocabulary requires it;
- ``shard-N.offsets``: the unsigned 64-bit token offset of each document, followed by the end offset of the last;
- ``shard-N.docs``: the signed 64-bit ``doc_id`` of each document.

The ``manifest`` Parquet table is written last. It records each shard's ``name``, ``dtype``, ``n_docs``, ``n_tokens``,
``n_unnamed`` (the number of leading documents with a null ``doc_id``) and ``base`` (the shard's global token offset).
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill import folders
from tallymill.llm.blocks import (
    sizes_to_offsets,
    build_list_array,
    prepare_workers,
    mark_run_starts,
    iter_text_blocks,
    flatten_lists,
)
from tallymill.llm.library_encoder import LibraryEncoder, library_encoder
from tallymill.llm.tables import select_texts
from tallymill.llm.vocabulary import read_tokenizer_json
from tallymill.session import get_shuffle_partitions
from tallymill.sinks.files import write_parquet

_SHARD_SCHEMA = "name string, dtype string, n_docs long, n_unnamed long, n_tokens long"

_IDS_PER_READ = 1 << 21
_MAX_OPEN_SHARDS = 64


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode each full text with the tokenizers library, append ``end_id``, and write shards to a new ``folder``.

    Returns the manifest. The folder must be accessible to Spark and PyArrow on every executor. A null or empty
    text encodes to just ``end_id``. Every row is a document: null ids sort first, and rows with the same id are
    ordered by text hash. An empty input produces no shards. Task retries are idempotent, and each file is renamed
    to its final name only once it is complete.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id must be from 0 to 2^31 - 1, not {end_id}")
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path, any_kind=True)
    )
    folders.require_path_absent(spark, folder)
    folders.create(spark, folder)
    folder_uri = folders.to_qualified_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches)
        if (first_block := next(blocks, None)) is not None:
            name = f"shard-{TaskContext.get().partitionId():08d}"
            entry = _write_shard(
                folder_uri,
                name,
                chain([first_block], blocks),
                library_encoder(broadcast_tokenizer.value),
                end_id,
            )
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("name")) - F.col("n_tokens")
    return write_parquet(shards.withColumn("base", base_offset), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the ids as unsigned 32-bit integers, regardless of the storage dtype.
    """
    prepare_workers(spark)
    folder_uri = folders.to_qualified_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(folder_uri, entry, with_ids)

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


class TokenFiles:
    """Random-access reader over all shards, for training: ``files[i]`` returns the token ids of document ``i``."""

    def __init__(self, folder: str) -> None:
        file_system, path = _resolve_path(folder, "manifest")
        manifest = (
            pq.read_table(path, filesystem=file_system).sort_by("name").to_pydict()
        )
        self.n_tokens = sum(manifest["n_tokens"])
        self._bases = np.array([*manifest["base"], self.n_tokens])
        self._first_documents = sizes_to_offsets(manifest["n_docs"])
        self._shard = lru_cache(_MAX_OPEN_SHARDS)(
            lambda i: Shard(folder, manifest["name"][i], manifest["dtype"][i])
        )

    def __len__(self) -> int:
        return int(self._first_documents[-1])

    def __getitem__(self, doc_index: int) -> np.ndarray:
        doc_index = range(len(self))[doc_index]
        shard_index = (
            int(np.searchsorted(self._first_documents, doc_index, "right")) - 1
        )
        return self._shard(shard_index)[doc_index - self._first_documents[shard_index]]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)`` as a training sequence, which may span documents and shards."""
        if not 0 <= start < end <= self.n_tokens:
            raise IndexError(f"{start} to {end} is no range within {self.n_tokens} ids")
        chunks = []
        for shard_index in range(
            np.searchsorted(self._bases, start, "right") - 1,
            np.searchsorted(self._bases, end),
        ):
            shard_start, shard_end = self._bases[shard_index : shard_index + 2]
            chunks.append(
                self._shard(shard_index).ids(
                    max(start, shard_start) - shard_start,
                    min(end, shard_end) - shard_start,
                )
            )
        return np.concatenate(chunks)


class Shard:
    """Random-access reader for a single shard: ``shard[i]`` returns the token ids of its document ``i``.

    Files on a mounted file system are memory-mapped; other file systems use range reads.
    """

    def __init__(self, folder: str, name: str, dtype: str) -> None:
        self._dtype = np.dtype(dtype)
        self._tokens = _open_input_file(folder, f"{name}.tokens")
        self.offsets = np.frombuffer(
            _open_input_file(folder, f"{name}.offsets").read_buffer(), "<u8"
        )
        self.doc_ids = np.frombuffer(
            _open_input_file(folder, f"{name}.docs").read_buffer(), "<i8"
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, doc_index: int) -> np.ndarray:
        doc_index = range(len(self))[doc_index]
        return self.ids(self.offsets[doc_index], self.offsets[doc_index + 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return this shard's token ids in ``[start, end)``, which may span documents."""
        self._tokens.seek(int(start) * self._dtype.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer(int(end - start) * self._dtype.itemsize),
            self._dtype,
        )


def _write_shard(
    folder: str,
    name: str,
    blocks: Iterable[pa.RecordBatch],
    encoder: LibraryEncoder,
    end_id: int,
) -> dict:
    dtype = "<u2" if max(encoder.highest_id, end_id) < 1 << 16 else "<u4"
    entry = {"name": name, "dtype": dtype, "n_docs": 0, "n_unnamed": 0, "n_tokens": 0}
    with (
        _open_atomic_output(folder, f"{name}.tokens") as tokens_file,
        _open_atomic_output(folder, f"{name}.offsets") as offsets_file,
        _open_atomic_output(folder, f"{name}.docs") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for block in blocks:
            ids, block_offsets = flatten_lists(encoder.encode(block["text"]))
            tokens_file.write(np.insert(ids.astype(dtype), block_offsets[1:], end_id))
            offsets_file.write(
                (entry["n_tokens"] + np.cumsum(np.diff(block_offsets) + 1)).astype(
                    "<u8"
                )
            )
            doc_ids_file.write(block["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            entry["n_docs"] += len(block)
            entry["n_unnamed"] += block["doc_id"].null_count
            entry["n_tokens"] += len(ids) + len(block)
    return entry


def _read_shard(folder: str, entry: dict, with_ids: bool) -> Iterator[pa.RecordBatch]:
    shard = Shard(folder, entry["name"], entry["dtype"])
    if (len(shard), shard.offsets[-1]) != (entry["n_docs"], entry["n_tokens"]):
        raise OSError(f"{entry['name']} in {folder} doesn't match the manifest")
    batch_starts = np.flatnonzero(mark_run_starts(shard.offsets[:-1] // _IDS_PER_READ))
    for start, end in zip(batch_starts, [*batch_starts[1:], len(shard)]):
        offsets = shard.offsets[start : end + 1].astype(np.int64)
        ids, batch_offsets = (
            shard.ids(offsets[0], offsets[-1]).astype("<u4"),
            offsets - offsets[0],
        )
        if len(ids) != batch_offsets[-1]:
            raise OSError(f"{entry['name']} in {folder} is cut short")
        columns = {
            "doc_id": pa.array(
                shard.doc_ids[start:end],
                mask=np.arange(start, end) < entry["n_unnamed"],
            ),
            "start": entry["base"] + offsets[:-1],
            "n_tokens": np.diff(batch_offsets),
            "ids_crc32": [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(ids, batch_offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = build_list_array(ids, batch_offsets).cast(
                pa.list_(pa.int32())
            )
        yield pa.record_batch(columns)


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(
        folder if ":/" in folder else os.path.abspath(folder)
    )
    return file_system, f"{path}/{name}"


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``name`` on success."""
    file_system, temp_path = _resolve_path(folder, f".{name}.{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, _resolve_path(folder, name)[1])
