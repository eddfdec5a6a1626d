"""Helpers for running NumPy code over a DataFrame's text column in blocks of a few megabytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.tables import sanitize_text
from tallymill.shipping import ship_package

# Target bytes of text per block. A task's intermediate arrays are a few dozen times this size.
BLOCK_BYTES = 2 << 20

# Approximate number of result rows a task buffers before combining, and maximum rows per combined output batch.
_COMBINE_BUFFER_ROWS = 1 << 20
_BATCH_ROWS = 1 << 16

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap Arrow batches at one block, unless a limit is already set.

    By default a batch has 10,000 texts, and the JVM and the worker would each hold two batches at a time.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``block_bytes`` of ``text`` each. Oversized texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            mark_run_starts((np.cumsum(sizes) - sizes) // block_bytes)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
    # The worker now idles while the JVM runs other stages. Without a trim, glibc would retain memory freed by NumPy.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    combine: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Apply ``func`` to each block of ``df`` (see :func:`iter_text_blocks`). It must return the columns of ``schema``.

    ``combine`` is an optional map-side combiner for narrow results: it receives the output of multiple blocks
    within a task and returns the pre-aggregated rows.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            pa.record_batch(list(func(block)), arrow_schema.names).cast(arrow_schema)
            for block in iter_text_blocks(batches)
        )
        if combine is None:
            return results
        return (
            batch
            for table in map(combine, _buffer_batches(results))
            for batch in table.to_batches(_BATCH_ROWS)
        )

    return df.mapInArrow(process_partition, spark_schema)


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _COMBINE_BUFFER_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter ``docs`` with a vectorized ``predicate`` on each document's full text, preserving all columns."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(block["text"])
            for block in iter_text_blocks([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    return docs.where(matches_predicate(sanitize_text()))


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying. Inverse of :func:`flatten_strings`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated numeric values and the offsets of ``lists``, which must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.LargeListArray:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.LargeListArray.from_arrays(offsets, values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of ``keys`` differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in ``mask``, splitting runs at ``offsets``."""
    boundaries = np.append(mark_run_starts(mask), True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return boundaries[:-1][mask[boundaries[:-1]]], boundaries[1:][mask[boundaries[:-1]]]
