"""Helpers for processing Arrow batches with NumPy inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.session import add_library_to_worker_path

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 256 * 1024


def coalesce_text(column: str | Column) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library importable on the workers first."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        func, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, converting them to Python objects in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 1024).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes=SLICE_BYTES,
):
    """Create an Arrow UDF that applies `func` to slices of whole texts. `func` must return one value per text."""
    add_library_to_worker_path(spark)

    def apply_in_slices(texts):
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in slice_bounds(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def slice_bounds(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges with at most `max_bytes` of string or binary data. An oversized row gets its own range."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield start, end
        start = end


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into the row ranges that `slice_bounds` yields for `column`."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], max_bytes):
            yield batch[start:end]


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer column `key`."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings or binaries, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each position of a byte array, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from offsets and bytes. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
