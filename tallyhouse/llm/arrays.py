"""Helpers for ragged arrays: many short lists stored as one flat values array plus start offsets."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start`` to ``start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans; an empty list sums to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each list in place and return a mask of the first occurrence of each distinct value per list."""
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = mark_run_starts(values)
    is_first[offsets[offsets < len(values)]] = True
    return is_first


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as a single binary value, which Spark can transfer without per-element processing."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. Nulls are treated as empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples, converting ``chunk_size`` rows at a time to bound memory use."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                ]
            )


def iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(itertools.islice(rows, batch_size)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    """Yield slices of consecutive rows within both limits; a row larger than ``max_size`` gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end
