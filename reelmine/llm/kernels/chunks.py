"""Utilities for splitting Arrow batches into size-bounded chunks and building list columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of about this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column holding the raw bytes of each array segment."""
    offset_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, pa.py_buffer(data)]
    )


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = column.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total weight of at most `limit`; an oversized row gets its own."""
    cum_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_weights, cum_weights[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_size(
    texts: pa.Array, limit: int = CHUNK_BYTES, least: int = 64
) -> Iterator[slice]:
    """Split a column into slices of at most `limit` bytes, counting `least` or more per text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_weight(np.maximum(sizes, least), limit)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `limit` bytes of `text`, or one oversized row."""
    for batch in batches:
        for rows in slice_by_text_size(batch["text"], limit):
            yield batch[rows]


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with equal keys are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(
            is_group_start(*(batch[key].to_numpy() for key in keys))
        )[-1]
        pending = [batch[last_start:]]
        if last_start:
            yield batch[:last_start]
    yield from pending
