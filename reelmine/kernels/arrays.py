"""Small array helpers for the kernels."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    shifts = starts - (np.cumsum(lengths) - lengths)
    return range_indices, np.arange(len(range_indices)) + shifts[range_indices]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def batch_by_cost(costs: np.ndarray, size: int) -> list[slice]:
    """Group consecutive items into batches costing about `size`, without splitting any item."""
    starts = run_starts((np.cumsum(costs) - costs) // size).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(costs)])]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D numeric arrays as a header (count, dtypes, lengths) and 8-byte-aligned data."""
    header = [
        len(arrays),
        *(n for array in arrays for n in (ord(array.dtype.char), len(array))),
    ]
    parts = (array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)
    return b"".join([np.array(header, np.int64).tobytes(), *parts])


def unpack_arrays(packed: pa.Buffer | bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack_arrays` into zero-copy views."""
    (count,) = np.frombuffer(packed, np.int64, 1).tolist()
    arrays, offset = [], 8 + 16 * count
    for type_code, length in (
        np.frombuffer(packed, np.int64, 2 * count, 8).reshape(-1, 2).tolist()
    ):
        arrays.append(np.frombuffer(packed, chr(type_code), length, offset))
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
    return arrays


def compress(content: bytes) -> bytes:
    """Compress bytes with zstd and prefix the result with the uncompressed length."""
    return len(content).to_bytes(8) + pa.compress(content, "zstd", asbytes=True)


def decompress(compressed: pa.Buffer | bytes) -> pa.Buffer:
    """Decompress the output of `compress`."""
    return pa.decompress(compressed[8:], int.from_bytes(compressed[:8]), "zstd")


def flatten(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single array, in row order."""
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each row of a list column."""
    return np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in lists.chunks])


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return flatten(vectors).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def rebatch_to_tables(
    batches: Iterator[pa.RecordBatch], num_rows: int
) -> Iterator[pa.Table]:
    """Regroup a stream of batches into tables of `num_rows` rows; the last may be smaller."""
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        while len(buffered) >= num_rows:
            yield buffered.slice(0, num_rows)
            buffered = buffered.slice(num_rows)
    if buffered:
        yield buffered


def pack_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Group each batch's consecutive rows by `key`, collecting the other columns into lists."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        offsets = pa.array(np.append(0, runs.run_ends), pa.int32())
        value_batch = batch.drop_columns(key)
        lists = [
            pa.ListArray.from_arrays(offsets, column) for column in value_batch.columns
        ]
        yield pa.record_batch(
            [runs.values, *lists], names=[key, *value_batch.column_names]
        )
