"""Frequency-ordered token sets and the filter bounds used by exact set-similarity joins."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import expand_ranges
from reelmine.kernels.hashing import GOLDEN_GAMMA, mix
from reelmine.llm.kernels.chunks import (
    lengths_to_offsets,
    to_list_column,
    segment_sums,
    is_group_start,
    iter_text_chunks,
)
from reelmine.llm.kernels.words import HashSegments, shingles

# A token is encoded as its frequency level followed by this many bits of its hash.
HASH_BITS = 56
COUNTER_SLICES = 256


class OrderedSets(NamedTuple):
    """Contiguous segments of distinct tokens, each sorted ascending so the rarest comes first."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, segments: HashSegments, levels: np.ndarray | None = None
    ) -> "OrderedSets":
        """Sort each segment by frequency `levels` (if given), then by hash, and deduplicate it."""
        tokens = segments.hashes >> (64 - HASH_BITS)
        if levels is not None:
            tokens |= (
                levels[_hash_to_counter_index(segments.hashes, len(levels))].astype(
                    np.uint64
                )
                << HASH_BITS
            )
        for start, end in pairwise(segments.bounds.tolist()):
            tokens[start:end].sort()
        is_first = np.append(is_group_start(tokens), True)
        is_first[segments.bounds] = True
        unique_idx = np.flatnonzero(is_first)
        return cls(
            tokens[unique_idx[:-1]], np.searchsorted(unique_idx, segments.bounds)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Return two independent 64-bit hashes of each set."""
        return {
            "print_high": segment_sums(mix(self.tokens), self.bounds).view(np.int64),
            "print_low": segment_sums(
                mix(self.tokens + GOLDEN_GAMMA), self.bounds
            ).view(np.int64),
        }

    def prefixes(self, threshold: Fraction, extra: int = 0) -> pa.ListArray:
        """Return each set's rarest tokens; any match must share at least 1 + `extra` of them."""
        sizes = self.sizes
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        lengths = np.minimum(sizes, sizes - min_overlap + 1 + extra)
        _, positions = expand_ranges(self.bounds[:-1], lengths)
        return to_list_column(
            self.tokens[positions].view(np.int64), lengths_to_offsets(lengths)
        )


def count_shingles(
    batches: Iterator[pa.RecordBatch], width: int, counters: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's shingles in hashed counters and yield them as compressed slices."""
    counts = np.zeros(counters, np.uint32)
    for chunk in iter_text_chunks(batches):
        hashes = shingles(chunk["text"], width).hashes
        np.add.at(counts, _hash_to_counter_index(hashes, counters), np.uint32(1))
    slices = [
        pa.compress(part, "zstd", asbytes=True)
        for part in np.split(counts, COUNTER_SLICES)
    ]
    yield pa.record_batch({"slice": np.arange(COUNTER_SLICES), "counts": slices})


def add_counts(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts for each slice and quantize the totals to frequency levels."""
    length, totals = counters // COUNTER_SLICES, {}
    for batch in batches:
        for slice_id, compressed in zip(batch["slice"].to_pylist(), batch["counts"]):
            counts = np.frombuffer(
                pa.decompress(compressed.as_buffer(), 4 * length, "zstd"), np.uint32
            )
            totals[slice_id] = totals.get(slice_id, 0) + counts.astype(np.int64)
    for slice_id, total in totals.items():
        min_count = total.min()
        levels = quantize_counts(total - min_count).tobytes()
        yield pa.record_batch(
            {"slice": [slice_id], "floor": [min_count], "levels": [levels]}
        )


def quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to a log scale from 0 to 127, with three levels per doubling."""
    return np.minimum(3 * np.log2(1.0 + counts), 127).astype(np.uint8)


def _hash_to_counter_index(hashes: np.ndarray, counters: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(counters) >> 32).view(np.int64)


def reach(sizes: np.ndarray, positions: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum size of a matching set, given no shared tokens before each position.

    This is the length filter at position 0 and the positional filter at later positions.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = sizes.astype(np.int64)
    positions = positions.astype(np.int64)
    return (denominator * sizes - (denominator + numerator) * positions) // numerator
