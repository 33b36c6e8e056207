"""Membership tests against a Bloom filter built by `reelmine.plans.bloom`.

A key's high bits select one 64-bit word and its low bits select a few bits within that word, so
each probe needs a single memory read (Putze, Sanders and Singler, 2007).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

BIT_SHIFTS, WORD_SHIFT = (0, 6, 12), 18


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test 64-bit keys for membership, with possible false positives but no false negatives."""
    keys = keys.view(np.uint64)
    word = words.take(((keys >> WORD_SHIFT) & (len(words) - 1)).view(np.int64))
    is_set = np.ones(len(keys), np.uint64)
    for shift in BIT_SHIFTS:
        is_set &= word >> ((keys >> shift) & 63)
    return is_set.astype(bool)


def estimate_false_positive_rate(words: np.ndarray) -> float:
    """Estimate the false positive rate from the filter's leading words."""
    return float(np.mean((np.bitwise_count(words[: 1 << 16]) / 64) ** len(BIT_SHIFTS)))


def mark_rows(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace `_key` with a `_passes` column holding the Bloom filter result for each row."""
    for batch in batches:
        passes = pa.array(might_contain(wanted.value, batch["_key"].to_numpy()))
        yield batch.drop_columns("_key").append_column("_passes", passes)


def sift_rows(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose `_key` passes the Bloom filter, and drop that column."""
    for batch in batches:
        yield batch.drop_columns("_key").filter(
            might_contain(wanted.value, batch["_key"].to_numpy())
        )
