"""Kernels for counting bigrams by class and scoring texts against a bigram model.

Each lowercased term is one token; long terms are split into a stem and a suffix so that rare word
forms share counts. Tokens are 32-bit hashes, and a `BOUNDARY` token delimits each text. A bigram
key stores its first token (the *context*) in the high 32 bits; a unigram key has zero there.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from reelmine.kernels.arrays import run_starts
from reelmine.kernels.bloom import might_contain
from reelmine.kernels.hashing import mix
from reelmine.llm.kernels.chunks import (
    lengths_to_offsets,
    to_list_column,
    segment_sums,
    slice_by_text_size,
)
from reelmine.llm.kernels.shards import ShardSize
from reelmine.llm.kernels.words import Words

BOUNDARY = 1
STEM_BYTES = 6
# A bigram's neighboring tokens (its *setting*) are hashed into a bitmap of this size per class.
SETTING_BITS = 32


class _Counts(NamedTuple):
    """Bigram keys with their total `count`, `toxic` count and `settings` bitmap."""

    key: np.ndarray
    count: np.ndarray
    toxic: np.ndarray
    settings: np.ndarray

    @classmethod
    def summed(cls, partials: Iterable["_Counts"]) -> "_Counts":
        """Merge partial counts into one row per bigram, sorted by key."""
        keys, *columns = (np.concatenate(column) for column in zip(*partials))
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        reducers = (np.add, np.add, np.bitwise_or)
        totals = (
            ufunc.reduceat(column[order], starts)
            for ufunc, column in zip(reducers, columns)
        )
        return cls(keys[order[starts]], *totals)

    @classmethod
    def from_bytes(cls, payload: pa.Buffer, length: int) -> "_Counts":
        planes = np.frombuffer(pa.decompress(payload, 32 * length, "zstd"), np.uint8)
        key_deltas, *rest = (
            planes.reshape(4, 8, -1).transpose(0, 2, 1).copy().view("<i8")[..., 0]
        )
        return cls(np.cumsum(key_deltas), *rest)

    def to_bytes(self) -> bytes:
        """Serialize using delta-encoded keys, byte shuffling and zstd.

        Most counts are 1 and sorted keys are close together, so the byte planes compress well.
        """
        columns = np.stack([np.diff(self.key, prepend=0), *self[1:]]).astype(
            "<i8", copy=False
        )
        planes = columns.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1)
        return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def count_bigrams(
    batches: Iterator[pa.RecordBatch], size: ShardSize, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count bigrams per shard and emit serialized partial `counts` for each hash `bucket`."""
    for _, docs in size.cut(batches):
        counts = _Counts.summed(
            _count_bigrams(docs[rows]) for rows in slice_by_text_size(docs["text"])
        )
        bucket = (mix(counts.key.view(np.uint64)) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, run_starts(bucket[order]))[1:]
        yield pa.record_batch(
            {
                "bucket": np.array([bucket[idx[0]] for idx in groups], np.int32),
                "length": [len(idx) for idx in groups],
                "counts": [
                    _Counts(*(col[idx] for col in counts)).to_bytes() for idx in groups
                ],
            }
        )


def add_up_bucket(parcels: pa.Table) -> pa.Table:
    """Aggregate one bucket's partial bigram counts across all shards."""
    partials = (
        _Counts.from_bytes(payload.as_buffer(), length.as_py())
        for payload, length in zip(parcels["counts"], parcels["length"])
    )
    return pa.Table.from_batches(
        pa.table(_Counts.summed(partials)._asdict()).to_batches(1 << 16)
    )


def spread_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each `key` to its Bloom filter hash."""
    for batch in batches:
        yield pa.record_batch(
            {"hash": mix(batch["key"].to_numpy().view(np.uint64)).view(np.int64)}
        )


def sum_model_entries(
    columns: Iterator[pa.Array],
    broadcast_entries: Broadcast,
    overflow_filter: Broadcast | None,
) -> Iterator[pa.StructArray]:
    """Compute each text's `n_tokens` and the `total` of its matches in `broadcast_entries`.

    `overflow_filter` is a Bloom filter of the entries that were not broadcast. Unmatched keys that
    pass it are returned as `missing`.
    """
    keys, values = broadcast_entries.value
    key_index, values = pd.Index(keys.view(np.uint64)), np.append(values, 0.0)

    def score_texts(texts: pa.Array) -> pa.StructArray:
        tokens, offsets = _tokenize(texts)
        lookup_keys = np.stack(
            [tokens, np.roll(tokens, 1) << 32 | tokens], axis=1
        ).ravel()
        positions = key_index.get_indexer(lookup_keys)
        is_missing = np.zeros(len(lookup_keys), bool)
        if overflow_filter:
            is_missing = (positions < 0) & might_contain(
                overflow_filter.value, mix(lookup_keys)
            )
        missing_offsets = lengths_to_offsets(segment_sums(is_missing, 2 * offsets))
        fields = {
            "n_tokens": np.diff(offsets),
            "total": np.add.reduceat(values[positions], 2 * offsets[:-1]),
            "missing": to_list_column(
                lookup_keys[is_missing].view(np.int64), missing_offsets
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    for texts in columns:
        yield pa.concat_arrays(
            [score_texts(texts[rows]) for rows in slice_by_text_size(texts)]
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens and per-text offsets. A text's trailing `BOUNDARY` also starts the next."""
    terms = Words.terms_of(pc.utf8_lower(texts))
    long_idx = np.flatnonzero(terms.ends - terms.starts > STEM_BYTES)
    stem_ends = terms.starts[long_idx] + STEM_BYTES
    starts = np.insert(terms.starts, long_idx + 1, stem_ends)
    ends = np.insert(terms.ends, long_idx, stem_ends)
    hashes, offsets = terms._replace(starts=starts, ends=ends).runs(terms.text_bounds)
    tokens = np.insert(np.maximum(hashes >> 32, BOUNDARY + 1), offsets[1:], BOUNDARY)
    return tokens, offsets + np.arange(len(offsets))


def _count_bigrams(docs: pa.RecordBatch) -> _Counts:
    tokens, offsets = _tokenize(docs["text"])
    contexts = np.roll(tokens, 1)
    preceding = np.roll(tokens, 2) * (contexts != BOUNDARY)
    following = np.roll(tokens, -1) * (tokens != BOUNDARY)
    is_toxic = np.repeat(
        docs["is_toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    toxic = is_toxic.astype(np.int64)
    neighbor_bits = (
        1
        << ((preceding + following) % SETTING_BITS).view(np.int64)
        + toxic * SETTING_BITS
    )
    keys = (contexts << 32 | tokens).view(np.int64)
    return _Counts.summed([_Counts(keys, np.ones_like(keys), toxic, neighbor_bits)])
