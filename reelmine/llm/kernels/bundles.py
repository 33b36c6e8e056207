"""Shingle similarity join kernels: set signatures, inverted index probes and pair verification."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from reelmine.kernels.arrays import expand_ranges, from_matrix
from reelmine.kernels.clustering import label_connected_components
from reelmine.kernels.hashing import mix
from reelmine.kernels.search import LocalGraph
from reelmine.llm.kernels.chunks import (
    to_binary_column,
    slice_by_weight,
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    segment_sums,
    is_group_start,
    iter_text_chunks,
    align_batches_to_groups,
)
from reelmine.llm.kernels.sets import OrderedSets
from reelmine.llm.kernels.words import shingles

# MinHash values per LSH key, and LSH keys (`family_keys`) per set.
_KEY_HASHES, _KEYS = 4, 8
# Block probes per batch, and shingle columns per matrix multiplication.
_BATCH_PROBES, _BATCH_COLUMNS = 1 << 12, 1 << 11


class Bundle(NamedTuple):
    """A group of similar shingle sets, delta-encoded against one member, the pivot."""

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    change_bounds: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "Bundle":
        """Build a bundle using the medoid (the member closest to all others) as the pivot."""
        data, byte_offsets = get_bytes_and_offsets(members.field("shingles"))
        tokens = data.view(np.int64)
        offsets = byte_offsets // 8
        sets, pivot, deltas = np.split(tokens, offsets[1:-1]), tokens, [tokens[:0]]
        if len(sets) > 1:
            _, inverse, counts = np.unique(
                tokens, return_inverse=True, return_counts=True
            )
            pivot = sets[
                segment_sums(2 * counts[inverse] - len(sets), offsets).argmax()
            ]
            deltas = [_symmetric_difference(member, pivot) for member in sets]
        return cls(
            members.field("set_id").to_numpy(),
            members.field("copies").to_numpy(),
            np.diff(offsets),
            pivot,
            np.concatenate(deltas),
            lengths_to_offsets([len(delta) for delta in deltas]),
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Bundle":
        values = np.frombuffer(payload, np.int64)
        lengths, content = np.split(values, [len(cls._fields)])
        return cls(*np.split(content, np.cumsum(lengths)[:-1]))

    def to_bytes(self) -> bytes:
        return np.concatenate([[len(field) for field in self], *self]).tobytes()


def describe_sets(
    batches: Iterator[pa.RecordBatch],
    width: int,
    levels: Broadcast,
    threshold: Fraction,
    extra: int,
) -> Iterator[pa.RecordBatch]:
    """Compute the size, fingerprint, LSH keys and prefix of each document's shingle set."""
    for docs in iter_text_chunks(batches):
        sets = OrderedSets.of(shingles(docs["text"], width), levels.value)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "variant": docs["variant"],
                "size": sets.sizes,
                **sets.fingerprints(),
                "family_keys": from_matrix(_compute_lsh_keys(sets)),
                "prefix": sets.prefixes(threshold, extra),
            }
        )


def whole_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with a binary column of its sorted, distinct `shingles`."""
    for docs in iter_text_chunks(batches):
        sets = OrderedSets.of(shingles(docs["text"], width))
        yield docs.drop_columns("text").append_column(
            "shingles", to_binary_column(*sets)
        )


def probe_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the candidate bundle pairs in each posting list that pass length and position filters.

    Postings must be sorted by `token, cell, size` and descending `reach` (ascending position).
    Postings of equal size form a block. Each probe visits only blocks whose set size is within its
    `reach`, binary searches each for the first posting that fails the position filter, and skips
    the rest of that block.
    """
    for postings in align_batches_to_groups(batches, ["token", "cell"]):
        token, cell, side, bundle, size, max_match_size = (
            postings[name].to_numpy()
            for name in ("token", "cell", "side", "bundle", "size", "reach")
        )
        max_match_size = np.minimum(max_match_size, 2**31)
        list_keys = np.cumsum(is_group_start(token, cell)) << 32
        is_block_start = is_group_start(list_keys, size)
        block_ids = np.cumsum(is_block_start) - 1
        block_starts = np.flatnonzero(is_block_start)
        position_keys = (block_ids << 32) - max_match_size
        size_keys = (list_keys + size)[block_starts]
        n_blocks = (
            np.searchsorted(size_keys, list_keys + max_match_size, "right") - block_ids
        )
        has_next = np.append(list_keys[1:] == list_keys[:-1], False)
        probes = np.flatnonzero(has_next & (n_blocks > 0))
        for rows in slice_by_weight(n_blocks[probes], _BATCH_PROBES):
            range_ids, blocks = expand_ranges(
                block_ids[probes[rows]], n_blocks[probes[rows]]
            )
            probe_idx = probes[rows][range_ids]
            starts = np.maximum(block_starts[blocks], probe_idx + 1)
            ends = np.searchsorted(
                position_keys, (blocks << 32) - size[probe_idx], "right"
            )
            range_ids, match_idx = expand_ranges(starts, np.maximum(ends - starts, 0))
            query_idx = probe_idx[range_ids]
            candidates = pa.table(
                {
                    "left": np.minimum(bundle[query_idx], bundle[match_idx]),
                    "right": np.maximum(bundle[query_idx], bundle[match_idx]),
                    "size": size[match_idx],
                }
            ).filter(side[query_idx] + side[match_idx] == 0)
            yield from candidates.to_batches()


def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each bundle's `members` as a pivot and per-member deltas."""
    for batch in batches:
        payloads = [
            Bundle.of(members.values).to_bytes() for members in batch["members"]
        ]
        yield pa.record_batch(
            {"bundle": batch["bundle"], "sets": pa.array(payloads, pa.binary())}
        )


def link_bundles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Find pairs that meet the Jaccard threshold across or within bundles, and aggregate per set.

    For each matched set, `links` counts its matching documents in that comparison and `anchor` is a
    set in the same component. The anchor edges give the same connected components as all pairs.
    """
    numer, denom = threshold.as_integer_ratio()
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for left_sets, right_sets in zip(batch["left_sets"], batch["right_sets"]):
            left = Bundle.from_bytes(left_sets.as_py())
            right = (
                Bundle.from_bytes(right_sets.as_py()) if right_sets.is_valid else left
            )
            size_sums = left.sizes[:, None] + right.sizes
            is_match = _pairwise_hamming_distances(left, right) * (
                denom + numer
            ) <= size_sums * (denom - numer)
            src, dst = np.nonzero(np.triu(is_match, 1) if right is left else is_match)
            if len(src):
                results.append(_aggregate_links(left, right, src, dst))
        yield pa.record_batch(
            list(np.hstack(results)), names=["set_id", "anchor", "links"]
        )


def _pairwise_hamming_distances(left: Bundle, right: Bundle) -> np.ndarray:
    """Return the symmetric difference size for every pair of left and right sets.

    Only the two pivots are compared in full. Member distances are derived from the pivot distance:
    each delta shingle adds one, or subtracts one if the pivots differ in that shingle. A shingle in
    both members' deltas cancels out.
    """
    pivot_diff = (
        left.pivot[:0]
        if right is left
        else _symmetric_difference(left.pivot, right.pivot)
    )

    def delta_signs(deltas: np.ndarray) -> np.ndarray:
        in_diff = np.searchsorted(pivot_diff, deltas, "right") - np.searchsorted(
            pivot_diff, deltas
        )
        return 1 - 2 * in_diff

    left_pivot_dists = len(pivot_diff) + segment_sums(
        delta_signs(right.changes), right.change_bounds
    )
    distances = (
        left_pivot_dists
        + segment_sums(delta_signs(left.changes), left.change_bounds)[:, None]
    )
    if right is left:
        changed, counts = np.unique(left.changes, return_counts=True)
        common = changed[counts > 1]
    else:
        common = np.intersect1d(left.changes, right.changes)
    for start in range(0, len(common), _BATCH_COLUMNS):
        columns = common[start : start + _BATCH_COLUMNS]
        signed = _build_delta_matrix(left, columns) * delta_signs(columns).astype(
            np.float32
        )
        distances -= 2 * (signed @ _build_delta_matrix(right, columns).T).astype(
            np.int64
        )
    return distances


def _build_delta_matrix(bundle: Bundle, columns: np.ndarray) -> np.ndarray:
    """Build an indicator matrix of member deltas over the sorted shingles in `columns`."""
    in_range = np.flatnonzero(
        (bundle.changes >= columns[0]) & (bundle.changes <= columns[-1])
    )
    column_idx = np.searchsorted(columns, bundle.changes[in_range])
    is_match = columns[column_idx] == bundle.changes[in_range]
    member_idx = np.searchsorted(bundle.change_bounds, in_range[is_match], "right") - 1
    matrix = np.zeros((len(bundle.sizes), len(columns)), np.float32)
    matrix[member_idx, column_idx[is_match]] = 1
    return matrix


def _aggregate_links(
    left: Bundle, right: Bundle, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Aggregate the edges from members `src` to `dst` into the rows `set_id, anchor, links`."""
    set_ids, doc_counts = left.set_ids, left.copies
    if right is not left:
        dst = dst + len(set_ids)
        set_ids = np.append(set_ids, right.set_ids)
        doc_counts = np.append(doc_counts, right.copies)
    link_counts = np.zeros(len(set_ids), np.int64)
    np.add.at(link_counts, np.append(src, dst), doc_counts[np.append(dst, src)])
    anchors = set_ids[label_connected_components(LocalGraph(set_ids, src, dst))]
    return np.stack([set_ids, anchors, link_counts])[:, link_counts > 0]


def _symmetric_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the symmetric difference of two sorted sets by merging them."""
    merged = np.sort(np.append(left, right), kind="stable")
    is_first = is_group_start(merged)
    return merged[is_first & np.append(is_first[1:], True)]


def _compute_lsh_keys(sets: OrderedSets) -> np.ndarray:
    """Compute MinHash LSH keys that near-duplicates likely share. They only affect bundling."""
    n_bins = _KEYS * _KEY_HASHES
    sentinel = np.iinfo(np.uint64).max
    minhashes = np.full((len(sets.sizes), n_bins), sentinel)
    bin_idx = offsets_to_segment_ids(sets.bounds) * n_bins + (
        sets.tokens % n_bins
    ).view(np.int64)
    np.minimum.at(minhashes.ravel(), bin_idx, sets.tokens << 8)
    minhashes = np.where(
        minhashes == sentinel, minhashes.min(axis=1, keepdims=True), minhashes
    )
    salted = mix(minhashes + np.arange(n_bins, dtype=np.uint64))
    return salted.reshape(-1, _KEYS, _KEY_HASHES).sum(axis=2).view(np.int64)
