"""Line similarity join kernels: prefix extraction, posting list filtering and verification."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from reelmine.kernels.arrays import (
    expand_ranges,
    flatten,
    list_lengths,
    rebatch_to_tables,
)
from reelmine.kernels.hashing import mix
from reelmine.llm.kernels.chunks import (
    to_binary_column,
    slice_by_weight,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_column,
    offsets_to_segment_ids,
    is_group_start,
    iter_text_chunks,
)
from reelmine.llm.kernels.sets import OrderedSets, reach
from reelmine.llm.kernels.words import HashSegments, Words, window_hashes

_ENTRY_DTYPE = np.dtype(
    [(name, np.int64) for name in ("token", "doc_id", "bits_low", "bits_high")]
    + [
        (name, np.int32)
        for name in ("variant", "line_no", "size", "position", "pages", "page")
    ]
)
# Batch sizes: rows and entries for packing, and entry pairs for filtering.
_PACKED_ROWS = 1 << 15
_PACKED_ENTRIES = 1 << 19
_BATCH_PAIRS = 1 << 16
_NO_PARTNER = np.iinfo(np.int64).max


def describe_lines(
    batches: Iterator[pa.RecordBatch],
    levels: Broadcast,
    first_frequent: int,
    threshold: Fraction,
) -> Iterator[pa.RecordBatch]:
    """Compute the size, fingerprint, parity bits and prefix of each non-blank line's word set.

    Each prefix is split into its leading `rare` tokens and its trailing `frequent` tokens.
    """
    for docs in iter_text_chunks(batches):
        words = Words.of(docs["text"], lower_case=True)
        line_offsets = words.line_bounds()
        first_lines = np.searchsorted(line_offsets, words.text_bounds)
        doc_idx = offsets_to_segment_ids(first_lines)
        hashes, offsets = words.runs(line_offsets)
        sets = OrderedSets.of(
            HashSegments(window_hashes(hashes, 1), offsets), levels.value
        )
        lines = pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "variant": docs["variant"].take(doc_idx),
                "line_no": (np.arange(len(doc_idx)) - first_lines[doc_idx]).astype(
                    np.int32
                ),
                "size": sets.sizes.astype(np.int32),
                **_parity_bits(sets),
                **_split_prefixes_by_frequency(
                    first_frequent, sets.prefixes(threshold)
                ),
                **sets.fingerprints(),
            }
        )
        yield lines.filter(sets.sizes > 0)


def pack_entries(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Explode each row's `tokens` into index entries and pack them into binary values by `bucket`.

    `position` refers to the row's first token. A packed entry costs Spark a few bytes, not a row.
    """
    for table in rebatch_to_tables(batches, _PACKED_ROWS):
        for row_slice in slice_by_weight(
            list_lengths(table["tokens"]), _PACKED_ENTRIES
        ):
            lines = table[row_slice]
            line_idx, position = expand_ranges(
                lines["position"].to_numpy(), list_lengths(lines["tokens"])
            )
            token = flatten(lines["tokens"])
            page = lines["page"].to_numpy()[line_idx]
            bucket = mix((token + page).view(np.uint64)) % buckets
            order = np.argsort(
                bucket.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            entries = np.zeros(len(lines), _ENTRY_DTYPE)
            for name in lines.drop_columns("tokens").column_names:
                entries[name] = lines[name].to_numpy()
            entries = entries.take(line_idx[order])
            entries["token"], entries["position"] = token[order], position[order]
            bucket_starts = np.flatnonzero(is_group_start(bucket[order]))
            packed = to_binary_column(entries, np.append(bucket_starts, len(entries)))
            yield pa.record_batch(
                {
                    "bucket": bucket[order[bucket_starts]].view(np.int64),
                    "entries": packed,
                }
            )


def filter_posting_lists(bucket: pa.Table, threshold: Fraction) -> pa.Table:
    """Keep entries that may match another in their posting list, each with its best candidate.

    The best candidate is the earlier line on the same page that passes all filters and has the
    smallest Hamming distance between parity bits. All entries of a multi-page list are kept,
    since they have not been compared with the other pages.
    """
    entries = get_bytes_and_offsets(bucket["entries"].combine_chunks())[0].view(
        _ENTRY_DTYPE
    )
    order = np.lexsort(
        (entries["page"].astype(np.int64) << 32 | entries["size"], entries["token"])
    )
    columns = {name: entries[name].copy()[order] for name in _ENTRY_DTYPE.names}
    is_candidate = columns["pages"] > 1
    best_match = np.full(len(entries), _NO_PARTNER)
    for left, right, distance in _iter_candidate_pairs(columns, threshold):
        is_candidate[left] = is_candidate[right] = True
        is_before = _comes_before(columns, left, right)
        earlier = np.where(is_before, left, right)
        later = np.where(is_before, right, left)
        np.minimum.at(best_match, later, distance * len(entries) + earlier)
    distance, match_idx = np.divmod(best_match[is_candidate], len(entries))
    result = {name: values[is_candidate] for name, values in columns.items()} | {
        "distance": distance
    }
    for name in ("doc_id", "variant", "line_no"):
        result[f"earlier_{name}"] = pa.array(
            columns[name][match_idx], mask=best_match[is_candidate] == _NO_PARTNER
        )
    return pa.table(result)


def verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Keep rows where `line` and `earlier_line` meet the Jaccard threshold; drop both columns."""
    numerator, denominator = threshold.as_integer_ratio()
    for pairs in batches:
        # As bytes, lines split only on ASCII whitespace and only A to Z are lowercased.
        word_sets = (
            (
                set(line.lower().split())
                for line in pairs[name].cast(pa.binary()).to_pylist()
            )
            for name in ("line", "earlier_line")
        )
        is_similar = [
            denominator * len(a & b) >= numerator * len(a | b)
            for a, b in zip(*word_sets)
        ]
        yield pairs.drop_columns(["line", "earlier_line"]).filter(
            pa.array(is_similar, pa.bool_())
        )


def _split_prefixes_by_frequency(
    first_frequent: int, prefixes: pa.ListArray
) -> dict[str, pa.ListArray]:
    tokens = prefixes.values.to_numpy()
    offsets = prefixes.offsets.to_numpy()
    is_rare = tokens < first_frequent
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    return {
        "rare": to_list_column(tokens[is_rare], rare_offsets),
        "frequent": to_list_column(tokens[~is_rare], offsets - rare_offsets),
    }


def _iter_candidate_pairs(
    columns: dict[str, np.ndarray], threshold: Fraction
) -> Iterator[tuple]:
    """Yield the pairs within each page that pass the length, positional and parity filters."""
    numerator, denominator = threshold.as_integer_ratio()
    size = columns["size"].astype(np.int64)
    low = columns["bits_low"]
    high = columns["bits_high"]
    max_match_size = reach(size, columns["position"], threshold)
    page_key = np.cumsum(is_group_start(columns["token"], columns["page"])) << 32
    starts = np.arange(1, len(size) + 1)
    ends = np.searchsorted(
        page_key + size, page_key + np.minimum(max_match_size, 2**31), "right"
    )
    counts = np.maximum(ends - starts, 0)
    for row_slice in slice_by_weight(counts, _BATCH_PAIRS):
        left, right = expand_ranges(starts[row_slice], counts[row_slice])
        left += row_slice.start
        passing = np.flatnonzero(max_match_size[right] >= size[left])
        left, right = left[passing], right[passing]
        distance = np.bitwise_count((low[left] ^ low[right]).view(np.uint64)).astype(
            np.int64
        )
        distance += np.bitwise_count((high[left] ^ high[right]).view(np.uint64))
        passing = distance * (denominator + numerator) <= (size[left] + size[right]) * (
            denominator - numerator
        )
        yield left[passing], right[passing], distance[passing]


def _comes_before(
    columns: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    is_before = np.zeros(len(left), bool)
    for name in ("line_no", "variant", "doc_id"):
        left_values = columns[name][left]
        right_values = columns[name][right]
        is_before = np.where(
            left_values == right_values, is_before, left_values < right_values
        )
    return is_before


def _parity_bits(sets: OrderedSets) -> dict[str, np.ndarray]:
    """Compute a 128-bit XOR bitmap per set, in which each token flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, 2020).
    """
    token_bits = np.uint64(1) << (sets.tokens & 63)
    in_high_half = (sets.tokens >> 6) & 1
    halves = {}
    for name, in_half in (("bits_low", 1 - in_high_half), ("bits_high", in_high_half)):
        prefix_xor = np.zeros(len(token_bits) + 1, np.uint64)
        np.bitwise_xor.accumulate(token_bits * in_half, out=prefix_xor[1:])
        halves[name] = (
            prefix_xor[sets.bounds[1:]] ^ prefix_xor[sets.bounds[:-1]]
        ).view(np.int64)
    return halves
