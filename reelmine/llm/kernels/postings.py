"""Build posting lists for a shard of documents and score bundles of items against them.

Within a shard, a document is identified by its *slot*: its index when sorted by document id.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from reelmine.kernels.arrays import expand_ranges
from reelmine.kernels.bloom import might_contain
from reelmine.llm.kernels.chunks import (
    to_binary_column,
    slice_by_weight,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    iter_text_chunks,
    slice_by_text_size,
)
from reelmine.llm.kernels.shards import ShardSize, dictionary_encode, build_record_batch
from reelmine.llm.kernels.words import Words

# One row per term in a shard. An extra metadata row with a null term stores the shard's `doc_ids`,
# the document lengths in `counts`, and the number of non-empty documents in `holders`.
POSTING_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "holders": pa.int64(),
        "slots": pa.binary(),
        "counts": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "total_length": pa.int64(),
    }
)
ACCUMULATOR_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bundle": pa.int32(),
        "item_id": pa.int64(),
        "slots": pa.binary(),
        "scores": pa.binary(),
    }
)

# Number of score contributions accumulated per batch.
_BATCH_POSTINGS = 1 << 18


class TermSaturation(NamedTuple):
    """BM25 saturation: maps term frequency to a fraction of the term's weight, in millionths."""

    documents: int
    total_length: int
    k1_tenths: int
    b_percent: int

    def shares(
        self, term_freqs: np.ndarray, slots: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's saturated frequency. Length * corpus size may overflow 64 bits."""
        unique_lengths, inverse = np.unique(lengths, return_inverse=True)
        scaled_lengths = (
            unique_lengths.astype(object)
            * (self.b_percent * self.documents)
            // self.total_length
        )
        length_norms = (
            self.k1_tenths
            * (100 - self.b_percent + scaled_lengths.astype(np.int64))[inverse]
        )
        term_freqs = term_freqs.astype(np.int64)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms[slots])


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a row per `term` in each item's text, with the `hash` used to filter document terms."""
    for items in iter_text_chunks(batches):
        terms = Words.terms_of(items["text"])
        item_ids = items["item_id"].take(
            np.repeat(np.arange(len(items)), terms.counts())
        )
        hashes = terms.hashes().view(np.int64)
        yield pa.record_batch(
            {"item_id": item_ids, "term": terms.strings(), "hash": hashes}
        )


def index_shards(
    batches: Iterator[pa.RecordBatch], size: ShardSize, wanted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's `POSTING_SCHEMA` rows, applying the `wanted` Bloom filter if given."""
    for shard, docs in size.cut(batches):
        docs = docs.sort_by("doc_id")
        lengths = np.zeros(len(docs), np.int32)
        indexed_counts = np.zeros(len(docs), int)
        term_chunks = []
        for rows in slice_by_text_size(docs["text"]):
            terms = Words.terms_of(docs["text"][rows])
            lengths[rows] = terms.counts()
            terms = (
                terms.only(might_contain(wanted.value, terms.hashes()))
                if wanted
                else terms
            )
            indexed_counts[rows] = terms.counts()
            term_chunks.append(terms.strings())
        yield build_record_batch(
            POSTING_SCHEMA,
            shard=shard,
            holders=int(np.count_nonzero(lengths)),
            counts=[lengths.tobytes()],
            doc_ids=pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            total_length=int(lengths.sum()),
        )

        vocabulary, term_ids = dictionary_encode(term_chunks)
        keys = term_ids.astype(np.int64) << 32 | np.repeat(
            np.arange(len(docs)), indexed_counts
        )
        keys, term_freqs = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys >> 32, np.arange(len(vocabulary) + 1))
        yield build_record_batch(
            POSTING_SCHEMA,
            shard=shard,
            term=vocabulary,
            holders=np.diff(offsets),
            slots=to_binary_column(keys.astype(np.int32), offsets),
            counts=to_binary_column(term_freqs.astype(np.int32), offsets),
        )


def pass_on(lists: pa.Table, carried: pa.Table, saturation: TermSaturation) -> pa.Table:
    """Add one term partition's scores to a bundle and return the nonzero accumulators."""
    item_ids, scores = _accumulate_scores(lists, carried, saturation)
    items, slots = np.nonzero(scores)
    offsets = np.searchsorted(items, np.arange(len(item_ids) + 1))
    accumulators = build_record_batch(
        ACCUMULATOR_SCHEMA,
        shard=lists["shard"][0].as_py(),
        bundle=lists["bundle"][0].as_py(),
        item_id=item_ids,
        slots=to_binary_column(slots.astype(np.int32), offsets),
        scores=to_binary_column(scores[items, slots], offsets),
    )
    return pa.table(accumulators)


def select_best(
    lists: pa.Table, carried: pa.Table, saturation: TermSaturation, k: int
) -> pa.Table:
    """Add the last term partition's scores and return the shard's top `k` documents per item."""
    item_ids, scores = _accumulate_scores(lists, carried, saturation)
    kth_idx = max(scores.shape[1] - k, 0)
    min_scores = np.partition(scores, kth_idx, axis=1)[:, [kth_idx]]
    items, slots = np.nonzero(scores >= np.maximum(min_scores, 1))
    slots = slots[np.lexsort((-scores[items, slots], items))]
    is_top_k = np.arange(len(items)) - np.searchsorted(items, items) < k
    items, slots = items[is_top_k], slots[is_top_k]
    doc_ids = pc.list_flatten(lists["doc_ids"]).take(slots)
    top_k = {
        "item_id": item_ids.take(items),
        "doc_id": doc_ids,
        "score": scores[items, slots],
    }
    return pa.table(top_k)


def _accumulate_scores(
    lists: pa.Table, carried: pa.Table, saturation: TermSaturation
) -> tuple[pa.Array, np.ndarray]:
    """Return a bundle's item ids and their accumulated scores as an item-by-slot matrix."""
    lengths, _ = _decode_numeric_column(
        lists.filter(lists["weight"].is_null())["counts"], np.int32
    )
    lists = lists.filter(lists["weight"].is_valid())
    items_by_term = lists["item_ids"].combine_chunks()
    item_ids = pa.chunked_array(
        [items_by_term.flatten(), *carried["item_id"].chunks]
    ).unique()
    scores = np.zeros((len(item_ids), len(lengths)), np.int64)

    slots, offsets = _decode_numeric_column(carried["slots"], np.int32)
    items = pc.index_in(carried["item_id"], item_ids).to_numpy()
    scores[items[offsets_to_segment_ids(offsets)], slots] = _decode_numeric_column(
        carried["scores"], np.int64
    )[0]

    (slots, offsets), (term_freqs, _) = (
        _decode_numeric_column(lists[name], np.int32) for name in ("slots", "counts")
    )
    weights = np.repeat(lists["weight"].to_numpy(), np.diff(offsets))
    contributions = weights * saturation.shares(term_freqs, slots, lengths)
    term_idx = pc.list_parent_indices(items_by_term).to_numpy()
    row_offsets = pc.index_in(items_by_term.flatten(), item_ids).to_numpy().astype(
        int
    ) * len(lengths)
    starts = offsets[term_idx]
    sizes = np.diff(offsets)[term_idx]
    for chunk in slice_by_weight(sizes, _BATCH_POSTINGS):
        pair_idx, posting_idx = expand_ranges(starts[chunk], sizes[chunk])
        np.add.at(
            scores.ravel(),
            row_offsets[chunk][pair_idx] + slots[posting_idx],
            contributions[posting_idx],
        )
    return item_ids, scores


def _decode_numeric_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
