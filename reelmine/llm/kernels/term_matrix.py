"""Kernels that build a sparse document-term matrix per shard using a corpus-wide dictionary."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.arrays import flatten, list_lengths, run_starts
from reelmine.llm.kernels.chunks import (
    lengths_to_offsets,
    to_list_column,
    segment_sums,
    slice_by_text_size,
)
from reelmine.llm.kernels.shards import ShardSize, dictionary_encode, build_record_batch
from reelmine.llm.kernels.words import Words

# Maps shard-local codes to term ids. Rows with a null shard map dictionary words instead.
TERM_ID_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "codes": pa.list_(pa.int32()),
        "words": pa.list_(pa.string()),
        "term_ids": pa.list_(pa.int64()),
    }
)

_PAGE_WORDS = 1 << 16
# Each matrix entry is packed into one sort key: the term id in this many low bits, the row above.
_TERM_BITS = 40


def build_encoded_schema(document_type: pa.DataType) -> pa.Schema:
    """Return the schema shared by encoded documents and vocabulary pages.

    Each document has one row of `codes`. A page holds the `words` whose codes start at `row`.
    """
    return pa.schema(
        {
            "shard": pa.int64(),
            "row": pa.int32(),
            "document": document_type,
            "codes": pa.binary(),
            "words": pa.list_(pa.string()),
        }
    )


def encode_shards(
    batches: Iterator[pa.RecordBatch], size: ShardSize
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each word as a *code*, its index in the shard's vocabulary."""
    for shard, docs in size.cut(batches):
        vocabulary, packed = _encode(docs["text"])
        schema = build_encoded_schema(docs["document"].type)
        yield build_record_batch(
            schema,
            shard=shard,
            row=np.arange(len(docs)),
            document=docs["document"],
            codes=packed,
        )
        page_starts = np.arange(0, len(vocabulary), _PAGE_WORDS)
        pages = to_list_column(vocabulary, np.append(page_starts, len(vocabulary)))
        yield build_record_batch(schema, shard=shard, row=page_starts, words=pages)


def deal_words(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the words of each vocabulary page into buckets for term id assignment."""
    for batch in batches:
        for shard, first_code, page in zip(
            batch["shard"], batch["row"], batch["words"]
        ):
            bucket_ids = (Words.of(page.values).hashes() % buckets).astype(np.int32)
            order = np.argsort(bucket_ids, kind="stable").astype(np.int32)
            starts = run_starts(bucket_ids[order])
            offsets = np.append(starts, len(order))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[starts]],
                    "shard": pa.repeat(shard, len(starts)),
                    "codes": to_list_column(order + first_code.as_py(), offsets),
                    "words": to_list_column(page.values.take(order), offsets),
                }
            )


def assign_term_ids(bucket_rows: pa.Table, buckets: int) -> pa.Table:
    """Assign globally unique term ids to one bucket's words in ascending order."""
    words, word_indices = dictionary_encode(
        chunk.flatten() for chunk in bucket_rows["words"].chunks
    )
    ranks = pc.rank(words).to_numpy().astype(np.int64) - 1
    term_ids = ranks * buckets + bucket_rows["bucket"][0].as_py()
    code_mappings = build_record_batch(
        TERM_ID_SCHEMA,
        shard=bucket_rows["shard"].combine_chunks(),
        codes=bucket_rows["codes"].combine_chunks(),
        term_ids=to_list_column(
            term_ids[word_indices],
            lengths_to_offsets(list_lengths(bucket_rows["codes"])),
        ),
    )
    page_offsets = np.append(np.arange(0, len(words), _PAGE_WORDS), len(words))
    dictionary = build_record_batch(
        TERM_ID_SCHEMA,
        words=to_list_column(words, page_offsets),
        term_ids=to_list_column(term_ids, page_offsets),
    )
    return pa.Table.from_batches([code_mappings, dictionary])


class SparseRows(NamedTuple):
    """One shard as a compressed sparse row (CSR) matrix, with term ids as column indices."""

    row_bounds: np.ndarray
    term_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, numbering: pa.Table) -> "SparseRows":
        """Map each document's codes to term ids and count them, processing rows in chunks."""
        packed = docs["codes"].take(pc.sort_indices(docs["row"])).combine_chunks()
        code_to_term_id = flatten(numbering["term_ids"])[
            np.argsort(flatten(numbering["codes"]))
        ]
        chunks = []
        for row_slice in slice_by_text_size(packed):
            codes = [
                _unpack(packed_doc) for packed_doc in packed[row_slice].to_pylist()
            ]
            row_keys = np.repeat(
                np.arange(len(codes)) << _TERM_BITS, list(map(len, codes))
            )
            entries, counts = np.unique_counts(
                row_keys | code_to_term_id[np.concatenate(codes)]
            )
            lengths = np.bincount(entries >> _TERM_BITS, minlength=len(codes))
            chunks.append(
                (lengths, entries & ((1 << _TERM_BITS) - 1), counts.astype(np.int32))
            )
        lengths, term_ids, counts = map(np.concatenate, zip(*chunks))
        return cls(lengths_to_offsets(lengths).astype(np.int32), term_ids, counts)


def list_shard(docs: pa.Table, numbering: pa.Table) -> pa.Table:
    """Return a single row with the `shard` id and its three CSR arrays."""
    arrays = SparseRows.of(docs, numbering)._asdict()
    columns = {
        name: to_list_column(values, np.array([0, len(values)]))
        for name, values in arrays.items()
    }
    return pa.table({"shard": docs["shard"][:1], **columns})


def measure_shard(docs: pa.Table, numbering: pa.Table) -> pa.Table:
    """Return the sum (`n_words`) and nonzero count (`n_distinct`) of each `row` in a shard."""
    matrix = SparseRows.of(docs, numbering)
    return pa.table(
        {
            "shard": docs["shard"],
            "row": np.arange(len(docs), dtype=np.int32),
            "n_words": segment_sums(matrix.counts, matrix.row_bounds),
            "n_distinct": np.diff(matrix.row_bounds).astype(np.int64),
        }
    )


def _encode(texts: pa.Array) -> tuple[pa.StringArray, list[bytes]]:
    lengths = np.zeros(len(texts), int)
    word_chunks = []
    for row_slice in slice_by_text_size(texts):
        words = Words.of(texts[row_slice])
        lengths[row_slice] = words.counts()
        word_chunks.append(words.strings())
    vocabulary, codes = dictionary_encode(word_chunks)
    return vocabulary, [
        _pack(doc_codes) for doc_codes in np.split(codes, np.cumsum(lengths)[:-1])
    ]


def _pack(codes: np.ndarray) -> bytes:
    """Byte-shuffle the codes, low bytes first, because runs of small high bytes compress well."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.ravel().view("<i4")
