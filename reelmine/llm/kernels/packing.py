"""Sequence packing: split documents into pieces and assign them by best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from reelmine.kernels.arrays import expand_ranges
from reelmine.llm.kernels.chunks import (
    to_binary_column,
    lengths_to_offsets,
    iter_text_chunks,
)
from reelmine.llm.kernels.encoding import Encoder


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Leaf r stores r if some sequence has exactly r free positions, and each internal node stores
    the maximum of its two children (Ding et al., 2024). Tree size depends only on the capacity.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence, or a new one; return (sequence, offset)."""
        if self._most_room[1] >= length:
            remaining = self._tightest(length)
            sequence = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, sequence = self._capacity, self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence)
            self._refresh(remaining - length)
        return sequence, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._with_room[remaining] else 0
        while node and self._most_room[node] != subtree_max:
            self._most_room[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most_room[node ^ 1])


def cut_pieces(
    batches: Iterator[pa.RecordBatch], model: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode and split each document so that all pieces but the first have `capacity` tokens."""
    encoder = Encoder(model.value)
    for docs in iter_text_chunks(batches):
        tokens = encoder.encode(docs["text"])
        ids = np.insert(tokens.ids, tokens.bounds[1:], end_id)
        lengths = np.diff(tokens.bounds) + 1
        full_pieces = (lengths - 1) // capacity
        first_length = (lengths - 1) % capacity + 1
        doc_idx, piece_idx = expand_ranges(np.zeros_like(lengths), full_pieces + 1)
        piece_lengths = np.where(piece_idx == 0, first_length[doc_idx], capacity)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": first_length[doc_idx] + piece_idx * capacity - piece_lengths,
                "length": piece_lengths,
                "token_ids": to_binary_column(ids, lengths_to_offsets(piece_lengths)),
            }
        )


def place_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Assign a `sequence` and an `offset` to each piece of one pool, in input order."""
    sequences = OpenSequences(capacity)
    for pieces in batches:
        assignments = [
            sequences.place(length) for length in pieces["length"].to_pylist()
        ]
        sequence, offset = np.array(assignments, np.int64).reshape(-1, 2).T
        yield pieces.append_column("sequence", sequence).append_column("offset", offset)
