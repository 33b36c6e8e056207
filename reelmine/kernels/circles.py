"""Per-block label propagation for community detection on the user-movie rating graph.

Labels use the same message routing as the factors in `reelmine.kernels.least_squares`. Each
unsplit entity adopts the most frequent label among its neighbors (Raghavan, Albert and Kumara,
2007). Split entities span all communities, so they are unlabeled and excluded from voting.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.arrays import compress, decompress, run_starts
from reelmine.kernels.hashing import mix
from reelmine.kernels.least_squares import MESSAGES, Block

_NO_LABEL = -1


def first_labels(row: pa.Table, _: pa.Table) -> pa.Table:
    """Send an initial label for each unsplit entity; more ratings give a higher label."""
    block = Block.from_bytes(row["packed"][0])
    counts = block.own.counts
    hashes = mix(block.ids[: len(counts)].view(np.uint64)) >> 32
    return _build_label_messages(row, block, counts << 32 | hashes.view(np.int64))


def next_labels(row: pa.Table, messages: pa.Table) -> pa.Table:
    """Update a block's labels by majority vote and send them to its peers."""
    block = Block.from_bytes(row["packed"][0])
    return _build_label_messages(row, block, _select_majority_labels(block, messages))


def final_labels(row: pa.Table, messages: pa.Table) -> pa.Table:
    """Update a block's labels and return `entity_id, rating_count, label` for labeled entities."""
    block = Block.from_bytes(row["packed"][0])
    labels = _select_majority_labels(block, messages)
    columns = {"entity_id": block.ids[: len(labels)], "rating_count": block.own.counts}
    return pa.table({**columns, "label": labels}).filter(labels != _NO_LABEL)


def send_homes(row: pa.Table, moved: pa.Table) -> pa.Table:
    """Send each entity's id, new block assignment and split flag to the block's peers."""
    block = Block.from_bytes(row["packed"][0])
    is_split = np.arange(len(block.ids)) >= len(block.own.firsts)
    assignments = _get_assigned_blocks(row, block, moved) << 1 | is_split
    return _build_messages(row, block, np.column_stack([block.ids, assignments]))


def keep_homes(row: pa.Table, moved: pa.Table) -> pa.Table:
    """Store the new block assignments in the `sums` field of a self-addressed message."""
    block_ids = _get_assigned_blocks(row, Block.from_bytes(row["packed"][0]), moved)
    return pa.table(
        [row["block"], row["block"], [b""], [_encode_rows(block_ids)]], schema=MESSAGES
    )


def list_ratings(row: pa.Table, messages: pa.Table) -> pa.Table:
    """Return the ratings of a block's unsplit users with their new block assignments.

    `messages` holds this block's `keep_homes` output and the movie blocks' `send_homes` output.
    """
    block = Block.from_bytes(row["packed"][0])
    user_indices = _get_owner_indices(block)
    movie_ids, assignments = (
        _decode_messages(messages, "factors").reshape(-1, 2)[block.own.slots].T
    )
    return pa.table(
        {
            "user_id": block.ids[user_indices],
            "user_split": np.zeros(len(user_indices), bool),
            "user_block": _decode_messages(messages, "sums")[user_indices].astype(
                np.int32
            ),
            "movie_id": movie_ids,
            "movie_split": (assignments & 1).astype(bool),
            "movie_block": (assignments >> 1).astype(np.int32),
            "rating": block.own.ratings,
        }
    )


def list_members(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `id`, `split` flag and `block` of every entity in the given blocks."""
    for batch in blocks:
        for block_id, packed in zip(batch["block"], batch["packed"]):
            block = Block.from_bytes(packed)
            is_split = np.arange(len(block.ids)) >= len(block.own.firsts)
            block_ids = pa.repeat(block_id, len(block.ids))
            yield pa.record_batch(
                {"id": block.ids, "split": is_split, "block": block_ids}
            )


def _select_majority_labels(block: Block, messages: pa.Table) -> np.ndarray:
    """Return each unsplit entity's most frequent neighbor label; ties go to the highest label."""
    unique_labels, codes = np.unique(
        _decode_messages(messages, "factors"), return_inverse=True
    )
    votes = codes[block.own.slots]
    vote_keys = (_get_owner_indices(block) << 32 | votes)[
        unique_labels[votes] != _NO_LABEL
    ]
    vote_keys, vote_counts = np.unique(vote_keys, return_counts=True)
    starts = run_starts(vote_keys >> 32)
    top_votes = np.maximum.reduceat(
        vote_counts << 32 | vote_keys.astype(np.int32), starts
    )
    labels = np.full(len(block.own.firsts), _NO_LABEL)
    labels[vote_keys[starts] >> 32] = unique_labels[top_votes.astype(np.int32)]
    return labels


def _get_owner_indices(block: Block) -> np.ndarray:
    return np.repeat(np.arange(len(block.own.firsts)), block.own.counts)


def _get_assigned_blocks(row: pa.Table, block: Block, moved: pa.Table) -> np.ndarray:
    block_ids = moved["home"].take(pc.index_in(block.ids, moved["entity_id"]))
    return block_ids.fill_null(row["block"][0]).to_numpy().astype(np.int64)


def _build_label_messages(row: pa.Table, block: Block, labels: np.ndarray) -> pa.Table:
    split_labels = np.full(len(block.ids) - len(labels), _NO_LABEL)
    return _build_messages(row, block, np.append(labels, split_labels))


def _build_messages(row: pa.Table, block: Block, values: np.ndarray) -> pa.Table:
    payloads = [
        _encode_rows(chunk) for chunk in np.split(values[block.sent], block.sent_cuts)
    ]
    sources = pa.repeat(row["block"][0], len(payloads))
    return pa.table(
        [block.peers, sources, payloads, [b""] * len(payloads)], schema=MESSAGES
    )


def _decode_messages(messages: pa.Table, column: str) -> np.ndarray:
    payloads = filter(None, messages.sort_by("source")[column].to_pylist())
    return np.concatenate([np.empty(0, np.int64), *map(_decode_rows, payloads)])


def _encode_rows(rows: np.ndarray) -> bytes:
    """Transpose rows into byte planes and compress them, since most byte positions are constant."""
    if not len(rows):
        return b""
    planes = rows.reshape(len(rows), -1).view(np.uint8).T
    return bytes([len(planes)]) + compress(planes.tobytes())


def _decode_rows(content: bytes) -> np.ndarray:
    planes = np.frombuffer(decompress(content[1:]), np.uint8).reshape(content[0], -1)
    return np.frombuffer(planes.T.tobytes(), np.int64)
