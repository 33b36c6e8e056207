"""Per-block kernels for one level of a multi-source BFS that computes only distances.

Each vertex has a bitset with one bit per search. Blocks and mirrors are as in `block_search`.
"""

from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import (
    expand_ranges,
    pack_arrays,
    run_starts,
    unpack_arrays,
)
from reelmine.kernels.block_search import EdgeBlock

MESSAGE_SCHEMA = pa.schema(
    {"target": pa.int32(), "kind": pa.int32(), "content": pa.binary()}
)


class MessageKind(IntEnum):
    """The type of per-vertex payload that a message carries to its target block."""

    OFFERED = 0  # searches that have reached one of the vertex's neighbors
    MIRRORED = (
        1  # searches that have just reached a vertex mirrored by the target block
    )
    SEEN = 2  # all searches that have visited the vertex
    TOTAL = 3  # sum of the depths at which the vertex was visited


def build_initial_messages(roots: pa.Table, words: int) -> pa.Table:
    """Start a search at each root `id` of one `block`, using `place` as its 1-based bit index."""
    word, bit = np.divmod(roots["place"].to_numpy() - 1, 64)
    bits = np.zeros((words, len(roots)), np.uint64)
    bits[word, np.arange(len(roots))] = np.uint64(1) << bit.astype(np.uint64)
    rows = _build_messages(
        MessageKind.OFFERED, roots["block"].to_numpy(), roots["id"].to_numpy(), bits
    )
    return pa.Table.from_pylist(list(rows), MESSAGE_SCHEMA)


def advance(row: pa.Table, messages: pa.Table, words: int, depth: int) -> pa.Table:
    """Compute the block's BFS frontier at `depth` and return the messages for the next level."""
    if not len(messages):
        return MESSAGE_SCHEMA.empty_table()
    block = EdgeBlock(*unpack_arrays(row["packed"][0].as_buffer()))
    state = [
        np.zeros((width, len(block.ids)), np.uint64)
        for width in (words, words, words, 1)
    ]
    for kind, content in zip(messages["kind"].to_pylist(), messages["content"]):
        ids, values = unpack_arrays(content.as_buffer())
        state[kind][:, block.ids.searchsorted(ids)] |= values.reshape(-1, len(ids))
    incoming, mirrored, visited, totals = state

    frontier = (incoming | _propagate_bits(block, mirrored)) & ~visited
    visited |= frontier
    totals += depth * np.bitwise_count(frontier).sum(axis=0, dtype=np.uint64)
    outgoing = _propagate_bits(block, frontier) & ~(visited | mirrored)

    rows = []
    for kind, values in (
        (MessageKind.OFFERED, outgoing),
        (MessageKind.SEEN, visited),
        (MessageKind.TOTAL, totals),
    ):
        idx = np.flatnonzero(values.any(axis=0))
        rows += _build_messages(kind, block.homes[idx], block.ids[idx], values[:, idx])
    offsets = block.route_bounds
    idx, routes = expand_ranges(offsets[:-1], np.diff(offsets) * frontier.any(axis=0))
    rows += _build_messages(
        MessageKind.MIRRORED, block.routes[routes], block.ids[idx], frontier[:, idx]
    )
    return pa.Table.from_pylist(rows, MESSAGE_SCHEMA)


def list_totals(messages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack `TOTAL` messages into `id, total` rows."""
    for batch in messages:
        for content in batch["content"]:
            ids, totals = unpack_arrays(content.as_buffer())
            yield pa.record_batch({"id": ids, "total": totals.astype(np.int64)})


def _propagate_bits(block: EdgeBlock, bits: np.ndarray) -> np.ndarray:
    """Return, for each vertex, the bitwise OR of its neighbors' bitsets within the block."""
    arcs = np.flatnonzero(bits.any(axis=0)[block.heads])
    tails = np.repeat(np.arange(len(block.ids)), np.diff(block.arc_bounds))[arcs]
    starts = run_starts(tails)
    heads = block.heads[arcs].astype(np.intp)
    result = np.zeros_like(bits)
    result[:, tails[starts]] = [
        np.bitwise_or.reduceat(word.take(heads), starts) for word in bits
    ]
    return result


def _build_messages(
    kind: MessageKind, targets: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> Iterator[dict]:
    """Yield one message per target, containing its vertex ids and their columns of `values`."""
    order = np.argsort(targets, kind="stable")
    for indices in np.split(order, run_starts(targets[order]))[1:]:
        content = pack_arrays(ids[indices], values[:, indices].ravel())
        yield {
            "target": int(targets[indices[0]]),
            "kind": int(kind),
            "content": content,
        }
