"""Per-block kernels for a half step of alternating least squares (ALS).

A block holds a partition of the users or of the movies and solves for their factors. It exchanges
one message with each peer: a block on the opposite side with which it shares a rating. For an
*unsplit* entity, the block stores all ratings and receives the corresponding opposite-side factors.
A *split* entity has too many ratings for that, so the block receives partial sums over them
instead. Both payloads are ordered by id, so messages do not need to include the ids.

Most entities have fewer ratings than the model has factors. Their systems are solved in dual form,
with one unknown per rating, so the cost is linear in the rank rather than cubic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.arrays import (
    compress,
    decompress,
    flatten,
    from_matrix,
    pack_arrays,
    run_starts,
    rebatch_to_tables,
    unpack_arrays,
)
from reelmine.kernels.hashing import GOLDEN_GAMMA, mix
from reelmine.kernels.parcels import pack_columns, unpack_columns

MESSAGES = pa.schema(
    {
        "target": pa.int32(),
        "source": pa.int32(),
        "factors": pa.binary(),
        "sums": pa.binary(),
    }
)

# Maximum factor components gathered per batch, unless a single entity needs more.
_GATHERED = 1 << 18
# Ratings partitioned into blocks per batch; large enough for the payloads to compress well.
_DEALT = 1 << 21
_DOUBLE = np.dtype([("low", "V7"), ("high", "u1")])


class _LeastSquaresBatch(NamedTuple):
    """Least-squares problems for a batch of `groups`, padded to equal length with zero factors."""

    groups: np.ndarray
    counts: np.ndarray
    factors: np.ndarray  # shape: (groups, ratings, rank)
    ratings: np.ndarray  # shape: (groups, ratings, 1)

    def normal_equations(self) -> tuple[np.ndarray, np.ndarray]:
        return self.factors.mT @ self.factors, self.factors.mT @ self.ratings

    def solved(self, ridge: float) -> np.ndarray:
        _, length, rank = self.factors.shape
        if length >= rank:
            return _solve_ridge(*self.normal_equations(), ridge * self.counts)[..., 0]
        duals = _solve_ridge(
            self.factors @ self.factors.mT, self.ratings, ridge * self.counts
        )
        return (duals.mT @ self.factors)[:, 0]


class RatingGroups(NamedTuple):
    """Ratings in contiguous groups; `slots` maps each rating to its opposite-side factor vector."""

    firsts: np.ndarray
    ratings: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, groups: np.ndarray, slots: np.ndarray, ratings: np.ndarray
    ) -> "RatingGroups":
        order = np.argsort(groups << 32 | slots)
        return cls(
            run_starts(groups[order]), ratings[order], slots[order].astype(np.int32)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of ratings in each group."""
        return np.diff(self.firsts, append=len(self.ratings))

    def sums(self, factors: np.ndarray) -> np.ndarray:
        """Return each group's rating count, Gram matrix upper triangle and moment vector."""
        rows, columns = np.triu_indices(factors.shape[1])
        sums = np.empty((len(self.firsts), _sums_width(factors.shape[1])))
        for batch in self._systems(factors):
            grams, moments = batch.normal_equations()
            parts = batch.counts, grams[:, rows, columns], moments[..., 0]
            sums[batch.groups] = np.column_stack(parts)
        return sums

    def solved(self, factors: np.ndarray, ridge: float) -> np.ndarray:
        """Solve for each group's factors by ridge regression on its ratings."""
        solution = np.empty((len(self.firsts), factors.shape[1]))
        for batch in self._systems(factors):
            solution[batch.groups] = batch.solved(ridge)
        return solution

    def _systems(self, factors: np.ndarray) -> Iterator[_LeastSquaresBatch]:
        """Yield batches of groups bucketed by padded length: 1, 2, 3, 4, 6, 8, 12 and so on."""
        counts = self.counts
        shifts = np.maximum(np.frexp(counts)[1] - 2, 0)
        padded_lengths = -(-counts >> shifts) << shifts
        for length in np.unique(padded_lengths).tolist():
            bucket = np.flatnonzero(padded_lengths == length)
            offsets = np.arange(length)
            batch_size = max(_GATHERED // (length * factors.shape[1]), 1)
            for groups in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                indices = np.minimum(
                    self.firsts[groups, None] + offsets, len(self.ratings) - 1
                )
                gathered = factors.take(self.slots[indices], axis=0)
                gathered[offsets >= counts[groups, None]] = 0
                yield _LeastSquaresBatch(
                    groups, counts[groups], gathered, self.ratings[indices, None]
                )


class Block(NamedTuple):
    """The entities, ratings and message routing tables of one block."""

    own: RatingGroups  # ratings of local unsplit entities; slots index the received factors
    foreign: RatingGroups  # ratings of opposite-side split entities; slots index the local factors
    ids: np.ndarray  # unsplit entities first, then split entities
    summed: np.ndarray  # split entity index for each partial sum received
    peers: np.ndarray
    sent: (
        np.ndarray
    )  # indices of the entities whose factors each peer needs, grouped by peer
    sent_cuts: np.ndarray
    foreign_cuts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block from rows of `id, is_split, other_id, other_is_split, other_block, rating`.

        For a split entity's ratings with unsplit entities, one row per peer block is sufficient.
        """
        ids, is_split, other_is_split, ratings = (
            rows[name].to_numpy()
            for name in ("id", "is_split", "other_is_split", "rating")
        )
        unsplit_ids = np.unique(ids[~is_split])
        split_ids = np.unique(ids[is_split])
        local_idx = np.where(
            is_split,
            len(unsplit_ids) + split_ids.searchsorted(ids),
            unsplit_ids.searchsorted(ids),
        )
        peers, peer_idx = np.unique(rows["other_block"].to_numpy(), return_inverse=True)
        # Sender and receiver use the same entity order: unsplit before split, then by id.
        other_keys = other_is_split << np.int64(31) | _dense_ranks(
            rows["other_id"].to_numpy()
        )
        local_by_peer = peer_idx << 32 | local_idx
        other_by_peer = peer_idx << 32 | other_keys
        sent = np.unique(local_by_peer[~other_is_split])
        foreign, group_idx = np.unique(
            other_by_peer[other_is_split], return_inverse=True
        )
        peer_boundaries = np.arange(1, len(peers)) << 32
        return cls(
            RatingGroups.of(
                local_idx[~is_split],
                _dense_ranks(other_by_peer[~is_split]),
                ratings[~is_split],
            ),
            RatingGroups.of(
                group_idx, local_idx[other_is_split], ratings[other_is_split]
            ),
            np.concatenate([unsplit_ids, split_ids]),
            np.unique(local_by_peer[is_split]).astype(np.int32) - len(unsplit_ids),
            peers,
            sent.astype(np.int32),
            sent.searchsorted(peer_boundaries),
            foreign.searchsorted(peer_boundaries),
        )

    @classmethod
    def from_bytes(cls, packed: pa.Scalar) -> "Block":
        arrays = unpack_arrays(packed.as_buffer())
        return cls(RatingGroups(*arrays[:3]), RatingGroups(*arrays[3:6]), *arrays[6:])

    def to_bytes(self) -> bytes:
        return pack_arrays(*self.own, *self.foreign, *self[2:])

    def solved(
        self, messages: pa.Table, rank: int, ridge: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entity's rating count and optimal factors, with the opposite side fixed."""
        order = pc.sort_indices(messages["source"]).to_pylist()
        unsplit = self.own.solved(
            _decode_matrix(messages["factors"], order, rank), ridge
        )
        sums = np.zeros((len(self.ids) - len(unsplit), _sums_width(rank)))
        np.add.at(
            sums, self.summed, _decode_matrix(messages["sums"], order, sums.shape[1])
        )
        counts = np.append(self.own.counts, sums[:, 0])
        return counts.astype(np.int64), np.vstack(
            [unsplit, _solve_from_sums(sums, rank, ridge)]
        )

    def messages(self, block_id: pa.Scalar, factors: np.ndarray) -> pa.Table:
        """Build one `MESSAGES` row per peer with the factors and partial sums it needs."""
        return pa.table(
            {
                "target": self.peers,
                "source": pa.repeat(block_id, len(self.peers)),
                "factors": _split_and_encode(
                    factors.take(self.sent, axis=0), self.sent_cuts
                ),
                "sums": _split_and_encode(
                    self.foreign.sums(factors), self.foreign_cuts
                ),
            }
        )


def deal_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition the rows `Block.of` needs by `block` and compress each group into a `parcel`."""
    for rows in rebatch_to_tables(batches, _DEALT):
        columns = {name: rows[name].to_numpy() for name in rows.column_names}
        blocks = columns.pop("block")
        entity_keys = blocks.astype(np.int64) << 32 | _dense_ranks(columns["id"])
        keep_mask = ~columns["is_split"] | columns["other_is_split"]
        routing_indices = np.flatnonzero(~keep_mask)
        route_keys = (
            entity_keys[routing_indices] << 32 | columns["other_block"][routing_indices]
        )
        keep_mask[routing_indices[np.unique(route_keys, return_index=True)[1]]] = True
        keep_indices = np.flatnonzero(keep_mask)
        keep_indices = keep_indices[np.argsort(entity_keys[keep_indices])]
        for indices in np.split(keep_indices, run_starts(blocks[keep_indices]))[1:]:
            payload = pack_columns(
                {name: values[indices] for name, values in columns.items()}
            )
            yield pa.record_batch({"block": blocks[indices[:1]], "parcel": [payload]})


def pack_block(parcels: pa.Table) -> pa.Table:
    """Merge the payloads of one `block` into a `packed` value, with per-step message statistics."""
    block = Block.of(pa.table(unpack_columns(parcels["parcel"])))
    stats = {"vectors": [len(block.sent)], "partial_sums": [len(block.foreign.firsts)]}
    vectors_per_peer = np.diff([0, *block.sent_cuts, len(block.sent)])
    stats["staying"] = [
        vectors_per_peer[block.peers == parcels["block"][0].as_py()].sum()
    ]
    return pa.table(
        {"block": parcels["block"][:1], "packed": [block.to_bytes()], **stats}
    )


def message_bytes(vectors: int, partial_sums: int, rank: int) -> int:
    """Return the uncompressed byte size of the given numbers of factor vectors and partial sums."""
    return 8 * (vectors * rank + partial_sums * _sums_width(rank))


def first_messages(row: pa.Table, known: pa.Table, rank: int, seed: int) -> pa.Table:
    """Initialize a block's factors, warm-starting from `known`, and send them to its peers.

    Entities not in `known` start near a shared vector that makes the first factor learn the mean
    rating. The added noise depends only on the id and the seed, not on the block partitioning.
    """
    if not len(row):
        return MESSAGES.empty_table()
    block = Block.from_bytes(row["packed"][0])
    salts = mix(
        np.arange(seed * rank, (seed + 1) * rank).view(np.uint64) + GOLDEN_GAMMA
    )
    noise = mix(mix(block.ids.view(np.uint64))[:, None] + salts) / 2.0**64 - 0.5
    factors = np.eye(1, rank) + noise / 4
    indices = pc.index_in(block.ids, known["entity_id"])
    known_factors = known["factors"].take(indices.drop_null())
    factors[pc.indices_nonzero(indices.is_valid())] = flatten(known_factors).reshape(
        -1, rank
    )
    return block.messages(row["block"][0], factors)


def next_messages(
    row: pa.Table, messages: pa.Table, rank: int, ridge: float
) -> pa.Table:
    """Solve for a block's factors and send them to its peers."""
    block = Block.from_bytes(row["packed"][0])
    _, factors = block.solved(messages, rank, ridge)
    return block.messages(row["block"][0], factors)


def kept_factors(
    row: pa.Table, messages: pa.Table, rank: int, ridge: float
) -> pa.Table:
    """Solve for a block's factors and store a single copy in a self-addressed message."""
    _, factors = Block.from_bytes(row["packed"][0]).solved(messages, rank, ridge)
    return pa.table(
        [row["block"], row["block"], [factors.tobytes()], [b""]], schema=MESSAGES
    )


def kept_messages(row: pa.Table, kept: pa.Table, rank: int) -> pa.Table:
    """Send the factors stored by `kept_factors` to the block's peers."""
    block = Block.from_bytes(row["packed"][0])
    factors = np.frombuffer(kept["factors"][0].as_py()).reshape(-1, rank)
    return block.messages(row["block"][0], factors)


def final_factors(
    row: pa.Table, messages: pa.Table, rank: int, ridge: float
) -> pa.Table:
    """Solve for a block's factors and return them as `entity_id, rating_count, factors`."""
    block = Block.from_bytes(row["packed"][0])
    counts, factors = block.solved(messages, rank, ridge)
    return pa.table(
        {
            "entity_id": block.ids,
            "rating_count": counts,
            "factors": from_matrix(factors),
        }
    )


def explained_squares(
    row: pa.Table, messages: pa.Table, rank: int, ridge: float
) -> pa.Table:
    """Compute how much a block's optimal factors reduce the squared error versus predicting zero.

    For factors x solving (G + ridge * n * I) x = b, the reduction is 2 x^T b - x^T G x, which
    equals x^T (b + ridge * n * x).
    """
    block = Block.from_bytes(row["packed"][0])
    counts, factors = block.solved(messages, rank, ridge)
    order, (starts, ratings, slots) = (
        pc.sort_indices(messages["source"]).to_pylist(),
        block.own,
    )
    axes = _decode_matrix(messages["factors"], order, rank).T
    unsplit_rhs = np.column_stack(
        [np.add.reduceat(axis[slots] * ratings, starts) for axis in axes]
    )
    split_rhs = _decode_matrix(messages["sums"], order, _sums_width(rank))[:, -rank:]
    entity_indices = np.append(
        np.arange(len(unsplit_rhs)), len(unsplit_rhs) + block.summed
    )
    cross_term = np.sum(factors[entity_indices] * np.vstack([unsplit_rhs, split_rhs]))
    return pa.table(
        {"explained": [cross_term + ridge * counts @ np.sum(factors**2, axis=1)]}
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _split_and_encode(matrix: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    return [_encode_doubles(chunk) for chunk in np.split(matrix, cuts)]


def _encode_doubles(doubles: np.ndarray) -> bytes:
    """Encode doubles losslessly.

    Only the high bytes (sign and exponent) are compressible, so they are compressed separately.
    """
    if not doubles.size:
        return b""
    parts = doubles.ravel().view(_DOUBLE)
    return (
        len(parts).to_bytes(4)
        + parts["low"].tobytes()
        + compress(parts["high"].tobytes())
    )


def _decode_doubles(content: pa.Buffer) -> np.ndarray:
    parts = np.empty(int.from_bytes(content[:4]), _DOUBLE)
    if len(parts):
        parts["low"] = low = np.frombuffer(content, _DOUBLE["low"], len(parts), 4)
        parts["high"] = np.frombuffer(decompress(content[4 + low.nbytes :]), np.uint8)
    return parts.view(np.float64)


def _decode_matrix(
    payloads: pa.ChunkedArray, order: list[int], width: int
) -> np.ndarray:
    decoded = [_decode_doubles(payloads[i].as_buffer()) for i in order]
    return np.concatenate([np.zeros(0), *decoded]).reshape(-1, width)


def _sums_width(rank: int) -> int:
    return 1 + rank * (rank + 1) // 2 + rank


def _solve_from_sums(sums: np.ndarray, rank: int, ridge: float) -> np.ndarray:
    """Solve for entity factors using the sufficient statistics from `RatingGroups.sums`."""
    grams, (rows, columns) = np.empty((len(sums), rank, rank)), np.triu_indices(rank)
    grams[:, rows, columns] = grams[:, columns, rows] = sums[:, 1:-rank]
    return _solve_ridge(grams, sums[:, -rank:, None], ridge * sums[:, 0])[..., 0]


def _solve_ridge(
    grams: np.ndarray, rhs: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Add the ridge penalty to each Gram matrix's diagonal in place, then solve the systems."""
    diagonal = np.arange(grams.shape[1])
    grams[:, diagonal, diagonal] += penalties[:, None]
    return np.linalg.solve(grams, rhs)
