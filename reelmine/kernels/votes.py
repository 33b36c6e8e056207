"""Nearest neighbors of a tile's movies, and item-based recommendations for a block's users."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import expand_ranges, run_starts, batch_by_cost
from reelmine.kernels.histories import UNIT, Tile, locate, weight_units
from reelmine.kernels.parcels import pack_columns, taken, unpack_columns

RECOMMENDATION_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "place": pa.int32(),
        "movie_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Score contributions aggregated per batch, unless a single user has more.
_COUNT_BATCH_SIZE = 1 << 16


def closest_in_tile(
    parcels: Iterable[pa.RecordBatch], limit: int, min_common: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `limit` neighbors by positive weight for each local movie.

    Popular movies flagged `movie_split` also get their top neighbors among the local movies.
    """
    if not (tile := Tile.from_parcels(parcels)):
        return
    is_split = np.zeros(len(tile.movie_ids), bool)
    is_split[tile.codes] = tile.entries["movie_split"]
    rater_counts = np.bincount(tile.codes)
    split_keys = split_weights = np.empty(0, np.int64)
    for ratings, _ in tile.batches():
        left, right = tile.paired(
            ratings[rater_counts[tile.codes[ratings]] >= min_common]
        )
        keys, counts = np.unique(
            tile.keys(left, right)[left != right], return_counts=True
        )
        keys = keys[counts >= min_common]
        weights = weight_units(tile.moments(left, right, keys))
        keys = keys[weights > 0]
        weights = weights[weights > 0]
        yield _select_top_neighbors(tile, keys, weights, limit)
        split_mask = is_split[keys.astype(np.int32)]
        split_keys = np.append(
            split_keys, keys[split_mask] << 32 | keys[split_mask] >> 32
        )
        split_weights = np.append(split_weights, weights[split_mask])
        if len(split_keys) > _COUNT_BATCH_SIZE:
            yield _select_top_neighbors(tile, split_keys, split_weights, limit)
            split_keys = split_weights = np.empty(0, np.int64)
    yield _select_top_neighbors(tile, split_keys, split_weights, limit)


def keep_users(row: pa.Table, users: pa.Table) -> pa.Table:
    """Filter a block to the entries of the given users."""
    entries = unpack_columns(row["packed"])
    filtered = taken(entries, np.isin(entries["user_id"], users["user_id"]))
    return pa.table({"block": row["block"], "packed": [pack_columns(filtered)]})


def rated_movies(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct movies, with the block id as the `target` for their neighbors."""
    for batch in blocks:
        for block_id, packed in zip(batch["block"], batch["packed"]):
            movies = pa.array(unpack_columns([packed])["movie_id"]).unique()
            yield pa.record_batch(
                {"target": pa.repeat(block_id, len(movies)), "movie_id": movies}
            )


def best_voted(row: pa.Table, lists: pa.Table, limit: int) -> pa.Table:
    """Return the top `limit` unrated movies per user in a block, as `RECOMMENDATION_SCHEMA` rows.

    `lists` holds the `neighbor_ids` and fixed-point weights (`units`) of the block's movies.
    """
    if not len(lists):
        return RECOMMENDATION_SCHEMA.empty_table()
    entries, lists = unpack_columns(row["packed"]), lists.sort_by("movie_id")
    neighbors, weights = (
        lists[name].combine_chunks() for name in ("neighbor_ids", "units")
    )
    sizes = neighbors.value_lengths().to_numpy()
    weights = weights.flatten().to_numpy()
    all_movie_ids = np.append(neighbors.flatten().to_numpy(), entries["movie_id"])
    movie_ids, codes = np.unique(all_movie_ids, return_inverse=True)

    entry_idx, list_idx = locate(lists["movie_id"].to_numpy(), entries["movie_id"])
    starts, lengths = np.zeros((2, len(entries["movie_id"])), np.int64)
    starts[entry_idx], lengths[entry_idx] = (np.cumsum(sizes) - sizes)[list_idx], sizes[
        list_idx
    ]
    user_ids, users = np.unique(entries["user_id"], return_inverse=True)
    rated = users << 32 | codes[len(weights) :]
    offsets = np.append(run_starts(users), len(users))

    results = []
    for batch in batch_by_cost(
        np.add.reduceat(lengths, offsets[:-1]), _COUNT_BATCH_SIZE
    ):
        rows = slice(offsets[batch.start], offsets[batch.stop])
        idx, neighbor_idx = expand_ranges(starts[rows], lengths[rows])
        keys, pairs = np.unique(
            users[rows][idx] << 32 | codes[neighbor_idx], return_inverse=True
        )
        scores = np.bincount(
            pairs, weights[neighbor_idx] * entries["rating"][rows][idx]
        )
        _, rated_idx = locate(keys, rated[rows])
        keys = np.delete(keys, rated_idx)
        scores = np.delete(scores, rated_idx)
        rounded_scores = np.sign(scores) * np.floor(np.abs(scores) / 1000 + 0.5)
        top, ranks = _top_k_per_group(keys, rounded_scores, limit)
        rec_users = user_ids[keys[top] >> 32]
        rec_movies = movie_ids[keys[top].astype(np.int32)]
        results.append(
            pa.record_batch(
                [rec_users, ranks, rec_movies, scores[top] / UNIT],
                RECOMMENDATION_SCHEMA,
            )
        )
    return pa.Table.from_batches(results, RECOMMENDATION_SCHEMA)


def _select_top_neighbors(
    tile: Tile, keys: np.ndarray, weights: np.ndarray, limit: int
) -> pa.RecordBatch:
    top, _ = _top_k_per_group(keys, weights, limit)
    columns = [*tile.ends(keys[top]), weights[top] / UNIT]
    return pa.record_batch(columns, names=["movie_id", "neighbor_id", "weight"])


def _top_k_per_group(
    keys: np.ndarray, values: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top `limit` values per group.

    The high 32 bits of a key identify its group. Ties are broken by input order.
    """
    order = np.lexsort((-values, keys >> 32))
    starts = run_starts(keys[order] >> 32)
    _, ranks = expand_ranges(np.ones_like(starts), np.diff(starts, append=len(order)))
    return order[ranks <= limit], ranks[ranks <= limit].astype(np.int32)
