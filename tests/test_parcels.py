"""Tests for routing the matched pairs of a sparse product to tiles. Spark is not required."""

import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelmine.kernels import products
from reelmine.kernels.arrays import from_matrix
from reelmine.kernels.products import TileProduct
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.test_kernels import hypothesis_settings, ids, memberships


def in_order(pairs) -> np.ndarray:
    id_pairs = list(zip(pairs["left_id"].tolist(), pairs["right_id"].tolist()))
    assert id_pairs == sorted(id_pairs)
    return np.ones(len(id_pairs), bool)


@hypothesis_settings
@given(
    memberships,
    st.sampled_from([None, 1.0, 1.5, math.inf]),
    st.sets(ids),
    st.integers(1, 60),
)
def test_routes_all_matches_of_a_pair_to_one_tile(
    entries, max_growth, guest_ids, batch_size
):
    size = Counter(key for _, key in entries)
    rank = {key: (count, key) for key, count in size.items()}
    groups = [
        sorted(keys, key=rank.get)
        for keys in brute_force.group_into_sets(entries).values()
    ]
    cells = [
        {
            "id": keys,
            "size": [size[key] for key in keys],
            "tile": [-1 if key in guest_ids or key == 5 else key % 3 for key in keys],
            "host": [-1 if key in guest_ids else key % 3 for key in keys],
            "is_guest": [key in guest_ids and key != 5 for key in keys],
            "is_right": [key != 3 for key in keys],
        }
        for keys in groups
    ]
    product = TileProduct(
        {"n": [], "area": ["left_size", "right_size"]}, [], max_growth, in_order
    )
    with mock.patch.object(products, "_ROUTED", batch_size):
        routed_batches = list(product.route([pa.RecordBatch.from_pylist(cells)]))
    tiles = [
        [batch for batch in routed_batches if batch["tile"][0].as_py() == n]
        for n in range(3)
    ]
    results = [
        pa.table(batch) for tile in tiles for batch in product.reduce_parcels(tile)
    ]
    pair_counts = Counter(
        (a, b)
        for keys in groups
        for a in keys
        for b in keys
        if a != 5 and b not in (a, 3) and not {a, b} <= guest_ids
        if max_growth is None or (rank[a] < rank[b] and size[b] <= size[a] * max_growth)
    )
    assert_same_rows(
        [row for result in results for row in to_sorted_rows(result)],
        [(a, b, n, n * size[a] * size[b] / 1) for (a, b), n in pair_counts.items()],
    )


def test_routing_uses_under_four_bytes_per_match_when_ids_rarely_share_a_tile():
    rng = np.random.default_rng(5)
    movies = rng.integers(1_000_000, size=(10_000, 40))
    columns = {
        "id": movies,
        "rating": rng.integers(1, 11, size=movies.shape) / 2,
        "tile": (movies % 400).astype(np.int32),
        "is_right": np.ones(movies.shape, bool),
    }
    cells = pa.record_batch(
        {name: from_matrix(values) for name, values in columns.items()}
    )
    product = TileProduct({"xy": ["left_rating", "right_rating"]}, [], None, None)
    assert sum(batch.nbytes for batch in product.route([cells])) < 4 * 10_000 * 40 * 40
