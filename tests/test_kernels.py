"""Property-based tests of the task-local kernels against brute force. Spark is not required."""

import math
import tracemalloc
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.kernels import (
    bitsets,
    clustering,
    least_squares,
    pruning,
    search,
    signatures,
)
from reelmine.kernels.products import TileProduct
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows

hypothesis_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)

ids = st.sampled_from([-(2**63), -4, 0, 1, 2, 3, 5, 8, 13, 2**40, 2**63 - 1])
graphs = st.lists(
    st.sets(ids, min_size=2, max_size=2).map(sorted).map(tuple), min_size=1, unique=True
)
memberships = st.lists(st.tuples(ids, ids), min_size=1, max_size=50, unique=True)


def table(rows, *names: str) -> pa.Table:
    return pa.table(dict(zip(names, map(list, zip(*rows)))))


def make_weighted_edge_table(edges, value_column: str, values) -> pa.Table:
    degree = Counter(vertex for edge in edges for vertex in edge)
    rows = [(a, b, degree[a], degree[b], value) for (a, b), value in zip(edges, values)]
    return table(rows, "src", "dst", "src_mass", "dst_mass", value_column)


@hypothesis_settings
@given(graphs)
def test_components(edges):
    labels = clustering.label_components(
        table([(0, *e) for e in edges], "graph", "src", "dst")
    )
    assert to_dict(labels.drop_columns("graph")) == brute_force.components(edges)


@hypothesis_settings
@given(graphs, st.sampled_from(["equal", "paths"]))
def test_credit_from_all_roots_matches_betweenness(edges, credit):
    roots = pa.table({"root": list(brute_force.build_adjacency(edges))})
    scores = search.compute_credit_from_roots(
        table(edges, "src", "dst"), roots, credit == "paths"
    )
    expected = brute_force.betweenness(edges, credit)
    endpoint_credit = 1 if credit == "paths" else 0
    assert_same_rows(
        scores, [(*edge, score - endpoint_credit) for edge, score in expected.items()]
    )


@hypothesis_settings
@given(graphs)
def test_search_arcs(edges):
    neighbors = brute_force.build_adjacency(edges)
    expected = [
        (root, vertex, parent, brute_force.compute_bfs_depths(neighbors, root)[vertex])
        for root in neighbors
        for vertex, parents in brute_force.find_bfs_parents(neighbors, root).items()
        for parent in parents
    ]
    roots = pa.table({"root": list(neighbors)})
    assert_same_rows(search.search_arcs(table(edges, "src", "dst"), roots), expected)


@hypothesis_settings
@given(graphs)
def test_component_splits(edges):
    splits = clustering.find_component_splits(
        make_weighted_edge_table(edges, "step_no", range(1, len(edges) + 1))
    )
    expected = []
    for step, (src, dst) in enumerate(edges, start=1):
        labels = brute_force.components(
            edges[step:], brute_force.build_adjacency(edges)
        )
        degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
        if labels[src] != labels[dst]:
            expected.append((step, degree_sums[labels[src]], degree_sums[labels[dst]]))
    assert_same_rows(splits, expected)


@hypothesis_settings
@given(graphs)
def test_bisection(edges):
    labels = brute_force.components(edges)
    component_edges = [edge for edge in edges if labels[edge[0]] == labels[edges[0][0]]]
    actual = clustering.bisect(table(component_edges, "src", "dst"))
    assert_same_rows(actual, brute_force.bisection(component_edges))


@hypothesis_settings
@given(memberships, st.integers(1, 4))
def test_local_itemset_mining_and_support_counting(entries, support):
    chunk = table(entries, "basket", "item")
    itemsets = bitsets.find_local_frequent_itemsets(chunk, support, limit=10**6)[
        "items"
    ].to_pylist()
    expected = brute_force.find_frequent_itemsets(entries, support)
    assert_same_rows(bitsets.count_local_supports(chunk, itemsets), expected)


@hypothesis_settings
@given(memberships, st.sampled_from([None, 1.0, 1.5, math.inf]))
def test_tile_reduction(entries, max_growth):
    size = Counter(key for _, key in entries)
    rank = {key: (count, key) for key, count in size.items()}
    groups = [
        sorted(keys, key=rank.get)
        for keys in brute_force.group_into_sets(entries).values()
    ]
    groups = [keys for keys in groups if any(key % 3 == 0 for key in keys)]
    cells = [
        {
            "id": keys,
            "size": [size[key] for key in keys],
            "tile": [key % 3 for key in keys],
            "is_right": [key != 3 for key in keys],
            "own_tile": 0,
        }
        for keys in groups
    ]
    product = TileProduct(
        {"n": [], "area": ["left_size", "right_size"]}, [], max_growth, None
    )
    batches = product.reduce_tile(pa.RecordBatch.from_pylist([cell]) for cell in cells)
    pair_counts = Counter(
        (a, b)
        for keys in groups
        for a in keys
        for b in keys
        if a % 3 == 0 and b not in (a, 3)
        if max_growth is None or (rank[a] < rank[b] and size[b] <= size[a] * max_growth)
    )
    assert_same_rows(
        [row for batch in batches for row in to_sorted_rows(pa.table(batch))],
        [(a, b, n, n * size[a] * size[b] / 1) for (a, b), n in pair_counts.items()],
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 5), st.integers(5, 9)), min_size=1
    )
)
def test_most_similar_keeps_top_k_with_ties(rows):
    rows.sort(key=lambda row: row[0])
    left_id, shared, right_size = map(np.array, zip(*rows))
    pairs = {"left_id": left_id, "left_size": 5, "right_size": right_size}
    pairs |= {"shared": shared - 1, "left_giants": 0b011, "right_giants": 0b110}
    scores = defaultdict(list)
    for key, overlap, size in rows:
        scores[key].append(overlap / (5 + size - overlap))
    expected = [
        n / (5 + size - n) >= min(sorted(scores[key])[-2:]) for key, n, size in rows
    ]
    assert pruning.most_similar(pairs, limit=2).tolist() == expected


@hypothesis_settings
@given(memberships, st.sampled_from([None, 6]))
def test_minhash_signatures(rows, buckets):
    hashes = [(3, 4, 61), (2**31 - 2, 2**31 - 2, 2**31 - 1)]
    (signature_batch,) = signatures.sign_runs(
        table(sorted(rows), "set_id", "member").to_batches(), hashes, buckets
    )
    assert to_dict(pa.table(signature_batch).drop_columns("partial")) == {
        key: [
            min((a * x + b) % p % (buckets or p) for x in members) for a, b, p in hashes
        ]
        for key, members in brute_force.group_into_sets(rows).items()
    }


@hypothesis_settings
@given(graphs)
def test_spanning_forest_prefers_later_edges(edges):
    indices = clustering.find_spanning_forest_edges(
        search.LocalGraph.of(table(edges, "src", "dst"))
    )
    assert [edges[i] for i in indices] == brute_force.build_spanning_forest(
        edges[::-1]
    )[::-1]


def make_rating_groups(
    counts: list[int], rank: int
) -> tuple[least_squares.RatingGroups, np.ndarray]:
    """Return random rating groups sized by `counts` and the 50 factor vectors they index into."""
    rng = np.random.default_rng(rank)
    group_ids = np.repeat(np.arange(len(counts)), counts)
    indices = rng.integers(50, size=len(group_ids))
    ratings = rng.uniform(-1, 7, len(group_ids))
    return least_squares.RatingGroups.of(group_ids, indices, ratings), rng.normal(
        size=(50, rank)
    )


@hypothesis_settings
@given(
    st.lists(st.integers(1, 70), min_size=1, max_size=12),
    st.sampled_from([1, 2, 5, 12, 40]),
    st.sampled_from([1, 100, 1 << 18]),
)
def test_ridge_solution_for_groups_smaller_or_larger_than_rank(
    counts, rank, gather_limit
):
    groups, vectors = make_rating_groups(counts, rank)
    with mock.patch.object(least_squares, "_GATHERED", gather_limit):
        solutions = groups.solved(vectors, 0.01)
        sums = groups.sums(vectors)
    for group, (start, count) in enumerate(zip(groups.firsts, counts)):
        group_slice = slice(start, start + count)
        design = vectors[groups.slots[group_slice]]
        ratings = groups.ratings[group_slice]
        augmented_design = np.vstack([design, math.sqrt(0.01 * count) * np.eye(rank)])
        expected, *_ = np.linalg.lstsq(
            augmented_design, np.append(ratings, np.zeros(rank))
        )
        assert np.allclose(solutions[group], expected, rtol=0, atol=1e-9)
        gram_upper = (design.T @ design)[np.triu_indices(rank)]
        assert np.allclose(sums[group], [count, *gram_upper, *design.T @ ratings])


def test_high_rank_solve_has_bounded_peak_memory():
    groups, vectors = make_rating_groups([1, 2, 3] * 3_000 + [150] * 200, rank=128)
    tracemalloc.start()
    try:
        solutions = groups.solved(vectors, 0.01)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * solutions.nbytes
