"""Test graph operators against brute force, in both single-task and distributed modes."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reelmine.operators.graph import (
    agglomerative,
    bisection,
    bridges,
    components,
    structural,
)
from reelmine.operators.graph.components import ComponentGraph
from reelmine.operators.graph.modularity import modularity
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows
from tests.support.frames import create_df

# A triangle and a square with one diagonal, joined by a bridge.
TWO_CLUSTERS = [(1, 2), (1, 3), (2, 3), (2, 4), (4, 5), (4, 6), (4, 7), (5, 6), (6, 7)]
# On this graph the "equal" and "paths" credit rules differ, and "equal" depends on direction.
LADDER = [
    (11, 12),
    (11, 13),
    (12, 14),
    (13, 14),
    (13, 15),
    (14, 16),
    (15, 16),
    (16, 17),
]
CHAIN = [(-n - 1, -n) for n in range(1, 7)]
EDGES = [*TWO_CLUSTERS, *LADDER, *CHAIN, (0, 2**62)]

# With the reduced limits, only the first two components are too large for a single task.
parametrize_limits = pytest.mark.parametrize(
    "limits",
    [
        {},
        {"SEARCH_EDGES": 7, "SEARCH_STEPS": 12, "BLOCK_EDGES": 400, "SEARCH_CELLS": 60},
    ],
    ids=["in tasks", "in blocks"],
)


def create_edges_df(spark, edges):
    return create_df(spark, edges, "src bigint, dst bigint")


def generate_clustered_edges(
    num_clusters: int, size: int, seed: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    pairs = combinations(range(num_clusters * size), 2)
    return [
        (a, b)
        for a, b in pairs
        if rng.random() < (0.02 if (a - b) % num_clusters else 0.6)
    ]


@pytest.fixture(scope="module")
def graph(spark):
    return ComponentGraph.of(create_edges_df(spark, EDGES))


def test_brute_force_matches_hand_computed_scores():
    def format_scores(edges, credit):
        return " ".join(map(str, brute_force.betweenness(edges, credit).values()))

    assert format_scores(TWO_CLUSTERS, "equal") == "5 1 5 12 9/2 4 9/2 3/2 3/2"
    assert format_scores(LADDER, "equal") == "13/4 9/2 11/2 17/4 19/4 29/4 9/2 6"
    assert format_scores(LADDER, "paths") == "3 14/3 16/3 9/2 29/6 43/6 9/2 6"
    assert brute_force.divisive_curve(TWO_CLUSTERS)[0] == (1, 2, 4, 2, Fraction(14, 27))


def test_contraction_finds_components_of_long_chain_and_star(spark, shrink):
    shrink(MERGE_EDGES=60)
    edges = (
        [(n + 1, n) for n in range(300)]
        + [(999, n) for n in range(500, 700)]
        + [(-5, -5)]
    )
    labels = components.connected_components(create_edges_df(spark, edges + edges[:9]))
    assert to_dict(labels) == brute_force.components(edges)


def test_reachability_handles_isolated_vertices(spark):
    pairs = create_edges_df(spark, [(1, 7), (1, 11), (1, 99), (98, 99), (99, 99)])
    actual = components.check_reachability(create_edges_df(spark, EDGES), pairs).where(
        "connected"
    )
    assert to_sorted_rows(actual) == [(1, 7, True), (99, 99, True)]


def test_bridges(graph):
    assert_same_rows(bridges.bridges(graph), brute_force.bridges(EDGES))


@pytest.mark.parametrize(
    "limits",
    [{}, {"BISECTION_STEPS": 20}, {"CLUSTER_EDGES": 7}],
    ids=["in tasks", "in shares", "in passes"],
)
def test_bisection(graph, shrink, limits):
    shrink(**limits)
    assert_same_rows(bisection.bisect_components(graph), brute_force.bisection(EDGES))


def test_distributed_bisection_continues_after_components_are_materialized(
    spark, shrink
):
    shrink(BISECTION_STEPS=20)
    edges = [*combinations(range(20, 26), 2), *TWO_CLUSTERS]
    actual = bisection.bisect_components(
        ComponentGraph.of(create_edges_df(spark, edges))
    )
    assert_same_rows(actual, brute_force.bisection(edges))


def test_modularity_communities_are_connected_and_comparable_to_greedy(spark, shrink):
    edges = generate_clustered_edges(6, 10, seed=2) + CHAIN
    labels = to_dict(
        agglomerative.modularity_communities(create_edges_df(spark, edges))
    )
    shrink(CLUSTER_EDGES=40, MERGE_EDGES=40)
    assert (
        to_dict(agglomerative.modularity_communities(create_edges_df(spark, edges)))
        == labels
    )
    internal_edges = [(src, dst) for src, dst in edges if labels[src] == labels[dst]]
    greedy = brute_force.find_greedy_communities(edges)
    assert labels == brute_force.components(internal_edges, greedy)
    assert (
        brute_force.modularity(edges, labels)
        >= brute_force.modularity(edges, greedy) - 0.02
    )


def test_modularity_with_and_without_removed_edges(spark):
    labels = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 4}
    edges = create_edges_df(spark, TWO_CLUSTERS)
    labels_df = create_df(spark, labels.items(), "id bigint, community bigint")
    standard_modularity = brute_force.modularity(TWO_CLUSTERS, labels)
    assert_same_rows(
        modularity(edges, labels_df), [(2, 4, standard_modularity, Fraction(14, 27))]
    )
    actual = modularity(
        edges, labels_df, residual=create_edges_df(spark, TWO_CLUSTERS[2:])
    ).first()
    expected = brute_force.pair_modularity(TWO_CLUSTERS, TWO_CLUSTERS[2:], labels)
    assert actual.pair_modularity == pytest.approx(float(expected))


@pytest.mark.parametrize(("epsilon", "community_count"), [(0.75, 5), (0.75001, 6)])
def test_epsilon_threshold_is_inclusive(spark, epsilon, community_count):
    # Vertices 1 and 2 have degree 3 and one common neighbor, so similarity is 3 / sqrt(4 * 4).
    edges = create_edges_df(
        spark, [(1, 2), (1, 3), (2, 3), (1, 4), (2, 5), (3, 6), (3, 7)]
    )
    labels = structural.structural_communities(spark.range(1, 7), edges, epsilon)
    assert len(set(to_dict(labels).values())) == community_count
