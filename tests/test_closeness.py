"""Tests for mean shortest-path distances computed over stored edge blocks."""

from itertools import combinations

from reelmine.operators.graph import closeness
from tests.support import brute_force
from tests.support.comparison import assert_same_rows
from tests.support.frames import create_df
from tests.support.plans import count_shuffled_rows


def test_bfs_level_shuffles_few_rows_per_block_and_no_edges(spark, shrink, monkeypatch):
    shrink(BLOCK_EDGES=1_000)
    cliques = [range(0, 71), range(70, 141), range(140, 211), range(300, 303)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    shuffle_counts = []
    original_measure = closeness.measure

    def measure_spy(level_df, **aggregates):
        shuffle_counts.append(count_shuffled_rows(level_df))
        return original_measure(level_df, **aggregates)

    monkeypatch.setattr(closeness, "measure", measure_spy)
    neighbors = brute_force.build_adjacency(edges)
    expected = [(999, 999, 1, None)]
    for vertex in neighbors:
        depths = brute_force.compute_bfs_depths(neighbors, vertex)
        mean = sum(depths.values()) / (len(depths) - 1)
        expected.append((vertex, min(depths), len(depths), mean))
    vertices = create_df(spark, expected, "id bigint")
    actual = closeness.mean_distances(
        vertices, create_df(spark, edges, "src bigint, dst bigint")
    )
    assert_same_rows(actual, expected)
    assert max(shuffle_counts[1:]) < len(neighbors)
