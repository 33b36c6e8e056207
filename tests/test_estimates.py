"""Test queries that have no SQL equivalent against ground truth on the sample tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from reelmine.operators.similarity import matching
from reelmine.queries import (
    averages,
    averages_sql,
    graphs,
    graphs_sql,
    inputs,
    itemsets,
    itemsets_sql,
    similarity,
    similarity_sql,
)
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows, run_sql


def test_tag_audiences(spark, medium_dir):
    exact = to_dict(run_sql(averages_sql.TRUE_TAG_AUDIENCE, medium_dir))
    estimates = to_dict(averages.approx_tag_audience(spark, medium_dir))
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_sampling_is_skipped_for_small_basket_counts(spark, odd_dir):
    expected = run_sql(itemsets_sql.FREQUENT_MOVIE_SETS, odd_dir)
    assert_same_rows(itemsets.approx_frequent_movie_sets(spark, odd_dir), expected)


def similar_movies_by_minhash(spark, data_dir):
    return matching.lsh_pairs(inputs.distinct_audiences(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "truth", "folder"),
    [
        (similarity.similar_movies, similarity_sql.TRUE_SIMILAR_MOVIES, "medium_dir"),
        (similar_movies_by_minhash, similarity_sql.TRUE_SIMILAR_MOVIES, "medium_dir"),
        (similarity.similar_users, similarity_sql.TRUE_SIMILAR_USERS, "odd_dir"),
    ],
    ids=["movies", "movies by minhash", "users"],
)
def test_minhash_has_high_recall_and_no_false_positives(
    request, spark, query, truth, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = to_dict(query(spark, data_dir))
    exact = to_dict(run_sql(truth, data_dir))
    assert actual.items() <= exact.items()
    assert len(actual) >= 0.99 * len(exact) > 0
    assert all(pair in actual for pair, value in exact.items() if value == 1)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_popular_movie_overlaps(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact = to_dict(run_sql(similarity_sql.TRUE_POPULAR_MOVIE_OVERLAPS, data_dir))
    estimates = to_dict(similarity.popular_movie_overlap_estimates(spark, data_dir))
    assert estimates == pytest.approx(exact, abs=0.2)
    assert np.mean([abs(estimates[pair] - exact[pair]) for pair in exact]) <= 0.04
    assert all(estimates[pair] == 1 for pair, value in exact.items() if value == 1)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_graph_density(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact = to_dict(run_sql(graphs_sql.TRUE_CORATING_DENSITY, data_dir))
    estimates = to_dict(graphs.corating_density_estimate(spark, data_dir))
    assert estimates == pytest.approx(exact, rel=0.05, abs=0.002)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (graphs.corating_bridges, brute_force.bridges),
        (graphs.divisive_modularity_curve, brute_force.divisive_curve),
        (graphs.divisive_communities, brute_force.divisive_communities),
        (graphs.girvan_newman_bisection, brute_force.bisection),
    ],
    ids=["bridges", "curve", "divisive", "bisection"],
)
def test_graph_query_matches_brute_force(spark, small_dir, query, definition):
    edges = [
        row[:2] for row in to_sorted_rows(run_sql(graphs_sql.CORATING_GRAPH, small_dir))
    ]
    expected = definition(edges)
    rows = expected.items() if isinstance(expected, dict) else expected
    assert_same_rows(query(spark, small_dir), rows)


def test_graph_queries_match_sql_when_graph_spans_multiple_tasks(
    spark, medium_dir, shrink
):
    shrink(MERGE_EDGES=300, SEARCH_STEPS=200_000, PAGE_MEMBERS=64)
    names = "corating_components tagger_components reachable_after_removal edge_betweenness".split()
    with ThreadPoolExecutor(len(names)) as pool:
        results = pool.map(
            lambda name: getattr(graphs, name)(spark, medium_dir).toArrow(), names
        )
        for name, rows in zip(names, results):
            assert_same_rows(
                rows, run_sql(getattr(graphs_sql, name.upper()), medium_dir)
            )


def test_merging_communities_does_not_improve_modularity(spark, small_dir):
    edges = [
        row[:2] for row in to_sorted_rows(run_sql(graphs_sql.CORATING_GRAPH, small_dir))
    ]
    labels = to_dict(graphs.modularity_communities(spark, small_dir))
    greedy = brute_force.find_greedy_communities(edges)
    internal_edges = [(src, dst) for src, dst in edges if labels[src] == labels[dst]]
    assert labels == brute_force.components(internal_edges, greedy)
    actual_modularity = brute_force.modularity(edges, labels)
    assert actual_modularity >= brute_force.modularity(edges, greedy) - 0.005
    for target, source in {(labels[src], labels[dst]) for src, dst in edges}:
        merged = {
            user: target if label == source else label for user, label in labels.items()
        }
        assert brute_force.modularity(edges, merged) <= actual_modularity


def test_community_method_comparison_reports_exact_modularity(spark, odd_dir):
    edges = [
        row[:2] for row in to_sorted_rows(run_sql(graphs_sql.CORATING_GRAPH, odd_dir))
    ]
    structural = to_dict(run_sql(graphs_sql.STRUCTURAL_COMMUNITIES, odd_dir))
    labels_by_method = {
        "components": brute_force.components(edges),
        "divisive": brute_force.divisive_communities(edges),
        "structural": {user: structural[user] for edge in edges for user in edge},
        "modularity": to_dict(graphs.modularity_communities(spark, odd_dir)),
    }
    expected = [
        (
            method,
            len(set(labels.values())),
            max(Counter(labels.values()).values()),
            brute_force.modularity(edges, labels),
            brute_force.pair_modularity(edges, edges, labels),
        )
        for method, labels in labels_by_method.items()
    ]
    assert_same_rows(graphs.community_method_comparison(spark, odd_dir), expected)
