"""Test nearest neighbor search against brute-force inner products."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from reelmine.llm import budgets
from reelmine.llm.kernels.projections import chi_square_quantile, route
from reelmine.llm.neighbors import ProjectedIndex, nearest_neighbors
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.support.frames import create_df

SCHEMA = (
    "vec_id bigint, embedding array<double>, id string, vector string, score string"
)


def create_embeddings_df(spark, rows):
    return create_df(spark, [(*row, "x", "x", "x") for row in rows], SCHEMA)


def test_search_has_high_recall_and_exact_scores(spark, configure):
    configure({budgets.TREE_VECTORS.setting: 400, budgets.BLOCK_QUERIES.setting: 40})
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3_000, 24)) * rng.uniform(0.7, 1.3, (3_000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    hits_by_query = defaultdict(list)
    for query_id, *hit in to_sorted_rows(
        ProjectedIndex.of(embeddings_df).search(embeddings_df.where("vec_id % 20 = 0"))
    ):
        hits_by_query[query_id].append(hit)

    true_positives = 0
    for query_id in range(0, 3_000, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        true_neighbors = [
            i for i in np.argsort(-scores, kind="stable") if i != query_id
        ][:20]
        ranks, ids, actual_scores = zip(*hits_by_query[query_id])
        assert ranks == tuple(range(1, 21)) and actual_scores == pytest.approx(
            scores[list(ids)]
        )
        assert list(ids) == sorted(set(ids) - {query_id}, key=lambda i: (-scores[i], i))
        true_positives += len(set(ids) & set(true_neighbors))
    assert true_positives >= 0.97 * 150 * 20


@pytest.mark.parametrize("stretch", [1, 3], ids=["even norms", "one long vector"])
def test_routing_prunes_cells_of_other_clusters(spark, configure, stretch):
    configure({budgets.TREE_VECTORS.setting: 100})
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(32, 24)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (3_200, 24)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= stretch
    index = ProjectedIndex.of(create_embeddings_df(spark, enumerate(vectors.tolist())))
    queries = vectors[::100]
    score_thresholds = np.sort(queries @ vectors.T)[:, -21]
    batch = pa.record_batch(
        {"vector": queries.tolist(), "floor": score_thresholds, "tile": [-1] * 32}
    )
    routed_batches = route(iter([batch]), index.projection, index.cells, False)
    assert 32 <= sum(map(len, routed_batches)) < 0.25 * 32 * index.cells.tile_bounds[-1]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [3.0, 1.0]),
        (3, [3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)]
    )
    expected = [
        (1, 1, 3, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 2, -2.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -6.0),
    ]
    expected += [(2, 1, 1, -2.0), (2, 2, 3, -6.0), (2, 3, 3, -6.0)]
    assert_same_rows(ProjectedIndex.of(embeddings_df).search(embeddings_df), expected)


def test_searches_only_vectors_of_same_dimension(spark):
    vectors = [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [1.0, 1.0, 1.0], [1.0, 2.0, 3.0]]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    expected = [
        (0, 1, 2, 3.0),
        (1, 1, 2, 6.0),
        (2, 1, 1, 6.0),
        (3, 1, 4, 6.0),
        (4, 1, 3, 6.0),
    ]
    assert_same_rows(nearest_neighbors(embeddings_df, embeddings_df, k=1), expected)
    with pytest.raises(ValueError, match="from 2 to 3 components"):
        ProjectedIndex.of(embeddings_df)
    with pytest.raises(SparkRuntimeException, match="need 2 components"):
        ProjectedIndex.of(embeddings_df.where("vec_id < 3")).search(embeddings_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert to_sorted_rows(ProjectedIndex.of(empty_df).search(single_row_df)) == []
    assert to_sorted_rows(ProjectedIndex.of(single_row_df).search(empty_df)) == []


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
