"""Tests for item-based prediction, imputation and error metrics on hand-computed examples."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from reelmine.operators import aggregates
from reelmine.operators.prediction import imputation
from reelmine.operators.prediction.holdout import split_holdout
from reelmine.plans.staging import materialize
from reelmine.queries import prediction, prediction_sql
from reelmine.sources.tables import SCHEMAS
from tests.support.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.support.frames import create_df

# One row per user; columns correspond to movie IDs 10, 20 and so on.
RATINGS_BY_USER = {
    1: [5, 4, 1, 3, 2, 4],
    2: [4, 5, 2, 3, 1, 5],
    3: [1, 2, 5, 3, 4, 1],
    4: [2, 1, 4, 3, 5, 3],
    5: [4, 3, 2, 5, 1, 4.5, 1],
}
RATINGS = [
    (user, 10 * n, r)
    for user, row in RATINGS_BY_USER.items()
    for n, r in enumerate(row, start=1)
]
RATINGS += [(6, 10, 3), (6, 60, 2)]
PREDICTIONS_SCHEMA = "user_id bigint, movie_id bigint, prediction double"


@pytest.fixture(scope="module")
def ratings(spark):
    return create_df(spark, RATINGS, SCHEMAS["ratings"])


@pytest.fixture(scope="module")
def split(spark, ratings):
    return split_holdout(
        ratings, create_df(spark, [(5, 60), (5, 70), (6, 60)], SCHEMAS["test_pairs"])
    )


def test_tag_means_are_weighted_by_tag_frequency(spark, ratings):
    rows = [(10, "fun"), (10, "fun"), (70, "fun"), (20, "Fun"), (99, "unrated")]
    means_df = aggregates.tag_means(
        ratings, create_df(spark, rows, "movie_id bigint, tag string")
    )
    assert to_sorted_rows(means_df) == [("Fun", 3.0, 5), ("fun", 3.0, 13)]


def test_pairing_count_overflow_raises_but_mean_is_computed(spark):
    schema = "movie_id long, rating_sum double, rating_count long"
    totals_df = create_df(spark, [(1, 3e12, 10**12)], schema)
    tag_counts_df = create_df(
        spark, [(1, "hit", 10**10)], "movie_id long, tag string, uses long"
    )
    means_df = aggregates.tag_means_from_totals(
        aggregates.tag_totals(totals_df, tag_counts_df)
    )
    assert to_sorted_rows(means_df.drop("pairing_count")) == [("hit", 3.0)]
    with pytest.raises(SparkRuntimeException, match="more pairings"):
        means_df.collect()


@pytest.mark.parametrize("name", ["item_cf_neighbors", "item_cf_recommendations"])
def test_item_cf_with_heavy_users_matches_reference_sql(spark, odd_dir, shrink, name):
    shrink(TILE_WIDTH=8)
    expected = run_sql(getattr(prediction_sql, name.upper()), odd_dir)
    assert_same_rows(getattr(prediction, name)(spark, odd_dir), expected)


def test_imputation_mean_includes_out_of_range_predictions(spark):
    raw_df = create_df(spark, [(1, 1, 0), (1, 2, 5), (1, 3, 7)], PREDICTIONS_SCHEMA)
    pairs_df = create_df(
        spark, [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)], SCHEMAS["test_pairs"]
    )
    expected = [(1, 1, 0, False), (1, 2, 5, False), (1, 3, 4, True), (1, 4, 4, True)]
    assert to_sorted_rows(imputation.repair_predictions(pairs_df, raw_df)) == expected
