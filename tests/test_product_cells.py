"""Tests for shuffling sparse matrix product entries by group key."""

from reelmine.plans.products import pair_sums
from tests.support.comparison import to_sorted_rows
from tests.support.plans import count_shuffled_rows


def test_small_groups_are_shuffled_only_once(spark):
    entries_df = spark.range(6_000).selectExpr("id DIV 2 AS basket", "id % 2 AS id")
    sums_df = pair_sums(entries_df, ["basket"], {"n": []})
    assert count_shuffled_rows(sums_df) < 6_000 + 100
    assert to_sorted_rows(sums_df) == [(0, 1, 3_000), (1, 0, 3_000)]
