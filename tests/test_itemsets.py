"""Test each frequent itemset mining method against brute force and Spark ML's FP-Growth."""

import random
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from reelmine.operators.itemsets import baskets, mining, son
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.support.frames import create_df

SUPPORT = 12
_chance = random.Random(5)
ENTRIES = [
    (basket, item)
    for basket in range(-5, 55)
    for item, probability in enumerate(
        [0.9, 0.8, 0.7, 0.6, 0.4, 0.3, 0.2, 0.05], start=-2
    )
    if _chance.random() < probability
]


@pytest.fixture(scope="module")
def entries(spark):
    return create_df(spark, ENTRIES + ENTRIES[::3], "basket bigint, item bigint")


@pytest.mark.parametrize(
    ("method", "limits"),
    [("auto", {}), ("son", {"CHUNK_ENTRIES": 50}), ("apriori", {"CROWD_SIZE": 5})],
)
def test_each_method_finds_all_frequent_itemsets(entries, shrink, method, limits):
    shrink(**limits)
    expected = brute_force.find_frequent_itemsets(ENTRIES, SUPPORT)
    assert max(len(items) for items, _ in expected) >= 4
    assert_same_rows(mining.frequent_itemsets(entries, SUPPORT, method), expected)


def test_frequent_itemsets_match_fp_growth(entries):
    min_support = (SUPPORT - 0.5) / baskets.count_baskets(entries)
    model = FPGrowth(minSupport=min_support).fit(baskets.whole_baskets(entries))
    expected = model.freqItemsets.selectExpr("sort_array(items)", "freq")
    assert_same_rows(mining.frequent_itemsets(entries, SUPPORT), expected)


def test_son_falls_back_to_joins_with_too_many_local_candidates(spark, shrink):
    # Thirty items share three baskets, one below minimum support, so a chunk has 2^30 candidates.
    rows = [(basket, item) for item in range(30) for basket in (-1, -2, -3, item)]
    entries = create_df(spark, rows, "basket bigint, item bigint")
    shrink(CHUNK_ENTRIES=30, BROADCAST_ITEMSETS=100)
    assert son.Chunks(entries, 4).candidates(4) is None
    assert to_sorted_rows(mining.frequent_itemsets(entries, 4, "son")) == [
        ([i], 4) for i in range(30)
    ]


def test_support_threshold_is_inclusive_and_ignores_duplicates(spark):
    rows = [(basket, "a") for basket in range(7)] + [
        (basket % 6, "b") for basket in range(99)
    ]
    entries = create_df(spark, rows, "basket bigint, item string")
    assert to_sorted_rows(mining.frequent_itemsets(entries, 7)) == [(["a"], 7)]


@pytest.mark.parametrize("limits", [{}, {"CHUNK_ITEMS": 1}], ids=["bitsets", "joins"])
def test_counts_support_of_candidate_itemsets(spark, entries, shrink, limits):
    shrink(**limits)
    itemsets = [
        list(items)
        for n in (1, 2, 4)
        for items in combinations([-2, -1, 0, 2, 5, 99], n)
    ]
    basket_sets = brute_force.group_into_sets(ENTRIES).values()
    expected = [
        (items, sum(basket.issuperset(items) for basket in basket_sets))
        for items in itemsets
    ]
    candidates = create_df(
        spark, [(items,) for items in itemsets], "items array<bigint>"
    )
    assert_same_rows(mining.itemset_support(entries, candidates), expected)


def test_sampling_approximates_support_counts(spark):
    # Item i is in every i-th basket, so a set of primes with product p is in every p-th basket.
    entries = (
        spark.range(60_000)
        .selectExpr("id AS basket", "explode(array(2L, 3L, 5L, 23L)) AS item")
        .where("basket % item = 0")
    )
    estimates = {
        tuple(items): n
        for items, n in to_sorted_rows(mining.sampled_itemsets(entries, 4800))
    }
    exact = {(2,): 30_000, (3,): 20_000, (5,): 12_000, (2, 3): 10_000, (2, 5): 6000}
    assert estimates == pytest.approx(exact, rel=0.1)
    assert estimates != exact


@pytest.mark.parametrize(("support", "method"), [(0, "auto"), (1, "guess")])
def test_invalid_arguments_raise_value_error(entries, support, method):
    with pytest.raises(ValueError):
        mining.frequent_itemsets(entries, support, method)
