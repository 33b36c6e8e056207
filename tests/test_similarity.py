"""Tests comparing overlap searches with brute force on hot keys, duplicate sets and large sets."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reelmine.operators.similarity import matching, minhash, nearest, overlap
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.operators.similarity.overlap import OverlapRule
from reelmine.plans.joins import find_hot_keys
from tests.support.brute_force import jaccard, group_into_sets
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows
from tests.support.frames import create_df
from tests.support.plans import count_shuffled_rows

_chance = random.Random(11)
MEMBERS = [
    (set_id, member)
    for set_id in range(-10, 50)
    for member in range(-3, 12)
    if _chance.random() < (0.7 if member < 0 else 0.15)
]
MEMBERS += [(set_id, member) for set_id in range(100, 115) for member in (-1, 4, 5)]
SETS = group_into_sets(MEMBERS)
PAIRS = list(combinations(sorted(SETS), 2))


def make_overlap_row(a: int, b: int) -> tuple:
    set_a = SETS.get(a, set())
    set_b = SETS.get(b, set())
    return a, b, len(set_a), len(set_b), len(set_a & set_b)


@pytest.fixture(scope="module")
def members(spark):
    return create_df(spark, MEMBERS + MEMBERS[::4], "set_id bigint, member bigint")


@pytest.fixture(scope="module")
def distinct_sets(members):
    return DistinctSets.of(members)


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "crowd_size"),
    [(3, "0", 30), (1, "1/2", 30), (2, "3/10", 1)],
)
@pytest.mark.parametrize("limits", [{}, {"LISTED_CROWDS": 2}], ids=["listed", "paged"])
def test_isolating_hot_members_preserves_all_pairs(
    members, shrink, min_shared, min_jaccard, crowd_size, limits
):
    shrink(CROWD_SIZE=crowd_size, **limits)
    expected = [
        make_overlap_row(a, b)
        for a, b in PAIRS
        if len(SETS[a] & SETS[b]) >= min_shared
        if jaccard(SETS[a], SETS[b]) >= Fraction(min_jaccard)
    ]
    rule = OverlapRule(min_shared, float(Fraction(min_jaccard)))
    assert_same_rows(overlap.overlapping_pairs(members, rule), expected)


def test_targeted_search_returns_each_pair_with_a_target_set_once(
    spark, members, shrink
):
    shrink(CROWD_SIZE=30)
    target_ids = {-10, 3, 4, 20, 101, 102}
    actual = overlap.overlapping_pairs(
        members,
        OverlapRule(2),
        create_df(spark, [(key,) for key in target_ids], "set_id bigint"),
    )
    expected = [make_overlap_row(a, b) for a, b in PAIRS if {a, b} & target_ids]
    assert_same_rows(actual, [row for row in expected if row[-1] >= 2])


def test_search_with_many_targets_excludes_only_pairs_without_a_target_set(
    spark, members, shrink
):
    shrink(CROWD_SIZE=30, TILE_PRODUCTS=2_000)
    target_ids = {key for key in SETS if key % 4}
    actual = overlap.overlapping_pairs(
        members,
        OverlapRule(2),
        create_df(spark, [(key,) for key in target_ids], "set_id bigint"),
    )
    expected = [make_overlap_row(a, b) for a, b in PAIRS if {a, b} & target_ids]
    assert_same_rows(actual, [row for row in expected if row[-1] >= 2])


@pytest.mark.parametrize(
    "rule", [OverlapRule(min_shared=2), OverlapRule(min_jaccard=0.5)]
)
def test_member_shared_by_all_sets_does_not_generate_all_pairs(spark, rule):
    # Self-joining 200,000 sets on their common member would generate 2 * 10^10 pairs.
    members_df = spark.range(200_000).selectExpr(
        "id AS set_id", "explode(array(-1, greatest(id, 1))) AS member"
    )
    assert to_sorted_rows(overlap.overlapping_pairs(members_df, rule)) == [
        (0, 1, 2, 2, 2)
    ]


def test_add_overlaps_handles_sets_spanning_pages(spark, members, shrink):
    shrink(PAGE_MEMBERS=2)
    pairs = [*PAIRS[::9], (1, 999), (998, 999)]
    distinct_df = members.distinct()
    actual = overlap.add_overlaps(
        create_df(spark, pairs, "set_a bigint, set_b bigint"),
        distinct_df,
        overlap.set_sizes(distinct_df),
    )
    assert_same_rows(actual, [make_overlap_row(a, b) for a, b in pairs])


def test_large_duplicate_group_is_expanded_in_tiles(distinct_sets, shrink):
    shrink(PAGE_MEMBERS=4, TILE_WIDTH=8)
    scored_pairs = [
        (a, b, len(SETS[a] & SETS[b]), jaccard(SETS[a], SETS[b])) for a, b in PAIRS
    ]
    assert distinct_sets.most_copies >= 15
    assert_same_rows(
        matching.exact_pairs(distinct_sets), [r for r in scored_pairs if r[-1] >= 0.5]
    )


def test_lsh_buckets_support_custom_signatures(members, distinct_sets):
    hashes = [minhash.LinearHash(3 * n + 1, n, prime=61) for n in range(12)]
    signatures_df = minhash.signatures(members, hashes, buckets=6)
    signatures = to_dict(
        signatures_df.join(distinct_sets.originals, "set_id", "left_semi")
    )
    band_matches = [
        (
            a,
            b,
            sum(signatures[a][i : i + 6] == signatures[b][i : i + 6] for i in (0, 6)),
        )
        for a, b in combinations(sorted(signatures), 2)
    ]
    actual = minhash.Buckets.of(distinct_sets, [2], signatures_df).pairs()
    assert_same_rows(actual, [row for row in band_matches if row[-1]])


def test_oversized_buckets_fall_back_to_exact_search(distinct_sets, shrink):
    shrink(CROWD_SIZE=4)
    scored_pairs = [(a, b, jaccard(SETS[a], SETS[b])) for a, b in PAIRS]
    assert_same_rows(
        matching.lsh_pairs(distinct_sets), [r for r in scored_pairs if r[-1] >= 0.5]
    )


def test_lsh_pairs_are_independent_of_bucket_size_threshold(distinct_sets, shrink):
    baseline = to_sorted_rows(matching.lsh_pairs(distinct_sets, band_count=14))
    assert len(baseline) < sum(jaccard(SETS[a], SETS[b]) >= 0.5 for a, b in PAIRS)
    shrink(CROWD_SIZE=2)
    assert_same_rows(matching.lsh_pairs(distinct_sets, band_count=14), baseline)


def test_duplicate_sets_are_grouped_and_ranked_without_enumerating_pairs(spark):
    sets = DistinctSets.of(
        spark.range(50_000).selectExpr("id AS set_id", "7L AS member")
    )
    groups_df = matching.similar_groups(sets).groupBy("group_id", "group_size").count()
    assert to_sorted_rows(groups_df) == [(0, 50_000, 50_000)]
    rank_counts_df = (
        nearest.nearest_sets(sets, limit=2).groupBy("place", "neighbor_id").count()
    )
    assert to_dict(rank_counts_df) == {
        (1, 0): 49_999,
        (1, 1): 1,
        (2, 1): 49_998,
        (2, 2): 2,
    }


def find_two_nearest_neighbors(sets: dict[int, set]) -> list[tuple]:
    expected = []
    for key, items in sets.items():
        ranked = sorted(
            (-jaccard(items, sets[other]), other) for other in sets.keys() - {key}
        )
        top_two = enumerate(ranked[:2], start=1)
        expected += [
            (key, rank, other, -neg_score)
            for rank, (neg_score, other) in top_two
            if neg_score
        ]
    return expected


@pytest.mark.parametrize("width", [1, 25], ids=["all members", "the three commonest"])
def test_nearest_sets_are_exact_when_hot_members_are_isolated(
    distinct_sets, shrink, width
):
    shrink(TILE_WIDTH=width)
    assert_same_rows(
        nearest.nearest_sets(distinct_sets, limit=2), find_two_nearest_neighbors(SETS)
    )


def test_nearest_sets_handles_100_hot_members(spark, shrink):
    rng = random.Random(12)
    base_sets = [rng.sample(range(100), 70) for _ in range(8)]
    rows = [
        (set_id, member)
        for set_id in range(160)
        for member in base_sets[set_id % 8]
        + rng.sample(range(100, 400), rng.randrange(12))
    ]
    shrink(TILE_WIDTH=15)
    sets = DistinctSets.of(create_df(spark, rows, "set_id bigint, member bigint"))
    assert len(find_hot_keys(sets.members, "member", 15, 1_000)) == 100
    assert_same_rows(
        nearest.nearest_sets(sets, limit=2),
        find_two_nearest_neighbors(group_into_sets(rows)),
    )


def test_minhash_handles_set_spanning_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hashes = [minhash.LinearHash(5, 3, 1009), *minhash.standard_hashes(3)]
    members_df = spark.range(400).selectExpr(
        "if(id < 5, id, 9) AS set_id", "id * id AS member"
    )
    expected = {
        key: [min((a * x + b) % p for x in values) for a, b, p in hashes]
        for key, values in group_into_sets(to_sorted_rows(members_df)).items()
    }
    assert to_dict(minhash.signatures(members_df, hashes)) == expected


@pytest.mark.parametrize("arguments", [{"min_shared": 0}, {"min_jaccard": 1.5}])
def test_overlap_rule_rejects_invalid_thresholds(arguments):
    with pytest.raises(ValueError):
        OverlapRule(**arguments)


def test_singleton_buckets_are_pruned_before_grouping(spark, monkeypatch):
    sets = DistinctSets.of(
        spark.range(1_000).selectExpr("id AS set_id", "id AS member")
    )
    signatures_df = spark.range(1_000).selectExpr(
        "id AS set_id", "array(id, id % 990) AS signature"
    )
    join_input_counts = []
    original_join = minhash.skew_safe_join

    def spy_join(bands_df, *args):
        join_input_counts.append(bands_df.count())
        return original_join(bands_df, *args)

    monkeypatch.setattr(minhash, "skew_safe_join", spy_join)
    pairs_df = minhash.Buckets.of(sets, [2], signatures_df).pairs()
    assert_same_rows(pairs_df, [(n, 990 + n, 1) for n in range(10)])
    assert max(join_input_counts) < 200


def test_overlap_search_joins_entries_to_sets_only_once(spark, monkeypatch):
    plans, original_pair_sums = [], overlap.pair_sums

    def spy_pair_sums(entries_df, *args, **kwargs):
        plans.append(entries_df._jdf.queryExecution().sparkPlan().toString())
        return original_pair_sums(entries_df, *args, **kwargs)

    monkeypatch.setattr(overlap, "pair_sums", spy_pair_sums)
    members_df = create_df(
        spark, [(1, 7), (1, 8), (2, 7), (2, 8), (3, 8)], "set_id long, member long"
    )
    assert to_sorted_rows(overlap.overlapping_pairs(members_df, OverlapRule(2))) == [
        (1, 2, 2, 2, 2)
    ]
    assert plans and not any("Join" in plan for plan in plans)


def test_member_join_shuffles_few_rows_per_set(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    members_df = spark.range(6_000).selectExpr(
        "id % 10 AS set_id", "id % 5000 AS member"
    )
    joined_df = DistinctSets.of(members_df).members
    assert count_shuffled_rows(joined_df) < 50
    assert_same_rows(joined_df, [(member % 10, member, 500) for member in range(5_000)])


def test_exact_pairs_are_unchanged_with_small_sort_budget(members, shrink):
    shrink(SORTED_ROWS=20)
    scored_pairs = [
        (a, b, len(SETS[a] & SETS[b]), jaccard(SETS[a], SETS[b])) for a, b in PAIRS
    ]
    actual = matching.exact_pairs(DistinctSets.of(members))
    assert_same_rows(actual, [row for row in scored_pairs if row[-1] >= 0.5])


def test_add_overlaps_joins_only_members_of_requested_sets(spark, monkeypatch):
    members_df = spark.range(4_000).selectExpr("id DIV 2 AS set_id", "id % 3 AS member")
    join_input_counts = []
    original_join = overlap.skew_safe_join

    def spy_join(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(overlap, "skew_safe_join", spy_join)
    pairs_df = create_df(spark, [(0, 1)], "set_a bigint, set_b bigint")
    actual = overlap.add_overlaps(pairs_df, members_df, overlap.set_sizes(members_df))
    assert to_sorted_rows(actual) == [(0, 1, 2, 2, 1)]
    assert max(join_input_counts) < 200
