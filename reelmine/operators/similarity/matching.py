"""Jaccard similarity between sets, such as movie audiences or user baskets."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import jaccard
from reelmine.operators.graph.components import connected_components
from reelmine.operators.similarity import minhash
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.operators.similarity.overlap import (
    BOTH_SETS,
    OverlapRule,
    add_overlaps,
    overlapping_pairs,
)
from reelmine.plans import budgets
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.staging import materialize

# Minimum Jaccard similarity for two sets to be considered similar.
THRESHOLD = 0.5


def exact_pairs(sets: DistinctSets, threshold: float = THRESHOLD) -> DataFrame:
    """Return all similar pairs as `set_a, set_b, shared, jaccard`."""
    return sets.expand(_similar_representatives(sets, threshold))


def verify_candidates(
    sets: DistinctSets, candidates: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the similar `set_a, set_b` pairs of representatives and add their exact `jaccard`."""
    min_overlap = OverlapRule(min_jaccard=threshold).needed("size_a", "size_b")
    overlaps = add_overlaps(
        candidates.select(*BOTH_SETS), sets.all_members, sets.originals
    )
    return overlaps.where(f"shared >= {min_overlap}").select(*BOTH_SETS, _jaccard())


def lsh_pairs(
    sets: DistinctSets, threshold: float = THRESHOLD, band_count: int = 56
) -> DataFrame:
    """Find similar pairs by MinHash LSH and exact verification, as `set_a, set_b, jaccard`.

    A pair of similarity s is found with probability `1 - (1 - s^r)^b` for b bands of r values.
    At s = 0.5 that is 99.9% for 56 bands of 3, but only 36% for 28 bands of 6.

    A hot member shared by many small sets will determine all their MinHash values in some band,
    creating an oversized bucket of mostly dissimilar sets. These buckets skip pair generation:
    their sets go through the exact search, which prefix-filters that member, and the pairs that
    share a bucket are kept. The result is therefore independent of the bucket size limit.
    """
    max_bucket_size = budgets.CROWD_SIZE.get(sets.copies.sparkSession)
    buckets = minhash.Buckets.of(sets, [band_count])
    small_buckets = replace(
        buckets, entries=buckets.entries.where(f"bucket_size <= {max_bucket_size}")
    )
    pairs = verify_candidates(
        sets, small_buckets.pairs(OverlapRule(min_jaccard=threshold)), threshold
    )
    if buckets.largest > max_bucket_size:
        hot_entries = buckets.entries.where(f"bucket_size > {max_bucket_size}")
        sizes = materialize(hot_entries.select("set_id", "size").distinct())
        set_buckets = hot_entries.groupBy("set_id").agg(
            F.expr("collect_list(bucket) AS buckets")
        )
        overlaps = join_both_ends(
            _find_overlapping_pairs(sets, threshold, sizes),
            set_buckets,
            "set_id",
            BOTH_SETS,
        )
        same_bucket_pairs = overlaps.where("arrays_overlap(buckets_a, buckets_b)")
        pairs = pairs.unionByName(
            same_bucket_pairs.select(*BOTH_SETS, _jaccard())
        ).distinct()
    return sets.expand(pairs.unionByName(sets.self_pairs("1D AS jaccard")))


def lsh_candidates(sets: DistinctSets, band_count: int) -> DataFrame:
    """Return all pairs that match on any band, as `set_a, set_b, bands_matched, jaccard`."""
    candidates = minhash.Buckets.of(sets, [band_count]).pairs()
    scored = add_overlaps(candidates, sets.all_members, sets.originals).select(
        *BOTH_SETS, F.expr(f"matches_{band_count} AS bands_matched"), _jaccard()
    )
    self_pairs = sets.self_pairs(f"{band_count} AS bands_matched", "1D AS jaccard")
    return sets.expand(scored.unionByName(self_pairs))


def banding_recall(
    sets: DistinctSets, band_counts: Sequence[int], threshold: float = THRESHOLD
) -> DataFrame:
    """Measure the number of candidates and the recall against the exact search, per band count.

    Returns `band_count, candidate_pairs, true_pairs, found_pairs, recall`. Pairs involving
    duplicates are counted from the group sizes without being expanded.
    """
    true_pairs = _find_overlapping_pairs(sets, threshold, sets.originals).selectExpr(
        *BOTH_SETS, "true AS is_true"
    )
    pairs = (
        minhash.Buckets.of(sets, band_counts)
        .pairs()
        .join(true_pairs, list(BOTH_SETS), "full")
    )
    self_pairs = sets.self_pairs(
        "true AS is_true", *[f"{n} AS matches_{n}" for n in band_counts]
    )
    with_counts = join_both_ends(
        pairs.unionByName(self_pairs), sets.originals, "set_id", BOTH_SETS
    )
    weight_sql = """if(set_a = set_b, copy_count_a * (copy_count_a - 1) DIV 2,
                   copy_count_a * copy_count_b)"""
    metrics_sql = ", ".join(
        f"""struct({n} AS band_count,
                   sum(weight) FILTER (WHERE matches_{n} > 0) AS candidate_pairs,
                   sum(weight) FILTER (WHERE is_true) AS true_pairs,
                   sum(weight) FILTER (WHERE is_true AND matches_{n} > 0) AS found_pairs)"""
        for n in band_counts
    )
    return (
        with_counts.withColumn("weight", F.expr(weight_sql))
        .agg(F.expr(f"array({metrics_sql}) AS layouts"))
        .selectExpr("inline(layouts)")
        .fillna(0)
        .withColumn("recall", F.try_divide("found_pairs", "true_pairs"))
    )


def similar_groups(sets: DistinctSets, threshold: float = THRESHOLD) -> DataFrame:
    """Return the connected components of the similar pairs as `set_id, group_id, group_size`."""
    edges = _similar_representatives(sets, threshold).selectExpr(
        "set_a AS src", "set_b AS dst"
    )
    labels = connected_components(edges).toDF("original", "group_id")
    grouped = skew_safe_join(sets.copies, labels, "original")
    sizes = grouped.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return skew_safe_join(grouped, sizes, "group_id").select(
        "set_id", "group_id", "group_size"
    )


def suggest_tags(
    sets: DistinctSets, tags: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `set_id, tag` rows for the tags that a set lacks but similar sets have.

    Adds the `peer_count` of those similar sets and the `best_jaccard` among them.
    """
    existing_tags = tags.where("tag IS NOT NULL").select("set_id", "tag").distinct()
    tag_counts = (
        skew_safe_join(existing_tags, sets.copies, "set_id")
        .groupBy(F.expr("original AS peer"), "tag")
        .agg(F.expr("count(*) AS carriers"))
    )
    peers = _similar_representatives(sets, threshold).selectExpr(
        "explode(array_distinct(array(set_a, set_b))) AS original", "*"
    )
    peers = peers.selectExpr(
        "original", "if(original = set_a, set_b, set_a) AS peer", "jaccard"
    )
    candidate_tags = (
        skew_safe_join(peers, tag_counts, "peer")
        .groupBy("original", "tag")
        .agg(
            F.expr("sum(carriers) AS peer_count"),
            F.expr("max(jaccard) AS best_jaccard"),
        )
    )
    return (
        skew_safe_join(sets.copies, candidate_tags, "original")
        .join(existing_tags, ["set_id", "tag"], "left_anti")
        .select("set_id", "tag", "peer_count", "best_jaccard")
    )


def largest_set_overlaps(members: DataFrame, limit: int = 100) -> DataFrame:
    """Estimate the pairwise similarity of the `limit` largest sets with MinHash.

    Returns `set_a, set_b, size_a, size_b, jaccard_estimate`. There are few enough signatures to
    collect them into a single row for comparison.
    """
    largest_sets = materialize(
        members.groupBy("set_id")
        .agg(F.expr("count(DISTINCT member) AS size"))
        .orderBy(F.desc("size"), "set_id")
        .limit(limit)
    )
    # Linear hashes are biased on runs of consecutive ids, so pre-hash the ids.
    hashed_members = members.join(
        F.broadcast(largest_sets), "set_id", "left_semi"
    ).withColumn("member", F.xxhash64("member"))
    matches_sql = (
        "filter(zip_with(a.signature, b.signature, (x, y) -> x = y), same -> same)"
    )
    return (
        minhash.signatures(hashed_members.distinct())
        .join(F.broadcast(largest_sets), "set_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(set_id, size, signature))) AS signed"
            )
        )
        .selectExpr("signed", "posexplode(signed) AS (position, a)")
        .selectExpr("a", f"explode(slice(signed, position + 2, {limit})) AS b")
        .selectExpr(
            "a.set_id AS set_a",
            "b.set_id AS set_b",
            "a.size AS size_a",
            "b.size AS size_b",
            f"size({matches_sql}) / size(a.signature) AS jaccard_estimate",
        )
    )


def _find_overlapping_pairs(
    sets: DistinctSets, threshold: float, sizes: DataFrame
) -> DataFrame:
    return overlapping_pairs(
        sets.all_members, OverlapRule(min_jaccard=threshold), sizes=sizes
    )


def _similar_representatives(sets: DistinctSets, threshold: float) -> DataFrame:
    """Return similar pairs of representatives, including self-pairs for those with duplicates."""
    overlaps = _find_overlapping_pairs(sets, threshold, sets.originals)
    self_pairs = sets.self_pairs("size AS shared", "1D AS jaccard")
    return materialize(
        overlaps.select(*BOTH_SETS, "shared", _jaccard()).unionByName(self_pairs)
    )


def _jaccard() -> Column:
    return jaccard("shared", "size_a", "size_b").alias("jaccard")
