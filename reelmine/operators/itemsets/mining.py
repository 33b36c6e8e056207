"""Frequent itemset mining over `basket, item` rows.

An itemset is an `items` array sorted in ascending order, and its `support` is the number of baskets
that contain it. Support thresholds are absolute counts and are inclusive.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_fraction
from reelmine.operators.itemsets import son
from reelmine.operators.itemsets.containment import count_containing_baskets
from reelmine.operators.similarity.overlap import OverlapRule, overlapping_pairs
from reelmine.plans import budgets
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.staging import materialize, materialize_counted

log = logging.getLogger(__name__)

METHODS = ("auto", "son", "apriori")

# Below this per-chunk support threshold, too many itemsets are locally frequent by chance.
_MIN_LOCAL_SUPPORT = 32


@dataclass(frozen=True)
class _Trimmed:
    """Deduplicated entries filtered to the given items, with entry and item counts."""

    entries: DataFrame
    entry_count: int
    item_count: int

    @classmethod
    def of(cls, entries: DataFrame, items: DataFrame) -> "_Trimmed":
        items, item_count = materialize_counted(items.select("item"))
        filtered = skew_safe_join(
            entries.select("basket", "item"), items, "item", "left_semi"
        )
        return cls(*materialize_counted(filtered.distinct()), item_count)

    @property
    def fits_bitsets(self) -> bool:
        return self.item_count <= budgets.CHUNK_ITEMS.get(self.entries.sparkSession)


def frequent_items(entries: DataFrame, min_support: int) -> DataFrame:
    """Return `item, support` for items that appear in at least `min_support` baskets."""
    supports = entries.groupBy("item").agg(F.expr("count(DISTINCT basket) AS support"))
    return supports.where(f"support >= {min_support}")


def frequent_pairs(entries: DataFrame, min_support: int) -> DataFrame:
    """Return `item_a, item_b, support, support_a, support_b` for frequent pairs of bigint items."""
    filtered = skew_safe_join(
        entries, _prune_infrequent_items(entries, min_support), "item", "left_semi"
    )
    members = filtered.selectExpr("item AS set_id", "basket AS member")
    return overlapping_pairs(members, OverlapRule(min_shared=min_support)).selectExpr(
        "set_a AS item_a",
        "set_b AS item_b",
        "shared AS support",
        "size_a AS support_a",
        "size_b AS support_b",
    )


def frequent_itemsets(
    entries: DataFrame, min_support: int, method: str = "auto"
) -> DataFrame:
    """Return `items, support` for every non-empty frequent itemset.

    Items may be of any sortable type, and all methods return the same rows. `son` needs two passes
    regardless of itemset size, but only suits thresholds that stay high when divided across chunks.
    `apriori` needs one pass per itemset size and suits any threshold; it is also the fallback when
    `son` would exceed its budgets. `auto` selects a method based on the threshold.
    """
    if min_support < 1 or method not in METHODS:
        raise ValueError(
            f"need support >= 1 and a method in {METHODS}, not {min_support}, {method!r}"
        )
    if dict(entries.dtypes)["item"] != "bigint":
        return _mine_encoded(entries, min_support, method)
    trimmed = _Trimmed.of(entries, _prune_infrequent_items(entries, min_support))
    chunks = _plan_chunks(trimmed, min_support, method)
    candidates = chunks.candidates(min_support) if chunks else None
    if candidates is None:
        return _mine_levelwise(trimmed.entries, min_support)
    log.info("Counting %d candidates in %d chunks", len(candidates), chunks.count)
    return materialize(chunks.supports(candidates).where(f"support >= {min_support}"))


def sampled_itemsets(
    entries: DataFrame, min_support: int, sample_support: int = 1000
) -> DataFrame:
    """Estimate frequent itemsets from a sample of baskets, returning `items, support_estimate`.

    The sample is deterministic and sized so that the threshold scales down to `sample_support`.
    An estimate's relative standard error is at most about `1 / sqrt(sample_support)`.
    """
    threshold = min(min_support, sample_support)
    sample = entries.where(hash_fraction("basket") < threshold / min_support)
    return frequent_itemsets(sample, threshold).selectExpr(
        "items",
        f"CAST(rint(support * ({min_support} / {threshold})) AS BIGINT) AS support_estimate",
    )


def apriori_candidates(frequent: DataFrame, min_size: int = 3) -> DataFrame:
    """Generate candidate `items` of size k >= `min_size` whose (k - 1)-subsets are all frequent.

    `frequent` must include the frequent pairs. Items are ranked by their degree in the graph of
    those pairs, and an itemset is extended only by higher-ranked neighbors of its top-ranked item.
    This generates each candidate once and prevents high-degree items from causing join fan-out.
    """
    members = frequent.where("size(items) >= 2").selectExpr(
        "items", "explode(items) AS item"
    )
    degrees = (
        members.where("size(items) = 2")
        .groupBy("item")
        .agg(F.expr("count(*) AS partners"))
    )
    with_top_item = materialize(
        skew_safe_join(members, degrees, "item")
        .groupBy("items")
        .agg(F.expr("max_by(item, struct(partners, item)) AS top"))
    )
    edges = with_top_item.where("size(items) = 2").selectExpr(
        "if(items[0] = top, items[1], items[0]) AS top", "top AS added"
    )
    extended = skew_safe_join(
        with_top_item.where(f"size(items) >= {min_size - 1}"), edges, "top"
    )
    subsets = leave_one_out(
        extended.selectExpr("sort_array(array_append(items, added)) AS items")
    )
    return (
        skew_safe_join(
            subsets, frequent.selectExpr("items AS rest"), "rest", "left_semi"
        )
        .groupBy("items")
        .agg(F.expr("count(*) AS frequent_subsets"))
        .where("frequent_subsets = size(items)")
        .select("items")
    )


def itemset_support(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `items, support` for distinct bigint itemsets, including those with zero support."""
    candidates = materialize(
        candidates.select("items", F.monotonically_increasing_id().alias("set_id"))
    )
    members = candidates.selectExpr("set_id", "explode(items) AS member")
    trimmed = _Trimmed.of(entries, members.selectExpr("member AS item").distinct())
    collected = (
        son.collect_if_broadcastable(candidates)
        if trimmed.fits_bitsets and trimmed.entry_count
        else None
    )
    if collected is not None:
        chunk_count = budgets.CHUNK_ENTRIES.tasks_for(
            entries.sparkSession, trimmed.entry_count
        )
        return son.Chunks(trimmed.entries, chunk_count).supports(collected)
    return candidates.join(
        count_containing_baskets(trimmed.entries, members), "set_id"
    ).drop("set_id")


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode `items` into one row per `item`, with the remaining items in `rest`."""
    return itemsets.selectExpr("*", "explode(items) AS item").selectExpr(
        "*", "array_remove(items, item) AS rest"
    )


def _prune_infrequent_items(entries: DataFrame, min_support: int) -> DataFrame:
    """Prefilter items by row count, an upper bound on support that avoids a large shuffle."""
    return entries.groupBy("item").count().where(f"count >= {min_support}")


def _plan_chunks(trimmed: _Trimmed, min_support: int, method: str) -> son.Chunks | None:
    """Plan as many chunks as the cluster and threshold allow, or return None to use Apriori."""
    spark = trimmed.entries.sparkSession
    min_chunks = math.ceil(trimmed.entry_count / budgets.CHUNK_ENTRIES.get(spark))
    max_chunks = max(1, min_support // _MIN_LOCAL_SUPPORT)
    if (
        method == "apriori"
        or not trimmed.fits_bitsets
        or (method == "auto" and min_chunks > max_chunks)
    ):
        return None
    target_chunks = budgets.CHUNK_ENTRIES.tasks_for(spark, trimmed.entry_count)
    return son.Chunks(trimmed.entries, max(min_chunks, min(target_chunks, max_chunks)))


def _mine_levelwise(entries: DataFrame, min_support: int) -> DataFrame:
    singletons = frequent_items(entries, min_support).selectExpr(
        "array(item) AS items", "support"
    )
    pairs, frequent_count = materialize_counted(
        frequent_pairs(entries, min_support).selectExpr(
            "array(item_a, item_b) AS items", "support"
        )
    )
    levels = [singletons, pairs]
    # A frequent itemset of size k has k frequent subsets of size k - 1.
    while frequent_count >= (size := len(levels) + 1):
        log.info("Growing %d frequent sets to size %d", frequent_count, size)
        frequent = pairs if size == 3 else pairs.unionByName(levels[-1])
        supports = itemset_support(entries, apriori_candidates(frequent, min_size=size))
        level, frequent_count = materialize_counted(
            supports.where(f"support >= {min_support}")
        )
        levels.append(level)
    return materialize(union_all(levels))


def _mine_encoded(entries: DataFrame, min_support: int, method: str) -> DataFrame:
    """Encode items as bigints, mine the frequent itemsets and decode the result."""
    codes = materialize(
        _prune_infrequent_items(entries, min_support).withColumn(
            "code", F.monotonically_increasing_id()
        )
    )
    encoded = skew_safe_join(entries, codes, "item").selectExpr(
        "basket", "code AS item"
    )
    members = frequent_itemsets(encoded, min_support, method).selectExpr(
        "items AS codes", "support", "explode(items) AS code"
    )
    return (
        skew_safe_join(members, codes, "code")
        .groupBy("codes", "support")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .select("items", "support")
    )
