"""The two-pass SON algorithm for frequent itemsets (Savasere, Omiecinski, Navathe, 1995).

A globally frequent itemset must meet a proportional threshold in at least one chunk of baskets.
The first pass collects these candidates and the second counts their global support. Items are
bigints.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_bucket
from reelmine.kernels.bitsets import count_local_supports, find_local_frequent_itemsets
from reelmine.plans import budgets
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.products import pair_sums
from reelmine.plans.staging import materialize

Itemsets = list[list[int]]


@dataclass(frozen=True)
class Chunks:
    """Distinct `basket, item` rows, hash-partitioned by basket into `count` single-task chunks."""

    entries: DataFrame
    count: int

    def candidates(self, min_support: int) -> Itemsets | None:
        """Return a superset of the frequent itemsets, or None if it is too large to broadcast."""
        local_support = -(-min_support // self.count)
        itemset_limit = budgets.BROADCAST_ITEMSETS.get(self.entries.sparkSession) + 1

        def mine_chunk(chunk: pa.Table) -> pa.Table:
            return find_local_frequent_itemsets(chunk, local_support, itemset_limit)

        return collect_if_broadcastable(
            self._grouped().applyInArrow(mine_chunk, "items array<bigint>").distinct()
        )

    def supports(self, itemsets: Itemsets) -> DataFrame:
        """Return `items, support` for the given itemsets, or no rows if `entries` is empty."""
        broadcast_itemsets = self.entries.sparkSession.sparkContext.broadcast(itemsets)

        def count_supports(chunk: pa.Table) -> pa.Table:
            return count_local_supports(chunk, broadcast_itemsets.value)

        return (
            self._grouped()
            .applyInArrow(count_supports, "items array<bigint>, support bigint")
            .groupBy("items")
            .agg(F.expr("sum(support) AS support"))
        )

    def _grouped(self) -> GroupedData:
        chunked = self.entries.withColumn("chunk", hash_bucket(self.count, "basket"))
        return chunked.repartitionById(self.count, "chunk").groupBy("chunk")


def collect_if_broadcastable(itemsets: DataFrame) -> Itemsets | None:
    """Collect the `items` arrays into a list, or return None if they exceed the broadcast limit."""
    limit = budgets.BROADCAST_ITEMSETS.get(itemsets.sparkSession)
    rows = itemsets.select("items").take(limit + 1)
    return [row["items"] for row in rows] if len(rows) <= limit else None


def candidate_pairs(
    entries: DataFrame, min_support: int, chunk_count: int = 8
) -> DataFrame:
    """Return the first-pass candidate pairs when baskets are chunked by id modulo `chunk_count`.

    A chunk's threshold is its proportional share of `min_support`, rounded down but at least 1.
    Returns `item_a, item_b, chunks_passed, support, is_frequent` for the pairs of frequent items
    that meet it in any chunk. These chunks are logical groups, not tasks, so they can be any size.
    """
    entries = entries.withColumn("chunk", F.expr(f"pmod(basket, {chunk_count})"))
    chunk_sizes = dict(
        entries.groupBy("chunk").agg(F.count_distinct("basket")).collect()
    )
    basket_count = max(1, sum(chunk_sizes.values()))
    thresholds = [
        max(1, min_support * chunk_sizes.get(chunk, 0) // basket_count)
        for chunk in range(chunk_count)
    ]

    deduplicated = entries.distinct()
    frequent = deduplicated.groupBy("item").count().where(f"count >= {min_support}")
    filtered = materialize(skew_safe_join(deduplicated, frequent, "item", "left_semi"))
    flags = [
        f"CAST(chunk = {chunk} AS TINYINT) AS in_{chunk}"
        for chunk in range(chunk_count)
    ]
    pair_counts = pair_sums(
        filtered.selectExpr("basket", "item AS id", *flags),
        ["basket"],
        {
            "support": [],
            **{f"support_{chunk}": [f"in_{chunk}"] for chunk in range(chunk_count)},
        },
    )
    threshold_checks = (
        f"int(support_{chunk} >= {threshold})"
        for chunk, threshold in enumerate(thresholds)
    )
    return pair_counts.selectExpr(
        "left_id AS item_a",
        "right_id AS item_b",
        f"{' + '.join(threshold_checks)} AS chunks_passed",
        "support",
        f"support >= {min_support} AS is_frequent",
    ).where("item_a < item_b AND chunks_passed > 0")
