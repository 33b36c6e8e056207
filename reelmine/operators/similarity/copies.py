"""Deduplication of sets with identical members.

Searches process one representative per group of identical sets. Duplicates are restored only when
the result is expanded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.similarity.overlap import BOTH_SETS
from reelmine.plans import budgets
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.products import pair_sums
from reelmine.plans.runs import sorted_distinct, join_runs
from reelmine.plans.staging import materialize, measure


@dataclass(frozen=True)
class DistinctSets:
    """A deduplicated collection of sets, with a mapping from each set to its representative.

    Attributes:
        all_members: the distinct `set_id, member` rows of the input, clustered by set.
        copies: `set_id, original, size, copy_count` for every set. `original` is the
            representative, the smallest id among identical sets, and is included in `copy_count`.
        most_copies: the maximum `copy_count`.
    """

    all_members: DataFrame
    copies: DataFrame
    most_copies: int

    @classmethod
    def of(cls, members: DataFrame, min_size: int = 1) -> "DistinctSets":
        """Build from `set_id, member` rows, keeping sets with at least `min_size` members.

        Sets are considered identical if they have the same size and 128-bit fingerprint. The input
        is scanned three times, so it should be cheap to evaluate.
        """
        members = members.selectExpr("CAST(set_id AS BIGINT) AS set_id", "member")
        return cls.of_stored(materialize(sorted_distinct(members, "set_id")), min_size)

    @classmethod
    def of_stored(
        cls, distinct_members: DataFrame, min_size: int = 1
    ) -> "DistinctSets":
        """Like `of`, for rows with a bigint `set_id` that are already distinct and materialized."""
        fingerprint_cols = ["size", "high_bits", "low_bits"]
        fingerprints = distinct_members.groupBy("set_id").agg(
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64('high', member)) AS high_bits"),
            F.expr("bit_xor(xxhash64('low', member)) AS low_bits"),
        )
        groups = (
            fingerprints.where(f"size >= {min_size}")
            .groupBy(*fingerprint_cols)
            .agg(F.expr("min(set_id) AS original"), F.expr("count(*) AS copy_count"))
        )
        copies, stats = measure(
            skew_safe_join(fingerprints, groups, fingerprint_cols).select(
                "set_id", "original", "size", "copy_count"
            ),
            most_copies="max(copy_count)",
        )
        return cls(distinct_members, copies, stats.most_copies or 0)

    @property
    def originals(self) -> DataFrame:
        """The `set_id, size, copy_count` of each representative."""
        return self.copies.where("set_id = original").drop("original")

    @property
    def members(self) -> DataFrame:
        """The `set_id, member, size` rows of the representatives."""
        return join_runs(self.all_members, self.originals.drop("copy_count"), "set_id")

    def self_pairs(self, *exprs: str) -> DataFrame:
        """Pair each representative that has duplicates with itself; `exprs` may use its `size`."""
        duplicated = self.originals.where("copy_count > 1")
        return duplicated.selectExpr("set_id AS set_a", "set_id AS set_b", *exprs)

    def expand(self, pairs: DataFrame) -> DataFrame:
        """Expand pairs of representatives into all underlying set pairs, excluding self-pairs.

        `pairs` has `set_a <= set_b` and numeric columns, which are passed through unchanged.
        """
        value_cols = pairs.drop("set_a", "set_b").columns
        page_size = budgets.PAGE_MEMBERS.get(pairs.sparkSession)
        if self.most_copies <= page_size:
            expanded = self._list_by_joins(pairs)
        else:
            copy_counts = self.originals.select("set_id", "copy_count")
            with_counts = materialize(
                join_both_ends(pairs, copy_counts, "set_id", BOTH_SETS)
            )
            both_large = F.least("copy_count_a", "copy_count_b") > page_size
            expanded = self._list_by_joins(
                with_counts.where(~both_large).select(*pairs.columns)
            )
            expanded = expanded.unionByName(
                self._list_in_tiles(
                    with_counts.where(both_large).select(*pairs.columns)
                )
            )
        return expanded.where("set_a <> set_b OR left_id < right_id").selectExpr(
            "least(left_id, right_id) AS set_a",
            "greatest(left_id, right_id) AS set_b",
            *value_cols,
        )

    def _list_by_joins(self, pairs: DataFrame) -> DataFrame:
        ids = self.copies.selectExpr("original", "set_id AS id")
        return join_both_ends(
            pairs, ids, "original", {"set_a": "left_{}", "set_b": "right_{}"}
        )

    def _list_in_tiles(self, pairs: DataFrame) -> DataFrame:
        """Expand pairs in tiles, as a join would cross two large duplicate groups in one task."""
        endpoints = pairs.selectExpr(
            "*", "posexplode(array(set_a, set_b)) AS (side, original)"
        )
        return pair_sums(
            skew_safe_join(
                self.copies.selectExpr("original", "set_id AS id"),
                endpoints,
                "original",
            ),
            by=["set_a", "set_b"],
            sums={},
            left="side = 0",
            right="side = 1",
            carry=pairs.columns,
        )
