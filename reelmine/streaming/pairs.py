"""Incremental mining of frequently co-rated movie pairs from a stream of rating events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.history import PAIR_KEY, finite_ratings
from reelmine.operators.similarity import overlap
from reelmine.plans import budgets
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.products import pair_sums
from reelmine.plans.staging import materialize, measure
from reelmine.streaming.job import StreamJob

_PAIR_COLUMN_TEMPLATES = {"movie_a": "{}_a", "movie_b": "{}_b"}


class FrequentPairs(StreamJob):
    """Maintain the movie pairs that co-occur in at least `support` baskets.

    Each batch updates a table of pair counts, which is kept small in two ways:

    * It covers only movies that are frequent themselves. When a movie becomes frequent, its
      earlier ratings are counted as if they had just arrived.
    * It excludes oversized baskets (the `giants` table), whose contribution is added when a pair
      is published. A pair that occurs only in oversized baskets needs `support` of them, and is
      found by an overlap search restricted to movies that occur in at least that many.

    Row counts per movie and user are also maintained, so a batch regroups only changed baskets.
    """

    def __init__(self, spark: SparkSession, folder: str, support: int = 5) -> None:
        super().__init__(spark, folder)
        schema = "movie_a bigint, movie_b bigint, support bigint"
        self.support = support
        self.baskets = self.table("baskets", "user_id bigint, movie_id bigint")
        self.raters = self.table(
            "rater_counts", "movie_id bigint, count bigint", ["movie_id"]
        )
        self.sizes = self.table(
            "basket_sizes", "user_id bigint, count bigint", ["user_id"]
        )
        self.giants = self.table("giants", "user_id bigint")
        self.counts = self.table("pair_counts", schema, list(_PAIR_COLUMN_TEMPLATES))
        self.frequent = self.table(
            "frequent_pairs", schema, list(_PAIR_COLUMN_TEMPLATES)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return finite_ratings(stream).select(*PAIR_KEY).dropDuplicates()

    def apply(self, batch: DataFrame, version: int) -> None:
        existing_entries = self.baskets.read(before=version).selectExpr(
            "*", "true AS is_earlier"
        )
        new_entries = self.baskets.merge(version, batch).selectExpr(
            "*", "false AS is_earlier"
        )
        oversized_baskets = self._update_giants(new_entries, version)
        entries = _flag_oversized_baskets(
            existing_entries.unionByName(new_entries), oversized_baskets
        )
        changed_entries = _get_changed_basket_entries(
            entries, self._update_frequent_movies(new_entries, version)
        )
        supports = self.counts.accumulate(
            version, materialize(_compute_pair_count_deltas(changed_entries))
        )
        if oversized_baskets:
            supports = self._with_giants(
                supports, materialize(entries.where("is_giant")), version
            )
        self.frequent.merge(version, supports.where(f"support >= {self.support}"))

    def result(self) -> DataFrame:
        return self.frequent.read()

    def _update_giants(self, new_entries: DataFrame, version: int) -> DataFrame | None:
        """Update and return the oversized baskets, if any; `was_giant` flags the existing ones."""
        updated_sizes = self.sizes.accumulate(
            version, new_entries.groupBy("user_id").count()
        )
        over_limit = updated_sizes.where(
            f"count > {budgets.TILE_WIDTH.get(self.spark)}"
        ).select("user_id")
        existing = self.giants.read(before=version)
        added = self.giants.merge(
            version, over_limit.join(existing, "user_id", "left_anti")
        )
        oversized_baskets = existing.selectExpr("*", "true AS was_giant").union(
            added.selectExpr("*", "false")
        )
        return None if oversized_baskets.isEmpty() else oversized_baskets

    def _update_frequent_movies(
        self, new_entries: DataFrame, version: int
    ) -> DataFrame:
        """Update rater counts and return frequent movies; `was_frequent` flags the existing ones."""
        self.raters.accumulate(version, new_entries.groupBy("movie_id").count())
        before, after = (
            self.raters.read(before=end)
            .where(f"count >= {self.support}")
            .select("movie_id")
            for end in (version, version + 1)
        )
        return after.join(
            before.withColumn("was_frequent", F.lit(True)), "movie_id", "left"
        )

    def _with_giants(
        self, updated_counts: DataFrame, entries: DataFrame, version: int
    ) -> DataFrame:
        """Return total support, including oversized baskets, for the pairs that a batch affects.

        These are the pairs in `updated_counts` and those with a movie new to an oversized basket.
        """
        members = overlap.movie_audiences(entries)
        sizes, (max_oversized_support,) = measure(
            entries.groupBy(F.expr("movie_id AS set_id")).agg(
                F.expr("count(*) AS size"),
                F.expr("bool_or(NOT (is_earlier AND was_giant)) AS is_touched"),
            ),
            most_giants="max(size)",
        )
        affected_movies = sizes.where("is_touched")
        counts = self.counts.read(before=version + 1).where("support > 0")
        affected_pairs = join_both_ends(
            counts, affected_movies, "set_id", _PAIR_COLUMN_TEMPLATES, "left"
        ).where("is_touched_a OR is_touched_b")
        pairs = updated_counts.union(affected_pairs.select(updated_counts.columns))
        candidate_pairs = pairs.where(
            f"support >= {self.support - max_oversized_support}"
        ).distinct()
        totals = overlap.add_overlaps(
            candidate_pairs.toDF(*overlap.BOTH_SETS, "support"), members, sizes
        ).selectExpr(
            "set_a AS movie_a", "set_b AS movie_b", "support + shared AS support"
        )
        if max_oversized_support < self.support:
            return totals
        rule = overlap.OverlapRule(self.support)
        eligible_movies = sizes.where(f"size >= {self.support}")
        oversized_basket_pairs = overlap.overlapping_pairs(
            members, rule, affected_movies, eligible_movies
        )
        combined = totals.union(
            oversized_basket_pairs.select(*overlap.BOTH_SETS, "shared")
        )
        return combined.groupBy(*_PAIR_COLUMN_TEMPLATES).agg(
            F.expr("max(support) AS support")
        )


def _flag_oversized_baskets(
    entries: DataFrame, oversized_baskets: DataFrame | None
) -> DataFrame:
    """Flag entries whose basket is oversized before (`was_giant`) and after (`is_giant`) a batch."""
    if not oversized_baskets:
        return entries.selectExpr("*", "false AS was_giant", "false AS is_giant")
    return skew_safe_join(entries, oversized_baskets, "user_id", "left").withColumns(
        {
            "is_giant": F.expr("was_giant IS NOT NULL"),
            "was_giant": F.expr("was_giant IS TRUE"),
        }
    )


def _get_changed_basket_entries(
    entries: DataFrame, frequent_movies: DataFrame
) -> DataFrame:
    """Return the counted entries of the baskets that a batch affects.

    `change` is 1 for an entry added to the counts, -1 for one removed and 0 otherwise.
    """
    entries = entries.where("NOT was_giant")
    was_counted = F.expr("is_earlier AND was_frequent IS TRUE")
    is_counted = ~F.col("is_giant")
    newly_frequent = skew_safe_join(
        entries, frequent_movies.where("was_frequent IS NULL"), "movie_id"
    )
    new_entries = entries.where("NOT is_earlier")
    users = materialize(
        newly_frequent.select("user_id").union(new_entries.select("user_id")).distinct()
    )
    return materialize(
        skew_safe_join(
            skew_safe_join(entries, users, "user_id", "left_semi"),
            frequent_movies,
            "movie_id",
        )
        .where(was_counted | is_counted)
        .select(
            *PAIR_KEY,
            (is_counted.cast("int") - was_counted.cast("int")).alias("change"),
        )
    )


def _compute_pair_count_deltas(entries: DataFrame) -> DataFrame:
    """Compute the signed change in each pair's count from the changed entries."""
    # Two changed entries in the same basket are paired in both directions, so weight each by 0.5.
    directed_deltas = pair_sums(
        entries.selectExpr("*", "movie_id AS id", "if(change = 0, 1D, 0.5D) AS worth"),
        ["user_id"],
        {"gain": ["left_change", "right_worth"]},
        left="change <> 0",
    )
    return directed_deltas.groupBy(
        F.expr("least(left_id, right_id) AS movie_a"),
        F.expr("greatest(left_id, right_id) AS movie_b"),
    ).agg(F.expr("CAST(sum(gain) AS BIGINT) AS support"))
