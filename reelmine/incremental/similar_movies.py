"""Incremental maintenance of similar movie pairs as movies gain raters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.numeric import jaccard
from reelmine.operators.history import PAIR_KEY, finite_ratings
from reelmine.operators.similarity import matching, overlap
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.plans.bloom import bloom_prefilter
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.runs import sorted_distinct
from reelmine.plans.staging import materialize, materialize_counted
from reelmine.sources.tables import SCHEMAS
from reelmine.sources.versioned import VersionedTable

_MOVIES = ["movie_a", "movie_b"]
_SETS = ["set_a", "set_b"]


class SimilarMoviesStore:
    """Stores each movie's raters and the movie pairs that meet a Jaccard similarity threshold.

    The pairs table is written last and determines the committed version. Pairs that fall below the
    threshold remain in the table and are filtered out by `read`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = matching.THRESHOLD
    ) -> None:
        schema = "movie_a bigint, movie_b bigint, jaccard double"
        self.threshold = threshold
        self.raters = VersionedTable(spark, f"{folder}/raters", SCHEMAS["test_pairs"])
        self.table = VersionedTable(spark, f"{folder}/similar_movies", schema, _MOVIES)

    def initialize(self, ratings: DataFrame) -> None:
        """Bootstrap raters and similar pairs from a rating history, unless the store exists."""
        if self.table.next_version() == 0:
            pairs = ratings.select(*PAIR_KEY)
            raters = self.raters.replace(0, sorted_distinct(pairs, "movie_id"))
            movies = DistinctSets.of_stored(overlap.movie_audiences(raters))
            pairs = matching.exact_pairs(movies, self.threshold).drop("shared")
            self.table.replace(0, pairs.toDF(*_MOVIES, "jaccard"))

    def read(self) -> DataFrame:
        """Return `movie_a, movie_b, jaccard` for the pairs that currently meet the threshold."""
        return self.table.read().where(F.col("jaccard") >= self.threshold)

    def merge(self, feed: DataFrame) -> DataFrame:
        """Add the users with a finite rating in `feed` and recompute pairs for affected movies.

        Returns `movie_a, movie_b, jaccard_before, jaccard_after, outcome` for the pairs that were
        `added`, `removed` or `changed`.
        """
        version = self.table.next_version()
        existing = self.raters.read(before=version)
        incoming, count = materialize_counted(
            finite_ratings(feed).select(*PAIR_KEY).distinct()
        )
        unmatched = incoming.join(
            bloom_prefilter(existing, incoming, count), PAIR_KEY, "left_anti"
        )
        added = self.raters.merge(version, unmatched.sortWithinPartitions("movie_id"))
        affected_ids = materialize(added.selectExpr("movie_id AS set_id").distinct())
        audiences = existing.selectExpr(
            "movie_id AS set_id", "user_id AS member", "true AS is_old"
        )
        audiences = audiences.union(added.selectExpr("movie_id", "user_id", "false"))
        sizes = materialize(
            audiences.groupBy("set_id").agg(
                F.expr("count_if(is_old) AS old_size"), F.expr("count(*) AS size")
            )
        )

        rule = overlap.OverlapRule(min_jaccard=self.threshold)
        similar_pairs = overlap.overlapping_pairs(
            audiences, rule, affected_ids, sizes
        ).select(*_SETS, jaccard("shared", "size_a", "size_b").alias("jaccard_after"))
        pairs = materialize(
            self._stored_pairs_at(affected_ids).join(similar_pairs, _SETS, "full")
        )
        crossed_threshold = pairs.where(
            "jaccard_before IS NULL OR jaccard_after IS NULL"
        ).select(*_SETS)
        changes = materialize(
            pairs.where("jaccard_before <> jaccard_after")
            .unionByName(
                _compute_old_and_new_similarity(crossed_threshold, audiences, sizes)
            )
            .selectExpr(
                "set_a AS movie_a",
                "set_b AS movie_b",
                "jaccard_before",
                "jaccard_after",
                f"""CASE WHEN jaccard_before < {self.threshold}D THEN 'added'
                         WHEN jaccard_after < {self.threshold}D THEN 'removed'
                         ELSE 'changed' END AS outcome""",
            )
        )
        self.table.merge(
            version, changes.selectExpr(*_MOVIES, "jaccard_after AS jaccard")
        )
        return changes

    def _stored_pairs_at(self, movie_ids: DataFrame) -> DataFrame:
        stored = self.read().toDF(*_SETS, "jaccard_before")
        exploded = stored.selectExpr("*", "explode(array(set_a, set_b)) AS set_id")
        return (
            skew_safe_join(exploded, movie_ids, "set_id", "left_semi")
            .drop("set_id")
            .distinct()
        )


def _compute_old_and_new_similarity(
    pairs: DataFrame, audiences: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Compute Jaccard similarity before and after the merge for pairs with a common rater.

    Intersections are found by probing with the raters of the movie with the smaller audience.
    """
    movie_ids = pairs.selectExpr("explode(array(set_a, set_b)) AS set_id").distinct()
    audiences = materialize(bloom_prefilter(audiences, *materialize_counted(movie_ids)))
    pair_sizes = join_both_ends(pairs, sizes, "set_id", overlap.BOTH_SETS)
    probes = pair_sizes.selectExpr("*", "if(size_a <= size_b, set_a, set_b) AS set_id")
    probes = skew_safe_join(probes, audiences, "set_id").selectExpr(
        *pair_sizes.columns,
        "if(set_id = set_a, set_b, set_a) AS set_id",
        "member",
        "is_old AS was_old",
    )
    return (
        skew_safe_join(probes, audiences, ["set_id", "member"])
        .groupBy(*pair_sizes.columns)
        .agg(
            F.expr("count_if(is_old AND was_old) AS old_shared"),
            F.expr("count(*) AS shared"),
        )
        .select(
            *_SETS,
            jaccard("old_shared", "old_size_a", "old_size_b").alias("jaccard_before"),
            jaccard("shared", "size_a", "size_b").alias("jaccard_after"),
        )
    )
