"""Streaming jobs that track the most frequently rated movies."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.times import utc_week_start
from reelmine.operators.history import PAIR_KEY, finite_ratings
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import measure
from reelmine.streaming.job import StreamJob


class WeeklyTopMovies(StreamJob):
    """Maintain each week's top movies by distinct raters; late events update their event-time week.

    Counts never decrease, so only a week's previous top movies and changed counts need reranking.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, limit: int = 10) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.rankings = self.table(
            "weekly_top_movies",
            "week_start date, place int, movie_id bigint, rater_count bigint",
            ["week_start", "place"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            finite_ratings(stream)
            .select(utc_week_start("rated_at").alias("week_start"), *PAIR_KEY)
            .dropDuplicates()
            .groupBy("week_start", "movie_id")
            .agg(F.expr("count(*) AS rater_count"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        updated_counts = self.settle(batch)
        weeks = updated_counts.select("week_start").distinct()
        previous_top = (
            self.rankings.read(before=version).join(weeks, "week_start").drop("place")
        )
        candidates = (
            previous_top.unionByName(updated_counts)
            .groupBy("week_start", "movie_id")
            .agg(F.expr("max(rater_count) AS rater_count"))
        )
        sort_cols = [F.desc("rater_count"), "movie_id"]
        self.rankings.merge(
            version, top_per_group(candidates, ["week_start"], sort_cols, self.limit)
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


class FrequentMovies(StreamJob):
    """Track heavy hitters: movies that account for at least `share` of the delivered ratings.

    Each batch's counts are merged into a fixed-size Misra-Gries summary (Agarwal et al., 2012).
    Given N ratings, a count is underestimated by at most `error * N`. Every movie with at least
    `share * N` ratings is reported, and none with fewer than `(share - error) * N`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share: float = 0.005,
        error: float = 0.0005,
    ) -> None:
        super().__init__(spark, folder)
        self.capacity = math.ceil(1 / error)
        self.reported_share = share - error
        self.summary = self.table(
            "summary", "movie_id bigint, counter bigint, seen bigint"
        )
        self.frequent = self.table(
            "frequent_movies", "movie_id bigint, count_estimate bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return finite_ratings(stream).selectExpr("movie_id", "1L AS counter")

    def apply(self, batch: DataFrame, version: int) -> None:
        merged, totals = measure(
            self.summary.read(before=version)
            .unionByName(batch, allowMissingColumns=True)
            .groupBy("movie_id")
            .agg(
                F.expr("sum(counter) AS counter"),
                F.expr("max(seen) AS seen"),
                F.expr("count_if(seen IS NULL) AS arrived"),
            ),
            seen="coalesce(max(seen), 0) + coalesce(sum(arrived), 0)",
            movies="count(*)",
        )
        top_counters = merged.orderBy(F.desc("counter"), "movie_id").limit(
            self.capacity
        )
        decrement = (
            top_counters.agg(F.min("counter")).first()[0]
            if totals.movies > self.capacity
            else 0
        )
        summary = self.summary.replace(
            version,
            top_counters.selectExpr(
                "movie_id",
                f"counter - {decrement} AS counter",
                f"{totals.seen}L AS seen",
            ),
        )
        heavy_hitters = summary.where(f"counter >= {self.reported_share}D * seen")
        self.frequent.replace(
            version, heavy_hitters.selectExpr("movie_id", "counter AS count_estimate")
        )

    def result(self) -> DataFrame:
        return self.frequent.read()
