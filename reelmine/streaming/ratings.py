"""Current ratings and running means from a stream of rating events."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators import aggregates, history
from reelmine.plans.staging import materialize
from reelmine.streaming.job import StreamJob, deduplicate_rating_events


class CurrentRatings(StreamJob):
    """Maintain the latest event for each user and movie.

    A deleted rating is kept as a tombstone, which also suppresses older ratings that arrive late.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ratings = self.table(
            "current_ratings",
            "user_id bigint, movie_id bigint, event_id bigint, rating double, rated_at timestamp",
            history.PAIR_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return history.deciding_events(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.ratings.merge(version, batch)

    def result(self) -> DataFrame:
        return self.ratings.read().where("rating IS NOT NULL")


class MovieMeans(StreamJob):
    """Maintain each movie's mean rating and rating count over deduplicated events."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.means = self.table(
            "movie_means",
            "movie_id bigint, rating_avg double, rating_count bigint",
            ["movie_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregates.movie_means(deduplicate_rating_events(stream))

    def apply(self, batch: DataFrame, version: int) -> None:
        self.means.merge(version, batch)

    def result(self) -> DataFrame:
        return self.means.read()


class TagMeans(StreamJob):
    """Maintain the mean rating of each tag in a static tags table.

    Each batch is pre-aggregated by movie before the join with the tags. A stream-static join would
    instead fan out every event of a popular movie across its many tags.
    """

    def __init__(self, spark: SparkSession, folder: str, tags: DataFrame) -> None:
        super().__init__(spark, folder)
        self.uses = materialize(aggregates.count_tag_uses(tags))
        self.totals = self.table(
            "tag_totals", "tag string, rating_sum double, pairings decimal(38)", ["tag"]
        )
        self.means = self.table(
            "tag_means", "tag string, rating_avg double, pairing_count bigint", ["tag"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_rating_events(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        increments = aggregates.tag_totals(
            self.settle(aggregates.movie_totals(batch)), self.uses
        )
        totals = self.totals.accumulate(version, increments)
        self.means.merge(version, aggregates.tag_means_from_totals(totals))

    def result(self) -> DataFrame:
        return self.means.read()
