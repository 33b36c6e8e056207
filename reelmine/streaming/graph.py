"""Incremental construction of the co-rating graph from a stream of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.graph.corating import MIN_SHARED, edge_creation_times
from reelmine.operators.history import PAIR_KEY
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import materialize
from reelmine.streaming.job import StreamJob


class CoratingEdges(StreamJob):
    """Maintain each edge with the time its two users first had `min_shared` movies in common.

    The job stores the earliest rating time per user and movie. It keeps no state for unlinked user
    pairs, because a popular movie would create far too many. Each batch recomputes the edges of
    its users, so a late rating can also move an edge's creation time earlier.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, min_shared: int = MIN_SHARED
    ) -> None:
        super().__init__(spark, folder)
        self.min_shared = min_shared
        self.firsts = self.table(
            "firsts", "user_id bigint, movie_id bigint, since timestamp", PAIR_KEY
        )
        self.edges = self.table(
            "edges", "src bigint, dst bigint, linked_at timestamp", ["src", "dst"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        timestamped_events = stream.where("rated_at IS NOT NULL")
        return timestamped_events.groupBy(*PAIR_KEY).agg(
            F.expr("min(rated_at) AS since")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        users = self.firsts.merge(version, batch).select("user_id").distinct()
        first_ratings = self.firsts.read(before=version + 1)
        candidate_users = self._possible_partners(first_ratings, users)
        candidate_ratings = materialize(
            skew_safe_join(first_ratings, candidate_users, "user_id", "left_semi")
        )
        self.edges.merge(
            version, edge_creation_times(candidate_ratings, users, self.min_shared)
        )

    def result(self) -> DataFrame:
        return self.edges.read()

    def _possible_partners(
        self, first_ratings: DataFrame, users: DataFrame
    ) -> DataFrame:
        """Return the candidate neighbors of `users`, using prefix filtering.

        A neighbor must share a movie outside the user's `min_shared - 1` most popular ones.
        Excluding those stops a movie that nearly everyone has rated from making them all candidates.
        """
        user_movies = materialize(
            skew_safe_join(first_ratings, users, "user_id", "left_semi").select(
                *PAIR_KEY
            )
        )
        with_counts = skew_safe_join(
            user_movies, user_movies.groupBy("movie_id").count(), "movie_id"
        )
        by_popularity = [F.desc("count"), "movie_id"]
        top_movies = top_per_group(
            with_counts, ["user_id"], by_popularity, self.min_shared - 1
        )
        prefix_movies = (
            user_movies.join(top_movies, PAIR_KEY, "left_anti")
            .select("movie_id")
            .distinct()
        )
        return (
            skew_safe_join(first_ratings, prefix_movies, "movie_id", "left_semi")
            .select("user_id")
            .distinct()
        )
