"""Resolve rating inserts, updates and deletes to the current rating per user-movie pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import is_finite

PAIR_KEY = ["user_id", "movie_id"]


def finite_ratings(ratings: DataFrame) -> DataFrame:
    """Filter out rows whose rating is null, NaN or infinite."""
    return ratings.where(is_finite("rating"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest finite rating as `user_id, movie_id, rating, rated_at`.

    Null timestamps are treated as the oldest, and ties are broken by the highest rating.
    """
    return (
        finite_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(F.expr("max(struct(rated_at, rating)) AS latest"))
        .select(*PAIR_KEY, "latest.rating", "latest.rated_at")
    )


def checksum(ratings: DataFrame) -> str:
    """Compute an order-independent checksum of the `user_id, movie_id, rating` rows."""
    row_hash = "xxhash64(bigint(user_id), bigint(movie_id), double(rating))"
    row_count, hex_digest = ratings.selectExpr(
        "count(*)", f"hex(coalesce(bit_xor({row_hash}), 0))"
    ).first()
    return f"{row_count}-{hex_digest.lower()}"


def deciding_events(change_feed: DataFrame) -> DataFrame:
    """Return each pair's latest event as `user_id, movie_id, event_id, rating, rated_at`.

    Ties are broken by the highest event id. An event without a finite rating is a delete and is
    returned with a null rating. `change_feed` may be a streaming DataFrame.
    """
    return (
        change_feed.withColumn("rating", F.when(is_finite("rating"), F.col("rating")))
        .groupBy(*PAIR_KEY)
        .agg(F.expr("max(struct(rated_at, event_id, rating)) AS latest"))
        .select(*PAIR_KEY, "latest.event_id", "latest.rating", "latest.rated_at")
    )


def applicable_events(stored_ratings: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Filter out stale events: those older than the stored row for their user-movie pair.

    Returns `user_id, movie_id, rating, rated_at, origin`, where origin is `updated` if the pair
    had a stored rating and `inserted` otherwise.
    """
    matched_ratings = stored_ratings.join(
        latest_events, PAIR_KEY, "left_semi"
    ).selectExpr(*PAIR_KEY, "rating AS stored_rating", "rated_at AS stored_at")
    return (
        latest_events.join(matched_ratings, PAIR_KEY, "left")
        .where("stored_at IS NULL OR stored_at <= rated_at")
        .selectExpr(
            *PAIR_KEY,
            "rating",
            "rated_at",
            "if(stored_rating IS NULL, 'inserted', 'updated') AS origin",
        )
    )
