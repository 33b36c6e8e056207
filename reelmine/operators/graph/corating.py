"""The co-rating graph, which links users who have rated several of the same movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_bucket, hash_fraction
from reelmine.operators.history import PAIR_KEY
from reelmine.operators.similarity.overlap import (
    OverlapRule,
    overlapping_pairs,
    user_baskets,
)
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import top_per_group
from reelmine.plans.products import pair_sums
from reelmine.plans.staging import materialize, materialize_counted

# Minimum number of movies that two users must have in common to be linked.
MIN_SHARED = 3


def corating_graph(pairs: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Return `src, dst, shared_movies` for user pairs sharing at least `min_shared` movies."""
    edges = overlapping_pairs(user_baskets(pairs), OverlapRule(min_shared))
    return materialize(
        edges.selectExpr("set_a AS src", "set_b AS dst", "shared AS shared_movies")
    )


def edge_creation_times(
    first_ratings: DataFrame, users: DataFrame, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Compute when each edge incident to `users` first reached `min_shared` shared movies.

    `first_ratings` holds one `user_id, movie_id, since` row per user-movie pair.
    Returns `src, dst, linked_at`.
    """
    edges = overlapping_pairs(
        user_baskets(first_ratings),
        OverlapRule(min_shared),
        users.selectExpr("user_id AS set_id"),
    ).selectExpr(
        "if(size_a <= size_b, set_a, set_b) AS user_id",
        "if(size_a <= size_b, set_b, set_a) AS busier_id",
    )
    other_user_ratings = first_ratings.selectExpr(
        "user_id AS busier_id", "movie_id", "since AS busier_since"
    )
    corating_times = skew_safe_join(
        skew_safe_join(edges, first_ratings, "user_id"),
        other_user_ratings,
        ["busier_id", "movie_id"],
    ).selectExpr(
        "least(user_id, busier_id) AS src",
        "greatest(user_id, busier_id) AS dst",
        "greatest(since, busier_since) AS linked_at",
    )
    earliest_coratings = top_per_group(
        corating_times, ["src", "dst"], ["linked_at"], min_shared
    )
    return earliest_coratings.where(f"place = {min_shared}").drop("place")


def all_users(pairs: DataFrame) -> DataFrame:
    """Return the `id` of every user, including users with no edges."""
    return pairs.selectExpr("user_id AS id").distinct()


def estimate_density(
    pairs: DataFrame,
    thresholds: Sequence[int],
    sample_users: int = 250_000,
    sample_pairs: int = 1_000_000,
) -> DataFrame:
    """Estimate the fraction of user pairs that each `min_shared` threshold would link.

    A deterministic sample of users is hashed into buckets, and users are compared within each one.
    The buckets hold about `sample_pairs` pairs in total, regardless of graph size and density.
    Returns `min_shared, user_count, density`.
    """
    users, user_count = materialize_counted(pairs.select("user_id").distinct())
    in_sample = hash_fraction("user_id") * user_count < sample_users
    bucket_count = max(1, min(user_count, sample_users) ** 2 // (2 * sample_pairs))
    bucket = hash_bucket(bucket_count, "user_id").alias("panel")
    bucket_sizes = users.where(in_sample).groupBy(bucket).count()
    compared_pair_count = (
        bucket_sizes.agg(F.expr("sum(count * (count - 1) DIV 2)")).first()[0] or 0
    )

    entries = materialize(pairs.where(in_sample).select(*PAIR_KEY).distinct())
    overlaps = pair_sums(
        entries.select("movie_id", bucket, F.expr("user_id AS id")),
        ["movie_id", "panel"],
        {"shared": []},
    )
    densities_sql = ", ".join(
        f"struct({n} AS min_shared, try_divide(count_if(shared >= {n}), {compared_pair_count}) AS density)"
        for n in thresholds
    )
    return (
        overlaps.where("left_id < right_id")
        .agg(F.expr(f"array({densities_sql}) AS shares"))
        .selectExpr("inline(shares)")
        .selectExpr("min_shared", f"{user_count}L AS user_count", "density")
    )
