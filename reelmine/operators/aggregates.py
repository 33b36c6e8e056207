"""Rating averages by movie and by tag.

Ratings and tags are each pre-aggregated by movie before the join, so a movie with millions of both
produces one joined row per distinct tag rather than their Cartesian product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.text import normalize_tag
from reelmine.operators.history import finite_ratings
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import top_per_group


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return `movie_id, rating_sum, rating_count` over finite ratings, including duplicates."""
    return (
        finite_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.expr("sum(rating) AS rating_sum"), F.expr("count(*) AS rating_count"))
    )


def movie_means(ratings: DataFrame) -> DataFrame:
    """Return `movie_id, rating_avg, rating_count` over finite ratings. Supports streaming input."""
    return movie_means_from_totals(movie_totals(ratings))


def movie_means_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `movie_id, rating_avg, rating_count` from the output of `movie_totals`."""
    return totals.selectExpr(
        "movie_id", "rating_sum / rating_count AS rating_avg", "rating_count"
    )


def count_tag_uses(tags: DataFrame) -> DataFrame:
    """Count the uses of each non-null tag per movie, as `movie_id, tag, uses`."""
    return (
        tags.where("tag IS NOT NULL")
        .groupBy("movie_id", "tag")
        .agg(F.expr("count(*) AS uses"))
    )


def tag_totals(totals: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Join `movie_totals` and `count_tag_uses`, and aggregate to `tag, rating_sum, pairings`.

    `pairings` is a decimal because the product of two counts can overflow a bigint.
    """
    return (
        skew_safe_join(tag_counts, totals, "movie_id")
        .groupBy("tag")
        .agg(
            F.expr("sum(uses * rating_sum) AS rating_sum"),
            F.expr("sum(CAST(uses AS DECIMAL(17)) * rating_count) AS pairings"),
        )
    )


def tag_means_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `tag, rating_avg, pairing_count` from `tag_totals`, failing on bigint overflow."""
    overflow = (
        "raise_error(concat('more pairings than a bigint holds for the tag ', tag))"
    )
    return totals.selectExpr(
        "tag",
        "rating_sum / double(pairings) AS rating_avg",
        f"coalesce(try_cast(pairings AS BIGINT), {overflow}) AS pairing_count",
    )


def tag_means(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return `tag, rating_avg, pairing_count`, counting a movie's ratings once per tag use."""
    return tag_means_from_totals(
        tag_totals(movie_totals(ratings), count_tag_uses(tags))
    )


def normalized_tag_means(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return `tag, movie_count, rating_count, rating_avg`, normalizing tag case and whitespace.

    Each movie counts once per tag, regardless of how often the tag was applied to it.
    """
    movie_tags = count_tag_uses(
        tags.withColumn("tag", normalize_tag("tag")).where("tag <> ''")
    )
    return (
        skew_safe_join(movie_tags, movie_totals(ratings), "movie_id")
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS movie_count"),
            F.expr("sum(rating_count) AS rating_count"),
            F.expr("sum(rating_sum) / sum(rating_count) AS rating_avg"),
        )
    )


def top_movies_per_tag(
    ratings: DataFrame, tags: DataFrame, limit: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return each tag's top-rated movies, as `tag, place, movie_id, rating_avg, rating_count`.

    Means are compared at nine decimal places, and ties are broken by ascending movie id.
    """
    eligible = movie_means(ratings).where(f"rating_count >= {min_ratings}")
    rounded_means = eligible.withColumn("grade", F.round("rating_avg", 9))
    tagged_movies = skew_safe_join(count_tag_uses(tags), rounded_means, "movie_id")
    return top_per_group(
        tagged_movies, ["tag"], [F.desc("grade"), "movie_id"], limit
    ).select("tag", "place", "movie_id", "rating_avg", "rating_count")


def estimate_unrated_movie_scores(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Estimate the rating of each tagged but unrated movie as the average of its tags' means.

    Returns `movie_id, tag_count, estimate`; the estimate is null if none of its tags has a mean.
    """
    movie_tags = tags.select("movie_id", "tag").distinct()
    unrated = skew_safe_join(movie_tags, movie_totals(ratings), "movie_id", "left_anti")
    return (
        skew_safe_join(unrated, tag_means(ratings, tags), "tag", "left")
        .groupBy("movie_id")
        .agg(
            F.expr("count(rating_avg) AS tag_count"),
            F.expr("avg(rating_avg) AS estimate"),
        )
    )


def estimate_tag_audiences(
    ratings: DataFrame, tags: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the distinct raters of each tag's movies, as `tag, movie_count, audience`.

    Per-movie HyperLogLog sketches are merged by tag, so individual ratings are never joined to
    tags. The standard error is about `1.04 / sqrt(2 ** precision)`.
    """
    sketches = (
        finite_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.expr(f"hll_sketch_agg(user_id, {precision}) AS raters"))
    )
    return (
        skew_safe_join(count_tag_uses(tags), sketches, "movie_id")
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS movie_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(raters)) AS audience"),
        )
    )
