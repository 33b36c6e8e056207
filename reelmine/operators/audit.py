"""Data quality checks to run on ratings, tags and test pairs before mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import is_finite
from reelmine.operators.history import PAIR_KEY, finite_ratings
from reelmine.plans.joins import union_all

_IS_VALID_RATING = "stars BETWEEN 0.5 AND 5 AND stars * 2 = rint(stars * 2)"


def audit(ratings: DataFrame, tags: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Return one `finding, n` row per type of data quality issue, including zero counts."""
    reports = [
        _count_rating_issues(ratings),
        _count_tag_issues(ratings, tags),
        _count_test_pair_issues(ratings, test_pairs),
    ]
    findings = union_all(
        report.unpivot([], report.columns, "finding", "n") for report in reports
    )
    return findings.fillna(0)


def _count_rating_issues(ratings: DataFrame) -> DataFrame:
    distinct_rows = (
        ratings.groupBy(*PAIR_KEY, "rating", "rated_at")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("stars", F.when(is_finite("rating"), F.col("rating")))
    )
    pair_metrics = {
        "rows": "sum(copies)",
        "missing_rating": "sum(copies) FILTER (WHERE stars IS NULL)",
        "off_scale": f"sum(copies) FILTER (WHERE NOT ({_IS_VALID_RATING}))",
        "missing_time": "sum(copies) FILTER (WHERE rated_at IS NULL)",
        "repeated_rows": "sum(copies - 1)",
        "conflicting_pairs": "CAST(min(stars) < max(stars) AS BIGINT)",
    }
    return (
        distinct_rows.groupBy(*PAIR_KEY)
        .agg(*[F.expr(sql).alias(finding) for finding, sql in pair_metrics.items()])
        .agg(*[F.sum(finding).alias(finding) for finding in pair_metrics])
    )


def _count_tag_issues(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    return (
        tags.groupBy("movie_id")
        .agg(F.expr("count(*) AS tag_rows"))
        .join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")
        .agg(F.expr("sum(tag_rows) AS tags_on_unrated_movies"))
    )


def _count_test_pair_issues(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    test_rows = test_pairs.selectExpr(*PAIR_KEY, "1 AS listed", "false AS rated")
    rating_rows = finite_ratings(ratings).selectExpr(
        *PAIR_KEY, "0 AS listed", "true AS rated"
    )
    return (
        test_rows.unionByName(rating_rows)
        .groupBy(*PAIR_KEY)
        .agg(F.expr("sum(listed) AS listed"), F.expr("bool_or(rated) AS rated"))
        .where("listed > 0")
        .agg(
            F.expr("sum(listed - 1) AS repeated_test_pairs"),
            F.expr("count_if(NOT rated) AS unrated_test_pairs"),
        )
    )
