"""Ranking metrics and a popularity baseline for top-k recommendations.

Recommendations are `user_id, place, movie_id` rows, where `place` is the 1-based rank per user.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.history import PAIR_KEY
from reelmine.operators.prediction.holdout import Holdout
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.ordering import with_row_number, top_per_group
from reelmine.plans.staging import materialize

METRICS = ("precision", "recall", "ndcg")


def relevant_movies(holdout: Holdout, min_rating: float = 4.0) -> DataFrame:
    """Return the held-out pairs rated at least `min_rating`, for users in the training set."""
    relevant = holdout.truth.where(F.col("rating") >= min_rating).select(*PAIR_KEY)
    train_users = holdout.train.select("user_id").distinct()
    return materialize(skew_safe_join(relevant, train_users, "user_id", "left_semi"))


def recommend_popular(train: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend the most-rated movies that each user has not rated.

    `users` must be distinct. Ties are broken by ascending movie id.
    """
    ranks = with_row_number(
        train.groupBy("movie_id").count(), [F.desc("count"), "movie_id"], "rank"
    )
    rating_counts = train.groupBy("user_id").agg(F.expr("count(*) AS length"))
    history_lengths = materialize(
        skew_safe_join(rating_counts, users, "user_id", "left_semi")
    )
    (max_length,) = history_lengths.selectExpr("coalesce(max(length), 0)").first()
    # A user with n ratings needs at most the top n + limit movies, so the rest can be pruned.
    ranks = materialize(ranks.where(f"rank <= {max_length + limit}").drop("count"))
    rated_ranks = materialize(
        skew_safe_join(
            skew_safe_join(train, ranks, "movie_id"), history_lengths, "user_id"
        )
        .where(f"rank <= length + {limit}")
        .select("user_id", "rank")
    )
    candidate_ranks = rated_ranks.union(users.selectExpr("user_id", "0L")).selectExpr(
        "user_id", f"explode(sequence(rank + 1, rank + {limit})) AS rank"
    )
    top_unrated = top_per_group(
        candidate_ranks.subtract(rated_ranks), ["user_id"], ["rank"], limit
    )
    return skew_safe_join(top_unrated, ranks, "rank").select(
        "user_id", "place", "movie_id"
    )


def ranking_report(
    relevant: DataFrame, recs_by_model: Mapping[str, DataFrame], limit: int = 10
) -> DataFrame:
    """Return one row per metric in `METRICS`, with `user_count` and each model's `<name>_value`.

    Metrics are averaged over all users with a relevant movie. Users without recommendations
    score 0.
    """
    hits = union_all(
        recs.join(relevant, PAIR_KEY, "left_semi").selectExpr(
            "user_id", "place", f"'{name}' AS list"
        )
        for name, recs in recs_by_model.items()
    )
    idcg = F.lit(
        list(accumulate(1 / math.log2(position + 2) for position in range(limit)))
    )
    n_relevant = F.expr("count_if(list IS NULL)")
    metric_cols = []
    for name in recs_by_model:
        n_hits = F.expr(f"count_if(list = '{name}')")
        dcg = F.expr(f"sum(if(list = '{name}', 1 / log2(place + 1), 0))")
        values = (
            n_hits / limit,
            n_hits / n_relevant,
            dcg / idcg[F.least(n_relevant, F.lit(limit)) - 1],
        )
        metric_cols += [
            value.alias(f"{name}_{metric}") for metric, value in zip(METRICS, values)
        ]
    user_metrics = (
        relevant.unionByName(hits, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*metric_cols)
    )
    report_rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count("*").alias("user_count"),
            *[
                F.avg(f"{name}_{metric}").alias(f"{name}_value")
                for name in recs_by_model
            ],
        )
        for metric in METRICS
    ]
    return user_metrics.agg(F.array(report_rows).alias("rows")).selectExpr(
        "inline(rows)"
    )
