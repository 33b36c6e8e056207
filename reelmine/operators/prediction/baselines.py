"""Mean-rating baselines for benchmarking trained models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.history import PAIR_KEY
from reelmine.operators.prediction import evaluation
from reelmine.operators.prediction.holdout import Holdout
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.staging import materialize


def with_means(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Add the training means `user_mean` and `movie_mean`, null for unseen users or movies."""
    for key, mean_col in (("user_id", "user_mean"), ("movie_id", "movie_mean")):
        means = train.groupBy(key).agg(F.expr(f"avg(rating) AS {mean_col}"))
        pairs = skew_safe_join(pairs, means, key, "left")
    return pairs


def mean_errors(split: Holdout) -> DataFrame:
    """Return the error histogram and RMSE for each `predictor`: global, movie and user mean.

    Movies and users without training ratings fall back to the global mean.
    """
    truth = split.truth.withColumn(
        "global_mean", F.lit(split.train_mean).cast("double")
    )
    scored = materialize(with_means(truth, split.train))

    def evaluate_predictor(predictor: str) -> DataFrame:
        predictions = scored.withColumn(
            "prediction", F.coalesce(predictor, "global_mean")
        )
        return evaluation.error_report(predictions).selectExpr(
            f"'{predictor}' AS predictor", *evaluation.ERROR_RANGES, "rmse"
        )

    return union_all(
        map(evaluate_predictor, ("global_mean", "movie_mean", "user_mean"))
    )


def additive_predictions(split: Holdout) -> DataFrame:
    """Predict user mean + movie mean - global mean to nine decimals, dropping cold-start pairs."""
    prediction = F.round(F.expr("user_mean + movie_mean") - F.lit(split.train_mean), 9)
    scored = with_means(split.pairs, split.train).dropna(
        subset=["user_mean", "movie_mean"]
    )
    return scored.select(*PAIR_KEY, prediction.alias("prediction"))
