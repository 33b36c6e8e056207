"""Imputation of missing and out-of-range predictions with the user's mean prediction.

Predictions are `user_id, movie_id, prediction` rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.history import PAIR_KEY
from reelmine.plans.joins import skew_safe_join

# Inclusive bounds for a valid prediction.
LOWEST, HIGHEST = 0.0, 5.0


def split_outliers(
    predictions: DataFrame, low: float = LOWEST, high: float = HIGHEST
) -> tuple[DataFrame, DataFrame]:
    """Split predictions into valid rows (`low` to `high` inclusive) and outliers."""
    in_range = F.col("prediction").between(low, high)
    return predictions.where(in_range), predictions.where(~in_range)


def unscored_pairs(pairs: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the requested pairs that have no valid prediction."""
    return pairs.join(valid, PAIR_KEY, "left_anti")


def impute_user_mean(
    valid: DataFrame, unscored: DataFrame, raw: DataFrame
) -> DataFrame:
    """Add the unscored pairs to the valid predictions, flagged as `imputed`.

    Each gets the mean of its user's `raw` predictions, outliers included, so an imputed value can
    itself be out of range. Pairs whose user has no raw prediction are dropped.
    """
    user_means = raw.groupBy("user_id").agg(F.expr("avg(prediction) AS prediction"))
    imputed = skew_safe_join(unscored, user_means, "user_id").withColumn(
        "imputed", F.lit(True)
    )
    return valid.selectExpr(*PAIR_KEY, "prediction", "false AS imputed").unionByName(
        imputed
    )


def repair_predictions(pairs: DataFrame, raw: DataFrame) -> DataFrame:
    """Keep the raw predictions that are in range and impute all other requested pairs."""
    valid, _ = split_outliers(raw)
    return impute_user_mean(valid, unscored_pairs(pairs, valid), raw)


def classify_scores(pairs: DataFrame, raw: DataFrame) -> DataFrame:
    """Add `raw_score` and an `outcome` (`valid`, `outlier` or `cold`) to every requested pair."""
    outcome = (
        F.when(F.isnull("prediction"), "cold")
        .when(F.col("prediction").between(LOWEST, HIGHEST), "valid")
        .otherwise("outlier")
    )
    return pairs.join(raw, PAIR_KEY, "left").select(
        *PAIR_KEY, F.expr("prediction AS raw_score"), outcome.alias("outcome")
    )
