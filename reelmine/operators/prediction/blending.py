"""A learned linear blend of ALS, item-based collaborative filtering and mean baselines."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import dot, hash_fraction
from reelmine.operators.history import PAIR_KEY
from reelmine.operators.prediction import als, baselines, item_cf
from reelmine.operators.prediction.als_training import TrainingSet, packed
from reelmine.operators.prediction.holdout import Holdout
from reelmine.operators.prediction.imputation import HIGHEST, LOWEST
from reelmine.plans.staging import materialize, stores_only_result

_SIGNALS = ("als_score", "item_cf_score", "user_mean", "movie_mean")
# With few examples, shrinks the weights towards zero and thus predictions towards the training mean.
_RIDGE_PENALTY = 5.0

_SOURCE = """CASE WHEN als_score IS NOT NULL AND item_cf_score IS NOT NULL THEN 'both'
                  WHEN als_score IS NOT NULL THEN 'als'
                  WHEN item_cf_score IS NOT NULL THEN 'item_cf'
                  ELSE 'means' END"""


def blended_predictions(
    split: Holdout,
    probe_fraction: float = 0.05,
    settings: als.AlsSettings = als.AlsSettings(regularization=0.1),
) -> DataFrame:
    """Predict each requested pair by blending the predictors that give it an in-range score.

    A deterministic `probe_fraction` of the training ratings is held out from both predictors. Their
    scores on this probe set are used to fit one set of least-squares weights per `source`: `both`,
    `als`, `item_cf` or, when neither has a score, `means`. The requested pairs are then scored
    using all training ratings; the test ratings are never used. Returns
    `user_id, movie_id, als_score, item_cf_score, source, prediction`.
    """
    is_probe = hash_fraction(*PAIR_KEY) < probe_fraction
    probe = materialize(split.train.where(is_probe))
    with packed(split.train, settings.rank) as full_train:
        base_train = full_train.where(~is_probe, settings.rank)
        examples = _compute_signals(probe, base_train, split.train_mean, settings)
        base_train.release()
        signals = _compute_signals(split.pairs, full_train, split.train_mean, settings)
    blend = F.col("global_mean") + dot("weights", "deviations")
    clamped = (
        F.when(blend < LOWEST, LOWEST).when(blend > HIGHEST, HIGHEST).otherwise(blend)
    )
    return signals.withColumn("weights", _fit_weights(examples)).select(
        *PAIR_KEY, "als_score", "item_cf_score", "source", clamped.alias("prediction")
    )


@stores_only_result
def _compute_signals(
    wanted: DataFrame, train: TrainingSet, mean: float | None, settings: als.AlsSettings
) -> DataFrame:
    """Add each predictor's score, the `source`, and the signals' `deviations` from the mean."""
    pairs = wanted.select(*PAIR_KEY)
    signals = baselines.with_means(wanted, train.train)
    for name, scores in (
        ("als_score", als.fit(train, settings).score(pairs)),
        ("item_cf_score", item_cf.score(train, pairs)),
    ):
        valid_scores = scores.where(F.col("prediction").between(LOWEST, HIGHEST))
        signals = signals.join(
            valid_scores.selectExpr(*PAIR_KEY, f"prediction AS {name}"),
            PAIR_KEY,
            "left",
        )
    deviations = ", ".join(f"coalesce({name} - global_mean, 0D)" for name in _SIGNALS)
    return signals.withColumn("global_mean", F.lit(mean).cast("double")).selectExpr(
        "*", f"{_SOURCE} AS source", f"array({deviations}) AS deviations"
    )


def _fit_weights(examples: DataFrame) -> Column:
    """Solve the normal equations per `source` and return a column of each row's weights."""
    terms = [f"deviations[{index}]" for index in range(len(_SIGNALS))]
    gram = ", ".join(f"sum({a} * {b})" for a in terms for b in terms)
    moments = ", ".join(f"sum({term} * (rating - global_mean))" for term in terms)
    normal_equations = examples.groupBy("source").agg(
        F.expr(f"array({gram}) AS gram"), F.expr(f"array({moments}) AS moments")
    )
    weights = F.lit([0.0] * len(terms))
    for row in normal_equations.collect():
        matrix = np.reshape(row.gram, (len(terms), -1)) + _RIDGE_PENALTY * np.eye(
            len(terms)
        )
        coefficients = np.linalg.solve(matrix, row.moments).tolist()
        weights = F.when(F.col("source") == row.source, F.lit(coefficients)).otherwise(
            weights
        )
    return weights
