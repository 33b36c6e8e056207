"""Train/test split of ratings based on a given set of test pairs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.history import PAIR_KEY, current_ratings
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize, measure


@dataclass(frozen=True)
class Holdout:
    """Training and test data for one prediction experiment.

    Attributes:
        train: `user_id, movie_id, rating`, one row per training pair.
        truth: ground-truth ratings for the held-out pairs, with the same schema as `train`.
        pairs: the distinct pairs to predict, including those that were never rated.
        train_mean: the mean training rating, or None if the training set is empty.
    """

    train: DataFrame
    truth: DataFrame
    pairs: DataFrame
    train_mean: float | None

    def with_truth(self, predictions: DataFrame) -> DataFrame:
        """Inner join predictions to the ground truth, placing `rating` after the key columns."""
        return self.truth.join(predictions, PAIR_KEY)


def label_train_test(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Label every rating as `train` or `test`, returning `user_id, movie_id, rating, side`."""
    return _label_split(
        ratings, test_pairs.select(*PAIR_KEY).distinct(), can_repeat=True
    )


def split_holdout(ratings: DataFrame, test_pairs: DataFrame) -> Holdout:
    """Deduplicate a rating history to its current ratings and hold out the test pairs."""
    pairs = materialize(test_pairs.select(*PAIR_KEY).distinct())
    labeled, stats = measure(
        _label_split(current_ratings(ratings), pairs, can_repeat=False),
        train_mean="avg(if(side = 'train', rating, NULL))",
    )
    return Holdout(
        train=labeled.where("side = 'train'").drop("side"),
        truth=labeled.where("side = 'test'").drop("side"),
        pairs=pairs,
        train_mean=stats.train_mean,
    )


def _label_split(ratings: DataFrame, pairs: DataFrame, can_repeat: bool) -> DataFrame:
    """Add the train/test label as `side`.

    Ratings already grouped by pair have no hot keys, so a plain join reuses their partitioning.
    """
    test_labels = pairs.withColumn("side", F.lit("test"))
    join = partial(skew_safe_join, ratings) if can_repeat else ratings.join
    return join(test_labels, PAIR_KEY, "left").selectExpr(
        *PAIR_KEY, "rating", "coalesce(side, 'train') AS side"
    )
