"""Tests for the holdout split when test pairs cannot be broadcast-joined to the ratings."""

from reelmine.operators.prediction import holdout
from tests.support.plans import count_shuffled_rows


def test_ratings_are_shuffled_only_once(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ratings = spark.range(1_000).selectExpr(
        "id AS user_id",
        "id % 7 AS movie_id",
        "3D AS rating",
        "timestamp(id) AS rated_at",
    )
    shuffle_counts = []
    original_measure = holdout.measure

    def measure_spy(df, **aggregates):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_measure(df, **aggregates)

    monkeypatch.setattr(holdout, "measure", measure_spy)
    split = holdout.split_holdout(ratings, ratings.where("user_id < 10"))
    assert (split.train.count(), split.truth.count()) == (990, 10)
    assert shuffle_counts == [1_000 + 10]
