"""Jobs that hold out test pairs, predict their ratings and report the error."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.incremental.weights import WeightCache
from reelmine.jobs.result import JobResult
from reelmine.operators.history import PAIR_KEY
from reelmine.operators.prediction import als, blending, evaluation, item_cf, ranking
from reelmine.operators.prediction.als_training import packed
from reelmine.operators.prediction.holdout import (
    Holdout,
    split_holdout,
    label_train_test,
)
from reelmine.plans.joins import union_all
from reelmine.plans.staging import materialize
from reelmine.sources import readers, writers

# CSV header of the predictions file.
PREDICTION_HEADER = ("UserId", "MovieId", "Pred_rating")


def read_holdout(spark: SparkSession, ratings: str, test_pairs: str) -> Holdout:
    """Read both inputs and hold out the test pairs."""
    return split_holdout(
        readers.read_ratings(spark, ratings), readers.read_pairs(spark, test_pairs)
    )


def split_ratings(
    spark: SparkSession, ratings: str, test_pairs: str, output: str
) -> JobResult:
    """Write ratings that match `test_pairs` to `<output>/test` and the rest to `<output>/train`."""
    labeled = materialize(
        label_train_test(
            readers.read_ratings(spark, ratings), readers.read_pairs(spark, test_pairs)
        )
    )

    def write_split(name: str) -> DataFrame:
        df = labeled.where(f"side = '{name}'").drop("side")
        return writers.write_parquet(df, f"{output}/{name}").selectExpr(
            "*", f"'{name}' AS side"
        )

    return JobResult(union_all(map(write_split, ("train", "test"))))


def als_predictions(
    spark: SparkSession,
    ratings: str,
    test_pairs: str,
    output: str,
    rank: int = als.AlsSettings.rank,
    regularization: float = als.AlsSettings.regularization,
    iterations: int = als.AlsSettings.iterations,
    progress: str = "",
) -> JobResult:
    """Predict the held-out ratings with an ALS model.

    With a `progress` directory, a rerun resumes training from the last checkpoint.
    """
    split = read_holdout(spark, ratings, test_pairs)
    model = als.fit(
        split.train, als.AlsSettings(rank, regularization, iterations), progress
    )
    return _write_and_evaluate(split, model.predict(split.pairs), output)


def item_cf_predictions(
    spark: SparkSession,
    ratings: str,
    test_pairs: str,
    output: str,
    percent: int = item_cf.NEIGHBOR_PERCENT,
    weights: str = "",
) -> JobResult:
    """Predict the held-out ratings with item-based CF, using each user's most correlated movies.

    A `weights` directory caches the correlations for later runs on the same training ratings.
    """
    split = read_holdout(spark, ratings, test_pairs)
    weight_lookup = WeightCache(split.train, weights).between if weights else None
    return _write_and_evaluate(
        split, item_cf.predict(split.train, split.pairs, percent, weight_lookup), output
    )


def blended_predictions(
    spark: SparkSession, ratings: str, test_pairs: str, output: str
) -> JobResult:
    """Predict the held-out ratings with a learned blend of ALS and item-based CF."""
    split = read_holdout(spark, ratings, test_pairs)
    return _write_and_evaluate(split, blending.blended_predictions(split), output)


def ranking_report(
    spark: SparkSession, ratings: str, test_pairs: str, output: str
) -> JobResult:
    """Evaluate how each recommender and a popularity baseline rank highly rated held-out movies."""
    split = read_holdout(spark, ratings, test_pairs)
    relevant = ranking.relevant_movies(split)
    users = materialize(relevant.select("user_id").distinct())
    with packed(split.train) as train:
        recommendations = {
            "popular": ranking.recommend_popular(split.train, users),
            "item_cf": item_cf.recommend(train, users=users),
            "als": als.recommend(als.fit(train), split.train, users=users),
        }
    report = materialize(ranking.ranking_report(relevant, recommendations))
    writers.write_csv(report, output, ["metric"], report.columns)
    return JobResult(report)


def _write_and_evaluate(
    split: Holdout, predictions: DataFrame, output: str
) -> JobResult:
    scored = materialize(split.with_truth(predictions))
    writers.write_csv(
        scored.select(*PAIR_KEY, "prediction"), output, PAIR_KEY, PREDICTION_HEADER
    )
    errors = evaluation.error_report(scored).first()
    histogram = [
        f"{label}: {errors[name]}" for name, label in evaluation.ERROR_RANGES.items()
    ]
    return JobResult(scored, [*histogram, f"RMSE = {errors.rmse}"])
