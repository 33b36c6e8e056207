"""Jobs for training models and running batch inference with saved models."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.incremental.weights import WeightStore
from reelmine.jobs.result import JobResult
from reelmine.operators.history import current_ratings
from reelmine.operators.prediction import als, imputation
from reelmine.plans.staging import materialize
from reelmine.sources import readers, writers


def train_model(
    spark: SparkSession,
    ratings: str,
    model: str,
    rank: int = als.AlsSettings.rank,
    regularization: float = als.AlsSettings.regularization,
    iterations: int = als.AlsSettings.iterations,
    progress: str = "",
    start: str = "",
) -> JobResult:
    """Train an ALS model on all current ratings and save it.

    With a `progress` directory, a rerun resumes training from the last checkpoint. Set `start` to
    the path of an existing model to warm-start from it, which needs only a few iterations.
    """
    settings = als.AlsSettings(rank, regularization, iterations)
    initial_model = als.FactorModel.load(spark, start) if start else None
    trained = als.fit(
        _read_current_ratings(spark, ratings), settings, progress, initial_model
    )
    return JobResult(trained.save(model).factors)


def score_pairs(spark: SparkSession, model: str, pairs: str, output: str) -> JobResult:
    """Write a saved model's score for each pair, labeled as valid, outlier or cold."""
    pairs_df = readers.read_pairs(spark, pairs).distinct()
    scores = als.FactorModel.load(spark, model).score(pairs_df)
    return JobResult(
        writers.write_parquet(imputation.classify_scores(pairs_df, scores), output)
    )


def score_by_weights(
    spark: SparkSession, folder: str, pairs: str, output: str
) -> JobResult:
    """Write each pair's item-based score using ratings and weights saved by `refresh-weights`."""
    pairs_df = materialize(readers.read_pairs(spark, pairs).distinct())
    return JobResult(
        writers.write_parquet(WeightStore(spark, folder).score(pairs_df), output)
    )


def recommend(
    spark: SparkSession,
    model: str,
    ratings: str,
    output: str,
    limit: int = 10,
    min_raters: int = als.MIN_RATERS,
) -> JobResult:
    """Write each user's top recommendations from a saved model, excluding already rated movies."""
    als_model = als.FactorModel.load(spark, model)
    top_movies = als.recommend(
        als_model, _read_current_ratings(spark, ratings), limit, min_raters
    )
    return JobResult(writers.write_parquet(top_movies, output))


def _read_current_ratings(spark: SparkSession, ratings: str) -> DataFrame:
    return materialize(
        current_ratings(readers.read_ratings(spark, ratings)).drop("rated_at")
    )
