"""Rating prediction and evaluation queries.

Ratings are deduplicated to the latest finite rating per user and movie. Unless noted otherwise,
the test pairs are held out and the remaining ratings are used for training.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmine.incremental.ratings import RatingStore
from reelmine.incremental.weights import WeightStore
from reelmine.jobs import prediction
from reelmine.operators.history import PAIR_KEY, current_ratings
from reelmine.operators.prediction import (
    als,
    als_studies,
    baselines,
    correlation,
    evaluation,
    imputation,
    item_cf,
)
from reelmine.operators.prediction.als_training import packed
from reelmine.plans.staging import materialize, scratch_path
from reelmine.queries.inputs import holdout
from reelmine.sources.tables import read_table, table_path

SEARCH_GRID = [
    als.AlsSettings(rank, regularization)
    for rank in (5, 10)
    for regularization in (0.01, 0.1)
]
CURVE_STOPS = (2, 6, 11, 16)
REFRESH = als.AlsSettings(iterations=3)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test tables and return every rating labeled with its split."""
    return prediction.split_ratings(spark, *_job_paths(spark, data_dir)).rows


def mean_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the global-mean, movie-mean and user-mean baselines."""
    return baselines.mean_errors(holdout(spark, data_dir))


def outlier_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's additive baseline score before and after imputation."""
    split = holdout(spark, data_dir)
    raw_scores = materialize(baselines.additive_predictions(split))
    imputed_scores = imputation.repair_predictions(split.pairs, raw_scores).drop(
        "imputed"
    )
    return imputation.classify_scores(split.pairs, raw_scores).join(
        imputed_scores, PAIR_KEY, "left"
    )


def item_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation between each test movie and every co-rated movie."""
    split = holdout(spark, data_dir)
    return correlation.pearson_weights(split.train, targets=split.pairs)


def item_cf_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's top neighbors among the user's rated movies, ranked by weight."""
    split = holdout(spark, data_dir)
    return item_cf.top_neighbors(split.train, split.pairs)


def item_cf_raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's weighted mean of neighbor ratings, before imputation."""
    split = holdout(spark, data_dir)
    return item_cf.score(split.train, split.pairs)


def item_cf_unscored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test pairs that item-based CF cannot score, with the reason for each."""
    split = holdout(spark, data_dir)
    return item_cf.unscored_reasons(split.train, split.pairs)


def item_cf_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item-based CF prediction job and return predicted and actual ratings."""
    return prediction.item_cf_predictions(spark, *_job_paths(spark, data_dir)).rows


def item_cf_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE for item-based CF."""
    split = holdout(spark, data_dir)
    scored = split.with_truth(item_cf.predict(split.train, split.pairs))
    return evaluation.error_report(scored).drop("pair_count")


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated movies per user using item-based CF, with no holdout."""
    return item_cf.recommend(_all_ratings(spark, data_dir))


def item_weights_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weight store, merge the feed and return affected pairs' old and new weights."""
    return _build_weight_store(spark, data_dir).merge(
        read_table(spark, data_dir, "rating_feed")
    )


def item_cf_refreshed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the weight store and score the test pairs, with no holdout."""
    store = _build_weight_store(spark, data_dir)
    store.merge(read_table(spark, data_dir, "rating_feed"))
    return store.score(
        materialize(read_table(spark, data_dir, "test_pairs").distinct())
    )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an ALS model and return its user and movie factors."""
    return _fit_and_save_model(holdout(spark, data_dir).train).factors


def als_raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test pairs with a saved ALS model, flagging cold starts and out-of-range scores."""
    split = holdout(spark, data_dir)
    return imputation.classify_scores(
        split.pairs, _fit_and_save_model(split.train).score(split.pairs)
    )


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ALS prediction job and return predicted and actual ratings."""
    return prediction.als_predictions(spark, *_job_paths(spark, data_dir)).rows


def als_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE for the ALS model."""
    split = holdout(spark, data_dir)
    return evaluation.error_report(
        split.with_truth(als.fit(split.train).predict(split.pairs))
    )


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 popular movies each user has not rated, using a saved ALS model."""
    train = holdout(spark, data_dir).train
    return als.recommend(_fit_and_save_model(train), train)


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over rank and regularization and save the best model."""
    report, best_model = als_studies.search_settings(
        holdout(spark, data_dir), SEARCH_GRID
    )
    best_model.save(scratch_path(spark, "best-model"))
    return report


def als_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout error at each checkpoint of a fit resumed three times."""
    checkpoint_path = scratch_path(spark, "progress")
    return als_studies.learning_curve(
        holdout(spark, data_dir), CURVE_STOPS, checkpoint_path
    )


def als_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and retrain for three iterations, warm-starting from the pre-merge model."""
    store = RatingStore(spark, scratch_path(spark, "rating-store"))
    store.initialize(read_table(spark, data_dir, "ratings"))
    previous_model = _fit_and_save_model(store.read())
    store.merge(read_table(spark, data_dir, "rating_feed"))
    return als.fit(store.training_ratings(), REFRESH, start=previous_model).factors


def als_new_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on the full history and predict the latest rating of each new user in the feed."""
    model = als.fit(_all_ratings(spark, data_dir))
    return als_studies.new_user_scores(
        model, read_table(spark, data_dir, "rating_feed")
    )


def predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ALS and item-based CF RMSE on the same pairs for light, medium and heavy users."""
    split = holdout(spark, data_dir)
    with packed(split.train) as train:
        predictions_by_model = {
            "als": als.fit(train).predict(split.pairs),
            "item_cf": item_cf.predict(train, split.pairs),
        }
    return evaluation.compare_by_activity(split, predictions_by_model)


def blended_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blending job and return both model scores, their blend and the actual rating."""
    return prediction.blended_predictions(spark, *_job_paths(spark, data_dir)).rows


def recommendation_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and NDCG at 10 for the popularity baseline and both models."""
    return prediction.ranking_report(spark, *_job_paths(spark, data_dir)).rows


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    output_path = scratch_path(spark, "predictions")
    return (
        table_path(data_dir, "ratings"),
        table_path(data_dir, "test_pairs"),
        output_path,
    )


def _all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        current_ratings(read_table(spark, data_dir, "ratings")).drop("rated_at")
    )


def _build_weight_store(spark: SparkSession, data_dir: str) -> WeightStore:
    store = WeightStore(spark, scratch_path(spark, "weight-store"))
    store.initialize(read_table(spark, data_dir, "ratings"))
    return store


def _fit_and_save_model(train: DataFrame) -> als.FactorModel:
    return als.fit(train).save(scratch_path(train.sparkSession, "model"))
