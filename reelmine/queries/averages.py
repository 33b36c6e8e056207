"""Mean ratings by movie and by tag."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import averages
from reelmine.operators import aggregates
from reelmine.plans.staging import scratch_path
from reelmine.queries.inputs import ratings_and_tags
from reelmine.sources.tables import read_table


def movie_means_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that computes the mean rating per movie from raw CSV lines."""
    return averages.movie_means(
        spark, data_dir, scratch_path(spark, "movie-means")
    ).rows


def tag_means_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that computes the mean rating per tag from raw CSV lines."""
    return averages.tag_means(spark, data_dir, scratch_path(spark, "tag-means")).rows


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and count of each movie's finite ratings over the full history."""
    return aggregates.movie_means(read_table(spark, data_dir, "ratings"))


def tag_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per tag, weighted by how often each movie was given the tag."""
    return aggregates.tag_means(*ratings_and_tags(spark, data_dir))


def normalized_tag_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per tag, ignoring case, spacing and duplicate movie-tag pairs."""
    return aggregates.normalized_tag_means(*ratings_and_tags(spark, data_dir))


def top_movies_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's ten highest-rated movies among those with at least ten ratings."""
    return aggregates.top_movies_per_tag(*ratings_and_tags(spark, data_dir))


def unrated_movie_tag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cold-start scores for movies that have tags but no ratings."""
    return aggregates.estimate_unrated_movie_scores(*ratings_and_tags(spark, data_dir))


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of users who rated each tag's movies."""
    return aggregates.estimate_tag_audiences(*ratings_and_tags(spark, data_dir))
