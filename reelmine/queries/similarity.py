"""Similarity queries that compare movies by their raters and users by their rated movies.

All queries use Jaccard similarity and ignore rating values. The similarity threshold is 0.5,
inclusive.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmine.incremental.similar_movies import SimilarMoviesStore
from reelmine.jobs import similarity as similarity_job
from reelmine.operators.similarity import matching, minhash, nearest, overlap
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.plans.staging import scratch_path
from reelmine.queries.inputs import audiences, distinct_audiences
from reelmine.sources import writers
from reelmine.sources.tables import read_table, table_path

# LSH banding for the bucket and candidate reports: 28 bands of 6 hash values.
REPORT_BANDS = 28
COMPARED_BANDS = (21, 28, 42, 56)
MIN_BASKET_SIZE = 5

_AS_MOVIES = {"set_id": "movie_id", "set_a": "movie_a", "set_b": "movie_b"}


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that writes similar movie pairs and return them with their exact similarity."""
    ratings_path = table_path(data_dir, "ratings")
    output_path = scratch_path(spark, "similar-movies")
    return similarity_job.similar_movies(spark, ratings_path, output_path).rows


def exact_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every similar movie pair with its number of common raters."""
    pairs = matching.exact_pairs(distinct_audiences(spark, data_dir))
    return pairs.toDF("movie_a", "movie_b", "common_raters", "jaccard")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's 168-value MinHash signature, which is deterministic across runs."""
    signatures = _signatures(spark, data_dir).withColumnsRenamed(_AS_MOVIES)
    return writers.write_parquet(signatures, scratch_path(spark, "signatures"))


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets in which two or more movies collide on a signature band."""
    buckets = minhash.bucket_report(_signatures(spark, data_dir), REPORT_BANDS)
    return buckets.toDF("band_no", "first_movie", "movie_count", "band_values")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs sharing an LSH bucket and their exact similarity, with no threshold."""
    pairs = matching.lsh_candidates(distinct_audiences(spark, data_dir), REPORT_BANDS)
    return pairs.withColumnsRenamed(_AS_MOVIES)


def lsh_banding_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate count and recall for each of four LSH banding configurations."""
    return matching.banding_recall(distinct_audiences(spark, data_dir), COMPARED_BANDS)


def popular_movie_overlap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise Jaccard similarity among the 100 most-rated movies."""
    estimates = matching.largest_set_overlaps(audiences(spark, data_dir))
    return estimates.toDF(
        "movie_a", "movie_b", "raters_a", "raters_b", "jaccard_estimate"
    )


def nearest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbors by Jaccard similarity."""
    return nearest.nearest_sets(distinct_audiences(spark, data_dir)).withColumnsRenamed(
        _AS_MOVIES
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar club members with at least five rated movies. LSH may miss a few pairs."""
    baskets = overlap.user_baskets(read_table(spark, data_dir, "club_ratings"))
    distinct_baskets = DistinctSets.of(baskets, min_size=MIN_BASKET_SIZE)
    return matching.lsh_pairs(distinct_baskets).toDF("user_a", "user_b", "jaccard")


def similar_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the movie similarity graph, such as a film series."""
    groups = matching.similar_groups(distinct_audiences(spark, data_dir))
    return groups.withColumnsRenamed(_AS_MOVIES)


def similar_movie_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tags for each movie from similar movies, excluding tags it already has."""
    tags = read_table(spark, data_dir, "movie_tags").selectExpr(
        "movie_id AS set_id", "tag"
    )
    suggestions = matching.suggest_tags(distinct_audiences(spark, data_dir), tags)
    return suggestions.withColumnsRenamed(_AS_MOVIES)


def similar_movies_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the similar-movies store, merge the feed and return the changed pairs."""
    store = SimilarMoviesStore(spark, scratch_path(spark, "similar-store"))
    store.initialize(read_table(spark, data_dir, "ratings"))
    return store.merge(read_table(spark, data_dir, "rating_feed"))


def _signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.signatures(audiences(spark, data_dir).distinct())
