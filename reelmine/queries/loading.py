"""Ingestion, export, data quality audit and feed upsert queries."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.incremental.ingest import IngestResult, load_lines
from reelmine.incremental.ratings import MovieMeansStore, RatingStore
from reelmine.jobs import exports
from reelmine.operators import audit, parsing
from reelmine.operators.history import PAIR_KEY
from reelmine.plans.staging import scratch_path
from reelmine.queries import inputs
from reelmine.sources.tables import read_table, table_path


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw rating lines and return each line's outcome and parsed values."""
    return _load(spark, data_dir, "rating_lines", "ratings").outcomes()


def ingest_tag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tag lines, decoding CSV quoting, and return each line's outcome."""
    return _load(spark, data_dir, "tag_lines", "tags").outcomes()


def ingest_test_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw test pairs and return each pair's count and whether it was ever rated."""
    test_pairs = _load(spark, data_dir, "pair_lines", "pairs").accepted
    rated_pairs = parsing.parse_pair_lines(read_table(spark, data_dir, "rating_lines"))
    return parsing.check_listed_pairs(test_pairs, rated_pairs)


def export_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current ratings as sorted CSV files and read them back as the jobs would."""
    output_path = scratch_path(spark, "ratings-csv")
    return exports.export_ratings(
        spark, table_path(data_dir, "ratings"), output_path
    ).rows


def export_tags_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tags as sorted CSV files and read them back to show the round trip is lossless."""
    output_path = scratch_path(spark, "tags-csv")
    return exports.export_tags(
        spark, table_path(data_dir, "movie_tags"), output_path
    ).rows


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type in the ratings, tags and test pairs."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return audit.audit(*inputs.ratings_and_tags(spark, data_dir), test_pairs)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store current ratings and upsert the feed, labeling rows `kept`, `updated` or `inserted`."""
    store = RatingStore(spark, scratch_path(spark, "rating-store"))
    store.initialize(read_table(spark, data_dir, "ratings"))
    changes = store.merge(read_table(spark, data_dir, "rating_feed")).select(
        *PAIR_KEY, "origin"
    )
    return store.read().join(changes, PAIR_KEY, "left").fillna("kept", "origin")


def movie_means_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all movie means, merge the feed, and return old and new values for its movies."""
    store = MovieMeansStore(spark, scratch_path(spark, "means-store"))
    store.initialize(read_table(spark, data_dir, "ratings"))
    return store.merge(read_table(spark, data_dir, "rating_feed"))


def _load(spark: SparkSession, data_dir: str, table: str, kind: str) -> IngestResult:
    return load_lines(
        read_table(spark, data_dir, table), kind, scratch_path(spark, kind)
    )
