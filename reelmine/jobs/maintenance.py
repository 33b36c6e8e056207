"""Jobs that incrementally update the tables in a directory. All are safe to rerun."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.incremental.ingest import load_lines
from reelmine.incremental.ratings import MovieMeansStore
from reelmine.incremental.similar_movies import SimilarMoviesStore
from reelmine.incremental.weights import WeightStore
from reelmine.jobs.result import JobResult
from reelmine.sources import readers
from reelmine.sources.lines import read_numbered_lines
from reelmine.sources.tables import SCHEMAS


def ingest(spark: SparkSession, kind: str, files: str, folder: str) -> JobResult:
    """Load raw files into a typed table and quarantine malformed lines."""
    result = load_lines(read_numbered_lines(spark, files), kind, folder)
    summary = [
        f"Accepted: {result.accepted.count()}",
        f"Quarantined: {result.quarantine.count()}",
    ]
    return JobResult(result.accepted, summary)


def merge_ratings(
    spark: SparkSession, ratings: str, feed: str, folder: str
) -> JobResult:
    """Merge a feed into the stored current ratings and movie means.

    The first run initializes the store from the history in `ratings`.
    """
    store = MovieMeansStore(spark, folder)
    store.initialize(readers.read_ratings(spark, ratings))
    changes = store.merge(_read_feed(spark, feed))
    return JobResult(changes, [f"Movies refreshed: {changes.count()}"])


def refresh_similar_movies(
    spark: SparkSession, ratings: str, feed: str, folder: str
) -> JobResult:
    """Update the stored similar movie pairs with new raters from a feed.

    The first run initializes the store from the history in `ratings`.
    """
    store = SimilarMoviesStore(spark, folder)
    store.initialize(readers.read_pairs(spark, ratings))
    changes = store.merge(_read_feed(spark, feed))
    return JobResult(changes, [f"Pairs changed: {changes.count()}"])


def refresh_weights(
    spark: SparkSession, ratings: str, feed: str, folder: str
) -> JobResult:
    """Merge a feed into the stored correlations of all movie pairs with a common rater.

    The first run initializes the store from the history in `ratings`.
    """
    store = WeightStore(spark, folder)
    store.initialize(readers.read_ratings(spark, ratings))
    changes = store.merge(_read_feed(spark, feed))
    return JobResult(changes, [f"Pairs affected: {changes.count()}"])


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["rating_feed"]).parquet(path)
