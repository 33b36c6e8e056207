"""Jobs that export tables in the input format of the other jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmine.jobs.result import JobResult
from reelmine.operators.history import PAIR_KEY, current_ratings
from reelmine.plans.staging import materialize
from reelmine.sources import readers, writers
from reelmine.sources.tables import SCHEMAS

# CSV headers of the exported files.
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")
TAG_HEADER = ("userId", "movieId", "tag", "timestamp")


def export_ratings(spark: SparkSession, ratings: str, output: str) -> JobResult:
    """Export the current ratings from a rating history as sorted CSV that every job accepts.

    The result holds the rows read back from the files, with timestamps truncated to seconds.
    """
    export_df = current_ratings(readers.read_ratings(spark, ratings)).selectExpr(
        *PAIR_KEY, "rating", "unix_seconds(rated_at) AS epoch_seconds"
    )
    writers.write_csv(materialize(export_df), output, PAIR_KEY, RATING_HEADER)
    return JobResult(readers.read_ratings(spark, output))


def export_tags(spark: SparkSession, tags: str, output: str) -> JobResult:
    """Export a Parquet table of tags as sorted CSV, preserving the tag text exactly.

    The result holds the rows read back from the files.
    """
    export_df = (
        spark.read.schema(SCHEMAS["movie_tags"])
        .parquet(tags)
        .selectExpr(*PAIR_KEY, "tag", "unix_seconds(tagged_at) AS epoch_seconds")
    )
    # Break ties by input row index, so even heavily duplicated rows are spread across partitions.
    writers.write_csv(
        export_df, output, [*PAIR_KEY, F.col("_metadata.row_index")], TAG_HEADER
    )
    return JobResult(readers.read_written_csv(spark, output, export_df.schema.toDDL()))
