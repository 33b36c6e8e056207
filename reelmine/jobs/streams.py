"""Runner for streaming jobs that consume Parquet files from an input directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.result import JobResult
from reelmine.sources.readers import read_ratings, read_tags
from reelmine.sources.tables import SCHEMAS
from reelmine.streaming.graph import CoratingEdges
from reelmine.streaming.inputs import watch_folder
from reelmine.streaming.job import StreamJob
from reelmine.streaming.pairs import FrequentPairs
from reelmine.streaming.popularity import FrequentMovies, WeeklyTopMovies
from reelmine.streaming.prediction import AlsRefresh, ItemCfScores, PredictionErrors
from reelmine.streaming.ratings import CurrentRatings, MovieMeans, TagMeans


class _StreamSpec(NamedTuple):
    job: Callable[..., StreamJob]
    input_table: str
    read_fixed_table: Callable[[SparkSession, str], DataFrame] | None = None


STREAMS = {
    "movie-means": _StreamSpec(MovieMeans, "rating_feed"),
    "tag-means": _StreamSpec(TagMeans, "rating_feed", read_tags),
    "current-ratings": _StreamSpec(CurrentRatings, "rating_feed"),
    "weekly-top-movies": _StreamSpec(WeeklyTopMovies, "rating_feed"),
    "frequent-movies": _StreamSpec(FrequentMovies, "rating_feed"),
    "frequent-pairs": _StreamSpec(FrequentPairs, "rating_feed"),
    "corating-edges": _StreamSpec(CoratingEdges, "ratings"),
    "item-cf-scores": _StreamSpec(ItemCfScores, "test_pairs", read_ratings),
    "prediction-errors": _StreamSpec(PredictionErrors, "rating_feed", read_ratings),
    "als-refresh": _StreamSpec(AlsRefresh, "rating_feed", read_ratings),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    input_folder: str,
    folder: str,
    fixed_table: str = "",
    interval: str = "",
    files_per_batch: int = 0,
) -> JobResult:
    """Start or resume a streaming job that stores its checkpoint and tables in `folder`.

    The job stops after processing all available data, unless a trigger `interval` such as
    "5 minutes" is given. `fixed_table` is the path of the static tags or ratings table, for jobs
    that need a lookup.
    """
    job_factory, input_table, read_fixed_table = STREAMS[stream]
    if bool(fixed_table) != bool(read_fixed_table):
        raise ValueError(
            f"{stream} {'needs a' if read_fixed_table else 'takes no'} fixed table"
        )
    lookups = [read_fixed_table(spark, fixed_table)] if read_fixed_table else []
    job = job_factory(spark, folder, *lookups)
    input_stream = watch_folder(
        spark, input_folder, SCHEMAS[input_table], files_per_batch
    )
    job.start(input_stream, interval).awaitTermination()
    return JobResult(job.result())
