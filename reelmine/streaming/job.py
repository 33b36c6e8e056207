"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmine.operators.history import finite_ratings
from reelmine.plans import budgets
from reelmine.plans.staging import materialize, scratch_scope
from reelmine.sources.versioned import VersionedTable
from reelmine.streaming.inputs import replay

# State is unbounded without a watermark, so keep it on disk unless the session overrides this.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query that maintains tables in one directory, alongside its checkpoint.

    Batches are idempotent: batch n reads the tables as they were before version n and writes
    version n. A batch retried after a failure rewrites the same rows without double counting.

    No job sets a watermark, so late events are never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state Spark manages."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the tables from one micro-batch of `transform` output, reading it exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every `interval`.

        Without an `interval`, the query stops once all available input is processed. The first run
        fixes `state_partitions`, which defaults to the session's number of shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_in_scope)
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _temporary_conf(self.spark, settings):
            return writer.start()

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()
        return self.result()

    def backfill(self, df: DataFrame, arrival_time: str | None = None) -> DataFrame:
        """Run a new job over a `replay` of a stored table, sizing state partitions by row count."""
        num_partitions = budgets.STATE_ROWS.tasks_for(self.spark, df.count())
        for stream in replay(df, arrival_time):
            self.start(stream, state_partitions=num_partitions).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        """Return a versioned table in the job's directory."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def settle(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch for reuse and move it out of the streaming query's session.

        Spark disables adaptive query execution in that session, including skew join handling.
        """
        return materialize(batch, self.spark)

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)


def deduplicate_rating_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `movie_id`, `rating` and `extra_cols` of finite ratings, deduplicated by `event_id`."""
    valid_events = finite_ratings(events).select(
        "event_id", "movie_id", "rating", *extra_cols
    )
    return valid_events.dropDuplicates(["event_id"])


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings only while a query starts; the running query keeps its own copy."""
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
