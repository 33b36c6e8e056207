"""Staging of intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that feeds the next iteration of a loop, is written as
Parquet. Unlike a cache, it survives executor loss. It also gives the optimizer accurate size
statistics, so Spark broadcasts a table only when it really is small.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmine.filesystem import UniqueDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folder_by_df: WeakKeyDictionary[DataFrame, UniqueDirectory] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelmine-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return _new_folder(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage tables created in this context in a new directory, and delete it on exit.

    DataFrames built inside the context cannot be read after it exits.
    """
    folder = UniqueDirectory(spark, shared_folder(spark), "run")
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `rows` to Parquet and read it back, using the `spark` session if given."""
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, _new_folder(spark, "stage"), spark)


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Write `rows` bucketed by `key`, so that grouping or joining on it needs no further shuffle.

    Bucketing requires a catalog table. The catalog entry is dropped immediately; the files remain.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, "blocks")
    table_name = f"reelmine_{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        writer = rows.write.option("compression", "zstd").bucketBy(buckets, key)
        writer.saveAsTable(table_name, "parquet", path=folder.qualified_path())
    try:
        staged_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    _folder_by_df[staged_df] = folder
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames materialized by this module. They must not be read again.

    Any other DataFrame is ignored, even one derived from a materialized DataFrame.
    """
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            folder.remove()


def stores_only_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `step` to materialize its result and delete its intermediate staged tables.

    The step's first argument must be a DataFrame.
    """

    @functools.wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = args[0].sparkSession
        folder = _new_folder(spark, "stage")
        with scratch_scope(spark):
            return _write_and_reload(step(*args, **kwargs), folder, spark)

    return wrapper


def measure(
    rows: DataFrame, keep: str | None = None, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and compute the named SQL aggregates in the same pass.

    If the `keep` predicate is given, only matching rows are written; aggregates cover all rows.
    """
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    observed_df = rows.observe(observation, *metrics)
    staged_df = materialize(observed_df.where(keep) if keep else observed_df)
    return staged_df, Row(**observation.get)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    staged_df, metrics = measure(rows, row_count="count(*)")
    return staged_df, metrics.row_count


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _new_folder(spark: SparkSession, label: str) -> UniqueDirectory:
    return UniqueDirectory(spark, _current_scope.get() or shared_folder(spark), label)


def _write_and_reload(
    rows: DataFrame, folder: UniqueDirectory, spark: SparkSession
) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(folder.path)
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_df[staged_df] = folder
    return staged_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless it is explicitly configured.

    The files are never read again, but would otherwise fill disks until the next garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
