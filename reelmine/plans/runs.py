"""Helpers for large tables stored as runs of consecutive rows with the same key.

A run stores its key only once and is aggregated before any shuffle. In a join it is shuffled as a
single row, which avoids the per-row cost of the key, the key's hash and sorting.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.arrays import pack_runs
from reelmine.plans import budgets
from reelmine.plans.joins import skew_safe_join


def sorted_distinct(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate `rows` and sort them by `key`, splitting hot keys across tasks.

    `rows` is read three times, so it should be cheap to evaluate.
    """
    sort_keys = [key, *rows.drop(key).columns]
    num_tasks = budgets.SORTED_ROWS.tasks_for(rows.sparkSession, rows.count())
    return (
        rows.repartitionByRange(num_tasks, *sort_keys)
        .distinct()
        .sortWithinPartitions(*sort_keys)
    )


def join_runs(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run an inner `skew_safe_join` optimized for runs of equal keys. Any row order is valid."""
    value_dtypes = rows.drop(key).dtypes
    array_fields = [f"{name} array<{dtype}>" for name, dtype in value_dtypes]
    schema = ", ".join([f"{key} {dict(rows.dtypes)[key]}", *array_fields])
    runs = rows.mapInArrow(partial(pack_runs, key=key), schema)
    exploded = F.inline(F.arrays_zip(*[name for name, _ in value_dtypes]))
    return skew_safe_join(runs, table, key).select(
        key, exploded, *table.drop(key).columns
    )
