"""Concurrent execution of independent sequences of Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently[T, R](
    spark: SparkSession, fn: Callable[[T], R], items: Iterable[T], max_workers: int
) -> list[R]:
    """Apply `fn` to each item on up to `max_workers` threads and return the results in order.

    This lets one call use the cores that another leaves idle between stages. Every call inherits
    the caller's job group and scratch scope. A failure cancels the calls that have not started.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap each call separately, or the threads would share their job properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(fn), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
