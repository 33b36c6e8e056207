"""Bucketed storage for large inputs of iterative algorithms, so only messages are shuffled.

The input is packed into blocks and written as a bucketed table with one block per bucket. At each
step, Spark shuffles the small messages to the buckets and reads the blocks without a shuffle.
Unlike a cache, the table survives executor loss.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.staging import materialize_bucketed

# With this many candidate addresses per bucket, a bucket is missed with probability e^-40.
_TRIES_PER_BUCKET = 40


@dataclass(frozen=True)
class Blocks:
    """Up to `count` materialized `rows`, each with a `block` address and a `packed` payload."""

    rows: DataFrame
    count: int

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        count: int,
        pack_fn: Callable[[pa.Table], pa.Table],
        *extra_fields: str,
    ) -> "Blocks":
        """Group by `block` address, pack each group into one row with `pack_fn`, and materialize.

        `extra_fields` gives the DDL for any columns that `pack_fn` adds after `block` and `packed`.
        """
        schema = ", ".join(["block int", "packed binary", *extra_fields])
        packed_df = (
            df.repartition(count, "block")
            .groupBy("block")
            .applyInArrow(pack_fn, schema)
        )
        return cls(materialize_bucketed(packed_df, "block", count), count)

    @property
    def addresses(self) -> list[int]:
        """The `block_address` of every block, ordered by block index."""
        return list(
            map(
                int,
                _find_bucket_addresses(self.rows.sparkSession, self.count).split(","),
            )
        )

    def deliver(
        self,
        messages: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the messages whose `target` is its address, and apply `step`."""
        # Re-alias the columns so Spark does not mistake lineage from earlier steps for a self-join.
        blocks = self.rows.toDF(*self.rows.columns).groupBy("block")
        by_target = messages.repartition(self.count, "target").groupBy("target")
        return blocks.cogroup(by_target).applyInArrow(step, schema)


def block_address(spark: SparkSession, count: int, index: Column) -> Column:
    """Return the address of the block at `index`, which must be less than `count`.

    Spark assigns buckets by hash, so using the index as the key would cause collisions and leave
    over a third of the buckets empty. An address is an integer that hashes to bucket `index`.
    """
    return F.split(F.lit(_find_bucket_addresses(spark, count)), ",").cast("array<int>")[
        index.cast("int")
    ]


@functools.lru_cache(maxsize=16)
def _find_bucket_addresses(spark: SparkSession, count: int) -> str:
    """Return comma-separated addresses in bucket order. Collects one row per block."""
    candidates = spark.range(
        count * _TRIES_PER_BUCKET, numPartitions=1 + count // 10_000
    )
    min_ids = (
        candidates.groupBy(F.expr(f"pmod(hash(int(id)), {count})")).min("id").collect()
    )
    return ",".join(str(address) for _, address in sorted(min_ids))
