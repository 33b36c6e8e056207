"""Join and grouping helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both inputs come directly from the join's own
    shuffle and no later step relies on its partitioning. Joining to an aggregate on the same
    key violates the first condition, and grouping by that key afterwards violates the second.
    Adding the key's hash as an extra join key gives the join a partitioning no other step shares.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Equal keys of different types, such as int and bigint, must get the same hash.
    dtypes = dict(left.dtypes)
    typed_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    key_hash = F.expr(f"xxhash64({typed_keys})")
    left_df = left.withColumn("_route", key_hash)
    right_df = right.withColumn("_route", key_hash)
    return left_df.join(right_df, ["_route", *keys], how).drop("_route")


def join_both_ends(
    pairs: DataFrame,
    lookup_df: DataFrame,
    key: str,
    patterns: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join each endpoint of a pair to `lookup_df`, which is keyed by `key`.

    `patterns` maps each endpoint column to a naming pattern for its joined columns. With
    `{"src": "src_{}", "dst": "dst_{}"}`, a `degree` column becomes `src_degree` and `dst_degree`.
    """
    value_columns = [column for column in lookup_df.columns if column != key]
    for end, pattern in patterns.items():
        aliases = [f"{column} AS {pattern.format(column)}" for column in value_columns]
        pairs = skew_safe_join(
            pairs, lookup_df.selectExpr(f"{key} AS {end}", *aliases), end, how
        )
    return pairs


def find_hot_keys(df: DataFrame, key: str, threshold: int, limit: int) -> list:
    """Return up to `limit` values of `key` with more than `threshold` rows, most frequent first."""
    hot_key_counts = df.groupBy(key).count().where(f"count > {threshold}")
    return [
        value for value, _ in hot_key_counts.orderBy(F.desc("count"), key).take(limit)
    ]


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, with an explicit count to prevent coalescing.

    Use this for rows that are small in bytes but expensive to process.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows for a kernel, distributing the groups across tasks with `repartition_by_keys`."""
    return repartition_by_keys(df, *keys).groupBy(*keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
