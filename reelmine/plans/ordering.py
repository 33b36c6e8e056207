"""Ranking, running totals and pagination without sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize, materialize_counted

Ordering = Sequence[Column | str]


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `place`.

    For limits up to 1000, Spark also applies the limit before the shuffle, so a skewed group
    contributes at most `limit` rows per upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit}")


def with_row_number(df: DataFrame, order_by: Ordering, output_col: str) -> DataFrame:
    """Add a global 1-based row number as `output_col`.

    The rows are range-partitioned and sorted. A row's number is its position within its partition
    plus the row count of all preceding partitions.
    """
    partitioned_df = _range_partition(df, order_by)
    (offset,) = _partition_offsets_sql(partitioned_df, ["1"])
    # `_position` holds the partition ID in its upper bits and the row index in its lower 33 bits.
    row_number = (
        f"CAST({offset} AS BIGINT) + _position - shiftleft(bigint(_slice), 33) + 1"
    )
    return partitioned_df.selectExpr(*df.columns, f"{row_number} AS {output_col}")


def with_running_totals(
    df: DataFrame, order_by: Ordering, exprs: Mapping[str, str]
) -> DataFrame:
    """Add exact cumulative sums over `order_by`, using partition offsets like `with_row_number`.

    `exprs` maps each new decimal column to the integer SQL expression to sum, up to and
    including the current row.
    """
    partitioned_df = _range_partition(df, order_by)
    offsets = _partition_offsets_sql(partitioned_df, list(exprs.values()))
    totals = [
        f"{offset} + sum({expr}) OVER (PARTITION BY _slice ORDER BY _position) AS {name}"
        for (name, expr), offset in zip(exprs.items(), offsets)
    ]
    return partitioned_df.selectExpr(*df.columns, *totals)


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`, and group size as `<output_col>_total`.

    A large group spans several partitions, and the window processes only one row per partition.
    """
    partitioned_df = _range_partition(df, [*by, *order_by])
    partition_clause = f"PARTITION BY {', '.join(by)}"
    offsets = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_position) AS _last"))
        .selectExpr(
            *by,
            "_slice",
            f"sum(_rows) OVER ({partition_clause} ORDER BY _slice) - _last AS _shift",
            f"sum(_rows) OVER ({partition_clause}) AS {output_col}_total",
        )
    )
    return skew_safe_join(
        partitioned_df, materialize(offsets), [*by, "_slice"]
    ).selectExpr(
        *df.columns, f"_position + _shift AS {output_col}", f"{output_col}_total"
    )


def sorted_pages(df: DataFrame, by: str, value_col: str, page_size: int) -> DataFrame:
    """Split each group's values, sorted ascending, into consecutive arrays of at most `page_size`.

    Returns `by`, `page_no` (0-based), `page` and `group_size`. `df` is read up to three times.
    """
    df = df.select(by, value_col)
    hot_keys, num_hot = materialize_counted(
        df.groupBy(by).count().where(f"count > {page_size}")
    )
    paged_df = df.selectExpr("*", "0 AS page_no", "bigint(NULL) AS position_total")
    if num_hot:
        numbered_df = with_group_row_number(
            skew_safe_join(df, hot_keys, by, "left_semi"), [by], [value_col], "position"
        )
        page_no = F.expr(f"CAST((position - 1) DIV {page_size} AS INT)")
        paged_df = skew_safe_join(paged_df, hot_keys, by, "left_anti").unionByName(
            numbered_df.withColumn("page_no", page_no).drop("position")
        )
    return paged_df.groupBy(by, "page_no").agg(
        F.expr(f"sort_array(collect_list({value_col})) AS page"),
        F.expr("coalesce(max(position_total), count(*)) AS group_size"),
    )


def _range_partition(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition and sort, adding the partition ID `_slice` and a `_position` within it.

    Positions are consecutive within a partition. Range boundaries are sampled, so the result must
    be materialized before two plans rely on them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )


def _partition_offsets_sql(
    partitioned_df: DataFrame, exprs: Sequence[str]
) -> list[str]:
    """For each expression, return SQL for its sum over all partitions before the current row's.

    Collects one row per `_slice` to the driver, so at most one per shuffle partition.
    """
    sums = partitioned_df.groupBy("_slice").agg(
        *[F.expr(f"sum({expr})") for expr in exprs]
    )
    sums_by_id = {partition_id: values for partition_id, *values in sums.collect()}
    ordered = [
        sums_by_id.get(n, [0] * len(exprs))
        for n in range(max(sums_by_id, default=0) + 1)
    ]
    offsets = (accumulate(column, initial=0) for column in zip(*ordered))
    return [
        f"array({', '.join(f'{total}BD' for total in totals)})[_slice]"
        for totals in offsets
    ]
