"""Tests for staging, skewed joins, global ordering and the sparse matrix product."""

import itertools
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmine import filesystem
from reelmine.functions.numeric import ceil_fraction
from reelmine.kernels.bloom import might_contain, estimate_false_positive_rate
from reelmine.plans import budgets, ordering, staging
from reelmine.plans.blocks import Blocks, block_address
from reelmine.plans.bloom import broadcast_filter
from reelmine.plans.concurrency import map_concurrently
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.products import pair_sums
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.support.frames import create_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = staging.materialize(spark.range(3))
    with staging.scratch_scope(spark):
        scoped_df, metrics = staging.measure(
            spark.range(10), keep="id > 7", total="sum(id)"
        )
        assert (to_sorted_rows(scoped_df), metrics.total) == ([(8,), (9,)], 45)
        staged_file = scoped_df.inputFiles()[0]
    assert staging.shared_folder(spark).removeprefix("file:") in staged_file
    assert not filesystem.exists(spark, staged_file)
    assert outer_df.count() == 3


def test_step_retains_only_result_and_release_deletes_only_staged_tables(
    spark, tmp_path
):
    staged_files = []

    @staging.stores_only_result
    def duplicate_rows(df):
        staged_df = staging.materialize(df)
        staged_files.extend(staged_df.inputFiles())
        return staged_df.union(staged_df)

    spark.range(3).write.parquet(f"{tmp_path}/input")
    source_df = spark.read.parquet(f"{tmp_path}/input")
    result_df = duplicate_rows(source_df)
    staging.release(source_df, result_df.select("id"))
    assert (source_df.count(), result_df.count()) == (3, 6)
    staged_files.extend(result_df.inputFiles())
    staging.release(result_df)
    assert not any(filesystem.exists(spark, file) for file in staged_files)


def test_blocks_run_one_per_task_and_are_not_shuffled(spark):
    df = spark.range(21).select(block_address(spark, 7, F.col("id") % 7).alias("block"))
    blocks = Blocks.pack(
        df, 7, lambda group: group[:1].append_column("packed", [[b"content"]])
    )
    result_df = blocks.deliver(
        df.toDF("target"),
        lambda row, messages: pa.table(
            {"packed": row["packed"], "messages": [len(messages)]}
        ),
        "packed binary, messages bigint",
    ).withColumn("task", F.spark_partition_id())
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert to_sorted_rows(result_df) == [(b"content", 3, task) for task in range(7)]
    assert spark.catalog.listTables() == []


def test_map_concurrently_inherits_scratch_scope_and_propagates_errors(spark):
    with staging.scratch_scope(spark):
        tables = map_concurrently(
            spark, lambda n: staging.materialize(spark.range(n)), [3, 1, 2], 2
        )
        assert [table.count() for table in tables] == [3, 1, 2]
    assert not filesystem.exists(spark, tables[0].inputFiles()[0])
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0], 2)


@pytest.mark.parametrize(("allowed", "most_passing"), [(1 << 20, 0.05), (1_000, 1)])
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, shrink, allowed, most_passing
):
    shrink(FILTER_BYTES=allowed)
    present_df, absent_df = (
        spark.range(8_000).selectExpr(f"xxhash64(id, {n}) AS key") for n in (0, 1)
    )
    bitset = broadcast_filter(present_df, 8_000).value
    assert (
        bitset.nbytes <= allowed
        and might_contain(bitset, present_df.toArrow()[0].to_numpy()).all()
    )
    fp_rate = np.mean(might_contain(bitset, absent_df.toArrow()[0].to_numpy()))
    assert fp_rate <= most_passing and fp_rate == pytest.approx(
        estimate_false_positive_rate(bitset), abs=0.01
    )


def test_cross_join_is_detected_on_materialize(spark):
    with pytest.raises(AssertionError, match="unscalable"):
        staging.materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        staging.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_task_count_scales_with_workload(spark, shrink):
    shrink(TILE_PRODUCTS=6400)
    workloads = (None, 100, 6400, 64_000_001)
    task_counts = [
        budgets.TILE_PRODUCTS.tasks_for(spark, workload) for workload in workloads
    ]
    assert task_counts == [1, 1, min(64, spark.sparkContext.defaultParallelism), 10_001]


def test_ceil_fraction_avoids_floating_point_error():
    assert [
        ceil_fraction(100, 0.07),
        ceil_fraction(101, 0.07),
        ceil_fraction(0, 0.5),
    ] == [7, 8, 0]


def test_skew_safe_join_splits_hot_key_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 4 > 0, 0, id) AS k", "hash(id) AS v"
    )

    def uses_skew_join(joined_df) -> bool:
        result_df = joined_df.groupBy("k").agg(F.expr("sum(v * count)"))
        assert len(result_df.collect()) == 7500
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(skew_safe_join(df, df.groupBy("k").count(), "k"))
    assert not uses_skew_join(df.join(df.groupBy("k").count(), "k"))


def test_skew_safe_join_matches_int_and_bigint_keys(spark):
    int_df = spark.range(3).selectExpr("CAST(id AS INT) AS id")
    bigint_df = spark.range(1, 2**40, 2**39)
    assert to_sorted_rows(skew_safe_join(int_df, bigint_df, "id")) == [(1,)]
    assert to_sorted_rows(skew_safe_join(bigint_df, int_df, "id")) == [(1,)]


def test_sorted_pages_handles_group_spanning_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    groups = {1: range(3), 2: range(-200, 300), 3: range(7), 4: range(1)}
    df = create_df(
        spark, [(k, v) for k, vs in groups.items() for v in vs[::-1]], "k int, v int"
    )
    expected = [
        (key, page_no, list(page), len(values))
        for key, values in groups.items()
        for page_no, page in enumerate(itertools.batched(values, 7))
    ]
    assert_same_rows(ordering.sorted_pages(df, "k", "v", 7), expected)


def test_row_numbers_and_running_totals_continue_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    df, order_by = spark.range(100), [F.desc("id")]
    assert to_sorted_rows(ordering.with_row_number(df, order_by, "n")) == [
        (i, 100 - i) for i in range(100)
    ]
    totals_df = ordering.with_running_totals(df, order_by, {"total": "id"})
    assert to_sorted_rows(totals_df) == [(i, sum(range(i, 100))) for i in range(100)]


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = ordering.top_per_group(
        spark.range(9).selectExpr("id % 2 AS k", "id"), ["k"], ["id"], 2
    )
    assert to_sorted_rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"TILE_WIDTH": 6},
        {"TILE_PRODUCTS": 2000},
        {"TILE_PRODUCTS": 2000, "TILE_WIDTH": 6},
    ],
    ids=["plain", "wide groups", "heavy ids", "both"],
)
def test_pair_sums_matches_self_join(spark, shrink, limits):
    shrink(**limits)
    rng = random.Random(3)
    cells = {(group, 0) for group in range(60)} | {(0, key) for key in range(50)}
    cells |= {(rng.randrange(60), rng.randrange(50)) for _ in range(150)}
    rows = [
        (str(group), group % 3, key << 55, rng.randrange(9) / 2) for group, key in cells
    ]
    entries_df = create_df(spark, rows, "name string, weight int, id bigint, x double")

    actual = pair_sums(
        entries_df,
        ["name"],
        {"n": [], "total": ["weight", "left_x", "right_x"]},
        left="x > 0",
        right="x < 4",
    )
    expected = (
        entries_df.where("x > 0")
        .toDF("name", "weight", "left_id", "left_x")
        .join(entries_df.where("x < 4"), ["name", "weight"])
        .where("left_id <> id")
        .groupBy("left_id", "id")
        .agg(F.count("*"), F.expr("sum(weight * left_x * x)"))
    )
    assert_same_rows(actual, expected)
    assert ("Union" in actual._jdf.queryExecution().toString()) == (
        "TILE_PRODUCTS" in limits
    )


def test_hot_key_pairs_are_fully_aggregated_and_pruned_within_tiles(spark, shrink):
    shrink(TILE_PRODUCTS=8_000)
    entries_df = spark.range(300).selectExpr(
        "id AS basket", "explode(array(-1, id % 290)) AS id"
    )
    pruned_df = pair_sums(
        entries_df, ["basket"], {"n": []}, prune=lambda pairs: pairs["n"] >= 2
    )
    assert_same_rows(
        pruned_df, [(*pair, 2) for key in range(10) for pair in ((-1, key), (key, -1))]
    )
