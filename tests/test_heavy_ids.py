"""Tests for detecting hot keys that would overload a tile of a sparse matrix product."""

from reelmine.plans import products
from tests.support.comparison import to_sorted_rows
from tests.support.plans import count_shuffled_rows


def test_hot_keys_are_detected_without_shuffling_entries(
    spark, configure, shrink, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    shrink(TILE_PRODUCTS=100_000)
    skewed = spark.range(2_000).selectExpr(
        "id AS basket", "explode(array(-1L, id % 50)) AS id"
    )
    entries = skewed.union(spark.range(-1, 50).selectExpr("-1L", "id"))
    recorded_calls = []
    original_measure = products.measure

    def measure_spy(df, **aggregates):
        if "shards" in df.columns:
            recorded_calls.append(
                (count_shuffled_rows(df), to_sorted_rows(df.select("id", "load")))
            )
        return original_measure(df, **aggregates)

    monkeypatch.setattr(products, "measure", measure_spy)
    sums = products.pair_sums(entries, ["basket"], {"n": []})
    assert to_sorted_rows(sums.where("left_id = -1")) == [
        (-1, right, 41) for right in range(50)
    ]
    ((shuffle_count, hot_keys),) = recorded_calls
    assert hot_keys == [(-1, 2_000 * 32 + 51)]
    assert shuffle_count < 400
