"""Bloom filters that stay small enough to broadcast, regardless of the number of keys."""

import logging
import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmine.kernels.bloom import BIT_SHIFTS, WORD_SHIFT, mark_rows, sift_rows
from reelmine.plans import budgets
from reelmine.plans.joins import union_all
from reelmine.plans.staging import materialize

log = logging.getLogger(__name__)

# This many keys per word gives a false positive rate of about 4%.
_KEYS_PER_WORD = 8


def filter_capacity(spark: SparkSession) -> int:
    """Return how many keys the largest filter can hold at the target false positive rate."""
    num_words = 1 << max(budgets.FILTER_BYTES.get(spark).bit_length() - 4, 0)
    return num_words * _KEYS_PER_WORD


def count_filter_passes(spark: SparkSession, key_count: float) -> int:
    """Return the number of passes to use for about `key_count` keys, with one filter per pass."""
    required_passes = math.ceil(key_count / filter_capacity(spark))
    return min(max(required_passes, 1), budgets.FILTER_PASSES.get(spark))


def broadcast_filter(keys: DataFrame, key_count: float) -> Broadcast:
    """Broadcast a Bloom filter of one column of 64-bit hashes, for `kernels.bloom.might_contain`.

    The filter is sized for about `key_count` keys, capped at `budgets.FILTER_BYTES`. An undersized
    filter yields more false positives, so callers must use it only as an optimization.
    """
    spark, (key,) = keys.sparkSession, keys.columns
    required_words = math.ceil(min(key_count, filter_capacity(spark)) / _KEYS_PER_WORD)
    words = np.zeros(1 << max(required_words - 1, 0).bit_length(), np.int64)
    log.info("Filtering by %.3g keys in %d bytes", key_count, words.nbytes)

    word_index = f"int(shiftrightunsigned({key}, {WORD_SHIFT}) & {len(words) - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {n}) & 63))" for n in BIT_SHIFTS
    )
    nonzero_words = (
        keys.groupBy(F.expr(word_index)).agg(F.expr(f"bit_or({bitmask})")).toArrow()
    )
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return spark.sparkContext.broadcast(words.view(np.uint64))


def bloom_prefilter(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows matching the materialized `keys` on its columns, plus some false positives.

    Filtering is map-side, which reduces the shuffle of a subsequent join. If several passes are
    needed, each pass is materialized and its broadcast filter is destroyed.
    """

    def apply_filter(pass_df: DataFrame, bloom_filter: Broadcast) -> DataFrame:
        return pass_df.mapInArrow(partial(sift_rows, wanted=bloom_filter), df.schema)

    return _filter_in_passes(df, keys, key_count, apply_filter)


def bloom_anti_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Run an exact anti join against the materialized `keys`, shuffling only Bloom filter matches.

    `df` is read twice, so it should be cheap to evaluate.
    """
    schema = StructType(list(df.schema)).add("_passes", "boolean")

    def apply_anti_join(pass_df: DataFrame, bloom_filter: Broadcast) -> DataFrame:
        flagged_df = pass_df.mapInArrow(partial(mark_rows, wanted=bloom_filter), schema)
        false_positives = flagged_df.where("_passes").join(
            keys, keys.columns, "left_anti"
        )
        return (
            flagged_df.where("NOT _passes").unionByName(false_positives).drop("_passes")
        )

    return _filter_in_passes(df, keys, key_count, apply_anti_join)


def _filter_in_passes(
    df: DataFrame,
    keys: DataFrame,
    key_count: int,
    filter_fn: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Call `filter_fn` on each pass's rows (with `_key`) and filter, then union the results."""
    dtypes = dict(df.dtypes)
    num_passes = count_filter_passes(df.sparkSession, key_count)
    key = F.xxhash64(
        *[F.col(name).try_cast(dtypes[name]) for name in keys.columns]
    ).alias("_key")

    def run_pass(index: int) -> DataFrame:
        predicate = (
            f"pmod(xxhash64(_key), {num_passes}) = {index}"
            if num_passes > 1
            else "true"
        )
        bloom_filter = broadcast_filter(
            keys.select(key).where(predicate), key_count / num_passes
        )
        filtered_df = filter_fn(df.select("*", key).where(predicate), bloom_filter)
        if num_passes > 1:
            filtered_df = materialize(filtered_df)
            bloom_filter.destroy()
        return filtered_df

    return union_all(map(run_pass, range(num_passes)))
