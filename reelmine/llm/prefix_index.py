"""Shared helpers for exact similarity joins: token frequency ordering and paged posting lists.

Prefix filtering is exact under any global token order, and fast when rare tokens come first.
Frequencies are estimated by counting every corpus token in a fixed-size table of hashed counters.
Hash collisions overestimate frequencies, which slows the join but never drops a match.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm import budgets
from reelmine.llm.kernels import sets
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize


@dataclass(frozen=True)
class Rarity:
    """Approximate token frequencies for a corpus.

    Attributes:
        levels: each counter's quantized count, after subtracting a baseline all counters reach.
        first_frequent: tokens below this value are too rare to fill a posting list page.
    """

    levels: Broadcast
    first_frequent: int

    @classmethod
    def of(cls, docs: DataFrame, width: int) -> "Rarity":
        """Estimate the frequencies of `width`-word shingles in the `text` column."""
        spark = docs.sparkSession
        slice_size = math.ceil(budgets.RARITY_COUNTERS.get(spark) / sets.COUNTER_SLICES)
        n_counters = slice_size * sets.COUNTER_SLICES
        count_shingles = partial(sets.count_shingles, width=width, counters=n_counters)
        slices = (
            docs.select("text")
            .mapInArrow(count_shingles, "slice bigint, counts binary")
            .repartition("slice")
            .mapInArrow(
                partial(sets.add_counts, counters=n_counters),
                "slice bigint, floor bigint, levels binary",
            )
            .collect()
        )
        levels = np.zeros((sets.COUNTER_SLICES, slice_size), np.uint8)
        for row in slices:
            levels[row.slice] = np.frombuffer(row.levels, np.uint8)
        baseline = max((row.floor for row in slices), default=0)
        level = int(
            sets.quantize_counts(max(budgets.LIST_ENTRIES.get(spark) - baseline, 0))
        )
        return cls(
            spark.sparkContext.broadcast(levels.ravel()), level << sets.HASH_BITS
        )


def add_page_counts(postings: DataFrame) -> DataFrame:
    """Add `pages`, the page count of each `token`'s posting list. Scans `postings` twice."""
    page_size = budgets.LIST_ENTRIES.get(postings.sparkSession)
    pages = postings.groupBy("token").agg(
        F.expr(f"int(ceil(count(*) / {page_size})) AS pages")
    )
    multi_page_tokens = materialize(pages.where("pages > 1"))
    return skew_safe_join(postings, multi_page_tokens, "token", "left").fillna(
        {"pages": 1}
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction, so that 0.8 is compared as exactly 4/5."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < ratio <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return ratio
