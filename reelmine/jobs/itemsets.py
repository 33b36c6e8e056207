"""Frequent itemset mining jobs."""

from pyspark.sql import SparkSession

from reelmine.jobs.result import JobResult
from reelmine.operators.itemsets.baskets import basket_entries, count_baskets
from reelmine.operators.itemsets.mining import frequent_itemsets
from reelmine.operators.itemsets.rules import apply_rules, association_rules
from reelmine.sources import readers, writers


def frequent_sets(
    spark: SparkSession,
    by: str,
    ratings: str,
    support: int,
    output: str,
    method: str = "auto",
) -> JobResult:
    """Write the itemsets that occur in at least `support` baskets, one line per itemset size.

    Items are movies when `by` is `user`, and users when `by` is `movie`.
    """
    entries = basket_entries(readers.read_pairs(spark, ratings), by)
    itemsets = frequent_itemsets(entries, support, method)
    writers.write_itemsets(itemsets, output)
    return JobResult(itemsets)


def rule_recommendations(
    spark: SparkSession,
    ratings: str,
    support: int,
    output: str,
    min_confidence: float = 0.5,
) -> JobResult:
    """Write a table of unrated movies recommended by association rules, each with its rule."""
    entries = basket_entries(readers.read_pairs(spark, ratings), "user")
    rules = association_rules(
        frequent_itemsets(entries, support), count_baskets(entries), min_confidence
    )
    recommendations = apply_rules(entries, rules).withColumnsRenamed(
        {"basket": "user_id", "item": "movie_id"}
    )
    return JobResult(writers.write_parquet(recommendations, output))
