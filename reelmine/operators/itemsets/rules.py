"""Maximal itemsets, association rules and recommendations from a full frequent itemset table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.itemsets.mining import leave_one_out
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.ordering import with_row_number
from reelmine.plans.staging import materialize, measure


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset."""
    non_maximal = leave_one_out(frequent).selectExpr("rest AS items").distinct()
    return frequent.join(non_maximal, "items", "left_anti")


def association_rules(
    frequent: DataFrame, basket_count: int, min_confidence: float = 0.5
) -> DataFrame:
    """Return single-consequent rules as `antecedent, consequent, support, confidence, lift`."""
    antecedents = frequent.selectExpr("items AS rest", "support AS rest_support")
    consequents = frequent.where("size(items) = 1").selectExpr(
        "items[0] AS item", "support AS item_support"
    )
    rules = skew_safe_join(leave_one_out(frequent), antecedents, "rest")
    return (
        skew_safe_join(rules, consequents, "item")
        .selectExpr(
            "rest AS antecedent",
            "item AS consequent",
            "support",
            "support / rest_support AS confidence",
            f"support / rest_support / (item_support / {basket_count}) AS lift",
        )
        .where(F.col("confidence") >= min_confidence)
    )


def apply_rules(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend each rule's consequent to baskets that lack it but contain the antecedent.

    Returns `basket, item, antecedent, support, confidence` with the best rule per basket and item,
    ranked by confidence, then support, then the shortest and lexicographically smallest antecedent.
    """
    # Doubles cannot distinguish all ratios of large support counts, but 25 decimal places can.
    exact_confidence = F.expr(
        "CAST(support AS DECIMAL(13)) / CAST(support / confidence AS DECIMAL(24))"
    )
    sort_keys = [
        exact_confidence.desc(),
        F.desc("support"),
        F.size("antecedent"),
        "antecedent",
        "consequent",
    ]
    rules, stats = measure(
        with_row_number(rules, sort_keys, "rank"), longest="max(size(antecedent))"
    )
    rule_items = rules.selectExpr(
        "explode(array_append(antecedent, consequent)) AS item"
    ).distinct()
    entries = materialize(
        skew_safe_join(entries, rule_items, "item", "left_semi").distinct()
    )
    best_matches = (
        skew_safe_join(
            _match_antecedent_prefixes(entries, rules, stats.longest or 1),
            rules,
            "antecedent",
        )
        .groupBy("basket", F.expr("consequent AS item"))
        .agg(F.expr("min(rank) AS rank"))
        .join(entries, ["basket", "item"], "left_anti")
    )
    return skew_safe_join(best_matches, rules, "rank").select(
        "basket", "item", "antecedent", "support", "confidence"
    )


def _match_antecedent_prefixes(
    entries: DataFrame, rules: DataFrame, longest: int
) -> DataFrame:
    """Return `basket, antecedent` for baskets that contain a prefix of any rule's antecedent.

    Prefixes are extended one item at a time, so a prefix shared by several rules is matched once.
    """
    levels = [entries.selectExpr("basket", "array(item) AS antecedent")]
    for length in range(1, longest):
        extensions = rules.where(f"size(antecedent) > {length}").selectExpr(
            f"antecedent[{length}] AS item",
            f"slice(antecedent, 1, {length}) AS antecedent",
        )
        candidates = skew_safe_join(levels[-1], extensions.distinct(), "antecedent")
        matched = candidates.join(entries, ["basket", "item"], "left_semi")
        extended = matched.selectExpr(
            "basket", "array_append(antecedent, item) AS antecedent"
        )
        levels.append(materialize(extended))
    return union_all(levels)
