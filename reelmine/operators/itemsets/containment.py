"""Support counting for any number of given itemsets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.similarity.copies import DistinctSets
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import materialize

_ANCHOR_COLUMNS = ["rarest", "second"]


def count_containing_baskets(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Count the baskets that contain each itemset and return `set_id, support`.

    Both `entries` (`basket, item`) and `members` (`set_id, member`) must be deduplicated.

    An itemset's two least frequent items form its anchor. Baskets containing an anchor are found
    once for all itemsets that share it, and only those baskets are probed for the remaining items.
    """
    item_counts = entries.groupBy(F.expr("item AS member")).agg(
        F.expr("count(*) AS baskets")
    )
    members_with_counts = skew_safe_join(
        members.select("set_id", "member"), item_counts, "member", "left"
    )
    itemset_sizes = members.groupBy("set_id").agg(F.expr("count(*) AS size"))
    itemsets = materialize(
        top_per_group(members_with_counts, ["set_id"], ["baskets", "member"], 2)
        .groupBy("set_id")
        .agg(
            F.expr("min_by(member, place) AS rarest"),
            F.expr("max_by(member, place) AS second"),
        )
        .join(itemset_sizes, "set_id")
    )
    anchor_baskets = materialize(
        _baskets_with_anchor(entries, itemsets.select(*_ANCHOR_COLUMNS).distinct())
    )

    anchor_supports = anchor_baskets.groupBy(*_ANCHOR_COLUMNS).agg(
        F.expr("count(*) AS support")
    )
    short_itemset_supports = skew_safe_join(
        itemsets.where("size <= 2"), anchor_supports, _ANCHOR_COLUMNS
    )
    long_itemset_matches = _baskets_with_all_items(
        entries, members, itemsets.where("size > 2"), anchor_baskets
    )
    partial_supports = [
        itemsets.selectExpr("set_id", "0L AS support"),
        short_itemset_supports.select("set_id", "support"),
        long_itemset_matches.selectExpr("set_id", "1L AS support"),
    ]
    return (
        union_all(partial_supports)
        .groupBy("set_id")
        .agg(F.expr("sum(support) AS support"))
    )


def tag_list_supports(entries: DataFrame, tags: DataFrame) -> DataFrame:
    """For each user and tag, count the baskets containing every movie the user gave that tag.

    Returns `user_id, tag, list_size, support` for the lists of two or more movies.
    """
    list_key = ["user_id", "tag"]
    tagged_movies = (
        tags.dropna(subset=list_key)
        .selectExpr(*list_key, "movie_id AS member")
        .distinct()
    )
    tag_lists = materialize(
        tagged_movies.groupBy(*list_key)
        .agg(F.expr("CAST(count(*) AS INT) AS list_size"))
        .where("list_size >= 2")
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    members = skew_safe_join(tagged_movies, tag_lists, list_key).select(
        "set_id", "member"
    )
    distinct_sets = DistinctSets.of(materialize(members))
    required_items = distinct_sets.members.selectExpr("member AS item").distinct()
    relevant_entries = materialize(
        skew_safe_join(entries, required_items, "item", "left_semi").distinct()
    )
    supports = count_containing_baskets(relevant_entries, distinct_sets.members).toDF(
        "original", "support"
    )
    return tag_lists.join(
        skew_safe_join(distinct_sets.copies, supports, "original"), "set_id"
    ).select(*list_key, "list_size", "support")


def _baskets_with_anchor(entries: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return `rarest, second, basket` for the baskets that contain both items of an anchor."""
    rarest_item_matches = skew_safe_join(
        entries.selectExpr("item AS rarest", "basket"), anchors, "rarest"
    )
    second_item_entries = entries.selectExpr("item AS second", "basket")
    return skew_safe_join(
        rarest_item_matches, second_item_entries, ["second", "basket"], "left_semi"
    )


def _baskets_with_all_items(
    entries: DataFrame,
    members: DataFrame,
    itemsets: DataFrame,
    anchor_baskets: DataFrame,
) -> DataFrame:
    """Return `set_id, basket` for anchor baskets that also contain an itemset's remaining items."""
    basket_sizes = entries.groupBy("basket").agg(F.expr("count(*) AS capacity"))
    baskets_with_sizes = skew_safe_join(anchor_baskets, basket_sizes, "basket")
    candidates = skew_safe_join(baskets_with_sizes, itemsets, _ANCHOR_COLUMNS).where(
        "capacity >= size"
    )
    probes = skew_safe_join(
        candidates, members.selectExpr("set_id", "member AS item"), "set_id"
    )
    probes = probes.where("item NOT IN (rarest, second)").select(
        "set_id", "size", "basket", "item"
    )
    return (
        skew_safe_join(probes, entries, ["basket", "item"], "left_semi")
        .groupBy("set_id", "size", "basket")
        .agg(F.expr("count(*) AS found"))
        .where("found = size - 2")
    )
