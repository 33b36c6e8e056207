"""Exact k-nearest-neighbor search over sets by Jaccard similarity, with no minimum threshold."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import jaccard
from reelmine.kernels import pruning
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.plans import budgets
from reelmine.plans.joins import join_both_ends, find_hot_keys, skew_safe_join
from reelmine.plans.ordering import top_per_group
from reelmine.plans.products import pair_sums
from reelmine.plans.staging import materialize

# Number of hot members that fit in a bigint bitmask.
_HOT_MEMBER_BITS = 63


def nearest_sets(sets: DistinctSets, limit: int = 10) -> DataFrame:
    """Return each set's nearest neighbors as `set_id, place, neighbor_id, jaccard`.

    Ties are broken by ascending id. Identical sets share one neighbor list, which has `limit + 1`
    entries because each set excludes itself.
    """
    order = [F.desc("jaccard"), "neighbor_id"]
    nearest = _nearest_representatives(sets, limit).unionByName(
        sets.originals.selectExpr(
            "set_id AS left_id", "set_id AS right_id", "1D AS jaccard"
        )
    )
    first_copies = top_per_group(
        sets.copies, ["original"], ["set_id"], limit + 1
    ).selectExpr("original AS right_id", "set_id AS neighbor_id")
    group_neighbors = top_per_group(
        skew_safe_join(nearest, first_copies, "right_id"), ["left_id"], order, limit + 1
    ).selectExpr("left_id AS original", "neighbor_id", "jaccard")
    neighbors = skew_safe_join(sets.copies, group_neighbors, "original").where(
        "neighbor_id <> set_id"
    )
    return top_per_group(neighbors, ["set_id"], order, limit).select(
        "set_id", "place", "neighbor_id", "jaccard"
    )


def _nearest_representatives(sets: DistinctSets, limit: int) -> DataFrame:
    """Return each representative's `limit` nearest neighbors as `left_id, right_id, jaccard`.

    Pairing all sets that contain a hot member would be too expensive. Among sets with the same hot
    members, the smallest score at least as high as the rest when the overlap consists of hot
    members alone. So on a hot member, a set only needs to be paired with those smallest sets.
    """
    spark = sets.copies.sparkSession
    tile_width = budgets.TILE_WIDTH.get(spark)
    max_hot_members = budgets.LISTED_CROWDS.get(spark)
    hot_members = find_hot_keys(sets.members, "member", tile_width, max_hot_members)
    entries = sets.members.selectExpr(
        "*", "1Y AS counted", "true AS is_met", "0Y AS giants"
    )
    carry_cols = ["left_size", "right_size", "left_giants", "right_giants"]
    overlap_sql = "shared + bit_count(left_giants & right_giants)"
    if hot_members:
        entries, metadata = _with_giants(sets.members, hot_members, limit)
    if exceeds_bitmask := len(hot_members) > _HOT_MEMBER_BITS:
        carry_cols += ["left_listed", "right_unseen"]
    overlaps = pair_sums(
        entries.withColumnRenamed("set_id", "id"),
        ["member"],
        {"shared": ["counted"]},
        right="is_met",
        carry=carry_cols,
        prune=partial(pruning.most_similar, limit=limit + 1),
    )
    if exceeds_bitmask:
        col_formats = {"left_id": "left_{}", "right_id": "right_{}"}
        overlaps = join_both_ends(
            overlaps, metadata.select("set_id", "list"), "set_id", col_formats, "left"
        )
        overlap_sql += (
            " + if(right_unseen > 0, size(array_intersect(left_list, right_list)), 0)"
        )
    scored = overlaps.select(
        "left_id",
        "right_id",
        jaccard(f"({overlap_sql})", "left_size", "right_size").alias("jaccard"),
    )
    return top_per_group(
        scored, ["left_id"], [F.desc("jaccard"), "right_id"], limit
    ).drop("place")


def _with_giants(
    members: DataFrame, hot_members: list, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the input entries for `pair_sums` and each set's hot-member metadata.

    The most frequent hot members are counted from the `giants` bitmask. The rest are counted by
    `pair_sums` if the right set is among the smallest with the same hot members, and otherwise
    afterwards from each set's `list` column.
    """
    schema = f"rank int, member {dict(members.dtypes)['member']}"
    ranks = members.sparkSession.createDataFrame(enumerate(hot_members), schema)
    ranked = members.join(F.broadcast(ranks), "member", "left")
    encoded = materialize(
        ranked.groupBy("set_id", "size").agg(
            F.expr(
                f"bit_or(if(rank < {_HOT_MEMBER_BITS}, shiftleft(1L, rank), 0)) AS giants"
            ),
            F.expr(
                f"sort_array(collect_list(if(rank >= {_HOT_MEMBER_BITS}, rank, NULL))) AS list"
            ),
        )
    )
    smallest_sets = top_per_group(
        encoded, ["giants", "list"], ["size", "set_id"], limit + 1
    )
    metadata = materialize(
        encoded.drop("size").join(smallest_sets["set_id", "place"], "set_id", "left")
    )
    summaries = metadata.selectExpr("set_id", "giants", "place", "size(list) AS listed")
    entries = skew_safe_join(ranked, summaries, "set_id").selectExpr(
        "*",
        f"if(rank < {_HOT_MEMBER_BITS}, 0Y, 1Y) AS counted",
        "rank IS NULL OR place IS NOT NULL AS is_met",
        "if(place IS NULL, listed, 0) AS unseen",
    )
    return entries, metadata
