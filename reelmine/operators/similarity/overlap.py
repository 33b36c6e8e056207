"""Exact set-overlap joins.

Used to link users by their movies, count frequent pairs and find similar audiences.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_bucket
from reelmine.kernels import pruning
from reelmine.plans import budgets
from reelmine.plans.bloom import bloom_prefilter
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.ordering import with_group_row_number
from reelmine.plans.products import pair_sums
from reelmine.plans.runs import join_runs
from reelmine.plans.staging import materialize, materialize_counted

BOTH_SETS = {"set_a": "{}_a", "set_b": "{}_b"}


@dataclass(frozen=True)
class OverlapRule:
    """The minimum overlap and Jaccard similarity required for two sets to match.

    The generated SQL uses integer arithmetic, so a pair exactly at a threshold always qualifies.
    """

    min_shared: int = 1
    min_jaccard: float = 0.0

    def __post_init__(self) -> None:
        if self.min_shared < 1 or not 0 <= self.min_jaccard <= 1:
            raise ValueError(
                f"need min_shared >= 1 and min_jaccard from 0 to 1, not {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The Jaccard threshold as numerator and denominator."""
        return Fraction(self.min_jaccard).limit_denominator(10**6).as_integer_ratio()

    @property
    def max_growth(self) -> float:
        """The maximum size ratio of the larger set to the smaller in a qualifying pair."""
        numerator, denominator = self.ratio
        return denominator / numerator if numerator else math.inf

    def needed(self, size_a: str, size_b: str) -> str:
        """Return SQL for the minimum overlap required between two sets of these sizes."""
        numerator, denominator = self.ratio
        return self._at_least(
            f"{numerator} * ({size_a} + {size_b})", numerator + denominator
        )

    def needed_with_any(self, size: str) -> str:
        """Return SQL for the minimum overlap required between a set of this size and any other."""
        numerator, denominator = self.ratio
        return self._at_least(f"{numerator} * {size}", denominator)

    def _at_least(self, dividend: str, divisor: int) -> str:
        return (
            f"greatest({self.min_shared}, ({dividend} + {divisor - 1}) DIV {divisor})"
        )


def movie_audiences(pairs: DataFrame) -> DataFrame:
    """Represent each movie as the set of users who rated it."""
    return pairs.selectExpr("movie_id AS set_id", "user_id AS member")


def user_baskets(pairs: DataFrame) -> DataFrame:
    """Represent each user as the set of movies they rated."""
    return pairs.selectExpr("user_id AS set_id", "movie_id AS member")


def overlapping_pairs(
    members: DataFrame,
    rule: OverlapRule,
    focus: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return all pairs of sets that satisfy `rule`, as `set_a, set_b, size_a, size_b, shared`.

    Pairs have `set_a < set_b`, and duplicate input rows count once. With `focus`, a DataFrame of
    distinct `set_id` values, only pairs that include one of those sets are searched. If the rows
    are known to be distinct, passing the `set_sizes` of the sets to search as `sizes` saves two
    shuffles; the rows should then be clustered by set.

    A hot member (one shared by very many sets) would generate a quadratic number of pairs. But two
    sets that share n members still share one after each drops its n - 1 most frequent hot members
    (prefix filtering; Xiao et al., 2008). So candidates are generated from the remaining members,
    and hot-member overlaps are counted afterwards, for those candidates only.
    """
    members = members.selectExpr("CAST(set_id AS BIGINT) AS set_id", "member")
    hot_members, hot_member_count = materialize_counted(_find_hot_members(members))
    entries = skew_safe_join(
        members if sizes else members.distinct(), hot_members, "member", "left"
    )
    entries, join = (
        (entries, join_runs) if sizes else (materialize(entries), skew_safe_join)
    )
    hot_entries = entries.where("crowd IS NOT NULL")
    fits_in_array = hot_member_count <= budgets.LISTED_CROWDS.get(members.sparkSession)
    rank_hot_members = (
        _rank_hot_members_in_arrays
        if fits_in_array
        else _rank_hot_members_in_partitions
    )
    sizes = (sizes or set_sizes(entries)).select("set_id", "size")
    sets = materialize(_with_focus(rank_hot_members(sizes, hot_entries, rule), focus))
    joined = join(entries, sets, "set_id")
    group_cols, carry_cols = ["member"], ["size", "crowd_count"]
    if focus is None:
        flagged = _assign_sides(joined)
    elif _is_focus_selective(sets):
        flagged = _restrict_to_focus(joined)
        group_cols = [*group_cols, "lane"]
    else:
        flagged, carry_cols = _assign_sides(joined, "in_focus"), [
            *carry_cols,
            "in_focus",
        ]
    pairs = pair_sums(
        materialize(flagged.where("as_smaller OR as_larger")),
        group_cols,
        {"shared": ["ordinary"]},
        left="as_smaller",
        right="as_larger",
        carry=[f"{side}_{name}" for name in carry_cols for side in ("left", "right")],
        max_growth=rule.max_growth,
        prune=partial(
            pruning.can_overlap, min_shared=rule.min_shared, ratio=rule.ratio
        ),
    )
    if "in_focus" in carry_cols:
        pairs = pairs.where("left_in_focus OR right_in_focus")
    pairs = normalize_pair_order(pairs, "CAST(shared AS BIGINT) AS shared")
    if not fits_in_array:
        pairs = _add_paged_hot_overlaps(pairs, sets, hot_entries)
    elif hot_member_count:
        pairs = _add_array_hot_overlaps(pairs, sets)
    return pairs.where(f"shared >= {rule.needed('size_a', 'size_b')}").select(
        "set_a", "set_b", "size_a", "size_b", "shared"
    )


def normalize_pair_order(pairs: DataFrame, *exprs: str) -> DataFrame:
    """Convert `pair_sums` output to `set_a < set_b`, their sizes and the given `exprs`."""
    return pairs.selectExpr(
        "least(left_id, right_id) AS set_a",
        "greatest(left_id, right_id) AS set_b",
        "if(left_id < right_id, left_size, right_size) AS size_a",
        "if(left_id < right_id, right_size, left_size) AS size_b",
        *exprs,
    )


def set_sizes(members: DataFrame) -> DataFrame:
    """Compute `set_id, size` from distinct membership rows."""
    return members.groupBy("set_id").agg(F.expr("count(*) AS size"))


def add_overlaps(pairs: DataFrame, members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `size_a, size_b, shared` to distinct `set_a, set_b` rows, treating unknown sets as empty.

    `members` must be distinct and `sizes` must be their `set_sizes`. Each set in a pair is
    hash-partitioned into a power-of-two number of short arrays (pages), so each page of the larger
    set is intersected with just one page of the smaller. Members of unpaired sets are filtered out
    before any shuffle.
    """
    page_size = budgets.PAGE_MEMBERS.get(pairs.sparkSession)
    pairs = materialize(pairs)
    set_ids, set_count = materialize_counted(
        pairs.selectExpr("explode(array(set_a, set_b)) AS set_id").distinct()
    )
    page_counts = sizes.join(set_ids, "set_id", "left_semi").selectExpr(
        "set_id", "size", f"shiftleft(1, ceil(log2(ceil(size / {page_size})))) AS pages"
    )
    pages = materialize(
        skew_safe_join(
            bloom_prefilter(members.select("set_id", "member"), set_ids, set_count),
            page_counts,
            "set_id",
        )
        .groupBy("set_id", hash_bucket("pages", "member").alias("page"))
        .agg(F.expr("collect_list(member) AS members"))
    )
    page_pairs = join_both_ends(
        pairs, page_counts, "set_id", BOTH_SETS, "left"
    ).withColumn(
        "part", F.expr("explode(sequence(0, greatest(pages_a, pages_b, 1) - 1))")
    )
    for side in "ab":
        page_pairs = skew_safe_join(
            page_pairs.withColumn("page", F.expr(f"part % pages_{side}")),
            pages.toDF(f"set_{side}", "page", f"members_{side}"),
            [f"set_{side}", "page"],
            "left",
        )
    return (
        page_pairs.groupBy(*pairs.columns, "size_a", "size_b")
        .agg(F.expr("sum(array_size(array_intersect(members_a, members_b))) AS shared"))
        .fillna(0, ["size_a", "size_b", "shared"])
    )


def _find_hot_members(members: DataFrame) -> DataFrame:
    """Return the members whose row count exceeds `CROWD_SIZE`, with that count as `crowd`."""
    counts = members.groupBy("member").agg(F.expr("count(*) AS crowd"))
    return counts.where(f"crowd > {budgets.CROWD_SIZE.get(members.sparkSession)}")


def _cutoff_ranks_sql(rule: OverlapRule) -> dict[str, str]:
    """Return SQL for the rank, by descending frequency, of the first hot member in each prefix."""
    return {
        "smaller_limit": rule.needed("size", "size"),
        "larger_limit": rule.needed_with_any("size"),
    }


def _rank_hot_members_in_arrays(
    sizes: DataFrame, in_crowds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Add each set's sorted hot-member array (`crowds`), `crowd_count` and prefix cutoffs."""
    hot_arrays = in_crowds.groupBy("set_id").agg(
        F.expr("sort_array(collect_list(struct(crowd, member)), false) AS crowds")
    )
    return sizes.join(hot_arrays, "set_id", "left").selectExpr(
        "*",
        "coalesce(array_size(crowds), 0) AS crowd_count",
        *[
            f"try_element_at(crowds, try_cast({rank_sql} AS INT)) AS {name}"
            for name, rank_sql in _cutoff_ranks_sql(rule).items()
        ],
    )


def _rank_hot_members_in_partitions(
    sizes: DataFrame, in_crowds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Add each set's `crowd_count` and prefix cutoffs, for any number of hot members."""
    ranked = with_group_row_number(
        in_crowds, ["set_id"], [F.desc("crowd"), F.desc("member")], "place"
    )
    cutoff_cols = [
        F.expr(
            f"max(struct(crowd, member)) FILTER (WHERE place = {rank_sql}) AS {name}"
        )
        for name, rank_sql in _cutoff_ranks_sql(rule).items()
    ]
    set_stats = skew_safe_join(ranked, sizes, "set_id").groupBy("set_id")
    set_stats = set_stats.agg(F.expr("count(*) AS crowd_count"), *cutoff_cols)
    return sizes.join(set_stats, "set_id", "left").fillna(0, "crowd_count")


def _with_focus(sets: DataFrame, focus: DataFrame | None) -> DataFrame:
    """Add an `in_focus` flag to each set if `focus` is given."""
    if focus is None:
        return sets
    focus_flags = focus.selectExpr("set_id", "true AS in_focus")
    return sets.join(focus_flags, "set_id", "left").fillna(False, "in_focus")


def _is_focus_selective(sets: DataFrame) -> bool:
    """Return whether the focus prunes enough pairs to justify shuffling every entry twice."""
    return bool(
        sets.selectExpr("2 * sum(if(in_focus, size, 0)) < sum(size)").first()[0]
    )


def _assign_sides(entries: DataFrame, *kept: str) -> DataFrame:
    """Flag the members in a set's prefix when it is the smaller or the larger side of a pair."""
    return entries.selectExpr(
        "set_id AS id",
        "member",
        "size",
        "crowd_count",
        "CAST(crowd IS NULL AS TINYINT) AS ordinary",
        "crowd IS NULL OR struct(crowd, member) <= smaller_limit AS as_smaller",
        "crowd IS NULL OR struct(crowd, member) <= larger_limit AS as_larger",
        *kept,
    )


def _restrict_to_focus(entries: DataFrame) -> DataFrame:
    """Split each group by `lane`: focus sets pair with all sets, the rest only with focus sets."""
    replicated = _assign_sides(entries, "in_focus").selectExpr(
        "*", "explode(array(0, 1)) AS lane"
    )
    return replicated.withColumns(
        {
            "as_smaller": F.expr("as_smaller AND in_focus = (lane = 0)"),
            "as_larger": F.expr("as_larger AND (in_focus OR lane = 0)"),
        }
    )


def _add_paged_hot_overlaps(
    pairs: DataFrame, sets: DataFrame, in_crowds: DataFrame
) -> DataFrame:
    hot_counts = sets.where("crowd_count > 0").selectExpr(
        "set_id", "crowd_count AS size"
    )
    partial_overlaps = pairs.toDF(*BOTH_SETS, "whole_a", "whole_b", "ordinary")
    return add_overlaps(partial_overlaps, in_crowds, hot_counts).selectExpr(
        *BOTH_SETS,
        "whole_a AS size_a",
        "whole_b AS size_b",
        "ordinary + shared AS shared",
    )


def _add_array_hot_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    hot_arrays = sets.where("crowds IS NOT NULL").selectExpr(
        "set_id", "crowds.member AS crowds"
    )
    hot_overlap_sql = "coalesce(array_size(array_intersect(crowds_a, crowds_b)), 0)"
    return join_both_ends(pairs, hot_arrays, "set_id", BOTH_SETS, "left").withColumn(
        "shared", F.expr(f"shared + {hot_overlap_sql}")
    )
