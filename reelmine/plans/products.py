"""Sums over pairs of ids that co-occur in a group, computed as a tiled sparse matrix product.

A self-join followed by an aggregation would create one row per pair per group, with all pairs of a
large group in one task. Instead, the *result* is partitioned by left id into tiles of similar cost,
and each tile receives the entries that match its ids in compressed batches. A task reduces its
tile locally and can prune results before they become rows.

Two kinds of skew are measured up front and then handled. A wide group is split into cells. A heavy
id has no tile of its own and is replicated (`is_guest`) to the tiles of the ids it pairs with,
where its sums are also complete. Only pairs of two heavy ids span several tiles, and their partial
sums are merged afterwards.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.functions.numeric import hash_bucket
from reelmine.kernels.parcels import PARCEL_SCHEMA
from reelmine.kernels.products import PairFilter, TileProduct
from reelmine.plans import budgets
from reelmine.plans.bloom import bloom_prefilter
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize, materialize_counted, measure

log = logging.getLogger(__name__)

# Minimum cost of a group, in entries: smaller groups cost about as much to shuffle to a tile.
_LEAST_LOAD = 32
# An id is heavy if its load exceeds this fraction of a tile's budget.
_HEAVY_SHARE = 0.25
_SIDES = ("is_left", "is_right")


def pair_sums(
    entries: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, Sequence[str]],
    *,
    left: str = "true",
    right: str = "true",
    carry: Sequence[str] = (),
    ranges: Sequence[str] = (),
    max_growth: float | None = None,
    prune: PairFilter | None = None,
) -> DataFrame:
    """Return `left_id, right_id` and sums over the matches of each pair of distinct ids.

    Two entries match if they are in the same group. In `sums` and `carry`, `left_x` and `right_x`
    refer to column `x` of each entry, and a plain `x` to a column that is constant within a group.

    Args:
        entries: rows with a bigint `id`, and no nulls in the columns used. They are read up to
            four times, so they should be cheap to evaluate.
        by: the grouping columns.
        sums: maps each result column to the terms whose product is summed as a double. With no
            terms, the column counts the matches as a bigint.
        left, right: SQL predicates selecting the entries allowed on that side of a match.
        carry: terms to copy to the result. They must be the same in all matches of a pair.
        ranges: terms whose minimum and maximum, ignoring NaN, are returned as the doubles
            `min_<term>` and `max_<term>`.
        max_growth: if given, ids are ordered by their `size`, then by value. An entry matches only
            later ids whose size is at most this multiple of its own, so each pair appears once.
        prune: filters complete results inside the task. This is only an optimization: pairs of two
            heavy ids bypass it, so callers must filter again.
    """
    spark = entries.sparkSession
    product = TileProduct(sums, carry, max_growth, prune, ranges)
    by = list(dict.fromkeys([*by, *product.group_columns]))
    entries = entries.selectExpr(
        *by,
        *product.entry_columns,
        f"({left}) IS TRUE AS is_left",
        f"({right}) IS TRUE AS is_right",
    ).where("is_left OR is_right")
    cell_width = budgets.TILE_WIDTH.get(spark)
    large_groups, stats = measure(
        entries.groupBy(*by).agg(
            F.expr("count(*) AS width"),
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(is_right) AS rights"),
        ),
        keep=f"width > {min(_LEAST_LOAD, cell_width)}",
        load=f"coalesce(sum(double(lefts) * greatest(width, {_LEAST_LOAD})), 0)",
        widest="coalesce(max(width), 0)",
        entries="coalesce(sum(width), 0)",
    )
    log.info("Pairing by %s: %.3g steps, widest group %d", by, stats.load, stats.widest)
    # Avoid a constant `cell` key: Spark drops it from the grouping but not from the repartition,
    # which would cause a second shuffle.
    cells, cell_keys = entries, by
    if stats.widest > cell_width:
        cells = _split_into_cells(entries, by, large_groups, cell_width)
        cell_keys = [*by, "cell"]

    num_tiles = budgets.TILE_PRODUCTS.tasks_for(spark, stats.load)
    pack_tasks = math.ceil(stats.entries / budgets.SORTED_ROWS.get(spark))
    if stats.load > budgets.TILE_PRODUCTS.get(spark):
        load_threshold = math.ceil(budgets.TILE_PRODUCTS.get(spark) * _HEAVY_SHARE)
        heavy_df = _find_heavy_ids(
            entries, by, large_groups, stats.widest, load_threshold
        )
        heavy_ids, heavy_stats = measure(heavy_df, load="sum(load)")
        if heavy_stats.load:
            num_extra_tiles = budgets.TILE_PRODUCTS.tasks_for(spark, heavy_stats.load)
            return _multiply_with_heavy_ids(
                cells,
                cell_keys,
                heavy_ids,
                product,
                num_tiles,
                num_extra_tiles,
                pack_tasks,
            )
    tiled_df = cells.withColumn("tile", hash_bucket(num_tiles, "id"))
    return _multiply_cells(
        _pack_cells(tiled_df, cell_keys, product, tasks=pack_tasks), product, num_tiles
    )


def _split_into_cells(
    entries: DataFrame, by: list[str], large_groups: DataFrame, limit: int
) -> DataFrame:
    """Hash both sides of a wide group into pages, and assign a `cell` to each left-right page pair.

    An entry is replicated once per page of the opposite side. Negative `other` values index the
    right pages for a left entry, and non-negative values index the left pages for a right entry.
    The wide groups are materialized so that Spark knows their small size before shuffling entries.
    """
    wide_groups = large_groups.where(f"width > {limit}").selectExpr(
        *by,
        f"ceil(lefts / {limit}) AS left_pages",
        f"ceil(rights / {limit}) AS right_pages",
    )
    opposite_pages = (
        "sequence(if(is_left, -right_pages, 0), if(is_right, left_pages - 1, -1))"
    )
    left_page = "if(other < 0, pmod(xxhash64('page', id), left_pages), other)"
    right_page = "if(other < 0, -other - 1, pmod(xxhash64('page', id), right_pages))"
    return (
        skew_safe_join(entries, materialize(wide_groups), by, "left")
        .where("left_pages IS NULL OR least(left_pages, right_pages) > 0")
        .selectExpr("*", f"explode_outer({opposite_pages}) AS other")
        .withColumns(
            {
                "cell": F.expr(f"{left_page} * right_pages + {right_page}"),
                "is_left": F.expr("coalesce(other < 0, is_left)"),
                "is_right": F.expr("coalesce(other >= 0, is_right)"),
            }
        )
    )


def _find_heavy_ids(
    entries: DataFrame,
    by: list[str],
    large_groups: DataFrame,
    widest: int,
    load_threshold: int,
) -> DataFrame:
    """Return `id, load, shards` for ids matching over `load_threshold` entries on either side.

    `load` is the id's load on the left side. Only ids with many entries can be heavy, and only
    `large_groups` add more than the minimum load, so other entries skip the join to their group.
    """
    base_loads = entries.groupBy("id").agg(
        F.expr(f"count_if(is_left) * {_LEAST_LOAD} AS load"),
        F.expr(f"count_if(is_right) * {_LEAST_LOAD} AS right_load"),
    )
    max_load = (
        f"greatest(load, right_load) / {_LEAST_LOAD} * {max(widest, _LEAST_LOAD)}"
    )
    loads, num_candidates = materialize_counted(
        base_loads.where(f"{max_load} > {load_threshold}")
    )
    if num_candidates and widest > _LEAST_LOAD:
        filtered_df = bloom_prefilter(
            entries.select(*by, "id", *_SIDES),
            large_groups.select(*by),
            large_groups.count(),
        )
        candidate_entries = skew_safe_join(filtered_df, loads, "id", "left_semi")
        extra_loads = skew_safe_join(candidate_entries, large_groups, by).selectExpr(
            "id",
            f"if(is_left, greatest(width - {_LEAST_LOAD}, 0), 0) AS load",
            f"if(is_right, greatest(lefts - {_LEAST_LOAD}, 0), 0) AS right_load",
        )
        loads = loads.unionByName(extra_loads)
    return (
        loads.groupBy("id")
        .agg(F.expr("sum(load) AS load"), F.expr("sum(right_load) AS right_load"))
        .where(f"greatest(load, right_load) > {load_threshold}")
        .selectExpr(
            "id", "load", f"greatest(ceil(2 * load / {load_threshold}), 1) AS shards"
        )
    )


def _multiply_with_heavy_ids(
    cells: DataFrame,
    by: list[str],
    heavy_ids: DataFrame,
    product: TileProduct,
    num_tiles: int,
    num_extra_tiles: int,
    pack_tasks: int,
) -> DataFrame:
    """Replicate heavy ids to their matches' tiles, and shard heavy-heavy pairs over extra tiles."""
    flagged_df = skew_safe_join(cells, heavy_ids.drop("load"), "id", "left")
    tiled_df = (
        flagged_df.withColumn(
            "tile", F.when(F.isnull("shards"), hash_bucket(num_tiles, "id"))
        )
        .fillna(-1, "tile")
        .selectExpr(
            "*", "is_left AND tile < 0 AS is_guest", "if(is_right, tile, -1) AS host"
        )
    )
    packed = _pack_cells(tiled_df, by, product, "is_guest", "host", tasks=pack_tasks)
    complete_df = _multiply_cells(packed, product, num_tiles)

    shard = hash_bucket(num_extra_tiles, "id") + hash_bucket("shards", *by)
    sharded_df = flagged_df.where("shards IS NOT NULL").withColumn(
        "tile", shard % num_extra_tiles
    )
    partial_df = _multiply_cells(
        _pack_cells(sharded_df, by, product), product.unpruned(), num_extra_tiles
    )
    aggs = [F.sum(name).alias(name) for name in product.sums]
    aggs += [
        F.expr(f"{agg}({agg}_{term}) AS {agg}_{term}")
        for agg, term in _min_max_terms(product)
    ]
    merged_df = (
        partial_df.groupBy(*product.copied).agg(*aggs)
        if aggs
        else partial_df.distinct()
    )
    return complete_df.unionByName(merged_df)


def _pack_cells(
    cells: DataFrame, by: list[str], product: TileProduct, *extra: str, tasks: int = 1
) -> DataFrame:
    """Pack each cell into one row with an array per entry column. Right-only entries get tile -1.

    Uses the session's shuffle partition count, or `tasks` if that is larger.
    """
    is_large = tasks > int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        cells.repartition(tasks, *by) if is_large else cells.repartition(*by)
    )
    columns = [*product.entry_columns, "is_right", *extra]
    members = (
        f"collect_list(struct({', '.join(columns)}, if(is_left, tile, -1) AS tile))"
    )
    if product.max_growth is not None:
        members = f"sort_array({members})"
    # Aggregate after the shuffle: a map-side collect_list would remove no entries and pad each one.
    return (
        partitioned_df.groupBy(*by)
        .agg(F.expr(f"{members} AS _members"))
        .where("size(_members) > 1")
        .select(
            *product.group_columns, *[f"_members.{name}" for name in (*columns, "tile")]
        )
    )


def _multiply_cells(
    packed: DataFrame, product: TileProduct, num_tiles: int
) -> DataFrame:
    """Shuffle each cell's matches to their tiles, then reduce each tile."""
    dtypes = {name: packed.schema[name].dataType for name in product.group_columns}
    for name in product.entry_columns:
        dtypes[f"left_{name}"] = dtypes[f"right_{name}"] = packed.schema[
            name
        ].dataType.elementType
    schema = [f"{name} {dtypes[name].simpleString()}" for name in product.copied]
    schema += [
        f"{name} {'double' if terms else 'bigint'}"
        for name, terms in product.sums.items()
    ]
    schema += [f"{agg}_{term} double" for agg, term in _min_max_terms(product)]
    if num_tiles == 1:
        # A single tile replicates no entries, so skip routing and compression.
        cells = packed.where("array_contains(tile, 0)").withColumn("own_tile", F.lit(0))
        return cells.repartition(1).mapInArrow(product.reduce_tile, ", ".join(schema))
    payloads = packed.mapInArrow(product.route, from_arrow_schema(PARCEL_SCHEMA))
    partitioned_df = payloads.repartitionById(num_tiles, "tile")
    return partitioned_df.mapInArrow(product.reduce_parcels, ", ".join(schema))


def _min_max_terms(product: TileProduct) -> list[tuple[str, str]]:
    return [(agg, term) for term in product.ranges for agg in ("min", "max")]
