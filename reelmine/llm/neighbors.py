"""Approximate maximum inner product search using stable random projections and kd-trees.

Follows Sun, Wang, Qin, Zhang and Lin (2014). Vectors are projected to a low-dimensional space, each
query verifies candidates in order of projected distance, and a chi-square test stops the search
early once a better candidate is unlikely.

Vectors are grouped into bands by norm, so that a few large norms do not loosen the test for all.
The top levels of a band's kd-tree partition it into cells, and oversized cells are hash-partitioned
into tiles. A query probes one nearby tile first, then uses those scores to prune the other tiles.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import dot, hash_bucket, hash_fraction, is_finite
from reelmine.kernels.arrays import flatten
from reelmine.llm import budgets
from reelmine.llm.kernels import projections as kernel
from reelmine.llm.kernels.chunks import lengths_to_offsets
from reelmine.llm.kernels.projections import Boxes, Cells, KdTree, Projection
from reelmine.plans.joins import skew_safe_join, repartition_and_group, union_all
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import empty_table, materialize, stores_only_result

# Allow at most one cell per this many sampled vectors, to bound the data collected to the driver.
_SAMPLED_PER_CELL = 16
# Norms within a band differ by at most a factor of sqrt(2); the last band holds all smaller norms.
_BANDS_PER_OCTAVE, _LAST_BAND = 2, 31
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_PROBE_SCHEMA = "id bigint, vector array<double>, floor double, tile bigint"


@dataclass(frozen=True)
class ProjectedIndex:
    """An index of a table's valid vectors, each assigned to a search tile.

    A row is excluded, both as a candidate and as a query, if its `vec_id` is null or its
    `embedding` is null, zero, non-finite or contains a null. All valid vectors must have the same
    dimension; use `nearest_neighbors` for tables with mixed dimensions.

    Attributes:
        vectors: DataFrame with columns `id, vector, tile`.
    """

    vectors: DataFrame
    projection: Projection
    cells: Cells

    @classmethod
    def of(
        cls,
        embeddings: DataFrame,
        dimensions: int = 8,
        confidence: float = 0.99,
        sample_rows: int = 65_536,
        seed: int = 0,
    ) -> "ProjectedIndex":
        """Index all valid rows, fitting the cell boundaries on a sample of at most `sample_rows`.

        Each true neighbor is found with a probability of at least `confidence`.
        """
        if not 0 < confidence < 1:
            raise ValueError(
                f"the confidence must lie between 0 and 1, not {confidence}"
            )
        tile_size = budgets.TREE_VECTORS.get(embeddings.sparkSession)
        valid = _select_valid_vectors(embeddings)
        min_dim, max_dim, count, max_norm = valid.selectExpr(
            "min(length)", "max(length)", "count(*)", "coalesce(max(norm), 1)"
        ).first()
        if min_dim != max_dim:
            raise ValueError(
                f"the embeddings have from {min_dim} to {max_dim} components"
            )
        projection = Projection(
            np.random.default_rng(seed).standard_normal(
                ((max_dim or 1) + 1, dimensions)
            ),
            kernel.chi_square_quantile(confidence, dimensions),
        )
        band = F.least(
            _BANDS_PER_OCTAVE * F.log2(max_norm / F.col("norm")), F.lit(_LAST_BAND)
        )
        banded = valid.select("id", "vector", "norm", band.cast("int").alias("band"))
        band_max_norms = np.zeros(_LAST_BAND + 1)
        depths = {}
        for band_id, n_rows, norm in (
            banded.groupBy("band").agg(F.count("*"), F.max("norm")).collect()
        ):
            max_leaves = sample_rows * n_rows // (count * _SAMPLED_PER_CELL)
            band_max_norms[band_id], n_leaves = norm, min(
                math.ceil(n_rows / tile_size), max_leaves
            )
            if n_leaves > 1:
                depths[band_id] = (n_leaves - 1).bit_length()

        project = partial(_projected, projection=projection, longest=band_max_norms)
        trees = {}
        if depths:
            sample_df = project(
                banded.where(hash_fraction("id") < sample_rows / count), trees={}
            )
            sample = sample_df.select("band", "point").limit(sample_rows).toArrow()
            points = flatten(sample["point"]).reshape(-1, dimensions)
            bands = sample["band"].to_numpy()
            trees = {
                n: KdTree.of(points[bands == n], depth) for n, depth in depths.items()
            }
        vectors, cells = _assign_tiles(
            materialize(project(banded, trees=trees)), band_max_norms, dimensions
        )
        return cls(vectors, projection, cells)

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Find the approximate top `k` inner products for each valid `vec_id, embedding` query.

        Returns `query_id`, `rank` (1-based), `vec_id` and the exact `score`, breaking ties by
        ascending id. Self-matches are excluded, and a query with fewer than `k` candidates returns
        fewer rows. Duplicate indexed rows are separate candidates; queries are deduplicated by id,
        keeping the greatest vector. Other columns are ignored, and the result is empty if either
        input is empty.
        """
        if not len(self.cells.sizes):
            return empty_table(queries.sparkSession, _RESULT_SCHEMA)
        dim = len(self.projection.matrix) - 1
        vector_expr = (
            f"if(length = {dim}, vector, raise_error('queries need {dim} components'))"
        )
        deduped = (
            _select_valid_vectors(queries)
            .groupBy("id")
            .agg(F.expr(f"max({vector_expr}) AS vector"))
        )
        return _search(deduped, self, k)


def nearest_neighbors(
    embeddings: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Index `embeddings` and run `ProjectedIndex.search` for `queries`.

    The inner product is undefined for vectors of different dimensions, so a separate index is built
    for each query dimension and each query is searched against the embeddings that match it.
    """
    results = [empty_table(queries.sparkSession, _RESULT_SCHEMA)]
    for (dim,) in _select_valid_vectors(queries).select("length").distinct().collect():
        has_dim = F.size("embedding") == dim
        results.append(
            ProjectedIndex.of(embeddings.where(has_dim)).search(
                queries.where(has_dim), k
            )
        )
    return union_all(results)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
        )
        .select(
            "*",
            F.size("vector").alias("length"),
            F.sqrt(dot("vector", "vector")).alias("norm"),
        )
        .where(F.expr("id IS NOT NULL AND norm > 0") & is_finite("norm"))
    )


def _projected(
    vectors: DataFrame,
    projection: Projection,
    longest: np.ndarray,
    trees: dict[int, KdTree],
) -> DataFrame:
    return vectors.drop("norm").mapInArrow(
        partial(kernel.project, projection=projection, longest=longest, trees=trees),
        "id bigint, vector array<double>, band int, point array<double>, leaf bigint",
    )


def _assign_tiles(
    projected: DataFrame, longest: np.ndarray, dimensions: int
) -> tuple[DataFrame, Cells]:
    """Compute each cell's size and bounding box on the full data, then hash its rows into tiles."""
    spark = projected.sparkSession
    bounds = [
        F.array([agg(F.col("point")[axis]) for axis in range(dimensions)]).alias(
            agg.__name__
        )
        for agg in (F.min, F.max)
    ]
    n_tiles = F.ceil(F.count("*") / budgets.TREE_VECTORS.get(spark)).alias("tiles")
    cell_stats = projected.groupBy("band", "leaf").agg(
        n_tiles, F.count("*").alias("size"), *bounds
    )
    cells = cell_stats.toArrow().sort_by([("band", "ascending"), ("leaf", "ascending")])
    tile_bounds = lengths_to_offsets(cells["tiles"].to_numpy())
    layout = cells.select(["band", "leaf", "tiles"]).append_column(
        "first_tile", [tile_bounds[:-1]]
    )
    tile = F.col("first_tile") + hash_bucket("tiles", "id")
    vectors = projected.join(
        F.broadcast(spark.createDataFrame(layout)), ["band", "leaf"]
    )
    boxes = Boxes(
        np.array(cells["min"].to_pylist()), np.array(cells["max"].to_pylist())
    )
    return (
        vectors.select("id", "vector", tile.alias("tile")),
        Cells(
            boxes,
            longest[cells["band"].to_numpy()],
            cells["size"].to_numpy(),
            tile_bounds,
        ),
    )


@stores_only_result
def _search(queries: DataFrame, index: ProjectedIndex, k: int) -> DataFrame:
    route = partial(kernel.route, projection=index.projection, cells=index.cells)
    neg_inf = F.lit(-math.inf)
    unbounded = queries.withColumn("floor", neg_inf)
    first_probes = materialize(
        unbounded.mapInArrow(partial(route, is_first_visit=True), _PROBE_SCHEMA)
    )
    first_matches = materialize(_probe_tiles(first_probes, index, k))

    kth_score = F.when(F.count("*") == k, F.min("score")).alias("kth_score")
    lower_bounds = first_matches.groupBy(F.col("query_id").alias("id")).agg(kth_score)
    bounded = first_probes.join(lower_bounds, "id", "left").select(
        "id", "vector", F.coalesce("kth_score", neg_inf).alias("floor"), "tile"
    )
    extra_probes = materialize(bounded).mapInArrow(
        partial(route, is_first_visit=False), _PROBE_SCHEMA
    )
    candidates = first_matches.union(_probe_tiles(extra_probes, index, k))
    top_k = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _probe_tiles(probes: DataFrame, index: ProjectedIndex, k: int) -> DataFrame:
    """Search each tile for the queries routed to it, hash-partitioning them into blocks.

    Probes can far outnumber queries, so they are computed twice rather than materialized.
    """
    block_size = budgets.BLOCK_QUERIES.get(probes.sparkSession)
    block_counts = probes.groupBy("tile").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_counts = materialize(block_counts)
    probes = skew_safe_join(probes, block_counts, "tile").select(
        "id", "vector", "floor", "tile", hash_bucket("blocks", "id").alias("block")
    )
    blocks = block_counts.selectExpr(
        "tile", "explode(sequence(0, int(blocks) - 1)) AS block"
    )
    indexed = skew_safe_join(index.vectors, blocks, "tile")
    return (
        repartition_and_group(indexed, "tile", "block")
        .cogroup(repartition_and_group(probes, "tile", "block"))
        .applyInArrow(
            partial(kernel.search_tile, projection=index.projection, k=k),
            "query_id bigint, vec_id bigint, score double",
        )
    )
