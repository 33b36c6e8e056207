"""Gaussian random projections, kd-trees over projected points, and incremental kd-tree search."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import (
    expand_ranges,
    from_matrix,
    rebatch_to_tables,
    to_matrix,
)
from reelmine.llm.kernels.chunks import slice_by_weight, is_group_start

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_LEAF_POINTS = 128
# Vectors projected per batch, and the maximum number of verified pairs buffered before a merge.
_BATCH_VECTORS, _BATCH_PAIRS = 1 << 10, 1 << 18
# Relative tolerance for distances and scores, well above floating-point rounding error.
_TOLERANCE = 1e-9


class Projection(NamedTuple):
    """A low-dimensional projection that maps large inner products to short distances.

    Indexed vectors are divided by their band's maximum norm (`longest`) and augmented with one
    component to reach unit norm; queries are normalized and padded with 0. Their squared distance
    is then 2 - 2 * score / scale, where scale is the query's highest possible score in the band.
    Applying the Gaussian `matrix` multiplies this by a chi-square variable, which stays below
    `quantile` with the chosen confidence.
    """

    matrix: np.ndarray
    quantile: float

    def of_points(self, vectors: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
        scaled = vectors / np.reshape(longest, (-1, 1))
        extra_component = np.sqrt(
            np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
        )
        return np.hstack([scaled, extra_component]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def stopping_distances(self, scores: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Return the squared projected distances beyond which higher scores are unlikely."""
        return self.quantile * (2 - 2 * scores / scales + _TOLERANCE)


class Boxes(NamedTuple):
    """Axis-aligned bounding boxes, stored as their minimum and maximum corners."""

    lows: np.ndarray
    highs: np.ndarray

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each box."""
        total = np.zeros((len(points), len(self.lows)))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            total += np.maximum(np.maximum(lows - values, values - highs), 0) ** 2
        return total


class Cells(NamedTuple):
    """Leaves of the top-level index, shared with every task.

    Attributes:
        boxes: bounding box of each cell's projected points.
        longest: maximum norm in each cell's band.
        sizes: number of vectors in each cell.
        tile_bounds: index of each cell's first tile, followed by the total number of tiles.
    """

    boxes: Boxes
    longest: np.ndarray
    sizes: np.ndarray
    tile_bounds: np.ndarray


class KdTree(NamedTuple):
    """A full binary tree: node n (1-based) has children 2n and, above its split value, 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build a tree by splitting each node at the median of its widest axis."""
        tree = cls(np.zeros(1 << depth, np.int64), np.zeros(1 << depth))
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                tree.axes[node] = np.ptp(node_points, axis=0).argmax()
                tree.cuts[node] = np.median(node_points[:, tree.axes[node]])
            is_above = node_points[:, tree.axes[node]] > tree.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return tree

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the 0-based leaf index of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] > self.cuts[node]
            )
        return node - len(self.axes)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, using the incomplete gamma function's series."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + step for step in range(2 * dof + 500))
        return sum(
            math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
            for a in powers
        )

    low, high = 0.0, 2.0 * dof + 200
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def project(
    batches: Iterator[pa.RecordBatch],
    projection: Projection,
    longest: np.ndarray,
    trees: dict[int, KdTree],
) -> Iterator[pa.RecordBatch]:
    """Add each vector's projected `point`, and its `leaf` in the tree of its `band`, if any."""
    for rows in rebatch_to_tables(batches, _BATCH_VECTORS):
        bands = rows["band"].to_numpy()
        leaves = np.zeros(len(rows), np.int64)
        points = projection.of_points(to_matrix(rows["vector"]), longest[bands])
        for band, tree in trees.items():
            leaves[bands == band] = tree.leaves_of(points[bands == band])
        rows = rows.append_column("point", [from_matrix(points)])
        yield from rows.append_column("leaf", [leaves]).to_batches()


def route(
    batches: Iterator[pa.RecordBatch],
    projection: Projection,
    cells: Cells,
    is_first_visit: bool,
) -> Iterator[pa.RecordBatch]:
    """Route each query to a `tile` of its best cell (first pass) or to all other tiles in range.

    Sparse cells are never searched first, as they have too few vectors to set a score threshold.
    """
    tile_counts = np.diff(cells.tile_bounds)
    is_sparse = cells.sizes < min(_LEAF_POINTS, cells.sizes.max() // 2)
    for queries in rebatch_to_tables(batches, _BATCH_VECTORS):
        vectors = to_matrix(queries["vector"])
        distances = cells.boxes.squared_distances(projection.of_queries(vectors))
        scales = np.linalg.norm(vectors, axis=1, keepdims=True) * cells.longest
        if is_first_visit:
            estimated_scores = scales * (2 - distances / projection.matrix.shape[1])
            best_cell = np.where(is_sparse, -np.inf, estimated_scores).argmax(axis=1)
            first_tile = (
                cells.tile_bounds[best_cell]
                + queries["id"].to_numpy() % 1_000_003 % tile_counts[best_cell]
            )
            yield from queries.append_column("tile", [first_tile]).to_batches()
            continue
        max_distances = projection.stopping_distances(
            queries["floor"].to_numpy()[:, None], scales
        )
        fanout = (distances <= max_distances) * tile_counts
        first_tile = queries["tile"].to_numpy()
        queries = queries.drop_columns("tile")
        for rows in slice_by_weight(fanout.sum(axis=1), 16 * _BATCH_VECTORS):
            query_idx, cell_idx = np.nonzero(fanout[rows])
            pair_idx, tile = expand_ranges(
                cells.tile_bounds[cell_idx], tile_counts[cell_idx]
            )
            query_idx = query_idx[pair_idx] + rows.start
            routed_queries = queries.take(query_idx).append_column("tile", [tile])
            yield from routed_queries.filter(tile != first_tile[query_idx]).to_batches()


def search_tile(
    indexed: pa.Table, queries: pa.Table, projection: Projection, k: int
) -> pa.Table:
    """Return each query's top `k` vectors in one tile, among those scoring at least its `floor`.

    Each query visits the leaves of the tile's kd-tree in order of projected distance, in batches
    that double in size. It verifies every leaf that has a point within its stopping distance, which
    shrinks as its k-th score rises, and stops at the first leaf beyond that distance.
    """
    if not (len(indexed) and len(queries)):
        return MATCH_SCHEMA.empty_table()
    ids, vectors = _drop_excess_duplicates(indexed.sort_by("id"), k + 1)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    points = projection.of_points(vectors, max_norm)
    leaves = _leaves(points)
    boxes = Boxes(
        *(
            np.array([agg(points[leaf], 0) for leaf in leaves])
            for agg in (np.min, np.max)
        )
    )

    top_k = _TopK(queries, ids, vectors, k)
    query_points = projection.of_queries(top_k.queries)
    scales = np.linalg.norm(top_k.queries, axis=1) * max_norm
    leaf_distances = boxes.squared_distances(query_points)
    steps = np.frexp(leaf_distances.argsort(axis=1).argsort(axis=1))[1]
    for step in range(steps.max() + 1):
        max_distances = projection.stopping_distances(top_k.floors, scales)
        should_visit = (steps == step) & (leaf_distances <= max_distances[:, None])
        for leaf_idx in np.flatnonzero(should_visit.any(axis=0)):
            leaf, query_idx = leaves[leaf_idx], np.flatnonzero(
                should_visit[:, leaf_idx]
            )
            is_near = (
                _squared_distances(query_points[query_idx], points[leaf])
                <= max_distances[query_idx, None]
            )
            query_idx = query_idx[is_near.any(axis=1)]
            min_scores = top_k.floors[query_idx] - _TOLERANCE * scales[query_idx]
            rows, cols = np.nonzero(
                top_k.queries[query_idx] @ vectors[leaf].T >= min_scores[:, None]
            )
            top_k.offer(query_idx[rows], leaf[cols])
        top_k.merge()
    return top_k.table()


class _TopK:
    """Tracks each query's top `k` vectors and the minimum score (`floors`) for new candidates."""

    def __init__(self, queries: pa.Table, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.queries = to_matrix(queries["vector"])
        self.floors = queries["floor"].to_numpy().copy()
        self._query_ids = queries["id"].to_numpy()
        self._ids = ids
        self._components = list(zip(self.queries.T.copy(), vectors.T.copy()))
        self._query = self._point = np.empty(0, np.int64)
        self._score = np.empty(0)
        self._offered = []
        self._k = k

    def offer(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        self._offered.append(
            np.stack([query_idx, point_idx])[
                :, self._query_ids[query_idx] != self._ids[point_idx]
            ]
        )
        if sum(pairs.shape[1] for pairs in self._offered) > _BATCH_PAIRS:
            self.merge()

    def merge(self) -> None:
        """Merge buffered candidates, scoring component-wise so that equal vectors tie exactly."""
        query_idx, point_idx = np.hstack([np.empty((2, 0), np.int64), *self._offered])
        scores = sum(
            query_values[query_idx] * point_values[point_idx]
            for query_values, point_values in self._components
        )
        query_idx, point_idx = np.append(self._query, query_idx), np.append(
            self._point, point_idx
        )
        scores = np.append(self._score, scores)
        order = np.lexsort((point_idx, -scores, query_idx))
        ranks = _positions_within_runs(query_idx[order])
        kth_idx = order[ranks == self._k - 1]
        top_idx = order[ranks < self._k]
        self.floors[query_idx[kth_idx]] = np.maximum(
            self.floors[query_idx[kth_idx]], scores[kth_idx]
        )
        self._query, self._point, self._score = (
            query_idx[top_idx],
            point_idx[top_idx],
            scores[top_idx],
        )
        self._offered = []

    def table(self) -> pa.Table:
        columns = [self._query_ids[self._query], self._ids[self._point], self._score]
        return pa.table(columns, schema=MATCH_SCHEMA)


def _drop_excess_duplicates(
    indexed: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep up to `max_copies` of each vector. Ties favor smaller ids, so others miss the top k."""
    vectors = to_matrix(indexed["vector"])
    group_ids = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    keep_idx = np.sort(order[_positions_within_runs(group_ids[order]) < max_copies])
    return indexed["id"].to_numpy()[keep_idx], vectors[keep_idx]


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Build a kd-tree and return the point indices in each non-empty leaf."""
    leaf = KdTree.of(
        points, ((len(points) - 1) // _LEAF_POINTS).bit_length()
    ).leaves_of(points)
    order = np.argsort(leaf, kind="stable")
    return np.split(order, np.flatnonzero(is_group_start(leaf[order]))[1:])


def _positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
