"""Breadth-first search of one connected component from one batch of roots."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import flatten, list_lengths

# Limit on root count * arc count per batch, which bounds the size of the working arrays.
_BATCH_ARCS = 1 << 19


class LocalGraph(NamedTuple):
    """An edge list whose endpoints are indices into the sorted array of vertex `ids`."""

    ids: np.ndarray
    src: np.ndarray
    dst: np.ndarray

    @classmethod
    def of(cls, edges: pa.Table) -> "LocalGraph":
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        ids, indices = np.unique(endpoints, return_inverse=True)
        return cls(ids, *np.split(indices, 2))


class _Level(NamedTuple):
    """The frontier of a batch of searches at one depth, with its incoming arcs."""

    depth: int
    cells: np.ndarray  # search index * vertex count + vertex index
    parents: np.ndarray  # per arc, an index into the previous level's cells
    children: np.ndarray  # per arc, an index into this level's cells
    arcs: np.ndarray  # edge index, plus the edge count if traversed from dst to src


def search_pages(pages: pa.Table, roots: pa.Table) -> pa.Table:
    """Run `search_arcs` on edges stored as pages of `src` and `dst` arrays."""
    return search_arcs(_flatten_edge_pages(pages), roots)


def compute_credit_by_page(
    pages: pa.Table, roots: pa.Table, by_paths: bool
) -> pa.Table:
    """Run `compute_credit_from_roots` on paged edges and return one `credit` array per page."""
    pages = pages.sort_by("page")
    credit = compute_credit_from_roots(_flatten_edge_pages(pages), roots, by_paths)[
        "credit"
    ].combine_chunks()
    offsets = pa.array(np.cumsum([0, *list_lengths(pages["src"])]), pa.int32())
    credit_by_page = pa.ListArray.from_arrays(offsets, credit)
    return pages.select(["component", "page"]).append_column("credit", [credit_by_page])


def search_arcs(edges: pa.Table, roots: pa.Table) -> pa.Table:
    """Return every edge on a shortest path from each root, as `root, id, parent, depth`."""
    graph = LocalGraph.of(edges)
    tails = graph.ids[np.concatenate([graph.src, graph.dst])]
    chunks = [np.empty((4, 0), np.int64)]
    for batch, levels in _run_batched_bfs(
        graph, np.searchsorted(graph.ids, roots["root"].to_numpy())
    ):
        for level in levels:
            root_idx, vertex = np.divmod(level.cells[level.children], len(graph.ids))
            depth = np.full(len(vertex), level.depth)
            chunks.append(
                [
                    graph.ids[batch[root_idx]],
                    graph.ids[vertex],
                    tails[level.arcs],
                    depth,
                ]
            )
    return pa.table(list(np.hstack(chunks)), names=["root", "id", "parent", "depth"])


def compute_credit_from_roots(
    edges: pa.Table, roots: pa.Table, by_paths: bool
) -> pa.Table:
    """Compute each edge's betweenness credit from searches starting at the given roots."""
    graph = LocalGraph.of(edges)
    credit = compute_edge_credit(
        graph, graph.ids.searchsorted(np.sort(roots["root"])), by_paths
    )
    return edges.select(["src", "dst"]).append_column(
        "credit", [credit.astype(np.float64)]
    )


def compute_edge_credit(
    graph: LocalGraph, roots: np.ndarray, by_paths: bool
) -> np.ndarray:
    """Propagate credit back to each root; see `reelmine.operators.graph.betweenness` for the rules.

    Uses extended precision so that mathematically equal edge scores round to equal doubles.
    """
    arc_credit = np.zeros(2 * len(graph.src), np.longdouble)
    for batch, levels in _run_batched_bfs(graph, roots):
        fractions, level_sizes = [], [len(batch)]
        paths = np.ones(len(batch), np.longdouble)
        for level in levels:
            weights = (
                paths[level.parents]
                if by_paths
                else np.ones(len(level.arcs), np.longdouble)
            )
            paths = _sum_by(level.children, weights, len(level.cells))
            fractions.append(weights / paths[level.children])
            level_sizes.append(len(level.cells))
        child_credit = np.zeros(level_sizes.pop(), np.longdouble)
        for level in reversed(levels):
            scale = level.depth - 1 if by_paths else 1
            base_credit = 1 / np.longdouble(max(scale, 1))
            flow = (base_credit + child_credit)[level.children] * fractions.pop()
            np.add.at(arc_credit, level.arcs, flow * scale)
            child_credit = _sum_by(level.parents, flow, level_sizes.pop())
    dst_to_src, src_to_dst = np.split(arc_credit, 2)
    return src_to_dst + dst_to_src if by_paths else src_to_dst


def _flatten_edge_pages(pages: pa.Table) -> pa.Table:
    return pa.table({name: flatten(pages[name]) for name in ("src", "dst")})


def _run_batched_bfs(
    graph: LocalGraph, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, list[_Level]]]:
    """Run a vectorized BFS from many roots and yield each batch of roots with its levels.

    The search is direction-optimizing: each step scans the arcs of either the frontier or the
    unvisited vertices, whichever has fewer (Beamer, Asanović and Patterson, 2012).
    """
    n_vertices = len(graph.ids)
    tails = np.concatenate([graph.src, graph.dst])
    sorted_arcs = np.argsort(tails)
    reverse_arcs = (sorted_arcs + len(graph.src)) % len(tails)
    heads = tails[reverse_arcs]
    degrees = np.bincount(tails, minlength=n_vertices)
    offsets = np.cumsum(degrees) - degrees

    def find_arcs(is_target: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return arcs from `cells` to targets as (source index, adjacency index, target cell)."""
        vertices = cells % n_vertices
        counts = degrees[vertices]
        adj_idx = np.repeat(offsets[vertices] - (np.cumsum(counts) - counts), counts)
        adj_idx += indices[: len(adj_idx)]
        neighbors = heads.take(adj_idx)
        if len(is_target) > n_vertices:
            neighbors += np.repeat(cells - vertices, counts)
        found = np.flatnonzero(is_target.take(neighbors))
        return (
            np.repeat(indices[: len(cells)], counts)[found],
            adj_idx[found],
            neighbors[found],
        )

    batch_size = max(1, min(_BATCH_ARCS // len(tails), len(roots)))
    indices = np.arange(batch_size * len(tails))
    for start in range(0, len(roots), batch_size):
        batch = roots[start : start + batch_size]
        unvisited = np.ones(len(batch) * n_vertices, bool)
        position = np.empty(len(batch) * n_vertices, np.int64)
        frontier = np.arange(len(batch)) * n_vertices + batch
        levels = []
        position[frontier], unvisited_arcs = np.arange(len(batch)), len(batch) * len(
            tails
        )
        while len(frontier):
            unvisited[frontier] = False
            frontier_arcs = degrees[frontier % n_vertices].sum()
            unvisited_arcs -= frontier_arcs
            if frontier_arcs <= unvisited_arcs:
                parents, adj_idx, reached = find_arcs(unvisited, frontier)
                arcs = sorted_arcs[adj_idx]
            else:
                candidates = np.flatnonzero(unvisited)
                idx, adj_idx, visited = find_arcs(~unvisited, candidates)
                parents = position[visited]
                reached = candidates[idx]
                arcs = reverse_arcs[adj_idx]
            # Deduplicate reached cells by keeping the arc whose index ends up in `position`.
            position[reached] = indices[: len(reached)]
            frontier = np.sort(reached[position[reached] == indices[: len(reached)]])
            position[frontier] = indices[: len(frontier)]
            levels.append(
                _Level(len(levels) + 1, frontier, parents, position[reached], arcs)
            )
        yield batch, levels


def _sum_by(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    totals = np.zeros(length, np.longdouble)
    np.add.at(totals, indices, values)
    return totals
