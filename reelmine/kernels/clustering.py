"""Sequential graph clustering steps, each run on a subgraph that fits in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.arrays import flatten, rebatch_to_tables
from reelmine.kernels.search import LocalGraph, compute_edge_credit


def label_components(edges: pa.Table) -> pa.Table:
    """Label each vertex of one `graph` with the smallest id in its connected component."""
    graph = LocalGraph.of(edges)
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(graph.ids)),
            "id": graph.ids,
            "component": graph.ids[label_connected_components(graph)],
        }
    )


def label_fragments(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Label connected components per graph, independently for each chunk of `limit` edges."""
    for edges in rebatch_to_tables(batches, limit):
        for name in edges["graph_name"].unique():
            graph_edges = edges.filter(pc.equal(edges["graph_name"], name))
            yield from label_components(graph_edges).to_batches()


def reduce_to_spanning_forests(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of `limit` edges to its maximum spanning forest by `rank`."""
    for edges in rebatch_to_tables(batches, limit):
        edges = edges.sort_by("rank")
        yield from edges.take(
            find_spanning_forest_edges(LocalGraph.of(edges))
        ).to_batches()


def find_spanning_forest_edges(graph: LocalGraph) -> np.ndarray:
    """Return the edge indices of the maximum spanning forest, weighting each edge by its index."""
    ids, src, dst = graph
    in_forest = np.zeros(len(src), bool)
    while len(crossing_edges := np.flatnonzero(src != dst)):
        best_edges = np.full(len(ids), -1)
        for endpoints in (src, dst):
            np.maximum.at(best_edges, endpoints[crossing_edges], crossing_edges)
        best_edges = best_edges[best_edges >= 0]
        in_forest[best_edges] = True
        labels = label_connected_components(
            LocalGraph(ids, src[best_edges], dst[best_edges])
        )
        src, dst = labels[src], labels[dst]
    return np.flatnonzero(in_forest)


def find_component_splits(edges: pa.Table) -> pa.Table:
    """Find the edge removals that split a component, with the total mass on each side.

    Replays the removals in reverse using union-find and records edges that merge two components.
    """
    edges = edges.sort_by([("step_no", "descending")])
    graph = LocalGraph.of(edges)
    mass = _vertex_masses(graph, edges).tolist()
    parent = list(range(len(mass)))

    def find_root(vertex: int) -> int:
        while parent[vertex] != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    splits = []
    for step, src, dst in zip(
        edges["step_no"].to_pylist(), graph.src.tolist(), graph.dst.tolist()
    ):
        src_root = find_root(src)
        dst_root = find_root(dst)
        if src_root != dst_root:
            splits.append((step, mass[src_root], mass[dst_root]))
            parent[dst_root] = src_root
            mass[src_root] += mass[dst_root]
    columns = np.array(splits, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["step_no", "src_mass", "dst_mass"])


def bisect(edges: pa.Table) -> pa.Table:
    """Split a component by repeatedly removing its highest-betweenness edge (Girvan-Newman)."""
    graph = LocalGraph.of(edges.sort_by([("src", "ascending"), ("dst", "ascending")]))
    vertices = np.arange(len(graph.ids))
    labels = np.zeros_like(vertices)
    while not labels.any():
        graph = _remove_most_central_edge(
            graph, compute_edge_credit(graph, vertices, by_paths=True)
        )
        labels = label_connected_components(graph)
    return pa.table(
        {
            "id": graph.ids,
            "component": np.full_like(vertices, graph.ids[0]),
            "community": graph.ids[labels],
            "edges_removed": np.full_like(vertices, len(edges) - len(graph.src)),
        }
    )


def score_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append to each component replica the edge `credit` from its shard of the root vertices.

    Extended precision is encoded as two doubles per edge. Only the first replica keeps its edges.
    """
    for batch in batches:
        for row in (batch[i : i + 1] for i in range(len(batch))):
            shard = row["share"][0].as_py()
            num_shards = row["shares"][0].as_py()
            credit = np.zeros(0, np.longdouble)
            if not row["halves"][0].is_valid:
                graph = _unpack_graph(row)
                credit = compute_edge_credit(
                    graph, np.arange(shard, len(graph.ids), num_shards), by_paths=True
                )
            if shard:
                null_edges = pa.nulls(1, row["edges"].type)
                row = row.set_column(
                    row.column_names.index("edges"), "edges", null_edges
                )
            rounded = credit.astype(np.float64)
            credit_parts = np.concatenate(
                [rounded, (credit - rounded).astype(np.float64)]
            )
            yield row.append_column(
                "credit", pa.array([credit_parts], pa.list_(pa.float64()))
            )


def remove_central(copies: pa.Table) -> pa.Table:
    """Sum a component's partial credits from `score_shares` and remove its most central edge.

    If the removal disconnects the component, store each vertex's community in `halves`.
    """
    copies = copies.sort_by("share")
    component = copies.drop_columns(["share", "credit"])[:1]
    if component["halves"][0].is_valid:
        return component
    graph = _unpack_graph(component)
    credit = (
        flatten(copies["credit"])
        .reshape(-1, len(graph.src))
        .sum(0, dtype=np.longdouble)
    )
    ids, src, dst = graph = _remove_most_central_edge(graph, credit)
    updates = {
        "edges": pa.StructArray.from_arrays([ids[src], ids[dst]], ["src", "dst"])
    }
    if (labels := label_connected_components(graph)).any():
        updates["halves"] = pa.StructArray.from_arrays(
            [ids, ids[labels]], ["id", "community"]
        )
    for name, rows in updates.items():
        list_column = pa.ListArray.from_arrays([0, len(rows)], rows)
        component = component.set_column(
            component.column_names.index(name), name, list_column
        )
    return component


def label_connected_components(graph: LocalGraph) -> np.ndarray:
    """Label each vertex with the smallest vertex index in its connected component."""
    parent = np.arange(len(graph.ids))
    src, dst = graph.src, graph.dst
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_crossing = parent[src] != parent[dst]
        src = parent[src[is_crossing]]
        dst = parent[dst[is_crossing]]
    return parent


def _unpack_graph(row: pa.RecordBatch | pa.Table) -> LocalGraph:
    return LocalGraph.of(pa.Table.from_struct_array(row["edges"][0].values))


def _remove_most_central_edge(graph: LocalGraph, credit: np.ndarray) -> LocalGraph:
    edge_index = np.floor(credit * 10**9 + 0.5).argmax()
    return LocalGraph(
        graph.ids, np.delete(graph.src, edge_index), np.delete(graph.dst, edge_index)
    )


def _vertex_masses(graph: LocalGraph, edges: pa.Table) -> np.ndarray:
    mass = np.zeros(len(graph.ids), np.int64)
    mass[graph.src] = edges["src_mass"].to_numpy()
    mass[graph.dst] = edges["dst_mass"].to_numpy()
    return mass
