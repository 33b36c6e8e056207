"""Bridge detection: find the edges whose individual removal disconnects a component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph.adjacency import arcs
from reelmine.operators.graph.components import ComponentGraph
from reelmine.operators.graph.search import shortest_path_arcs
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize, measure

_HASH_COLUMNS = ("high_bits", "low_bits")


def bridges(graph: ComponentGraph) -> DataFrame:
    """Return each bridge and the vertex count on either side as `src, dst, src_side, dst_side`.

    Every edge is assigned a 128-bit hash. XORing the incident edge hashes of all vertices in a
    subtree of a spanning tree cancels the internal edges, leaving those that exit the subtree.
    The edge to the subtree's parent is a bridge if the result equals its hash (Pritchard and
    Thurimella, 2011).
    """
    roots = graph.sizes.selectExpr("component AS id", "component")
    tree = (
        shortest_path_arcs(graph, roots)
        .groupBy(F.expr("root AS component"), "id", "depth")
        .agg(F.expr("min(parent) AS parent"))
    )
    vertex_hashes = (
        arcs(graph.edges)
        .groupBy("id")
        .agg(
            *[
                F.expr(f"bit_xor({_edge_hash(hash_col, 'neighbor')}) AS {hash_col}")
                for hash_col in _HASH_COLUMNS
            ]
        )
    )
    tree, stats = measure(tree.join(vertex_hashes, "id"), height="max(depth)")
    is_bridge = " AND ".join(
        f"{hash_col} = {_edge_hash(hash_col, 'parent')}" for hash_col in _HASH_COLUMNS
    )
    bridge_edges = (
        tree.drop(*_HASH_COLUMNS)
        .join(_subtree_totals(tree, stats.height or 0), "id")
        .where(is_bridge)
    )
    return skew_safe_join(bridge_edges, graph.sizes, "component").selectExpr(
        "least(id, parent) AS src",
        "greatest(id, parent) AS dst",
        "if(id < parent, size, vertex_count - size) AS src_side",
        "if(id < parent, vertex_count - size, size) AS dst_side",
    )


def _edge_hash(salt: str, neighbor_col: str) -> str:
    return (
        f"xxhash64('{salt}', least(id, {neighbor_col}), greatest(id, {neighbor_col}))"
    )


def _subtree_totals(tree: DataFrame, height: int) -> DataFrame:
    """Compute the `size` and XORed hashes of each vertex's subtree.

    Uses pointer jumping: totals covering k levels are propagated to the ancestor k levels up, so
    k doubles in each iteration.
    """
    totals = tree.selectExpr("id", "parent AS ancestor", "1L AS size", *_HASH_COLUMNS)
    levels_covered = 1
    while levels_covered < height:
        next_ancestors = totals.selectExpr(
            "id AS ancestor", "ancestor AS next_ancestor"
        )
        current_totals = skew_safe_join(
            totals, next_ancestors, "ancestor", "left"
        ).drop("ancestor")
        descendant_totals = totals.where("ancestor IS NOT NULL").selectExpr(
            "ancestor AS id", "size", *_HASH_COLUMNS
        )
        totals = materialize(
            current_totals.unionByName(descendant_totals, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.expr("max(next_ancestor) AS ancestor"),
                F.expr("sum(size) AS size"),
                *[
                    F.expr(f"bit_xor({hash_col}) AS {hash_col}")
                    for hash_col in _HASH_COLUMNS
                ],
            )
        )
        levels_covered *= 2
    return totals
