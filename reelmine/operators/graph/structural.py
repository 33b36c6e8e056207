"""Structural clustering: group adjacent vertices that have similar neighborhoods.

See Xu, Yuruk, Feng and Schweiger (2007), and Zhao, Martha and Xu (2013).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph.adjacency import ENDPOINT_TEMPLATES, arcs, degrees
from reelmine.operators.graph.components import connected_components, label_all_vertices
from reelmine.operators.graph.modularity import modularity
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.staging import materialize

# Minimum similarity for an edge to place its endpoints in the same community.
EPSILON = 0.75


def edge_similarity(edges: DataFrame) -> DataFrame:
    """Return `src, dst, src_degree, dst_degree, common_neighbors, similarity` for every edge.

    Uses the cosine similarity of the endpoints' closed neighborhoods (each includes its vertex).
    """
    edges_with_degrees = materialize(
        join_both_ends(
            edges.select("src", "dst"), degrees(edges), "id", ENDPOINT_TEMPLATES
        )
    )
    return (
        edges_with_degrees.join(
            _triangle_counts(edges_with_degrees), ["src", "dst"], "left"
        )
        .fillna(0, "common_neighbors")
        .withColumn(
            "similarity",
            F.expr(
                "(common_neighbors + 2) / sqrt((src_degree + 1D) * (dst_degree + 1D))"
            ),
        )
    )


def structural_communities(
    vertices: DataFrame, edges: DataFrame, epsilon: float = EPSILON
) -> DataFrame:
    """Return `id, community` for all `vertices`.

    Communities are the connected components of the edges with similarity of at least `epsilon`.
    """
    strong_edges = edge_similarity(edges).where(
        _similarity_threshold_sql(f"{epsilon}BD * 100")
    )
    return label_all_vertices(vertices, strong_edges).withColumnRenamed(
        "component", "community"
    )


def epsilon_sweep(
    vertices: DataFrame, edges: DataFrame, epsilon_pcts: Sequence[int]
) -> DataFrame:
    """Return the `modularity` report for the structural communities at each `epsilon_pct`."""
    explode_thresholds_sql = (
        f"explode(array({', '.join(map(str, epsilon_pcts))})) AS epsilon_pct"
    )
    strong_edges = (
        edge_similarity(edges)
        .selectExpr("*", explode_thresholds_sql)
        .where(_similarity_threshold_sql("epsilon_pct"))
    )
    labels = materialize(
        vertices.selectExpr("id", explode_thresholds_sql)
        .join(
            connected_components(strong_edges, by=["epsilon_pct"]),
            ["epsilon_pct", "id"],
            "left",
        )
        .selectExpr("epsilon_pct", "id", "coalesce(component, id) AS community")
    )
    thresholds = edges.sparkSession.sql(f"SELECT {explode_thresholds_sql}")
    scores = modularity(edges, labels, by=["epsilon_pct"])
    return thresholds.join(scores, "epsilon_pct", "left").fillna(
        0, ["community_count", "largest_size"]
    )


def classify_roles(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `id, role, adjacent_communities` for every labeled vertex.

    A vertex in a community of two or more is a `member`. A singleton is a `hub` if it is adjacent
    to at least two such communities, and an `outlier` otherwise.
    """
    non_singleton_communities = labels.groupBy("community").count().where("count >= 2")
    members = materialize(
        skew_safe_join(labels, non_singleton_communities, "community", "left_semi")
    )
    neighbor_labels = members.selectExpr("id AS neighbor", "community AS bordering")
    adjacent_communities = (
        skew_safe_join(arcs(edges), neighbor_labels, "neighbor")
        .select("id", "bordering")
        .distinct()
    )
    adjacent_counts = (
        skew_safe_join(adjacent_communities, labels, "id")
        .where("bordering <> community")
        .groupBy("id")
        .agg(F.expr("count(*) AS adjacent"))
    )
    return (
        labels.select("id")
        .join(members, "id", "left")
        .join(adjacent_counts, "id", "left")
        .selectExpr(
            "id",
            """CASE WHEN community IS NOT NULL THEN 'member'
                    WHEN adjacent >= 2 THEN 'hub'
                    ELSE 'outlier' END AS role""",
            "coalesce(adjacent, 0) AS adjacent_communities",
        )
    )


def _similarity_threshold_sql(percent_sql: str) -> str:
    """Build the similarity predicate, using squared decimals so it is exact at the threshold."""
    overlap = "CAST(100 * (common_neighbors + 2) AS DECIMAL(13))"
    threshold = f"CAST({percent_sql} AS DECIMAL(6, 3))"
    size_product = (
        "CAST(src_degree + 1 AS DECIMAL(11)) * CAST(dst_degree + 1 AS DECIMAL(11))"
    )
    return f"{overlap} * {overlap} >= {threshold} * {threshold} * {size_product}"


def _triangle_counts(edges_with_degrees: DataFrame) -> DataFrame:
    """Return `src, dst, common_neighbors` for the edges in at least one triangle.

    Each edge is oriented toward its higher-degree endpoint. This finds every triangle once and
    bounds the out-degree of every vertex, including hubs, by sqrt(2m) for m edges.
    """
    oriented_edges = edges_with_degrees.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS low",
        "if(src_degree <= dst_degree, dst, src) AS middle",
    )
    adjacency_lists = oriented_edges.groupBy(F.expr("low AS id")).agg(
        F.expr("collect_list(middle) AS above")
    )
    return (
        join_both_ends(
            oriented_edges,
            adjacency_lists,
            "id",
            {"low": "{}_low", "middle": "{}_middle"},
        )
        .selectExpr(
            "low", "middle", "explode(array_intersect(above_low, above_middle)) AS high"
        )
        .selectExpr("stack(3, low, middle, low, high, middle, high) AS (one, other)")
        .groupBy(
            F.expr("least(one, other) AS src"), F.expr("greatest(one, other) AS dst")
        )
        .agg(F.expr("count(*) AS common_neighbors"))
    )
