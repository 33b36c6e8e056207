"""Adjacency lists and vertex degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import sorted_pages
from reelmine.plans.staging import materialize

ENDPOINT_TEMPLATES = {"src": "src_{}", "dst": "dst_{}"}


def arcs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions, as `id, neighbor`, followed by `extra_cols`."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, neighbor)", *extra_cols
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return `id, degree` for every vertex with at least one edge."""
    return arcs(edges).groupBy("id").agg(F.expr("count(*) AS degree"))


def adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `id, neighbors, degree` for every vertex, with neighbors in ascending order.

    This is an output format: it collects all neighbors of a high-degree vertex into one row, which
    `paged_adjacency` avoids. The other operators use `arcs` instead.
    """
    lists = (
        arcs(edges)
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(neighbor)) AS found"))
    )
    return (
        vertices.join(lists, "id", "left")
        .selectExpr("id", "coalesce(found, array()) AS neighbors")
        .withColumn("degree", F.expr("CAST(size(neighbors) AS BIGINT)"))
    )


def paged_adjacency(
    vertices: DataFrame, edges: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Return paginated adjacency lists, as `id, page_no, neighbors, degree`.

    Neighbors are in ascending order and pages start at 0. An isolated vertex has one empty page.
    """
    pages = sorted_pages(arcs(materialize(edges)), "id", "neighbor", page_size)
    return skew_safe_join(pages, vertices, "id", "right").selectExpr(
        "id",
        "coalesce(page_no, 0) AS page_no",
        "coalesce(page, array()) AS neighbors",
        "coalesce(group_size, 0) AS degree",
    )
