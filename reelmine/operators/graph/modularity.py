"""Modularity scores for graph partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph.adjacency import ENDPOINT_TEMPLATES, degrees
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.staging import materialize


def modularity(
    edges: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = (),
    residual: DataFrame | None = None,
) -> DataFrame:
    """Score the graph partition in `labels`, or one partition per group of its `by` columns.

    Returns the `by` columns and:

    * `community_count` and `largest_size`;
    * `modularity`: the fraction of intra-community edges, minus the fraction expected from the
      degrees alone (Newman and Girvan, 2004);
    * `pair_modularity`: modularity summed over pairs of distinct vertices only, which is the
      objective that divisive clustering maximizes.

    Both scores are null if there are no edges. If `residual` is given, intra-community edges are
    counted from it, while degrees and the total edge count still come from `edges`.
    """
    labeled_edges = (edges if residual is None else residual).select("src", "dst")
    for endpoint, extra_join_keys in zip(ENDPOINT_TEMPLATES, ([], by)):
        endpoint_labels = labels.selectExpr(
            *by, f"id AS {endpoint}", f"community AS {endpoint}_community"
        )
        labeled_edges = skew_safe_join(
            labeled_edges, endpoint_labels, [*extra_join_keys, endpoint]
        )
    internal_edge_counts = (
        labeled_edges.where("src_community = dst_community")
        .groupBy(*by, F.expr("src_community AS community"))
        .agg(F.expr("count(*) AS inner_edges"))
    )
    community_stats = (
        labels.join(
            degrees(edges).selectExpr("id", "double(degree) AS degree"), "id", "left"
        )
        .groupBy(*by, "community")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("sum(degree) AS mass"),
            F.expr("sum(degree * degree) AS own_squares"),
        )
        .join(internal_edge_counts, [*by, "community"], "left")
    )
    internal_fraction_sql = "2 * coalesce(sum(inner_edges), 0) / sum(mass)"
    return community_stats.groupBy(*by).agg(
        F.expr("count(*) AS community_count"),
        F.expr("coalesce(max(size), 0) AS largest_size"),
        F.expr(
            f"{internal_fraction_sql} - sum(mass * mass) / pow(sum(mass), 2) AS modularity"
        ),
        F.expr(
            f"{internal_fraction_sql} - sum(mass * mass - own_squares) / pow(sum(mass), 2) AS pair_modularity"
        ),
    )


def compare_partitions(
    edges: DataFrame, partitions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `modularity` report for named partitions of a graph, one row per `method`."""
    labels_by_method = (
        labels.withColumn("method", F.lit(name)) for name, labels in partitions.items()
    )
    return modularity(edges, materialize(union_all(labels_by_method)), by=["method"])
