"""Girvan-Newman (2002) bisection, which recomputes edge betweenness after each edge removal."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.clustering import bisect, remove_central, score_shares
from reelmine.operators.graph.adjacency import arcs
from reelmine.operators.graph.betweenness import edge_betweenness
from reelmine.operators.graph.components import ComponentGraph, label_all_vertices
from reelmine.plans import budgets
from reelmine.plans.joins import (
    skew_safe_join,
    repartition_by_keys,
    repartition_and_group,
    union_all,
)
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import (
    materialize,
    materialize_counted,
    measure,
    release,
    stores_only_result,
)

log = logging.getLogger(__name__)

_EDGE_COLUMNS = ["src", "dst"]
_SCHEMA = "id bigint, component bigint, community bigint, edges_removed bigint"
# Number of edge removals chained into one query before the components are materialized.
_MAX_CHAINED_REMOVALS = 4


def bisect_components(graph: ComponentGraph) -> DataFrame:
    """Split each component in two and return `id, component, community, edges_removed`.

    The edge with the highest standard shortest-path betweenness is removed repeatedly until the
    component is disconnected. Scores are rounded to nine decimals, and ties are broken by `src`,
    then `dst`.

    Each iteration removes one edge from every component, with each component's search roots
    distributed across tasks. A component runs in a single task only if recomputing its scores is
    cheaper than shuffling it.
    """
    spark = graph.edges.sparkSession
    max_packed_edges = budgets.CLUSTER_EDGES.get(spark)
    task_count_sql = f"ceil(double(vertex_count) * edge_count / {budgets.BISECTION_STEPS.get(spark)})"
    max_tasks_sql = (
        f"least(vertex_count, {4 * spark.sparkContext.defaultParallelism}, 256)"
    )
    packable_edges = graph.edges.where(f"edge_count <= {max_packed_edges}").selectExpr(
        "component",
        *_EDGE_COLUMNS,
        f"int(least({task_count_sql}, {max_tasks_sql})) AS shares",
    )
    single_task_result = repartition_and_group(
        packable_edges.where("shares = 1"), "component"
    ).applyInArrow(bisect, _SCHEMA)
    results = [single_task_result, *_bisect_packed(packable_edges.where("shares > 1"))]
    if graph.most_edges > max_packed_edges:
        large_components = graph.sizes.where(f"edge_count > {max_packed_edges}")
        results += _bisect_distributed(graph.restricted_to(large_components))
    return union_all(results)


def _bisect_packed(edges: DataFrame) -> list[DataFrame]:
    """Bisect components that each fit in a single row.

    Each row is replicated `shares` times so that each task scores a subset of the search roots.
    """
    packed, remaining_count = materialize_counted(
        edges.groupBy("component", "shares").agg(
            F.expr("count(*) AS edge_count"),
            F.expr("sort_array(collect_list(struct(src, dst))) AS edges"),
            F.expr(
                "CAST(NULL AS array<struct<id bigint, community bigint>>) AS halves"
            ),
        )
    )
    results = []
    previous = packed
    schema = packed.schema.toDDL()
    while remaining_count:
        log.info("Bisecting %d packed components", remaining_count)
        for _ in range(_MAX_CHAINED_REMOVALS):
            replicated = packed.selectExpr(
                "*", "explode(sequence(0, shares - 1)) AS share"
            )
            scored = repartition_by_keys(replicated, "component", "share").mapInArrow(
                score_shares, f"{schema}, share int, credit array<double>"
            )
            packed = repartition_and_group(scored, "component").applyInArrow(
                remove_central, schema
            )
        updated, (split_count,) = measure(packed, split="count(halves)")
        release(previous)
        if split_count:
            community_labels = updated.selectExpr(
                "inline(halves)",
                "component",
                "edge_count - size(edges) AS edges_removed",
            )
            results.append(materialize(community_labels))
        previous = updated
        packed = updated.where("halves IS NULL")
        remaining_count = remaining_count - split_count
    return results


def _bisect_distributed(graph: ComponentGraph) -> list[DataFrame]:
    """Bisect components too large for a single row, recomputing scores with `edge_betweenness`."""
    results, removal_count = [], 0
    while graph.most_edges:
        top_edges = _top_betweenness_edges(graph.edges, graph)
        previous_edges = graph.edges
        graph = replace(
            graph,
            edges=materialize(
                previous_edges.join(top_edges, _EDGE_COLUMNS, "left_anti")
            ),
        )
        release(previous_edges)
        removal_count += 1
        if _all_have_common_neighbor(top_edges, graph.edges):
            continue
        community_labels = graph.labels.join(
            label_all_vertices(graph.labels.select("id"), graph.edges).toDF(
                "id", "community"
            ),
            "id",
        )
        split_components, split_count = materialize_counted(
            community_labels.where("community <> component")
            .select("component")
            .distinct()
        )
        log.info("Removal %d split %d large components", removal_count, split_count)
        if split_count:
            split_labels = skew_safe_join(
                community_labels, split_components, "component", "left_semi"
            )
            results.append(
                materialize(
                    split_labels.selectExpr("*", f"{removal_count}L AS edges_removed")
                )
            )
            graph = graph.restricted_to(
                graph.sizes.join(split_components, "component", "left_anti")
            )
    return results


@stores_only_result
def _top_betweenness_edges(edges: DataFrame, graph: ComponentGraph) -> DataFrame:
    scored = edges.join(edge_betweenness(graph, "paths"), _EDGE_COLUMNS)
    sort_keys = [F.round("betweenness", 9).desc(), *_EDGE_COLUMNS]
    return top_per_group(scored, ["component"], sort_keys, 1).select(*_EDGE_COLUMNS)


def _all_have_common_neighbor(removed_edges: DataFrame, edges: DataFrame) -> bool:
    """Return whether every removed edge's endpoints still share a neighbor, ruling out a split."""
    endpoints = removed_edges.selectExpr("src", "explode(array(src, dst)) AS id")
    neighbor_counts = (
        skew_safe_join(arcs(edges), endpoints, "id").groupBy("src", "neighbor").count()
    )
    return removed_edges.join(
        neighbor_counts.where("count = 2"), "src", "left_anti"
    ).isEmpty()
