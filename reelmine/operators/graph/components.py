"""Connected component labeling and graph decomposition."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.clustering import label_components, label_fragments
from reelmine.operators.graph.adjacency import ENDPOINT_TEMPLATES, arcs
from reelmine.plans import budgets
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.staging import (
    empty_table,
    materialize,
    materialize_counted,
    measure,
    release,
    stores_only_result,
)

log = logging.getLogger(__name__)


@stores_only_result
def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each vertex in `edges` with the smallest vertex id in its connected component.

    Duplicate edges, reversed edges and self-loops are allowed. Each group of the `by` columns is
    treated as a separate graph. Returns the `by` columns, `id` and `component`.

    Each task first merges its edges into local components (fragments), in batches of
    `budgets.MERGE_EDGES`. Only links between fragments that share a vertex are shuffled and
    merged further.
    """
    limit = budgets.MERGE_EDGES.get(edges.sparkSession)
    graph_key = f"struct({', '.join(by or ['0 AS only'])})"
    keyed_edges = edges.selectExpr(
        f"{graph_key} AS graph",
        f"to_json({graph_key}) AS graph_name",
        "bigint(src) AS src",
        "bigint(dst) AS dst",
    )
    schema = f"graph {dict(keyed_edges.dtypes)['graph']}, id bigint, component bigint"
    fragments = materialize(
        keyed_edges.mapInArrow(partial(label_fragments, limit=limit), schema)
    )
    leaders = fragments.groupBy("graph", "id").agg(F.expr("min(component) AS leader"))
    links = (
        skew_safe_join(fragments, leaders, ["graph", "id"])
        .where("component <> leader")
        .selectExpr("graph", "leader AS src", "component AS dst")
        .distinct()
    )
    labels = _propagate_leader_labels(
        leaders, _merge_linked_fragments(links, schema, limit)
    )
    return labels.select(*[f"graph.{column}" for column in by], "id", "component")


def label_all_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `id, component` for all `vertices`; isolated vertices form singleton components."""
    return vertices.join(connected_components(edges), "id", "left").selectExpr(
        "id", "coalesce(component, id) AS component"
    )


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add each component's vertex count, returning `id, component, component_size`."""
    sizes = labels.groupBy("component").agg(F.expr("count(*) AS component_size"))
    return skew_safe_join(labels, sizes, "component").select(
        "id", "component", "component_size"
    )


def check_reachability(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Flag each `src, dst` pair as `connected` if `edges` contains a path between its vertices."""
    return join_both_ends(
        pairs, connected_components(edges), "id", ENDPOINT_TEMPLATES, "left"
    ).selectExpr(
        "src",
        "dst",
        "coalesce(src_component, src) = coalesce(dst_component, dst) AS connected",
    )


def shared_movie_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of users, linking those who share at least one movie.

    Linking each user to the lowest user id of each of their movies gives the same components as
    linking all of a movie's users pairwise. Returns `user_id, component, user_count, movie_count`.
    """
    min_user_by_movie = materialize(
        pairs.groupBy("movie_id").agg(F.expr("min(user_id) AS id"))
    )
    star_edges = skew_safe_join(pairs, min_user_by_movie, "movie_id").selectExpr(
        "id AS src", "user_id AS dst"
    )
    labels = connected_components(star_edges.distinct())
    movie_counts = min_user_by_movie.groupBy("id").agg(F.expr("count(*) AS movies"))
    totals = (
        labels.join(movie_counts, "id", "left")
        .groupBy("component")
        .agg(F.expr("count(*) AS user_count"), F.expr("sum(movies) AS movie_count"))
    )
    return skew_safe_join(labels, totals, "component").selectExpr(
        "id AS user_id", "component", "user_count", "movie_count"
    )


@dataclass(frozen=True)
class ComponentGraph:
    """A graph with precomputed component labels and sizes.

    Operators use the sizes to process each small component in a single task, which is far cheaper
    than a shuffle per step, and to fall back to distributed joins for larger ones.

    Attributes:
        labels: `id, component`.
        sizes: `component, vertex_count, edge_count`.
        edges: the input columns, plus `component, vertex_count, edge_count`.
        most_edges: the maximum `edge_count`.
    """

    labels: DataFrame
    sizes: DataFrame
    edges: DataFrame
    most_edges: int

    @classmethod
    def of(cls, edges: DataFrame) -> "ComponentGraph":
        """Compute a graph's connected components and their sizes."""
        labels = connected_components(edges)
        out_degrees = edges.groupBy(F.expr("src AS id")).agg(
            F.expr("count(*) AS out_degree")
        )
        sizes, stats = measure(
            labels.join(out_degrees, "id", "left")
            .groupBy("component")
            .agg(
                F.expr("count(*) AS vertex_count"),
                F.expr("sum(out_degree) AS edge_count"),
            ),
            most_edges="max(edge_count)",
        )
        labeled_edges = skew_safe_join(
            edges, labels.withColumnRenamed("id", "src"), "src"
        )
        edges_with_sizes = materialize(
            skew_safe_join(labeled_edges, sizes, "component")
        )
        return cls(labels, sizes, edges_with_sizes, stats.most_edges or 0)

    def restricted_to(self, sizes: DataFrame) -> "ComponentGraph":
        """Return a materialized subgraph of the components in `sizes`, a subset of `self.sizes`."""
        sizes, stats = measure(sizes, most_edges="max(edge_count)")
        labels, edges = (
            materialize(skew_safe_join(df, sizes, "component", "left_semi"))
            for df in (self.labels, self.edges)
        )
        return ComponentGraph(labels, sizes, edges, stats.most_edges or 0)


def _merge_linked_fragments(links: DataFrame, schema: str, limit: int) -> DataFrame:
    """Merge the fragments connected by `links` and return `graph, id, component`.

    Each iteration contracts every fragment into its lowest-hash neighbor, which shrinks paths,
    stars and cliques by a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018). Once at most
    `limit` links remain, they are merged in a single step.
    """
    remaining_links, link_count = materialize_counted(links)
    leader_mappings: list[DataFrame] = []
    while link_count > limit:
        log.info("Contracting %d links", link_count)
        leader_mappings.append(
            materialize(_select_leaders(remaining_links, salt=len(leader_mappings)))
        )
        contracted_links, link_count = materialize_counted(
            _contract_edges(remaining_links, leader_mappings[-1])
        )
        release(remaining_links)
        remaining_links = contracted_links

    labels = empty_table(links.sparkSession, schema)
    if link_count:
        labels = remaining_links.groupBy("graph").applyInArrow(label_components, schema)
    if not leader_mappings:
        return labels
    for leaders in reversed(leader_mappings):
        labels = materialize(_propagate_leader_labels(leaders, labels))
    canonical_ids = labels.groupBy("graph", "component").agg(F.expr("min(id) AS name"))
    return skew_safe_join(labels, canonical_ids, ["graph", "component"]).selectExpr(
        "graph", "id", "name AS component"
    )


def _propagate_leader_labels(leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each vertex the label of its `leader`, falling back to the leader's id."""
    labels = labels.withColumnRenamed("id", "leader")
    return skew_safe_join(leaders, labels, ["graph", "leader"], "left").selectExpr(
        "graph", "id", "coalesce(component, leader) AS component"
    )


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Select each vertex's `leader`: the lowest-hash vertex among itself and its neighbors."""
    neighbor_has_lower_hash = f"xxhash64({salt}, lowest) < xxhash64({salt}, id)"
    return (
        arcs(edges, "graph")
        .groupBy("graph", "id")
        .agg(F.expr(f"min_by(neighbor, xxhash64({salt}, neighbor)) AS lowest"))
        .selectExpr(
            "graph", "id", f"if({neighbor_has_lower_hash}, lowest, id) AS leader"
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ENDPOINT_TEMPLATES:
        edges = skew_safe_join(
            edges,
            leaders.toDF("graph", endpoint, f"{endpoint}_leader"),
            ["graph", endpoint],
        )
    return (
        edges.where("src_leader <> dst_leader")
        .selectExpr(
            "graph",
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        .distinct()
    )
