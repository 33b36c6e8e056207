"""Agglomerative community detection that optimizes modularity without computing betweenness.

Implements the Louvain method (Blondel et al., 2008) with joins, regardless of graph size.
Gains are integers and sampling is based on hashes of the ids, so results are deterministic.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_fraction
from reelmine.operators.graph.adjacency import ENDPOINT_TEMPLATES, arcs, degrees
from reelmine.operators.graph.components import label_all_vertices
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.staging import materialize, measure, release, stores_only_result

log = logging.getLogger(__name__)

# A level has converged once a sweep contributes less than this fraction of its total gain.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class _Level:
    """A coarsened graph whose vertices represent groups of original vertices.

    Attributes:
        vertices: `id, mass`; the mass is the total degree of the group.
        edges: `src, dst, weight`; the weight is the number of original edges.
    """

    vertices: DataFrame
    edges: DataFrame
    total_mass: int

    def moved(self) -> DataFrame | None:
        """Return `id, mass, community` after local moves, or None if no move improves modularity.

        Simultaneous moves can cancel each other's gains, so a sweep is accepted only if modularity
        increases; otherwise it is retried at half the sample rate. The highest-gain move is always
        included, and would improve modularity on its own.
        """
        state, initial = self._appraise(
            self.vertices.selectExpr("id", "mass", "id AS community")
        )
        if not initial.movers:
            return None
        current, sample_rate = initial, 0.5
        for sweep in count():
            is_moving = (hash_fraction(str(sweep), "id") < sample_rate) | (
                F.col("id") == current.keenest
            )
            community = F.when(is_moving, F.col("best")).otherwise(F.col("community"))
            trial, metrics = self._appraise(
                state.select("id", "mass", community.alias("community"))
            )
            gain = metrics.quality - current.quality
            if gain <= 0:
                release(trial)
                sample_rate /= 2
                continue
            release(state)
            state = trial
            current = metrics
            sample_rate = min(1.5 * sample_rate, 1)
            if (
                not metrics.movers
                or gain / (metrics.quality - initial.quality) < _MIN_GAIN
            ):
                log.info("A level took %d sweeps", sweep + 1)
                return state.select("id", "mass", "community")

    def merged(self, state: DataFrame) -> "_Level":
        """Build the next level by collapsing each community into a single vertex."""
        vertices = state.groupBy(F.expr("community AS id")).agg(
            F.expr("sum(mass) AS mass")
        )
        endpoints = "src_community, dst_community"
        edges = (
            join_both_ends(self.edges, state.drop("mass"), "id", ENDPOINT_TEMPLATES)
            .where("src_community <> dst_community")
            .groupBy(
                F.expr(f"least({endpoints}) AS src"),
                F.expr(f"greatest({endpoints}) AS dst"),
            )
            .agg(F.expr("sum(weight) AS weight"))
        )
        return _Level(materialize(vertices), materialize(edges), self.total_mass)

    def _appraise(self, state: DataFrame) -> tuple[DataFrame, Row]:
        """Find each vertex's `best` community and compute the partition's `quality`.

        The quality is modularity times the squared total mass, minus a per-level constant.
        """
        neighbors = state.selectExpr("id AS neighbor", "community AS option")
        candidates = (
            skew_safe_join(arcs(self.edges, "weight"), neighbors, "neighbor")
            .select("id", "option", "weight")
            .unionByName(state.selectExpr("id", "community AS option", "0L AS weight"))
            .groupBy("id", "option")
            .agg(F.expr("sum(weight) AS weight"))
        )
        masses = state.groupBy(F.expr("community AS option")).agg(
            F.expr("sum(mass) AS all_mass")
        )
        other_mass_sql = "all_mass - if(option = community, mass, 0)"
        score = F.lit(self.total_mass).cast("decimal(18)") * F.col("weight") - F.expr(
            f"CAST(mass AS DECIMAL(16)) * ({other_mass_sql})"
        )
        best_moves = (
            skew_safe_join(skew_safe_join(candidates, masses, "option"), state, "id")
            .withColumn("worth", score)
            .groupBy("id", "mass", "community")
            .agg(
                F.expr("max(struct(worth, option = community, option)) AS top"),
                F.expr("max(worth) FILTER (WHERE option = community) AS worth"),
            )
            .selectExpr("*", "top.option AS best")
        )
        return measure(
            best_moves,
            quality="sum(worth)",
            movers="count_if(best <> community)",
            keenest="max_by(id, struct(top.worth - worth, id))",
        )


@stores_only_result
def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return `id, community` for a partition with high modularity and connected communities.

    At each level, vertices move to better communities, which then become the vertices of the next
    level. This repeats until no merge of two communities improves modularity.
    """
    edges = materialize(edges.selectExpr("src", "dst", "1L AS weight"))
    vertices, totals = measure(
        degrees(edges).toDF("id", "mass"), mass="coalesce(sum(mass), 0)"
    )
    level = _Level(vertices, edges, totals.mass)
    states = []
    while (state := level.moved()) is not None:
        states.append(state)
        level = level.merged(state)

    labels = level.vertices.selectExpr("id", "id AS label")
    for state in reversed(states):
        labeled = skew_safe_join(state, labels.toDF("community", "label"), "community")
        labels = materialize(labeled.select("id", "label"))
    # A move can disconnect a community; splitting it into components can only increase modularity.
    internal_edges = join_both_ends(edges, labels, "id", ENDPOINT_TEMPLATES).where(
        "src_label = dst_label"
    )
    return label_all_vertices(vertices.select("id"), internal_edges).toDF(
        "id", "community"
    )
