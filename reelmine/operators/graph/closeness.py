"""Closeness centrality, estimated from a sample of roots (Eppstein and Wang, 2004).

Runs a multi-source BFS in which each vertex holds a bitset with one bit per root in its component.
Edges stay in the blocks of a `BlockGraph`, where the bitsets are ORed. Each level therefore takes
one shuffle, which sends a vertex's bitset once per destination block rather than once per edge.
"""

import logging
import math
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.kernels import reach as kernel
from reelmine.kernels.reach import MessageKind
from reelmine.operators.graph.blocks import BlockGraph
from reelmine.operators.graph.components import label_all_vertices, with_component_size
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import (
    empty_table,
    materialize,
    measure,
    release,
    stores_only_result,
)

log = logging.getLogger(__name__)

_MESSAGE_SCHEMA = from_arrow_schema(kernel.MESSAGE_SCHEMA)
_TOTAL_SCHEMA = "id bigint, total bigint"


@stores_only_result
def mean_distances(
    vertices: DataFrame, edges: DataFrame, roots: int = 960
) -> DataFrame:
    """Return `id, component, component_size, mean_distance`; isolated vertices have a null mean.

    Distances are averaged over a deterministic sample of `roots` vertices in the same component.
    The mean is exact for components up to that size, and typically within 1 to 2% for larger ones.
    """
    edges = materialize(edges.select("src", "dst"))
    labels = materialize(with_component_size(label_all_vertices(vertices, edges)))
    sampled_roots = top_per_group(
        labels, ["component"], [F.xxhash64("id"), "id"], roots
    )
    totals = _total_distances(edges, sampled_roots, math.ceil(roots / 64))
    other_root_count_sql = f"least(component_size, {roots}) - int(place IS NOT NULL)"
    return (
        labels.join(totals, "id", "left")
        .join(sampled_roots.select("id", "place"), "id", "left")
        .selectExpr(
            *labels.columns,
            f"try_divide(total, {other_root_count_sql}) AS mean_distance",
        )
    )


@stores_only_result
def _total_distances(edges: DataFrame, roots: DataFrame, words: int) -> DataFrame:
    """Sum each vertex's distances to the `id, place` roots as `id, total`, omitting zero totals."""
    if edges.isEmpty():
        return empty_table(edges.sparkSession, _TOTAL_SCHEMA)
    graph = BlockGraph.of(edges)

    def initialize_messages(block_roots: pa.Table) -> pa.Table:
        return kernel.build_initial_messages(block_roots, words)

    roots_with_blocks = graph.homes.join(roots.select("id", "place"), "id")
    messages = roots_with_blocks.groupBy("block").applyInArrow(
        initialize_messages, _MESSAGE_SCHEMA
    )
    for depth in count():
        step_fn = partial(kernel.advance, words=words, depth=depth)
        next_messages, stats = measure(
            graph.blocks.deliver(messages, step_fn, _MESSAGE_SCHEMA),
            offers=f"count_if(kind IN ({MessageKind.OFFERED}, {MessageKind.MIRRORED}))",
        )
        release(messages)
        messages = next_messages
        log.info("%d messages lead on from depth %d", stats.offers, depth)
        if not stats.offers:
            totals = messages.where(f"kind = {MessageKind.TOTAL}")
            return totals.mapInArrow(kernel.list_totals, _TOTAL_SCHEMA)
