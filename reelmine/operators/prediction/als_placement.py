"""Locality-aware block assignment that co-locates users with the movies they rate.

A factor vector is sent to every block that holds one of its ratings. With many hash-partitioned
blocks, that approaches one vector per rating. When users mostly rate within a cluster (a "circle"),
such as a market or a genre, and each cluster is in one block, one vector serves all those ratings.

Clustering affects only where an entity is solved. A cluster that exceeds one block is hashed across
as many as it needs, so data without clusters stays as balanced as under hash partitioning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_bucket
from reelmine.kernels import circles as kernel
from reelmine.plans.blocks import Blocks, block_address
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.ordering import with_running_totals
from reelmine.plans.staging import empty_table, materialize, measure, stores_only_result

MESSAGE_SCHEMA = "target int, source int, factors binary, sums binary"

_ASSIGNMENT_SCHEMA = "kind string, entity_id bigint, home int"
_LABEL_SCHEMA = "entity_id bigint, rating_count bigint, label bigint"
_PLACED_SCHEMA = (
    "user_id bigint, user_split boolean, user_block int, "
    "movie_id bigint, movie_split boolean, movie_block int, rating double"
)


def default_block_address(spark: SparkSession, blocks: int, key: str) -> Column:
    """Return an entity's hash-based block address, which applies unless it is reassigned."""
    return block_address(spark, blocks, hash_bucket(blocks, key))


def assign_blocks_by_cluster(sides: dict[str, Blocks]) -> DataFrame:
    """Cluster hash-partitioned entities and return materialized `kind, entity_id, home` rows."""
    users, movies = sides["user"], sides["movie"]
    empty_messages = empty_table(users.rows.sparkSession, MESSAGE_SCHEMA)
    to_users = movies.deliver(empty_messages, kernel.first_labels, MESSAGE_SCHEMA)
    for side in (users, movies):
        to_users = side.deliver(to_users, kernel.next_labels, MESSAGE_SCHEMA)
    to_movies = users.deliver(to_users, kernel.next_labels, MESSAGE_SCHEMA)
    labeled = union_all(
        side.deliver(messages, kernel.final_labels, _LABEL_SCHEMA).withColumn(
            "kind", F.lit(kind)
        )
        for kind, side, messages in (
            ("user", users, to_users),
            ("movie", movies, to_movies),
        )
    )
    return _assign_balanced_blocks(labeled, users.count)


def apply_block_assignments(
    df: DataFrame, assignments: DataFrame, kind: str, key: str, block_col: str
) -> DataFrame:
    """Overwrite the hash-based `block_col` for rows whose `key` matches a reassigned entity."""
    reassigned = assignments.where(f"kind = '{kind}'").selectExpr(
        f"entity_id AS {key}", "home"
    )
    joined = skew_safe_join(df, reassigned, key, "left")
    return joined.withColumn(block_col, F.coalesce("home", block_col)).drop("home")


def reassign_ratings(
    sides: dict[str, Blocks], assignments: DataFrame | None = None
) -> DataFrame:
    """Unpack unsplit users' ratings in their current blocks, with new user and movie blocks."""
    return sides["user"].deliver(
        build_assignment_messages(sides, assignments),
        kernel.list_ratings,
        _PLACED_SCHEMA,
    )


def build_assignment_messages(
    sides: dict[str, Blocks], assignments: DataFrame | None = None
) -> DataFrame:
    """Build the messages that user blocks need to unpack their ratings.

    Without `assignments`, every entity keeps its current block.
    """
    assignments = assignments or empty_table(
        sides["user"].rows.sparkSession, _ASSIGNMENT_SCHEMA
    )

    def build_messages(kind: str, kernel_fn) -> DataFrame:
        target = default_block_address(
            assignments.sparkSession, sides[kind].count, "entity_id"
        )
        reassigned = assignments.where(f"kind = '{kind}'").select(
            "entity_id", "home", target.alias("target")
        )
        return sides[kind].deliver(reassigned, kernel_fn, MESSAGE_SCHEMA)

    return build_messages("movie", kernel.send_homes).union(
        build_messages("user", kernel.keep_homes)
    )


@stores_only_result
def _assign_balanced_blocks(labeled: DataFrame, blocks: int) -> DataFrame:
    """Range-partition clusters into balanced blocks by cumulative rating count, in hash order."""
    labeled, totals = measure(labeled, length="coalesce(sum(rating_count), 1)")
    cluster_sizes = labeled.groupBy("label").agg(F.expr("sum(rating_count) AS length"))
    hashed = materialize(cluster_sizes.withColumn("lot", F.xxhash64("label")))
    ranges = materialize(
        with_running_totals(hashed, ["lot", "label"], {"stop": "length"})
    )
    offset_expr = "stop - 1 - pmod(xxhash64('place', entity_id), length)"
    block_index = F.expr(f"({offset_expr}) * {blocks} DIV {totals.length}")
    address = block_address(labeled.sparkSession, blocks, block_index)
    return skew_safe_join(labeled, ranges, "label").select(
        "kind", "entity_id", address.alias("home")
    )
