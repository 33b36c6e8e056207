"""Item-based recommendation over `HistoryBlocks`, without creating a row per score contribution."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.kernels import votes as kernel
from reelmine.operators.prediction.als_training import TrainingSet
from reelmine.operators.prediction.correlation import MOVIE_PAIR, correlations
from reelmine.operators.prediction.history_blocks import HistoryBlocks
from reelmine.plans.blocks import Blocks
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize_bucketed


def top_item_weights(
    histories: HistoryBlocks, limit: int, min_common: int
) -> DataFrame:
    """Return positive item-item weights with at least `min_common` common raters.

    The result is a superset of each movie's top `limit` weights.
    """
    find_neighbors = partial(kernel.closest_in_tile, limit=limit, min_common=min_common)
    popular_movie_weights = (
        correlations(histories.hit_moments(), *MOVIE_PAIR)
        .where(f"weight > 0 AND common_raters >= {min_common}")
        .selectExpr("stack(2, movie_a, movie_b, movie_b, movie_a)", "weight")
    )
    schema = "movie_id bigint, neighbor_id bigint, weight double"
    return histories.in_tiles(find_neighbors, schema).union(popular_movie_weights)


def select_user_histories(
    histories: HistoryBlocks, ratings: TrainingSet, users: DataFrame
) -> Blocks:
    """Filter the histories to `users` and materialize them, preserving their block addresses."""
    matched_users = skew_safe_join(
        ratings.members("user"), users, "user_id", "left_semi"
    )
    requests = matched_users.selectExpr("user_block AS target", "user_id")
    filtered = histories.blocks.deliver(
        requests, kernel.keep_users, "block int, packed binary"
    )
    block_count = histories.blocks.count
    return Blocks(materialize_bucketed(filtered, "block", block_count), block_count)


def top_scored_movies(
    user_blocks: Blocks, neighbors: DataFrame, limit: int
) -> DataFrame:
    """Return each user's top `limit` movies as `user_id, place, movie_id, score`.

    A movie's `neighbors` are sent only once to each user block that needs them.
    """
    neighbor_lists = neighbors.selectExpr(
        "movie_id",
        "neighbors.neighbor_id AS neighbor_ids",
        "CAST(neighbors.units AS array<int>) AS units",
    )
    requests = user_blocks.rows.mapInArrow(
        kernel.rated_movies, "target int, movie_id bigint"
    )
    # Hint a sort-merge join: Spark cannot estimate the unpacked rows and might broadcast them.
    messages = skew_safe_join(requests, neighbor_lists.hint("merge"), "movie_id")
    score_movies = partial(kernel.best_voted, limit=limit)
    return user_blocks.deliver(
        messages, score_movies, from_arrow_schema(kernel.RECOMMENDATION_SCHEMA)
    )
