"""Shared query inputs, loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.graph.components import ComponentGraph
from reelmine.operators.graph.corating import all_users, corating_graph
from reelmine.operators.itemsets.baskets import basket_entries
from reelmine.operators.prediction.holdout import Holdout, split_holdout
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.operators.similarity.overlap import movie_audiences
from reelmine.sources.tables import read_table


def ratings_and_tags(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the rating history and movie tags tables."""
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "movie_tags"
    )


def user_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket entries with users as baskets and their rated movies as items."""
    return basket_entries(read_table(spark, data_dir, "ratings"), "user")


def holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Split the current ratings, holding out the test pairs."""
    return split_holdout(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "test_pairs"),
    )


def audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of users who rated each movie."""
    return movie_audiences(read_table(spark, data_dir, "ratings"))


def distinct_audiences(spark: SparkSession, data_dir: str) -> DistinctSets:
    """Return `audiences` with identical sets deduplicated."""
    return DistinctSets.of(audiences(spark, data_dir))


def club_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all film-club members."""
    return all_users(read_table(spark, data_dir, "club_ratings"))


def club_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between club members who have rated at least three of the same movies."""
    return corating_graph(read_table(spark, data_dir, "club_ratings"))


def club_graph(spark: SparkSession, data_dir: str) -> ComponentGraph:
    """Build the graph of `club_edges`, labeled by connected component."""
    return ComponentGraph.of(club_edges(spark, data_dir))


def cinema_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return all cinema subscribers and the edges between those who share at least three movies."""
    ratings = read_table(spark, data_dir, "cinema_ratings")
    return all_users(ratings), corating_graph(ratings)
