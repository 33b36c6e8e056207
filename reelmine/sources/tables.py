"""The rating service's Parquet tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_line string"

SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "club_ratings": _RATINGS_SCHEMA,
    "cinema_ratings": _RATINGS_SCHEMA,
    "test_pairs": "user_id bigint, movie_id bigint",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at timestamp",
    "rating_feed": f"event_id bigint, {_RATINGS_SCHEMA}, received_at timestamp",
    "rating_lines": _LINES_SCHEMA,
    "tag_lines": _LINES_SCHEMA,
    "pair_lines": _LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
