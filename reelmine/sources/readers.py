"""Readers for job inputs stored as Parquet or as CSV with a header row.

CSV columns are mapped by position. The first line of each file is treated as its header, repeats
of the standard header are dropped, and a malformed number fails the job.
Use `reelmine.operators.parsing` for permissive parsing.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import HEADER_PREFIX, replace_non_ascii
from reelmine.sources.tables import SCHEMAS

_IS_HEADER = f"trim(userId) <=> '{HEADER_PREFIX}'"
# A cast alone would also accept Java literals such as 4f and 0x1p2.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Read fields as strings to distinguish repeated headers from malformed numbers.
_PAIR_FIELDS = "userId string, movieId string"
_RATING_FIELDS = f"{_PAIR_FIELDS}, rating string, timestamp string"
_TAG_FIELDS = f"{_PAIR_FIELDS}, tag string"


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read `user_id, movie_id, rating, rated_at`. CSV timestamps are optional epoch seconds."""
    if _is_parquet(spark, path):
        return _read_parquet(spark, path, SCHEMAS["ratings"], optional={"rated_at"})
    epoch_seconds = F.when(F.trim("timestamp") != "", _parse_number("timestamp"))
    return _read_csv(spark, path, _RATING_FIELDS).select(
        *_ids(),
        _parse_number("rating", "double").alias("rating"),
        F.timestamp_seconds(epoch_seconds).alias("rated_at"),
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read `user_id, movie_id` from test pairs or ratings, ignoring any extra columns."""
    if _is_parquet(spark, path):
        return _read_parquet(spark, path, SCHEMAS["test_pairs"])
    return _read_csv(spark, path, _PAIR_FIELDS).select(*_ids())


def read_tags(
    spark: SparkSession, path: str, quoted: bool = True, ascii_fold: bool = False
) -> DataFrame:
    """Read `movie_id, tag`.

    With `quoted=False`, CSV quotes are treated as literal characters, so a tag ends at its first
    comma. With `ascii_fold=True`, each non-ASCII character is replaced with a question mark.
    """
    if _is_parquet(spark, path):
        tags = _read_parquet(spark, path, "movie_id bigint, tag string")
    else:
        raw_df = _read_csv(spark, path, _TAG_FIELDS, quote='"' if quoted else "")
        tags = raw_df.select(_parse_number("movieId").alias("movie_id"), "tag").fillna(
            "", "tag"
        )
    return tags.withColumn("tag", replace_non_ascii("tag")) if ascii_fold else tags


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table with a header written by `writers.write_csv`, preserving values exactly."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep="\n",
        # Spark maps an unquoted empty field to `nullValue`, then `nullValue` to null. With the
        # default (an empty string), quoted empty fields would also become null.
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(name.endswith(".parquet") for name in spark.read.text(path).inputFiles())


def _read_parquet(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet and fail on missing required columns, which Spark would fill with nulls."""
    df = spark.read.schema(schema).parquet(path)
    if missing := set(df.columns).difference(
        spark.read.parquet(path).columns, optional
    ):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return df


def _read_csv(
    spark: SparkSession, path: str, schema: str, quote: str = '"'
) -> DataFrame:
    raw_df = spark.read.csv(path, schema=schema, header=True, quote=quote, escape='"')
    return raw_df.where(f"NOT {_IS_HEADER}")


def _ids() -> list[Column]:
    return [
        _parse_number("userId").alias("user_id"),
        _parse_number("movieId").alias("movie_id"),
    ]


def _parse_number(field: str, sql_type: str = "bigint") -> Column:
    """Parse a finite number, failing the job on invalid input.

    Header rows are exempt because Spark may evaluate this expression before filtering them out.
    """
    cast_expr = f"try_cast({field} AS {sql_type})"
    is_decimal = (
        f"{field} RLIKE r'{_DECIMAL_PATTERN}'" if sql_type == "double" else "true"
    )
    is_valid = f"{is_decimal} AND abs(double({cast_expr})) < double('Infinity') OR {_IS_HEADER}"
    error_expr = (
        f"raise_error(concat('unparsable {field}: ', coalesce({field}, 'nothing')))"
    )
    return F.expr(f"if({is_valid}, {cast_expr}, {error_expr})")
