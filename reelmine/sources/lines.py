"""Readers for raw, unparsed lines stored in text files or Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine import filesystem
from reelmine.plans.staging import materialize
from reelmine.sources.tables import SCHEMAS, read_table, table_path

# Glob patterns for the raw files to read when a lines table is missing from the input folder.
RAW_FILES = {"rating_lines": "ratings*.csv*", "tag_lines": "tags*.csv*"}


def read_folder_lines(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read `file_name, raw_line` from a lines table, falling back to the raw files."""
    if filesystem.exists(spark, table_path(input_dir, table_name)):
        return read_table(spark, input_dir, table_name).select("file_name", "raw_line")
    return _read_text(spark, f"{input_dir}/{RAW_FILES[table_name]}").select(
        "file_name", "raw_line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id, file_name, line_no, raw_line` from a `.parquet` table or from text files.

    Large text files are split into blocks and read in parallel, so `line_no` is the position
    within the block plus the line count of all preceding blocks. `line_id` is `line_no` plus a
    hash of the file path, so it is deterministic and distinct across files, even in separate reads.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["rating_lines"]).parquet(path)
    raw_lines = _read_text(spark, path)
    lines = materialize(
        raw_lines.withColumn("line_id", F.monotonically_increasing_id())
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.expr("count(*) AS line_count"), F.expr("max(line_id) AS last_id"))
        .selectExpr(
            "*",
            "sum(line_count) OVER (PARTITION BY file_name ORDER BY block) AS last_no",
        )
    )
    line_no_expr = "last_no - (last_id - line_id)"
    return lines.join(block_offsets, ["file_name", "block"]).selectExpr(
        f"shiftrightunsigned(xxhash64(file_name), 2) + {line_no_expr} AS line_id",
        "file_name",
        f"{line_no_expr} AS line_no",
        "raw_line",
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS raw_line",
    )
