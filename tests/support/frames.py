"""Helpers for creating small test DataFrames and reading output files."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_parts(output_dir: Path) -> str:
    """Return the concatenated text of a directory's part files, in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )
