"""Ingestion of raw lines into a typed table, with a quarantine table for malformed lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmine import filesystem
from reelmine.operators import parsing

_LINE_KEY = ["file_name", "line_no"]

# Maps each file kind to its parser and the value columns of its typed table.
FILE_KINDS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "ratings": (parsing.parse_rating_lines, ["user_id", "movie_id", "rating"]),
    "tags": (parsing.parse_tag_lines, ["movie_id", "tag"]),
    "pairs": (parsing.parse_pair_lines, ["user_id", "movie_id"]),
}


@dataclass(frozen=True)
class IngestResult:
    """All accepted and quarantined rows ingested into a directory so far."""

    accepted: DataFrame
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Return `line_id, outcome` and the typed columns, which are null for quarantined lines."""
        value_cols = self.accepted.drop("line_id", *_LINE_KEY).columns
        return self.accepted.selectExpr(
            "line_id", "'ok' AS outcome", *value_cols
        ).unionByName(
            self.quarantine.select("line_id", "outcome"), allowMissingColumns=True
        )


def load_lines(lines: DataFrame, kind: str, folder: str) -> IngestResult:
    """Parse numbered lines and append them to the `accepted` and `quarantine` tables in `folder`.

    Lines are keyed by file name and line number, so reloading a file is idempotent.
    """
    parse, value_cols = FILE_KINDS[kind]
    parsed = parse(lines)
    accepted = parsed.where(parsing.ACCEPTED).select("line_id", *_LINE_KEY, *value_cols)
    rejected = parsed.where(parsing.REJECTED).select(
        "line_id", *_LINE_KEY, "outcome", "raw_line"
    )
    return IngestResult(
        _append_new(accepted, f"{folder}/accepted"),
        _append_new(rejected, f"{folder}/quarantine"),
    )


def _append_new(df: DataFrame, path: str) -> DataFrame:
    spark, schema = df.sparkSession, df.schema
    if filesystem.exists(spark, path):
        df = df.join(spark.read.schema(schema).parquet(path), _LINE_KEY, "left_anti")
    df.select(*schema.names).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
