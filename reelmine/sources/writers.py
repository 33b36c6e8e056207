"""Writers for job outputs. Each output is a directory of part files, ordered by file name.

A write overwrites the output of a previous run, but never data written by anything else.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelmine import filesystem
from reelmine.plans.ordering import with_running_totals
from reelmine.plans.staging import empty_table, measure
from reelmine.sources import layouts

# Line format for a scored pair, by score type.
PAIR_FORMATS = {"similarity": "%d, %d, %s", "betweenness": "(%d,%d,%s)"}

_OUTPUT_MARKER = "_REELMINE_OUTPUT"
_CLAIM_SUFFIX = ".reelmine-claim"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Maximum characters per part file in reports with very long lines; may be exceeded by one piece.
_FILE_CHARS = 1 << 27


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and return a DataFrame that reads the written files.

    Spark clears the target directory before computing the rows, so they must not come from `path`.
    """
    if filesystem.contains_any_file(rows.sparkSession, path, rows.inputFiles()):
        raise ValueError(f"{path} cannot be replaced by a table that is read from it")
    with _safe_overwrite(rows, path) as writer:
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    header: Sequence[str] | None = None,
) -> None:
    """Write sorted UTF-8 CSV with embedded quotes doubled and an optional `header` in each file.

    Whitespace is preserved. Nulls become empty fields and empty strings become a pair of quotes.
    """
    sorted_df = rows.orderBy(*order_by)
    with _safe_overwrite(
        sorted_df.toDF(*header) if header else sorted_df, path
    ) as writer:
        writer.csv(
            path,
            header=bool(header),
            escape='"',
            charToEscapeQuoteEscaping='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def write_scored_pairs(pairs: DataFrame, path: str, style: str) -> None:
    """Write two ID columns and a score in one of the `PAIR_FORMATS`, sorted ascending by pair."""
    left_col, right_col, score_col = pairs.columns
    line = F.format_string(PAIR_FORMATS[style], left_col, right_col, score_col)
    with _safe_overwrite(
        pairs.orderBy(left_col, right_col).select(line), path
    ) as writer:
        writer.text(path)


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write the `items` arrays as one line per itemset size, with a blank line between sizes."""
    write_lines(layouts.itemset_lines(itemsets), path, spaced=True)


def write_communities(labels: DataFrame, path: str) -> None:
    """Write `id, community` labels as one line of members per community."""
    write_lines(layouts.community_lines(labels), path)


def write_lines(lines: DataFrame, path: str, spaced: bool = False) -> None:
    """Write the pieces of a `layouts` report so that the concatenated part files form whole lines.

    If `spaced` is set, a blank line is inserted before every `line_key` above 1.

    Spark uses a single line separator per write. Non-final pieces of a line are therefore written
    separately with `layouts.JOINT` as the separator, each to its own part file numbered by
    position. Both writes are committed together.
    """
    prefix_expr = "if(piece_no = 0 AND line_key > 1, '\\n', '')" if spaced else "''"
    sort_cols = ["line_key", "piece_no"]
    pieces = lines.withColumn("piece", F.expr(f"concat({prefix_expr}, piece)"))
    if lines.where("continues").isEmpty():
        with _safe_overwrite(
            pieces.orderBy(*sort_cols).select("piece"), path
        ) as writer:
            writer.text(path)
        return
    totals = with_running_totals(
        pieces, sort_cols, {"cuts": "int(continues)", "chars": "length(piece)"}
    )
    file_no = F.expr(f"int(chars DIV {_FILE_CHARS} + 2 * cuts - int(continues))")
    numbered_df, stats = measure(
        totals.withColumn("file_no", file_no), number="max(file_no)"
    )

    def partition_by_file(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionById(stats.number + 1, "file_no")
        return partitioned_df.sortWithinPartitions(*sort_cols).select("piece")

    with _staged_commit(lines.sparkSession, path) as staging_path:
        partition_by_file(numbered_df.where("NOT continues")).write.text(staging_path)
        partition_by_file(numbered_df.where("continues")).write.mode("append").text(
            staging_path, lineSep=layouts.JOINT
        )


@contextmanager
def _staged_commit(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory whose files replace the output once all writes succeed.

    Any previous output stays intact until then. As in Spark's own commit protocol, the files are
    then moved into place and `_SUCCESS` is written last.
    """
    _check_overwrite_allowed(spark, path)
    parent, slash, name = path.rstrip("/").rpartition("/")
    staging_dir = filesystem.UniqueDirectory(
        spark, parent if slash else ".", f".{name}.draft"
    )
    try:
        yield staging_dir.path
        # A partitioned write of an empty DataFrame leaves an empty directory.
        with _safe_overwrite(
            empty_table(spark, "piece string, part int"), path
        ) as writer:
            writer.option(_MARK_SUCCESS, "false").partitionBy("part").text(path)
            staging_dir.move_parts(path)
            filesystem.write_file(spark, f"{path}/_SUCCESS")
    finally:
        staging_dir.remove()


@contextmanager
def _safe_overwrite(rows: DataFrame, path: str) -> Iterator[DataFrameWriter]:
    """Yield an overwrite-mode writer for `path`, guarding against data loss from a mistyped path.

    A completed output contains a marker file. Overwriting deletes it, so a claim file next to the
    directory records ownership from the start of the write until the marker is restored.
    """
    spark = rows.sparkSession
    _check_overwrite_allowed(spark, path)
    filesystem.write_file(spark, _get_claim_path(path), b"writing\n")
    yield rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    filesystem.write_file(spark, f"{path}/{_OUTPUT_MARKER}")
    filesystem.write_file(spark, _get_claim_path(path))


def _check_overwrite_allowed(spark: SparkSession, path: str) -> None:
    has_marker = filesystem.is_file(spark, f"{path}/{_OUTPUT_MARKER}")
    is_claimed = filesystem.file_size(spark, _get_claim_path(path))
    if filesystem.has_data(spark, path) and not (has_marker or is_claimed):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")


def _get_claim_path(path: str) -> str:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}{_CLAIM_SUFFIX}"
