"""Jobs that compute mean ratings directly from raw files.

The input directory holds `ratings*.csv` and `tags*.csv` files, or the tables `rating_lines.parquet`
and `tag_lines.parquet`. Lines that cannot be parsed are written to `<output>_rejected`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.jobs.result import JobResult
from reelmine.operators import aggregates, parsing
from reelmine.plans.joins import union_all
from reelmine.plans.staging import materialize
from reelmine.sources import writers
from reelmine.sources.lines import read_folder_lines

_IS_TOTAL = "rejected IS NULL"


def movie_means(spark: SparkSession, input_folder: str, output: str) -> JobResult:
    """Write each movie's mean rating as `id,mean` lines, sorted by id ascending."""
    ratings = _read_rating_totals(spark, input_folder)
    means = aggregates.movie_means_from_totals(ratings.where(_IS_TOTAL))
    writers.write_csv(means.select("movie_id", "rating_avg"), output, ["movie_id"])
    return JobResult(means, [_write_rejected_lines(output, ratings)])


def tag_means(
    spark: SparkSession, input_folder: str, output: str, decode_tags: bool = False
) -> JobResult:
    """Write each tag's mean rating as CSV with header `tag,rating_avg`, sorted by tag descending.

    By default a tag is the raw third field with non-ASCII characters replaced. With `decode_tags`,
    CSV quoting is decoded and Unicode is preserved.
    """
    parse_tags = (
        parsing.parse_tag_lines if decode_tags else parsing.parse_plain_tag_lines
    )
    ratings = _read_rating_totals(spark, input_folder)
    tag_lines = parse_tags(read_folder_lines(spark, input_folder, "tag_lines"))
    tags = _aggregate_with_rejects(tag_lines, ["movie_id", "tag"], "count(*) AS uses")
    totals = aggregates.tag_totals(*(df.where(_IS_TOTAL) for df in (ratings, tags)))
    means = materialize(
        aggregates.tag_means_from_totals(totals).select("tag", "rating_avg")
    )
    writers.write_csv(means, output, [F.desc("tag")], header=means.columns)
    return JobResult(means, [_write_rejected_lines(output, ratings, tags)])


def _read_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_folder_lines(spark, folder, "rating_lines")
    parsed = parsing.parse_rating_lines(lines, check_user=False)
    return _aggregate_with_rejects(
        parsed, ["movie_id"], "sum(rating) AS rating_sum", "count(*) AS rating_count"
    )


def _aggregate_with_rejects(
    parsed: DataFrame, keys: list[str], *agg_exprs: str
) -> DataFrame:
    """Materialize per-key aggregates and individual `rejected` lines, so parsing runs only once."""
    line_expr = "struct(file_name, outcome, raw_line, monotonically_increasing_id())"
    flagged = parsed.withColumn(
        "rejected", F.expr(f"if({parsing.REJECTED}, {line_expr}, NULL)")
    )
    return materialize(flagged.groupBy(*keys, "rejected").agg(*map(F.expr, agg_exprs)))


def _write_rejected_lines(output: str, *aggregated_dfs: DataFrame) -> str:
    lines = union_all(
        df.where(f"NOT {_IS_TOTAL}").select("rejected.*") for df in aggregated_dfs
    )
    rejected = lines.select("file_name", "outcome", "raw_line")
    written = writers.write_parquet(rejected, f"{output.rstrip('/')}_rejected")
    return f"Unparsable lines: {written.count()}"
