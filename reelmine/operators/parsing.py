"""Permissive parsers for the `raw_line` column of rating, tag and test-pair files.

Each parser preserves the input columns, drops header lines and adds an `outcome`: `ok`, or the
line's first validation error. The parsed columns are null unless the outcome is `ok`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions import text
from reelmine.operators.history import PAIR_KEY

ACCEPTED = "outcome = 'ok'"
REJECTED = "outcome <> 'ok'"


def parse_rating_lines(lines: DataFrame, check_user: bool = True) -> DataFrame:
    """Parse `user_id, movie_id, rating`; error outcomes are `short`, `bad_id` and `bad_rating`.

    If `check_user` is false, the user id is neither parsed nor validated.
    """
    columns = {
        "movie_id": text.parse_id(_field(1)),
        "rating": text.parse_rating(_field(2)),
    }
    if check_user:
        columns = {"user_id": text.parse_id(_field(0)), **columns}
    error_rules = {
        "short": "size(fields) < 3",
        "bad_id": " OR ".join(
            f"{name} IS NULL" for name in PAIR_KEY if name in columns
        ),
        "bad_rating": "rating IS NULL",
    }
    return _drop_headers(_parse(lines, columns, error_rules))


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two fields as `user_id, movie_id`; errors are `short` and `bad_id`."""
    columns = {
        "user_id": text.parse_id(_field(0)),
        "movie_id": text.parse_id(_field(1)),
    }
    error_rules = {
        "short": "size(fields) < 2",
        "bad_id": "user_id IS NULL OR movie_id IS NULL",
    }
    return _drop_headers(_parse(lines, columns, error_rules))


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Parse `movie_id, tag`, decoding CSV quotes; errors are `short`, `bad_id` and `bad_quote`."""
    columns = {
        "movie_id": text.parse_id(_field(1)),
        "tag": text.parse_first_csv_field(_field(2)),
    }
    error_rules = {
        "short": "size(fields) < 3",
        "bad_id": "movie_id IS NULL",
        "bad_quote": "tag IS NULL",
    }
    records = lines.where(~F.col("raw_line").startswith(f"{text.HEADER_PREFIX},"))
    return _parse(records, columns, error_rules, field_limit=3).drop("fields")


def parse_plain_tag_lines(lines: DataFrame) -> DataFrame:
    """Parse `movie_id, tag`, reading the raw tag up to the next comma and making it ASCII-only."""
    columns = {
        "movie_id": text.parse_id(_field(1)),
        "tag": text.replace_non_ascii(_field(2)),
    }
    error_rules = {"short": "size(fields) < 3", "bad_id": "movie_id IS NULL"}
    return _drop_headers(_parse(lines, columns, error_rules))


def check_listed_pairs(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate the listed pairs into `user_id, movie_id, times_listed, in_ratings`."""
    counts = pairs.groupBy(*PAIR_KEY).agg(F.expr("count(*) AS times_listed"))
    rated_pairs = (
        ratings.select(*PAIR_KEY).distinct().withColumn("in_ratings", F.lit(True))
    )
    return counts.join(rated_pairs, PAIR_KEY, "left").fillna(False, "in_ratings")


def _field(index: int) -> Column:
    return F.expr(f"get(fields, {index})")


def _parse(
    lines: DataFrame,
    columns: dict[str, Column],
    error_rules: dict[str, str],
    field_limit: int = -1,
) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN '{error}'" for error, condition in error_rules.items()
    )
    tokenized = _with_columns_evaluated_once(
        lines, {"fields": text.split_line("raw_line", field_limit)}
    )
    return (
        _with_columns_evaluated_once(tokenized, columns)
        .withColumn("outcome", F.expr(f"CASE {cases} ELSE 'ok' END"))
        .withColumns(
            {name: F.expr(f"if({ACCEPTED}, {name}, NULL)") for name in columns}
        )
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns via a generator; a projection would be re-evaluated for each use in a filter."""
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(record)))


def _drop_headers(parsed: DataFrame) -> DataFrame:
    is_header = (text.trim_blanks(_field(0)) == text.HEADER_PREFIX) & F.expr(REJECTED)
    return parsed.where(~is_header).drop("fields")
