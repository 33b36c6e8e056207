"""Field parsing for raw CSV lines and normalization of free-text tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first field of the standard header line.
HEADER_PREFIX = "userId"

# Patterns for valid id and rating fields, excluding surrounding spaces and tabs.
ID_PATTERN = r"[0-9]{1,18}"
RATING_PATTERN = r"-?[0-9]{1,18}(?:[.][0-9]+)?"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD = r'\A"([^"]*+(?:""[^"]*+)*+)"(?:,|\z)'


def split_line(line: Column | str, limit: int = -1) -> Column:
    """Drop one trailing carriage return and split on commas into at most `limit` fields."""
    return F.split(F.regexp_replace(line, r"\r\z", ""), ",", limit)


def trim_blanks(field: Column) -> Column:
    """Trim leading and trailing spaces and tabs, but no other whitespace."""
    return F.btrim(field, F.lit(" \t"))


def parse_id(field: Column | str) -> Column:
    """Parse the field as an id, returning null if it is invalid."""
    return _extract_full_match(field, ID_PATTERN).try_cast("bigint")


def parse_rating(field: Column | str) -> Column:
    """Parse the field as a rating, returning null if it is not a plain decimal number."""
    return _extract_full_match(field, RATING_PATTERN).try_cast("double")


def parse_first_csv_field(text: Column) -> Column:
    """Parse the first CSV field of `text`, returning null if its quoting is malformed."""
    unquoted = F.regexp_replace(F.regexp_extract(text, _QUOTED_FIELD, 1), '""', '"')
    return F.when(~text.startswith('"'), F.substring_index(text, ",", 1)).when(
        text.rlike(_QUOTED_FIELD), unquoted
    )


def replace_non_ascii(text: Column | str) -> Column:
    """Replace each non-ASCII code point with a single question mark."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "?")


def normalize_tag(tag: Column | str) -> Column:
    """Lowercase and trim a tag, collapsing runs of whitespace to single spaces."""
    return F.lower(F.trim(F.regexp_replace(tag, r"[ \t\r\n]+", " ")))


def _extract_full_match(field: Column | str, pattern: str) -> Column:
    return F.regexp_extract(field, rf"\A[ \t]*({pattern})[ \t]*\z", 1)
