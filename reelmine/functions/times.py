"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def utc_week_start(timestamp: str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))
