"""Calendar arithmetic on epoch seconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
WEEK = 7 * DAY
LAST_SECOND_OF_YEAR_9999 = 253_402_300_799


def nearest_week(ts: str = "ts") -> Column:
    """Round column ``ts`` to the nearest Sunday 00:00 UTC, in epoch seconds. Wednesday noon rounds up."""
    # The epoch starts on a Thursday, half a day after a Wednesday noon.
    since_wednesday_noon = f"pmod(pmod(`{ts}`, {WEEK}L) + {DAY // 2}, {WEEK}L)"
    return F.expr(f"try_add(`{ts}`, {WEEK // 2} - {since_wednesday_noon})")


def epoch_to_timestamp(ts: str = "ts") -> Column:
    """Convert epoch seconds in column ``ts`` to a timestamp, or null if before 1970 or after the year 9999."""
    return F.when(
        F.col(ts).between(0, LAST_SECOND_OF_YEAR_9999), F.timestamp_seconds(ts)
    )


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(cast(floor(unix_seconds(`{timestamp_column}`) / {DAY}) AS int))"
    )
