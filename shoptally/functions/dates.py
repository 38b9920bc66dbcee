"""Date expressions. Timestamps are TIMESTAMP_NTZ, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: date) -> Column:
    """Return a TIMESTAMP_NTZ literal for a datetime, or for midnight at the start of a date."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def days_before(as_of: date | None, days: int) -> date:
    """Return the date `days` before `as_of`, which defaults to today."""
    return (as_of or date.today()) - timedelta(days=days)


def created_between(since: date | None = None, until: date | None = None) -> Column:
    """Test `since <= created_at < until`. Bounds are optional; nulls fail any bound that is set."""
    condition = (
        F.lit(True)
        if since is None
        else F.col("created_at") >= timestamp_ntz_lit(since)
    )
    return (
        condition
        if until is None
        else condition & (F.col("created_at") < timestamp_ntz_lit(until))
    )


def day_of(timestamp_column: str = "created_at") -> Column:
    """Return the date of a timestamp, aliased as `dia`."""
    return F.expr(f"date({timestamp_column}) AS dia")


def month_of(timestamp_column: str = "created_at") -> Column:
    """Truncate a timestamp to the first day of its month, aliased as `mes`."""
    return F.expr(f"trunc(date({timestamp_column}), 'month') AS mes")


def calendar_months_between(earlier: str, later: str) -> Column:
    """Return the number of calendar months from `earlier` to `later`."""
    return F.expr(
        f"(year({later}) - year({earlier})) * 12 + month({later}) - month({earlier})"
    )


def days_until(end_date: date, timestamp: Column) -> Column:
    """Return the number of days from the date of `timestamp` to `end_date`."""
    return F.datediff(timestamp_ntz_lit(end_date).cast("date"), timestamp.cast("date"))
