"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(col_name: str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to a timestamp, rounded down; negative before 1970."""
    period_micros = to_microseconds(period)
    return expr(
        f"(unix_micros({col_name}) - pmod(unix_micros({col_name}), {period_micros})) div {period_micros}"
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(period_number(col_name, timedelta(days=1)).cast("int"))
