"""Arithmetic on timezone-naive timestamps, independent of the session time zone and DST transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

SECONDS_PER_DAY = 86_400


def instant(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal to compare with table columns. ``F.lit`` would apply the local time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"The tables' times have no zone, but {timestamp} has one.")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_of(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the first day of its month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact seconds from ``start_col`` to ``end_col``, negative if the end is earlier."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)")


def days_between(start_col: str, end_col: str) -> Column:
    """Return the fractional days from ``start_col`` to ``end_col``, negative if the end is earlier."""
    return seconds_between(start_col, end_col).cast("double") / SECONDS_PER_DAY
