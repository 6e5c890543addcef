"""Row-level predicates. Status comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from poolbuy.functions.times import instant


def is_live(status_col: str = "status") -> Column:
    """Return whether an order counts toward its group buy, i.e. is not cancelled. Null and unknown statuses count."""
    return expr(f"{status_col} IS DISTINCT FROM 'cancelled'")


def is_sent() -> Column:
    """Return whether a fulfillment's status is shipped or delivered."""
    return expr("status IN ('shipped', 'delivered')")


def is_running(timestamp: Column) -> Column:
    """Return whether ``timestamp`` falls in the group buy's half-open interval ``[start_at, end_at)``."""
    return (col("start_at") <= timestamp) & (timestamp < col("end_at"))


def has_ended(as_of: datetime) -> Column:
    """Return whether a group buy's ``end_at`` is at or before ``as_of``, regardless of its status."""
    return col("end_at") <= instant(as_of)


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def first_that_applies(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    return coalesce(
        *(when(condition, label) for label, condition in cases.items()), lit(otherwise)
    )
