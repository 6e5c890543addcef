"""Column expressions shared across jobs, so that each business rule is defined once."""

from poolbuy.functions.amounts import (
    log_scale,
    money,
    order_amount,
    progress_pct,
    total,
)
from poolbuy.functions.rules import (
    any_null,
    first_that_applies,
    has_ended,
    is_live,
    is_running,
    is_sent,
)
from poolbuy.functions.times import days_between, instant, month_of, seconds_between

__all__ = [
    "any_null",
    "days_between",
    "first_that_applies",
    "has_ended",
    "instant",
    "is_live",
    "is_running",
    "is_sent",
    "log_scale",
    "money",
    "month_of",
    "order_amount",
    "progress_pct",
    "seconds_between",
    "total",
]
