"""Column expressions for monetary amounts and quantities. Amounts use decimal types end to end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, try_divide, when, zeroifnull


def money(amount: Column) -> Column:
    """Cast a computed amount to the decimal type used for reporting."""
    return amount.cast("decimal(18,2)")


def order_amount(quantity_col: str = "quantity") -> Column:
    """Return ``quantity_col`` times ``group_price``, or null if either is null."""
    return money(col(quantity_col) * col("group_price"))


def total(column: str | Column) -> Column:
    """Sum the non-null values of ``column``, returning 0 if there are none."""
    return zeroifnull(F.sum(column))


def progress_pct(quantity_col: str) -> Column:
    """Return ``quantity_col`` as an unrounded, uncapped percentage of ``target_qty``; null for a null or 0 target."""
    return try_divide(col(quantity_col) * 100.0, "target_qty")


def log_scale(value: Column) -> Column:
    """Return ``ln(1 + value)`` to scale values that span orders of magnitude; null for null or negative input."""
    return when(value >= 0, log1p(value))
