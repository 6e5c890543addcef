"""Group buy performance reports: daily progress, target-reaching orders and competing offers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, min_by

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import instant, is_live, is_running, progress_pct, total
from poolbuy.operators.intervals import overlap_summary
from poolbuy.operators.ordered import with_window_measures, sum_before
from poolbuy.schema import GROUPBUY, ORDER


def daily_progress(db: Database, as_of: datetime) -> DataFrame:
    """Compute each group buy's daily and cumulative quantity for every day it ran before ``as_of``."""
    periods = (
        db.rows(
            GROUPBUY, "target_qty", "start_at", "end_at", where="end_at IS NOT NULL"
        )
        .withColumn("end_at", least("end_at", instant(as_of)))
        .filter("start_at < end_at")
    )
    orders = (
        facts.get_non_cancelled_orders(db, "groupbuy_id", "quantity", "ordered_at")
        .join(periods, "groupbuy_id")
        .filter(is_running(col("ordered_at")))
        .selectExpr(
            "groupbuy_id", "target_qty", "date(ordered_at) AS progress_date", "quantity"
        )
    )
    date_spine = periods.selectExpr(
        "groupbuy_id",
        "target_qty",
        "explode(sequence(date(start_at), date(end_at - INTERVAL 1 MICROSECOND))) AS progress_date",
        "0 AS quantity",
    )
    # Each window partition has one row per day, regardless of the group buy's order count.
    cumulative_window = Window.partitionBy("groupbuy_id").orderBy("progress_date")
    return (
        orders.unionByName(date_spine)
        .groupBy("groupbuy_id", "target_qty", "progress_date")
        .agg(total("quantity").alias("day_qty"))
        .withColumn("cumulative_qty", F.sum("day_qty").over(cumulative_window))
        .withColumn("progress_pct", progress_pct("cumulative_qty"))
        .drop("target_qty")
    )


def tipping_orders(db: Database) -> DataFrame:
    """Return the order that first took each group buy to its target, even if the total later fell below it."""
    is_eligible = is_live() & expr("quantity IS NOT NULL AND ordered_at IS NOT NULL")
    orders = db.rows(
        ORDER, "groupbuy_id", "quantity", "ordered_at", where=is_eligible
    ).join(db.rows(GROUPBUY, "target_qty", where="target_qty > 0"), "groupbuy_id")
    running_totals = with_window_measures(
        orders,
        ["groupbuy_id"],
        ["ordered_at", "order_id"],
        orders_before=sum_before(lit(1)),
        qty_before=sum_before(col("quantity")),
    )
    order_details = expr(
        "struct(order_id, ordered_at AS reached_at, orders_before + 1 AS orders_needed,"
        " qty_before + quantity AS reached_qty)"
    )
    return (
        running_totals.filter(
            "qty_before < target_qty AND qty_before + quantity >= target_qty"
        )
        .groupBy("groupbuy_id")
        .agg(min_by(order_details, "orders_before").alias("first_crossing"))
        .select("groupbuy_id", "first_crossing.*")
    )


def summarize_competing_groupbuys(db: Database) -> DataFrame:
    """For each group buy, return the count and lowest price of overlapping group buys for the same product."""
    eligible_groupbuys = db.rows(
        GROUPBUY, where=is_live() & expr("product_id IS NOT NULL AND start_at < end_at")
    )
    return overlap_summary(
        eligible_groupbuys,
        key="groupbuy_id",
        by="product_id",
        start="start_at",
        end="end_at",
        value="group_price",
    ).selectExpr(
        "groupbuy_id",
        "product_id",
        "group_price",
        "overlap_count AS rival_count",
        "least_overlapping AS best_rival_price",
        "(least_overlapping < group_price) IS TRUE AS is_undercut",
    )
