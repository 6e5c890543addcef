"""Fulfillment reports: stock allocation, shipping backlog and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, lit

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import days_between, is_sent
from poolbuy.operators.ordered import group_sum, with_window_measures, sum_before
from poolbuy.schema import FULFILLMENT, GROUPBUY, ORDER, PRODUCT, SUPPLIER


def stock_allocation(db: Database) -> DataFrame:
    """Allocate each product's stock to open orders on a FIFO basis across active group buys."""
    open_order_filter = "status IN ('pending', 'confirmed') AND quantity > 0"
    active_groupbuys = db.rows(GROUPBUY, "product_id", where="status = 'active'")
    open_orders = (
        db.rows(ORDER, "groupbuy_id", "quantity", "ordered_at", where=open_order_filter)
        .join(
            active_groupbuys.join(db.rows(PRODUCT, "stock_qty"), "product_id"),
            "groupbuy_id",
        )
        .withColumn("is_undated", isnull("ordered_at"))
    )
    running_totals = with_window_measures(
        open_orders,
        ["product_id"],
        ["is_undated", "ordered_at", "order_id"],
        qty_ahead=sum_before(col("quantity")),
    )
    return running_totals.selectExpr(
        "order_id",
        "product_id",
        "groupbuy_id",
        "quantity",
        "int(least(quantity, greatest(coalesce(stock_qty, 0) - qty_ahead, 0))) AS allocated_qty",
    ).withColumn("short_qty", expr("quantity - allocated_qty"))


def dispatch_list(db: Database) -> DataFrame:
    """Aggregate the confirmed, unshipped orders of closed group buys by product."""
    shipped_order_ids = db[FULFILLMENT].filter(is_sent()).select("order_id").distinct()
    groupbuy_totals = (
        db.rows(
            ORDER,
            "groupbuy_id",
            "quantity",
            where="status = 'confirmed' AND quantity > 0",
        )
        .join(shipped_order_ids, "order_id", "left_anti")
        .groupBy("groupbuy_id")
        .agg(count("*").alias("order_count"), F.sum("quantity").alias("waiting_qty"))
    )
    product_totals = (
        groupbuy_totals.join(
            db.rows(GROUPBUY, "product_id", "end_at", where="status = 'closed'"),
            "groupbuy_id",
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("groupbuy_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("waiting_qty").alias("waiting_qty"),
            F.min("end_at").alias("oldest_end_at"),
        )
    )
    return (
        product_totals.join(
            db.rows(PRODUCT, "supplier_id", "product_name"), "product_id"
        )
        .join(db.rows(SUPPLIER, "supplier_name"), "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "product_id",
            "product_name",
            *product_totals.columns[1:],
        )
    )


def delivery_times(db: Database) -> DataFrame:
    """Summarize days from group buy end to delivery per supplier, using exact nearest-rank percentiles."""
    delivery_times = (
        db.rows(ORDER, "groupbuy_id")
        .join(facts.get_deliveries(db), "order_id")
        .join(facts.get_groupbuys_with_supplier(db, "end_at"), "groupbuy_id")
        .filter("supplier_id IS NOT NULL AND end_at IS NOT NULL")
        .select(
            "supplier_id",
            "order_id",
            days_between("end_at", "delivered_at").alias("days"),
        )
    )
    ranked = with_window_measures(
        delivery_times,
        ["supplier_id"],
        ["days", "order_id"],
        quicker=sum_before(lit(1)),
        delivered=group_sum(lit(1)),
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(days) FILTER (WHERE (quicker + 1) * 100 >= delivered * {percent})"
        )

    return ranked.groupBy("supplier_id").agg(
        count("*").alias("delivered_count"),
        avg("days").alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
