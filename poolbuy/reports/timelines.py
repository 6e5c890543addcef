"""Cross-table consistency checks on orders, covering issues that row-level and key validation cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import is_live, is_running, is_sent
from poolbuy.schema import FULFILLMENT, ORDER, PAYMENT


def contradictions(db: Database) -> DataFrame:
    """Return one row per order and ``finding``. Comparisons with a null timestamp produce no finding."""
    checks = {
        "ordered_outside_window": ~is_running(col("ordered_at")),
        "live_in_cancelled_groupbuy": expr("is_live AND is_called_off"),
        "paid_before_ordered": expr("first_paid_at < ordered_at"),
        "sent_before_ordered": expr("first_sent_at < ordered_at"),
        "sent_though_cancelled": expr("was_sent AND NOT is_live"),
        "sent_without_payment": expr("was_sent AND was_paid IS NULL"),
        "step_after_delivery": expr("last_under_way_at > first_delivered_at"),
        "completed_without_delivery": expr(
            "is_completed AND was_delivered IS NOT TRUE"
        ),
    }
    status_flags = [
        is_live().alias("is_live"),
        expr("status = 'completed' AS is_completed"),
    ]
    groupbuys_df = facts.get_groupbuys(
        db, "start_at", "end_at", expr("status = 'cancelled' AS is_called_off")
    )
    finding_col = explode(
        array(*(when(condition, label) for label, condition in checks.items()))
    )
    return (
        db.rows(ORDER, "groupbuy_id", "member_id", "ordered_at", *status_flags)
        .join(_payment_milestones(db), "order_id", "left")
        .join(_fulfillment_milestones(db), "order_id", "left")
        .join(groupbuys_df, "groupbuy_id", "left")
        .select("order_id", "groupbuy_id", "member_id", finding_col.alias("finding"))
        .filter("finding IS NOT NULL")
    )


def _payment_milestones(db: Database) -> DataFrame:
    """Return each paid order's first payment time. Duplicates cannot affect a minimum, so deduplication is skipped."""
    paid_df = db[PAYMENT].filter("status = 'paid'")
    return paid_df.groupBy("order_id").agg(
        lit(True).alias("was_paid"), F.min("paid_at").alias("first_paid_at")
    )


def _fulfillment_milestones(db: Database) -> DataFrame:
    """Return shipping and delivery flags and timestamps for each order with a fulfillment event."""
    updated_at = col("updated_at")
    is_delivered = col("status") == "delivered"
    return (
        db[FULFILLMENT]
        .groupBy("order_id")
        .agg(
            F.max(is_sent()).alias("was_sent"),
            F.max(is_delivered).alias("was_delivered"),
            F.min(when(is_sent(), updated_at)).alias("first_sent_at"),
            F.min(when(is_delivered, updated_at)).alias("first_delivered_at"),
            F.max(when(col("status").isin("preparing", "shipped"), updated_at)).alias(
                "last_under_way_at"
            ),
        )
    )
