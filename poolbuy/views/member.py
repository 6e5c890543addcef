"""Member views: the product catalog, open group buys and group buy progress."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import instant, is_running, progress_pct
from poolbuy.schema import GROUPBUY, MEMBER, ORDER, PRODUCT, SUPPLIER
from poolbuy.views import admin


def active_product_list(db: Database) -> DataFrame:
    """Return active products with their supplier's name, regardless of stock or supplier status."""
    return (
        admin.active_products(db)
        .join(db.rows(SUPPLIER, "supplier_name"), "supplier_id")
        .select("product_id", "product_name", "unit_price", "supplier_name")
    )


def available_products(db: Database) -> DataFrame:
    """Return products eligible for a new group buy: active, in stock, and from an active supplier."""
    return (
        admin.active_products(db)
        .filter("stock_qty > 0")
        .join(admin.active_suppliers(db), "supplier_id", "left_semi")
        .select("product_id", "product_name", "unit_price", "stock_qty")
    )


def active_groupbuys(db: Database) -> DataFrame:
    """Return group buys with status ``active``, regardless of their start and end times."""
    return db.rows(GROUPBUY, where="status = 'active'")


def get_offered_groupbuys(db: Database) -> DataFrame:
    """Return active group buys whose product and organizer exist. Each accepts orders during its time window."""
    organizers = db.rows(MEMBER, "member_name").toDF("organizer_id", "organizer_name")
    return (
        active_groupbuys(db)
        .join(db.rows(PRODUCT, "product_name"), "product_id")
        .join(organizers, "organizer_id")
    )


def open_groupbuys(db: Database, as_of: datetime) -> DataFrame:
    """Return group buys that are open for orders at ``as_of``, including those that have exceeded their target."""
    return (
        get_offered_groupbuys(db)
        .filter(is_running(instant(as_of)))
        .select(
            "groupbuy_id",
            "product_name",
            "organizer_name",
            "group_price",
            "target_qty",
            "end_at",
        )
    )


def groupbuy_progress(db: Database) -> DataFrame:
    """Return each group buy's ordered quantity, participant count and progress toward its target."""
    totals = (
        facts.get_non_cancelled_orders(db, "groupbuy_id", "member_id", "quantity")
        .groupBy("groupbuy_id")
        .agg(
            F.sum("quantity").alias("ordered_qty"),
            count_distinct("member_id").alias("participant_count"),
        )
    )
    shortfall = col("target_qty") - col("ordered_qty")
    return (
        facts.get_groupbuys(db, "product_id", "status", "target_qty")
        .join(db.rows(PRODUCT, "product_name"), "product_id", "left")
        .join(totals, "groupbuy_id", "left")
        .fillna({"ordered_qty": 0, "participant_count": 0})
        .select(
            "groupbuy_id",
            "product_name",
            "status",
            "target_qty",
            "ordered_qty",
            "participant_count",
            when(shortfall < 0, 0).otherwise(shortfall).alias("remaining_qty"),
            progress_pct("ordered_qty").alias("progress_pct"),
            (shortfall <= 0).alias("target_reached"),
        )
    )


def pending_orders(db: Database) -> DataFrame:
    """Return orders that have been placed but not yet confirmed."""
    return db.rows(ORDER, where="status = 'pending'")
