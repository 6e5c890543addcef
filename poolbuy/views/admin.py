"""Admin views, covering rows of every status, including rows with orphaned foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import is_live, money, order_amount
from poolbuy.operators.frames import latest_per_key
from poolbuy.schema import FULFILLMENT, GROUPBUY, MEMBER, ORDER, PRODUCT, SUPPLIER


def member_list(db: Database) -> DataFrame:
    """Return all members, regardless of status."""
    return db.rows(MEMBER)


def supplier_list(db: Database) -> DataFrame:
    """Return all suppliers, regardless of status."""
    return db.rows(SUPPLIER)


def product_list(db: Database) -> DataFrame:
    """Return all products with their supplier's name and status."""
    suppliers = db.rows(SUPPLIER).withColumnRenamed("status", "supplier_status")
    return (
        db.rows(PRODUCT)
        .join(suppliers, "supplier_id", "left")
        .select(*PRODUCT.columns, "supplier_name", "supplier_status")
    )


def groupbuy_list(db: Database) -> DataFrame:
    """Return all group buys with their organizer, product and supplier names."""
    organizers = db.rows(MEMBER, "member_name").toDF("organizer_id", "organizer_name")
    return (
        db.rows(GROUPBUY)
        .join(organizers, "organizer_id", "left")
        .join(
            product_list(db).select("product_id", "product_name", "supplier_name"),
            "product_id",
            "left",
        )
        .select(*GROUPBUY.columns, "organizer_name", "product_name", "supplier_name")
    )


def order_detail(db: Database) -> DataFrame:
    """Return each order's amount, paid amount, balance due and latest fulfillment status.

    Nothing is owed on a cancelled order. A negative ``balance_due`` is a refund owed to the buyer.
    """
    latest_fulfillment = latest_per_key(
        db[FULFILLMENT], ["order_id"], "updated_at", "fulfillment_id"
    ).selectExpr(
        "order_id", "status AS fulfillment_status", "updated_at AS fulfillment_at"
    )
    groupbuys = facts.get_groupbuys(db, "product_id", "group_price").join(
        db.rows(PRODUCT, "product_name"), "product_id", "left"
    )
    amount_owed = when(is_live(), order_amount()).otherwise(0)
    # Run both order_id joins first so they share a single shuffle of the orders.
    return (
        facts.with_paid_amount(
            db, db.rows(ORDER, "groupbuy_id", "member_id", "quantity", "status")
        )
        .join(latest_fulfillment, "order_id", "left")
        .join(db.rows(MEMBER, "member_name"), "member_id", "left")
        .join(groupbuys, "groupbuy_id", "left")
        .select(
            "order_id",
            "groupbuy_id",
            "member_name",
            "product_name",
            "quantity",
            col("status").alias("order_status"),
            order_amount().alias("order_amount"),
            "paid_amount",
            money(amount_owed - col("paid_amount")).alias("balance_due"),
            "fulfillment_status",
            "fulfillment_at",
        )
    )


def active_members(db: Database) -> DataFrame:
    """Return active members, who can place orders and organize group buys."""
    return db.rows(MEMBER, where="status = 'active'")


def active_suppliers(db: Database) -> DataFrame:
    """Return active suppliers, which are eligible for new products."""
    return db.rows(SUPPLIER, where="status = 'active'")


def active_products(db: Database) -> DataFrame:
    """Return active products, regardless of stock."""
    return db.rows(PRODUCT, where="status = 'active'")


def inactive_members(db: Database) -> DataFrame:
    """Return members marked for deletion, including those who still have orders or group buys."""
    return db.rows(MEMBER, where="status = 'inactive'")


def inactive_suppliers(db: Database) -> DataFrame:
    """Return suppliers marked for deletion, including those that still have products."""
    return db.rows(SUPPLIER, where="status = 'inactive'")


def inactive_products(db: Database) -> DataFrame:
    """Return products marked for deletion, including those still referenced by a group buy."""
    return db.rows(PRODUCT, where="status = 'inactive'")
