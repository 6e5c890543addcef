"""Per-order and per-group-buy metrics shared by views, reports and models.

Payments and fulfillments are aggregated to one row per order before any join. Joining them directly would
fan out rows and double-count amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from poolbuy.database import Database
from poolbuy.functions import is_live, money
from poolbuy.operators.frames import clear_partitioning
from poolbuy.schema import FULFILLMENT, GROUPBUY, ORDER, PAYMENT, PRODUCT


def get_non_cancelled_orders(db: Database, *columns: str | Column) -> DataFrame:
    """Return ``order_id`` and ``columns`` for each non-cancelled order."""
    return db.rows(ORDER, *columns, where=is_live())


def filter_orders_by_groupbuys(db: Database, groupbuys_df: DataFrame) -> Database:
    """Return a database with only the orders for ``groupbuys_df``, filtered before deduplication."""
    return db.replace(
        ORDER,
        clear_partitioning(
            db[ORDER].join(groupbuys_df, "groupbuy_id", "left_semi"), "groupbuy_id"
        ),
    )


def get_groupbuys(db: Database, *columns: str | Column) -> DataFrame:
    """Return ``groupbuy_id`` and ``columns`` for each group buy."""
    return db.rows(GROUPBUY, *columns)


def get_groupbuys_with_supplier(db: Database, *columns: str) -> DataFrame:
    """Return each group buy with ``columns``, its ``product_id``, and the product's ``supplier_id``, if any."""
    return get_groupbuys(db, "product_id", *columns).join(
        db.rows(PRODUCT, "supplier_id"), "product_id", "left"
    )


def get_participations(db: Database) -> DataFrame:
    """Return the distinct (``groupbuy_id``, ``member_id``) pairs that have a non-cancelled order."""
    return (
        db[ORDER]
        .filter(is_live())
        .select("groupbuy_id", "member_id")
        .dropna()
        .distinct()
    )


def count_member_organizer_groupbuys(db: Database) -> DataFrame:
    """Count the group buys that a member ordered in, per ``member_id`` and ``organizer_id``."""
    return (
        get_participations(db)
        .join(
            get_groupbuys(db, "organizer_id").filter("organizer_id IS NOT NULL"),
            "groupbuy_id",
        )
        .groupBy("member_id", "organizer_id")
        .agg(count("*").alias("groupbuy_count"))
    )


def with_ordered_qty(db: Database, groupbuys_df: DataFrame) -> DataFrame:
    """Add ``ordered_qty``: the total quantity of each group buy's non-cancelled orders, or 0 if there are none."""
    orders_df = get_non_cancelled_orders(db, "groupbuy_id", "quantity")
    ordered_qty_df = orders_df.groupBy("groupbuy_id").agg(
        F.sum("quantity").alias("ordered_qty")
    )
    return groupbuys_df.join(ordered_qty_df, "groupbuy_id", "left").fillna(
        {"ordered_qty": 0}
    )


def with_paid_amount(
    db: Database, orders_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``paid_amount``: the sum of each order's payments with status ``paid``, or 0 if there are none.

    With ``how="full"``, payment totals with no match in ``orders_df`` are returned as additional rows.
    """
    payments_df = db.rows(
        PAYMENT, "order_id", "amount", where="status = 'paid' AND order_id IS NOT NULL"
    )
    paid_amounts_df = payments_df.groupBy("order_id").agg(
        F.sum("amount").alias("paid_amount")
    )
    return orders_df.join(paid_amounts_df, "order_id", how).withColumn(
        "paid_amount", money(zeroifnull("paid_amount"))
    )


def get_deliveries(db: Database) -> DataFrame:
    """Return each delivered ``order_id`` with its earliest delivery timestamp as ``delivered_at``."""
    delivered_df = db[FULFILLMENT].filter(
        "status = 'delivered' AND updated_at IS NOT NULL"
    )
    return delivered_df.groupBy("order_id").agg(
        F.min("updated_at").alias("delivered_at")
    )
