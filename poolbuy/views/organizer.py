"""Organizer views: group buy totals and the underlying orders.

These views are queried with a filter on ``organizer_id``, so that column is part of every grouping key. This lets
Spark push the predicate down to the group buys and filter out other organizers' orders before deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import is_live, order_amount, total
from poolbuy.operators.frames import (
    prepare_semi_join_keys,
    clear_partitioning,
    union_all,
)
from poolbuy.schema import GROUPBUY, MEMBER, ORDER, PRODUCT


def filter_by_organizer(db: Database, organizer_id: int) -> Database:
    """Return the database filtered to one organizer's group buys and their orders.

    Filtering a view's output returns the same rows, but Spark cannot estimate that filter's selectivity in advance.
    """
    groupbuys = db[GROUPBUY].filter(col("organizer_id") == organizer_id)
    return facts.filter_orders_by_groupbuys(
        db, prepare_semi_join_keys(groupbuys, "groupbuy_id")
    ).replace(GROUPBUY, groupbuys)


def groupbuy_summary(db: Database) -> DataFrame:
    """Return each group buy with the count, total quantity and total amount of its non-cancelled orders."""
    group_keys = ["organizer_id", "groupbuy_id"]
    attributes = ["product_id", "status", "target_qty", "group_price"]
    metrics = {
        "order_count": "1",
        "pending_count": "int(status = 'pending')",
        "ordered_qty": "quantity",
    }
    sum_exprs = [total(name).alias(name) for name in metrics]

    live_orders = db[ORDER].filter(is_live())
    orders = live_orders.selectExpr(
        "order_id",
        "groupbuy_id",
        *(f"{expr} AS {name}" for name, expr in metrics.items()),
    )
    if not db.has_copies(ORDER):
        orders = orders.groupBy("groupbuy_id").agg(*sum_exprs)
    totals = _join_groupbuy_organizers(db, orders).groupBy(group_keys).agg(*sum_exprs)
    return (
        union_all([facts.get_groupbuys(db, "organizer_id", *attributes), totals])
        .groupBy(group_keys)
        .agg(*(F.max(column).alias(column) for column in attributes), *sum_exprs)
        .join(db.rows(PRODUCT, "product_name"), "product_id", "left")
        .select(
            "organizer_id",
            "groupbuy_id",
            "product_name",
            "status",
            "target_qty",
            "order_count",
            "pending_count",
            "ordered_qty",
            order_amount("ordered_qty").alias("order_amount"),
        )
    )


def groupbuy_orders(db: Database) -> DataFrame:
    """Return all orders from known members with their group buy's organizer, including cancelled orders."""
    return (
        _join_groupbuy_organizers(db, db[ORDER].select(*ORDER.required), "group_price")
        .join(db.rows(MEMBER, "member_name"), "member_id")
        .select(
            "organizer_id",
            "groupbuy_id",
            "order_id",
            "member_id",
            "member_name",
            "quantity",
            order_amount().alias("order_amount"),
            col("status").alias("order_status"),
        )
    )


def _join_groupbuy_organizers(
    db: Database, orders: DataFrame, *columns: str
) -> DataFrame:
    """Join ``orders`` to their group buy's ``organizer_id`` and ``columns``, deduplicating only after the join."""
    joined = clear_partitioning(
        orders.join(facts.get_groupbuys(db, "organizer_id", *columns), "groupbuy_id"),
        "groupbuy_id",
    )
    return joined.distinct() if db.has_copies(ORDER) else joined
