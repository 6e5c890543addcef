"""Merge the change log into the orders table.

Changes to an order are sequenced by ``change_id``. Timestamps can tie and changes can arrive out of order, so
neither timestamp nor arrival order is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from poolbuy.database import Database, Source
from poolbuy.operators.frames import latest_per_key, union_all
from poolbuy.run import Run
from poolbuy.schema import ORDER, ORDER_CHANGE


def merge_order_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the change log to the orders table and publish the result.

    ``applied_order_changes`` tracks the latest change per order, including deleted orders. This prevents a
    late-arriving change in a subsequent log from overwriting a newer one or restoring a deleted order.
    """
    run = Run("merge_order_changes", spark, source, target, [ORDER, ORDER_CHANGE])
    if not run.is_finished:
        run.finish(merged_tables(run.db))
    return run.read(ORDER.name)


def merged_tables(db: Database) -> dict[str, DataFrame]:
    """Return the orders with pending changes applied, and the companion table of latest change IDs per order.

    Every change other than a delete is treated as an upsert.
    """
    _, *value_columns = ORDER.columns
    orders = db.rows(ORDER, *value_columns)
    pending_changes = get_latest_changes(db[ORDER_CHANGE])
    applied_changes = _get_applied_changes(db)
    if applied_changes:
        last_applied = _max_change_id_per_order(applied_changes)
        high_water_marks = last_applied.toDF("applied_to", "applied_id")
        pending_changes = pending_changes.join(
            high_water_marks,
            expr("order_id = applied_to AND last_change_id <= applied_id"),
            "left_anti",
        )
        orders = orders.join(last_applied, "order_id", "left")
    unchanged_orders = orders.join(pending_changes, "order_id", "left_anti")
    logged_change_ids = db[ORDER_CHANGE].selectExpr(
        "order_id", "change_id AS last_change_id"
    )
    return {
        ORDER.name: union_all(
            [
                unchanged_orders,
                pending_changes.filter("NOT is_deleted").drop("is_deleted"),
            ]
        ),
        ORDER.companion: _max_change_id_per_order(
            [*applied_changes, logged_change_ids]
        ),
    }


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest version of each changed order, with ``last_change_id`` and ``is_deleted``."""
    return latest_per_key(changes, ["order_id"], "change_id").selectExpr(
        *ORDER.columns, "change_id AS last_change_id", "op <=> 'delete' AS is_deleted"
    )


def get_changed_order_ids(db: Database) -> DataFrame:
    return db[ORDER_CHANGE].select("order_id").distinct()


def _get_applied_changes(db: Database) -> list[DataFrame]:
    """Read the applied change IDs from the companion table and the order files, including hidden rows."""
    applied_changes = [] if (companion := db.companion(ORDER)) is None else [companion]
    if paths := db.paths(ORDER):
        raw_orders = db.spark.read.parquet(*paths)
        if "last_change_id" in raw_orders.columns:
            applied_changes.append(
                raw_orders.select("order_id", "last_change_id").dropna()
            )
    return applied_changes


def _max_change_id_per_order(changes: list[DataFrame]) -> DataFrame:
    return (
        union_all(changes)
        .groupBy("order_id")
        .agg(F.max("last_change_id").alias("last_change_id"))
    )
