"""Build the order status history (SCD Type 2) from the exported snapshot and the subsequent change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from poolbuy.database import Database, Source
from poolbuy.operators.frames import union_all
from poolbuy.operators.ordered import (
    next_row,
    with_window_measures,
    previous_row,
    sum_before,
)
from poolbuy.plans.changes import get_changed_order_ids
from poolbuy.run import Run
from poolbuy.schema import ORDER, ORDER_CHANGE

HISTORY_TABLE = "order_status_history"


def order_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the status history of every order, with a validity interval for each status."""
    run = Run(HISTORY_TABLE, spark, source, target, [ORDER, ORDER_CHANGE])
    if not run.is_finished:
        run.finish({HISTORY_TABLE: status_history(run.db)})
    return run.read(HISTORY_TABLE)


def status_history(db: Database) -> DataFrame:
    """Return one row per order and contiguous interval in which it had the same status or was deleted.

    The snapshot's interval has no known start. Most orders have no changes and bypass the window functions.
    """
    snapshot_states = db.rows(ORDER, "status").withColumn("is_deleted", lit(False))
    logged_states = db[ORDER_CHANGE].selectExpr(
        "order_id",
        "IF(op = 'delete', NULL, status) AS status",
        "op <=> 'delete' AS is_deleted",
        "change_id",
        "changed_at",
    )
    changed_ids = get_changed_order_ids(db)
    states = union_all(
        [
            logged_states.distinct(),
            snapshot_states.join(changed_ids, "order_id", "left_semi"),
        ]
    )
    unchanged_orders = snapshot_states.join(
        changed_ids, "order_id", "left_anti"
    ).selectExpr("*", "1 AS version_no", "true AS is_current")
    return union_all([_build_status_intervals(states), unchanged_orders])


def _build_status_intervals(states: DataFrame) -> DataFrame:
    # The snapshot row has a null change_id, so it sorts first.
    window_args = {"by": ["order_id"], "order": ["change_id"]}
    transitions = (
        with_window_measures(
            states, **window_args, previous=previous_row("status", "is_deleted")
        )
        .filter(
            "NOT (status <=> previous.status AND is_deleted <=> previous.is_deleted)"
        )
        .drop("previous")
    )
    return with_window_measures(
        transitions,
        **window_args,
        earlier=sum_before(lit(1)),
        next=next_row("changed_at"),
    ).selectExpr(
        "order_id",
        "int(earlier + 1) AS version_no",
        "status",
        "is_deleted",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
        "next IS NULL AS is_current",
    )
