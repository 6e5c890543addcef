"""Settlement of expired group buys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF
from poolbuy.functions import has_ended, money
from poolbuy.operators.frames import prepare_semi_join_keys, clear_partitioning
from poolbuy.run import Run
from poolbuy.schema import GROUPBUY, ORDER, PAYMENT, Table

DECISIONS_TABLE = "settlement_decisions"
NEW_REFUNDS_TABLE = "settlement_refunds"
ALL_REFUNDS_TABLE = "order_refunds"


def settle_expired_groupbuys(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Close the expired group buys that reached their target, and cancel the others with all their orders.

    The updated group buy and order tables are published together with ``settlement_refunds`` (this run's refunds
    per order) and ``order_refunds`` (the refunds from all runs that wrote to ``target``).
    """
    run = Run(
        "settle_expired_groupbuys",
        spark,
        source,
        target,
        [GROUPBUY, ORDER, PAYMENT],
        as_of,
    )
    if not run.is_finished:
        write_settlement(run, run.db, as_of)
        run.finish()
    refund_totals = (
        run.read(NEW_REFUNDS_TABLE)
        .groupBy("groupbuy_id")
        .agg(
            count("*").alias("cancelled_orders"),
            money(F.sum("refund_amount")).alias("refund_amount"),
        )
    )
    return (
        run.read(DECISIONS_TABLE)
        .join(refund_totals, "groupbuy_id", "left")
        .fillna({"cancelled_orders": 0, "refund_amount": 0})
    )


def write_settlement(run: Run, db: Database, as_of: datetime) -> None:
    """Write the settlement decisions, updated group buy and order tables, and refunds as steps of ``run``."""
    decisions = run.step(DECISIONS_TABLE, lambda: compute_decisions(db, as_of))
    cancelled_groupbuys = decisions.filter("new_status = 'cancelled'")
    run.steps(
        {
            GROUPBUY.name: _with_new_status(db, GROUPBUY, decisions),
            ORDER.name: _with_new_status(db, ORDER, cancelled_groupbuys),
            NEW_REFUNDS_TABLE: compute_refunds(db, cancelled_groupbuys),
        }
    )
    run.steps(
        {
            ALL_REFUNDS_TABLE: lambda: run.store.stage_upsert(
                ALL_REFUNDS_TABLE, run.read(NEW_REFUNDS_TABLE), ["order_id"]
            )
        }
    )


def compute_decisions(db: Database, as_of: datetime) -> DataFrame:
    """Compute ``new_status`` for each active group buy that has ended, skipping those with no target quantity."""
    needs_settlement = has_ended(as_of) & expr(
        "status = 'active' AND target_qty IS NOT NULL"
    )
    expired_groupbuys = db.rows(GROUPBUY, "target_qty", where=needs_settlement)
    filtered_db = facts.filter_orders_by_groupbuys(
        db, prepare_semi_join_keys(expired_groupbuys, "groupbuy_id")
    )
    new_status = expr("IF(ordered_qty >= target_qty, 'closed', 'cancelled')")
    return facts.with_ordered_qty(filtered_db, expired_groupbuys).withColumn(
        "new_status", new_status
    )


def compute_refunds(db: Database, cancelled_groupbuys: DataFrame) -> DataFrame:
    """Return the non-cancelled orders of ``cancelled_groupbuys`` with their total paid as ``refund_amount``."""
    orders = facts.get_non_cancelled_orders(
        facts.filter_orders_by_groupbuys(db, cancelled_groupbuys),
        "groupbuy_id",
        "member_id",
    )
    return facts.with_paid_amount(db, orders).withColumnRenamed(
        "paid_amount", "refund_amount"
    )


def _with_new_status(db: Database, table: Table, decisions: DataFrame) -> DataFrame:
    updated = (
        db[table]
        .join(decisions.select("groupbuy_id", "new_status"), "groupbuy_id", "left")
        .withColumn("status", coalesce("new_status", "status"))
    )
    return db.replace(table, clear_partitioning(updated, "groupbuy_id")).rows(table)
