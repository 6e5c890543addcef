"""Close a period by applying the change log and computing outstanding payments, refunds and shipments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import PERIOD_END
from poolbuy.functions import is_live, money
from poolbuy.operators.frames import clustered_by
from poolbuy.plans import changes, settlement
from poolbuy.reports import payments, supply
from poolbuy.run import Run
from poolbuy.schema import (
    FULFILLMENT,
    GROUPBUY,
    ORDER,
    ORDER_CHANGE,
    PAYMENT,
    PRODUCT,
    SUPPLIER,
)

BALANCES_TABLE = "open_balances"
DISPATCH_TABLE = "dispatch_list"
REPORT_TABLE = "period_report"


def close_period(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Merge order changes, settle expired group buys, and list the outstanding balances and shipments.

    The updated group buys and orders, the refunds, ``open_balances`` and ``dispatch_list`` are published as one
    version. The report shows each group buy's status, ordered quantity, and amounts to collect and refund.
    """
    input_tables = [
        SUPPLIER,
        PRODUCT,
        GROUPBUY,
        ORDER,
        PAYMENT,
        FULFILLMENT,
        ORDER_CHANGE,
    ]
    run = Run("close_period", spark, source, target, input_tables, as_of)
    if not run.is_finished:
        merged = changes.merged_tables(run.db)
        settlement.write_settlement(
            run, run.db.replace(ORDER, merged.pop(ORDER.name), is_distinct=True), as_of
        )
        settled_db = run.next_db
        orders_to_dispatch = clustered_by(
            supply.dispatch_list(settled_db), "supplier_id", "product_id"
        )
        run.steps(
            {
                **merged,
                BALANCES_TABLE: payments.open_balances(settled_db),
                DISPATCH_TABLE: orders_to_dispatch,
            }
        )
        run.finish(
            {
                REPORT_TABLE: _summarize_groupbuy_balances(
                    settled_db,
                    run.read(settlement.DECISIONS_TABLE),
                    run.read(BALANCES_TABLE),
                )
            }
        )
    return run.read(REPORT_TABLE)


def _summarize_groupbuy_balances(
    db: Database, decisions: DataFrame, balances: DataFrame
) -> DataFrame:
    totals = (
        db.rows(ORDER, "groupbuy_id", "quantity", "status")
        .join(balances, "order_id", "left")
        .groupBy("groupbuy_id")
        .agg(
            F.sum(when(is_live(), col("quantity"))).alias("ordered_qty"),
            expr("sum(greatest(balance_due, 0)) AS to_collect"),
            expr("sum(greatest(-balance_due, 0)) AS to_refund"),
            expr("count_if(finding = 'unpriced') AS unpriced_orders"),
        )
    )
    return (
        facts.get_groupbuys(db, "status")
        .join(
            decisions.selectExpr("groupbuy_id", "true AS was_settled"),
            "groupbuy_id",
            "left",
        )
        .join(totals, "groupbuy_id", "left")
        .fillna({"was_settled": False, "ordered_qty": 0, "unpriced_orders": 0})
        .withColumns(
            {
                column: money(zeroifnull(column))
                for column in ("to_collect", "to_refund")
            }
        )
    )
