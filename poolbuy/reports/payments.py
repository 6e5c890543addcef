"""Payment reconciliation reports: outstanding balances, duplicate payments and member statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import (
    first_that_applies,
    is_live,
    money,
    order_amount,
    seconds_between,
)
from poolbuy.operators.frames import clear_partitioning
from poolbuy.operators.ordered import with_window_measures, previous_row, sum_before
from poolbuy.schema import ORDER, PAYMENT


def open_balances(db: Database) -> DataFrame:
    """Return orders whose paid and due amounts differ, and payments for unknown orders, each with a ``finding``."""
    orders = db.rows(ORDER, "groupbuy_id", "quantity", is_live().alias("is_live"))
    finding = first_that_applies(
        {
            "unknown_order": isnull("is_live"),
            "unpriced": isnull("due_amount"),
            "refund_owed": col("balance_due") < 0,
            "unpaid": col("paid_amount") == 0,
        },
        otherwise="underpaid",
    )
    return (
        facts.with_paid_amount(db, orders, how="full")
        .join(facts.get_groupbuys(db, "group_price"), "groupbuy_id", "left")
        .withColumn(
            "due_amount", money(when(col("is_live"), order_amount()).otherwise(0))
        )
        .withColumn("balance_due", money(col("due_amount") - col("paid_amount")))
        .filter("balance_due IS DISTINCT FROM 0")
        .select(
            "order_id",
            "due_amount",
            "paid_amount",
            "balance_due",
            finding.alias("finding"),
        )
    )


def double_charges(db: Database, within_seconds: int) -> DataFrame:
    """Return payments made within ``within_seconds`` of the previous payment for the same order and amount.

    Each row includes the previous payment's ID and timestamp.
    """
    payments = db.rows(
        PAYMENT,
        "order_id",
        "amount",
        "paid_at",
        where="status = 'paid' AND amount > 0 AND order_id IS NOT NULL AND paid_at IS NOT NULL",
    )
    payments_with_previous = with_window_measures(
        payments,
        ["order_id", "amount"],
        ["paid_at", "payment_id"],
        previous=previous_row("payment_id", "paid_at"),
    )
    return payments_with_previous.filter(
        seconds_between("previous.paid_at", "paid_at") <= within_seconds
    ).selectExpr(
        *payments.columns,
        "previous.payment_id AS previous_payment_id",
        "previous.paid_at AS previous_paid_at",
    )


def statements(db: Database) -> DataFrame:
    """Return each member's charges and payments with a running ``balance``, positive when the member owes money.

    Rows are sorted by member and timestamp, with null timestamps first. Charges sort before payments with the
    same timestamp.
    """
    charges = (
        facts.get_non_cancelled_orders(
            db, "groupbuy_id", "member_id", "quantity", "ordered_at"
        )
        .join(facts.get_groupbuys(db, "group_price"), "groupbuy_id")
        .select(
            "member_id",
            lit("charge"),
            "order_id",
            "order_id",
            "ordered_at",
            order_amount(),
        )
    )
    payments = (
        db.rows(PAYMENT, "order_id", "paid_at", "amount", where="status = 'paid'")
        .join(clear_partitioning(db.rows(ORDER, "member_id"), "order_id"), "order_id")
        .select(
            "member_id",
            lit("payment"),
            "payment_id",
            "order_id",
            "paid_at",
            money(-col("amount")),
        )
    )
    entries = (
        charges.union(payments)
        .toDF("member_id", "entry_type", "entry_id", "order_id", "entry_at", "amount")
        .filter("member_id IS NOT NULL AND amount IS NOT NULL")
    )
    opening_balances = with_window_measures(
        entries,
        by=["member_id"],
        order=["entry_at", "entry_type", "entry_id"],
        in_order=True,
        opening=sum_before(col("amount")),
    )
    return opening_balances.select(
        *entries.columns, money(col("opening") + col("amount")).alias("balance")
    )
