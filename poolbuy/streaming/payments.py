"""Streaming jobs for hourly payment totals and overdue orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from poolbuy.database import Source
from poolbuy.defaults import AS_OF, PAYMENT_TERM_HOURS
from poolbuy.functions import first_that_applies, instant, is_live, money, total
from poolbuy.schema import ORDER, PAYMENT
from poolbuy.sources.store import Store, Tables, StoredTable
from poolbuy.streaming.runtime import (
    Pace,
    cached,
    publish_batches,
    read_stream,
    deduplicate_within_batches,
)

HOURLY = "hourly_payments"
QUARANTINE = "hourly_payments_quarantine"
UNPAID = "unpaid_orders"
NOT_YET_DUE = "unpaid_orders_not_yet_due"
_AS_OF_MARKER = "unpaid_orders_as_of"


def stream_hourly_payments(
    spark: SparkSession, source: Source, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``hourly_payments`` with the payment totals and failure rate per clock hour.

    Payments with a missing timestamp or an unknown status are written to ``hourly_payments_quarantine``.
    """
    store = Store(spark, target)
    has_known_status = coalesce(col("status").isin(*PAYMENT.statuses), lit(False))
    quarantine_reason = first_that_applies(
        {"missing_time": isnull("paid_at"), "unknown_status": ~has_known_status}
    )
    incoming_payments = deduplicate_within_batches(
        read_stream(spark, source, PAYMENT, pace)
    )
    payments = incoming_payments.dropDuplicates(["payment_id"]).withColumn(
        "reason", quarantine_reason
    )

    def stage_batch(batch: DataFrame) -> Tables:
        with cached(batch):
            hourly = _merge_hourly_totals(
                batch.filter("reason IS NULL"),
                store.read(HOURLY) if HOURLY in store else None,
            )
            return {
                HOURLY: store.stage(HOURLY, hourly),
                QUARANTINE: store.stage_append(
                    QUARANTINE, batch.filter("reason IS NOT NULL")
                ),
            }

    publish_batches(payments, store, HOURLY, stage_batch, pace)
    return store.read(HOURLY)


def _merge_hourly_totals(payments: DataFrame, hours: DataFrame | None) -> DataFrame:
    """Merge new payments into the totals in ``hours``. With one row per hour, a full rewrite is cheap."""
    metrics = payments.selectExpr(
        "make_timestamp_ntz(year(paid_at), month(paid_at), day(paid_at), hour(paid_at), 0, 0) AS hour_start",
        "int(status = 'paid') AS paid_count",
        "int(status = 'failed') AS failed_count",
        "IF(status = 'paid', amount, NULL) AS paid_amount",
    )
    if hours is not None:
        metrics = metrics.unionByName(hours.select(*metrics.columns))
    return (
        metrics.groupBy("hour_start")
        .agg(
            F.sum("paid_count").alias("paid_count"),
            F.sum("failed_count").alias("failed_count"),
            money(total("paid_amount")).alias("paid_amount"),
        )
        .withColumn("failure_rate", expr("failed_count / (paid_count + failed_count)"))
    )


def track_payment_deadlines(
    orders: DataFrame, payments: DataFrame, term_hours: int
) -> DataFrame:
    """Compute ``due_at`` and ``first_paid_at`` for each non-cancelled order that has an order timestamp.

    The two streams are unioned and aggregated into one state row per order. A stream-stream join would
    require a watermark on late payments and could not retract an order it had already emitted.
    """
    due_at_expr = f"ordered_at + INTERVAL {term_hours:d} HOURS AS due_at"
    deadlines = orders.filter(is_live()).selectExpr(
        "order_id", "member_id", "groupbuy_id", due_at_expr
    )
    paid_events = (
        payments.filter("status = 'paid'")
        .selectExpr("order_id", "paid_at AS first_paid_at")
        .dropna()
    )
    events = deadlines.unionByName(paid_events, allowMissingColumns=True)
    return (
        events.groupBy("order_id")
        .agg(*(F.min(column).alias(column) for column in events.columns[1:]))
        .filter("due_at IS NOT NULL")
    )


def stream_unpaid_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
    term_hours: int = PAYMENT_TERM_HOURS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``unpaid_orders`` with the orders that were not paid by their deadline.

    An order is removed if a late-arriving payment shows that it was paid on time. Unpaid orders that are not
    yet due at ``as_of`` are stored in a separate table and re-evaluated by a run with a later ``as_of``.
    """
    store = Store(spark, target)
    _flag_newly_due(store, as_of)
    orders, payments = (
        read_stream(spark, source, table, pace) for table in (ORDER, PAYMENT)
    )
    is_due = col("due_at") <= instant(as_of)

    def upsert(name: str, statuses: DataFrame) -> StoredTable:
        """Stage an upsert, writing tombstones for orders paid on time only if they are already in the table."""
        changes = statuses.filter("NOT was_timely")
        if name in store:
            changes = changes.union(
                statuses.filter("was_timely").join(
                    store.read(name), "order_id", "left_semi"
                )
            )
        return store.stage_upsert(name, changes, ["order_id"], deleted="was_timely")

    def stage_batch(updates: DataFrame) -> Tables:
        with cached(
            updates.withColumn("was_timely", expr("(first_paid_at <= due_at) IS TRUE"))
        ) as statuses:
            table_filters = {UNPAID: is_due, NOT_YET_DUE: ~is_due}
            return {
                name: upsert(name, statuses.filter(table_filters[name]))
                for name in table_filters
            }

    publish_batches(
        track_payment_deadlines(orders, payments, term_hours),
        store,
        UNPAID,
        stage_batch,
        pace,
        term_hours=term_hours,
    )
    return store.read(UNPAID)


def _flag_newly_due(store: Store, as_of: datetime) -> None:
    """Add orders that have become due since the last run to ``unpaid_orders``, even if no new events arrive."""
    stored_as_of = store.marks.get(_AS_OF_MARKER)
    previous_as_of = datetime.fromisoformat(stored_as_of) if stored_as_of else as_of
    if as_of < previous_as_of:
        raise ValueError(
            f"{UNPAID} is current as of {previous_as_of}; going back to {as_of} needs a new target."
        )
    tables = {}
    if previous_as_of < as_of and NOT_YET_DUE in store:
        is_newly_due = (instant(previous_as_of) < col("due_at")) & (
            col("due_at") <= instant(as_of)
        )
        tables[UNPAID] = store.stage_upsert(
            UNPAID, store.read(NOT_YET_DUE).filter(is_newly_due), ["order_id"]
        )
    if stored_as_of != as_of.isoformat():
        store.publish(tables, {_AS_OF_MARKER: as_of.isoformat()})
