"""Apply a sequence of writes for one or all roles and publish them as a single new database version."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from poolbuy import facts
from poolbuy.database import Source
from poolbuy.defaults import AS_OF
from poolbuy.functions import money, total
from poolbuy.operators.frames import clustered_by, union_all
from poolbuy.plans import integrity
from poolbuy.run import Run
from poolbuy.schema import GROUPBUY, MEMBER, ORDER, PRODUCT, WRITABLE_TABLES
from poolbuy.views import catalog, organizer
from poolbuy.writes import audit, rules
from poolbuy.writes.batch import Batch, get_input_tables, partition_requests_by_target


def member_flow(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create group buys, create and delete orders, and report the effect on each group buy.

    An order may reference a group buy created in the same run. The report shows whether each group buy is new,
    its added and removed order counts, and its current progress. The member views are registered on the new tables.
    """
    writes = rules.get_writes_for_role("member")
    run = Run(
        "member_flow", spark, source, target, get_input_tables(writes), as_of, once=True
    )
    if not run.is_finished:
        batch = Batch(run, run.db, writes, as_of)
        run.finish(
            {
                **batch.next_tables(),
                "member_flow_report": partial(_summarize_groupbuy_activity, batch),
            }
        )
    catalog.register(run.next_db, "member", as_of)
    return run.read("member_flow_report")


def _summarize_groupbuy_activity(batch: Batch) -> DataFrame:
    new_groupbuys = batch.accepted(rules.CREATE_GROUPBUY).selectExpr(
        "groupbuy_id", "true AS is_new"
    )
    new_orders = batch.accepted(rules.CREATE_ORDER).select("order_id", "groupbuy_id")
    deleted_order_ids = batch.accepted(rules.DELETE_ORDER).select("order_id").distinct()
    deleted_orders = (
        batch.before.rows(ORDER, "groupbuy_id")
        .unionByName(new_orders)
        .join(deleted_order_ids, "order_id", "left_semi")
    )
    return (
        facts.with_ordered_qty(
            batch.after, facts.get_groupbuys(batch.after, "target_qty")
        )
        .join(new_groupbuys, "groupbuy_id", "left")
        .join(
            new_orders.groupBy("groupbuy_id").agg(count("*").alias("orders_added")),
            "groupbuy_id",
            "left",
        )
        .join(
            deleted_orders.groupBy("groupbuy_id").agg(
                count("*").alias("orders_removed")
            ),
            "groupbuy_id",
            "left",
        )
        .fillna({"is_new": False, "orders_added": 0, "orders_removed": 0})
        .selectExpr(
            "groupbuy_id",
            "is_new",
            "orders_added",
            "orders_removed",
            "ordered_qty",
            "ordered_qty >= target_qty AS target_reached",
        )
    )


def organizer_flow(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete group buys, export the organizer summaries and order lists, and report the export totals.

    ``organizer_summary`` and ``organizer_orders`` are clustered for lookup by organizer. The report shows each
    organizer's deleted group buy count, plus the row counts, quantity and amount read back from the exports.
    """
    writes = rules.get_writes_for_role("organizer")
    run = Run(
        "organizer_flow",
        spark,
        source,
        target,
        [*get_input_tables(writes), PRODUCT, MEMBER],
        once=True,
    )
    if not run.is_finished:
        batch = Batch(run, run.db, writes)
        summary = organizer.groupbuy_summary(batch.after)
        orders = organizer.groupbuy_orders(batch.after)
        exports = {
            "organizer_summary": clustered_by(summary, "organizer_id", "groupbuy_id"),
            "organizer_orders": clustered_by(orders, "organizer_id", "order_id"),
        }
        run.steps({**batch.next_tables(), **exports})
        run.finish(
            {"organizer_flow_report": _export_totals(batch, *map(run.read, exports))}
        )
    return run.read("organizer_flow_report")


def _export_totals(batch: Batch, summary: DataFrame, orders: DataFrame) -> DataFrame:
    deleted_groupbuys = batch.before[GROUPBUY].join(
        batch.accepted(rules.DELETE_GROUPBUY).select("groupbuy_id").distinct(),
        "groupbuy_id",
        "left_semi",
    )
    metric_dfs = [
        deleted_groupbuys.selectExpr("organizer_id", "1 AS removed_count"),
        summary.selectExpr(
            "organizer_id", "1 AS summary_rows", "ordered_qty", "order_amount"
        ),
        orders.selectExpr("organizer_id", "1 AS order_rows"),
    ]
    count_columns = ["removed_count", "summary_rows", "order_rows", "ordered_qty"]
    return (
        union_all(metric_dfs)
        .filter("organizer_id IS NOT NULL")
        .groupBy("organizer_id")
        .agg(
            *(total(column).alias(column) for column in count_columns),
            money(total("order_amount")).alias("order_amount"),
        )
    )


def admin_flow(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create and delete members, suppliers and products, and report each as added, removed or kept.

    A product may reference a supplier created in the same run, and a supplier may be deleted along with its last
    product. The admin views are registered on the new tables.
    """
    writes = rules.get_writes_for_role("admin")
    run = Run("admin_flow", spark, source, target, get_input_tables(writes), once=True)
    if not run.is_finished:
        batch = Batch(run, run.db, writes)
        run.finish(
            {
                **batch.next_tables(),
                "admin_flow_report": partial(_list_batch_effects, batch),
            }
        )
    catalog.register(run.next_db, "admin")
    return run.read("admin_flow_report")


def _list_batch_effects(batch: Batch) -> DataFrame:
    effect_dfs = []
    for name_column, create, delete in (
        ("member_name", rules.CREATE_MEMBER, rules.DELETE_MEMBER),
        ("supplier_name", rules.CREATE_SUPPLIER, rules.DELETE_SUPPLIER),
        ("product_name", rules.CREATE_PRODUCT, rules.DELETE_PRODUCT),
    ):
        table = create.table
        columns = [
            f"'{table}' AS table_name",
            f"{table.key} AS row_id",
            f"{name_column} AS row_name",
            "status",
        ]
        deleted_keys = (
            batch.accepted(delete)
            .selectExpr(table.key, "'removed' AS effect")
            .distinct()
        )
        existing_rows = batch.before.rows(table).join(deleted_keys, table.key, "left")
        effect_dfs.append(
            existing_rows.selectExpr(*columns, "coalesce(effect, 'kept') AS effect")
        )
        # Only active rows are added and only inactive rows are removed, so the two sets never overlap.
        effect_dfs.append(
            batch.accepted(create).selectExpr(*columns, "'added' AS effect")
        )
    return union_all(effect_dfs)


def apply_write_batch(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply the create and delete requests of all roles and return the outcome of each request.

    Writes run in ``rules.WRITES`` order, and requests for any other table are rejected as ``unknown_table``.
    Nothing is published if the batch would introduce new orphan rows or duplicate keys.
    """
    run = Run(
        "apply_write_batch",
        spark,
        source,
        target,
        get_input_tables(rules.WRITES),
        as_of,
        once=True,
    )
    if not run.is_finished:
        unknown_table_requests = audit.role_mismatches(run.db).filter(
            "required_role IS NULL"
        )
        _publish_batch(
            run,
            Batch(run, partition_requests_by_target(run.db), rules.WRITES, as_of),
            unknown_table_requests,
        )
    return run.read("request_outcomes")


def apply_permitted_writes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Like ``apply_write_batch``, but restrict each role to the writes exposed by its own views.

    Other requests are rejected as ``not_permitted``. They have no effect, so they cannot block a key for others.
    """
    run = Run(
        "apply_permitted_writes",
        spark,
        source,
        target,
        get_input_tables(rules.WRITES),
        as_of,
        once=True,
    )
    if not run.is_finished:
        batch = Batch(
            run,
            partition_requests_by_target(audit.drop_role_mismatches(run.db)),
            rules.WRITES,
            as_of,
        )
        _publish_batch(run, batch, audit.role_mismatches(run.db))
    return run.read("request_outcomes")


def _publish_batch(run: Run, batch: Batch, rejected_requests: DataFrame) -> None:
    """Validate and publish a batch with its outcomes, including those of requests rejected before it ran."""
    batch_outcomes = [
        outcomes.selectExpr(
            f"'{write.action}' AS action",
            "request_id",
            f"'{write.table}' AS target_table",
            "outcome",
        )
        for write, outcomes in batch.outcomes.items()
    ]
    rejection_reason = (
        "IF(required_role IS NULL, 'unknown_table', 'not_permitted') AS outcome"
    )
    outcomes = union_all(
        [
            *batch_outcomes,
            rejected_requests.selectExpr(
                "action", "request_id", "target_table", rejection_reason
            ),
        ]
    )
    run.steps({**batch.next_tables(), "request_outcomes": outcomes})
    affected_keys = union_all(
        integrity.extract_keys(batch.accepted(write), write.table, WRITABLE_TABLES)
        for write in batch.outcomes
    )
    integrity.require_none(
        integrity.find_new_violations(
            run.db, run.next_db, WRITABLE_TABLES, affected_keys
        )
    )
    run.finish()
