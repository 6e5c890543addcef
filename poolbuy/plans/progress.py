"""Incrementally refresh the stored group buy totals from the change log, without re-aggregating all orders.

The order snapshot is aggregated once per group buy and member because, unlike a distinct member count, these
aggregates support subtraction. A refresh subtracts the changed orders and adds their latest versions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.functions import first_that_applies, is_live, total
from poolbuy.operators.frames import prepare_semi_join_keys, clear_partitioning
from poolbuy.plans.changes import get_changed_order_ids, get_latest_changes
from poolbuy.run import Run
from poolbuy.schema import GROUPBUY, ORDER, ORDER_CHANGE
from poolbuy.sources.scratch import materialize
from poolbuy.sources.store import Store

BASELINE_MEMBER_TOTALS_TABLE = "exported_tallies"
BASELINE_TOTALS_TABLE = "exported_totals"
TOTALS_TABLE = "groupbuy_totals"
PROGRESS_CHANGES_TABLE = "progress_moves"


def refresh_progress_from_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh ``groupbuy_totals`` from the change log and return the group buys whose totals the log changes.

    When rerun as the log grows, it upserts only the group buys whose stored totals are stale.
    """
    baseline = _initialize_baseline_totals(spark, source, target)
    baseline_folders = baseline.store.tables[BASELINE_TOTALS_TABLE].folders
    run = Run(
        "progress_refresh",
        spark,
        source,
        baseline.store.root,
        [ORDER_CHANGE],
        *baseline_folders,
    )
    if not run.is_finished:
        old_totals = baseline.read(BASELINE_TOTALS_TABLE)
        progress_changes = run.step(
            PROGRESS_CHANGES_TABLE,
            partial(
                moves, run.db, baseline.read(BASELINE_MEMBER_TOTALS_TABLE), old_totals
            ),
        )
        updates = _get_totals_to_update(run.store, old_totals, progress_changes)
        run.finish(
            {
                TOTALS_TABLE: run.store.stage_upsert(
                    TOTALS_TABLE, updates, ["groupbuy_id"]
                )
            }
        )
    return run.read(PROGRESS_CHANGES_TABLE)


def moves(db: Database, tallies: DataFrame, old_totals: DataFrame) -> DataFrame:
    """Return the old and new totals of each group buy that the log changes, and whether it crosses its target.

    Orders, member totals and group buy totals are filtered to the affected keys on read, before any shuffle.
    """
    member_deltas = materialize(_compute_member_deltas(db))
    join_keys = ["groupbuy_id", "member_id"]
    baseline_counts = tallies.join(
        prepare_semi_join_keys(member_deltas, *join_keys), join_keys, "left_semi"
    ).selectExpr(*join_keys, "orders AS held")
    affected_groupbuy_ids = prepare_semi_join_keys(
        member_deltas.select("groupbuy_id").distinct(), "groupbuy_id"
    )
    groupbuy_deltas = (
        member_deltas.join(baseline_counts, join_keys, "left")
        .fillna({"held": 0})
        .groupBy("groupbuy_id")
        .agg(
            expr("sum(units) AS qty_shift"),
            expr(
                "sum(IF(member_id IS NULL, 0, int(held + orders > 0) - int(held > 0))) AS participant_shift"
            ),
        )
        .filter("qty_shift <> 0 OR participant_shift <> 0")
    )
    target_crossing = first_that_applies(
        {
            "reached": expr("old_qty < target_qty AND target_qty <= new_qty"),
            "lost": expr("new_qty < target_qty AND target_qty <= old_qty"),
        },
        otherwise="none",
    )
    return (
        groupbuy_deltas.join(
            old_totals.join(affected_groupbuy_ids, "groupbuy_id", "left_semi"),
            "groupbuy_id",
        )
        .selectExpr(
            "groupbuy_id",
            "target_qty",
            "ordered_qty AS old_qty",
            "ordered_qty + qty_shift AS new_qty",
            "participant_count AS old_participants",
            "participant_count + participant_shift AS new_participants",
        )
        .withColumn("crossing", target_crossing)
        .drop("target_qty")
    )


def _initialize_baseline_totals(
    spark: SparkSession, source: Source, target: str | None
) -> Run:
    """Store the snapshot's member and group buy totals and initialize ``groupbuy_totals``, unless already done."""
    run = Run("progress_baseline", spark, source, target, [GROUPBUY, ORDER])
    if not run.is_finished:
        orders = facts.get_non_cancelled_orders(
            run.db, "groupbuy_id", "member_id", "quantity"
        )
        member_totals = run.step(
            BASELINE_MEMBER_TOTALS_TABLE,
            partial(_aggregate_member_totals, orders.withColumn("sign", lit(1))),
        )
        groupbuy_totals = run.store.stage(
            BASELINE_TOTALS_TABLE, _aggregate_groupbuy_totals(run.db, member_totals)
        )
        run.finish(
            {BASELINE_TOTALS_TABLE: groupbuy_totals, TOTALS_TABLE: groupbuy_totals}
        )
    return run


def _aggregate_member_totals(signed_orders: DataFrame) -> DataFrame:
    return signed_orders.groupBy("groupbuy_id", "member_id").agg(
        F.sum("sign").alias("orders"),
        total(expr("bigint(sign) * quantity")).alias("units"),
    )


def _compute_member_deltas(db: Database) -> DataFrame:
    """Compute the deltas to the member totals: the changed orders' latest versions minus their snapshot versions."""
    changed_orders = db[ORDER].join(
        prepare_semi_join_keys(get_changed_order_ids(db), "order_id"),
        "order_id",
        "left_semi",
    )
    filtered_db = db.replace(ORDER, clear_partitioning(changed_orders, "order_id"))
    snapshot_orders = facts.get_non_cancelled_orders(
        filtered_db, "groupbuy_id", "member_id", "quantity"
    )
    retractions = snapshot_orders.withColumn("sign", lit(-1))
    latest_orders = get_latest_changes(db[ORDER_CHANGE]).filter(
        is_live() & ~col("is_deleted")
    )
    return _aggregate_member_totals(
        retractions.unionByName(
            latest_orders.selectExpr(*snapshot_orders.columns, "1 AS sign")
        )
    )


def _aggregate_groupbuy_totals(db: Database, tallies: DataFrame) -> DataFrame:
    totals = tallies.groupBy("groupbuy_id").agg(
        F.sum("units").alias("ordered_qty"),
        count("member_id").alias("participant_count"),
    )
    return (
        facts.get_groupbuys(db, "target_qty")
        .join(totals, "groupbuy_id", "left")
        .fillna({"ordered_qty": 0, "participant_count": 0})
    )


def _get_totals_to_update(
    store: Store, old_totals: DataFrame, progress_changes: DataFrame
) -> DataFrame:
    """Return the expected totals that differ from the stored ones.

    Only group buys changed by the current or previous log can differ, so only those are compared.
    """
    candidate_ids = prepare_semi_join_keys(
        (
            progress_changes.union(store.read(PROGRESS_CHANGES_TABLE))
            if PROGRESS_CHANGES_TABLE in store
            else progress_changes
        ),
        "groupbuy_id",
    )
    stored_totals, old_totals = (
        df.join(candidate_ids, "groupbuy_id", "left_semi")
        for df in (store.read(TOTALS_TABLE), old_totals)
    )
    expected_totals = old_totals.join(
        progress_changes, "groupbuy_id", "left"
    ).selectExpr(
        "groupbuy_id",
        "target_qty",
        "coalesce(new_qty, ordered_qty) AS ordered_qty",
        "coalesce(new_participants, participant_count) AS participant_count",
    )
    return expected_totals.join(
        stored_totals, ["groupbuy_id", "ordered_qty", "participant_count"], "left_anti"
    ).select(*expected_totals.columns)
