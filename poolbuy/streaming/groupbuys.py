"""Streaming jobs that compute live group buy progress and trending rankings from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, window

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.functions import is_live, total
from poolbuy.schema import ORDER
from poolbuy.sources.store import Store, Tables
from poolbuy.streaming.runtime import (
    Pace,
    publish_batches,
    read_stream,
    deduplicate_within_batches,
)

PROGRESS = "live_progress"
TRENDING = "trending_groupbuys"


def compute_running_totals(orders: DataFrame) -> DataFrame:
    """Aggregate an order stream into order count, ordered quantity and participant count per group buy.

    Structured Streaming does not support distinct counts. Each order is therefore unpivoted into an order row
    and a participant row, which are deduplicated per group buy before they are counted.
    """
    live_orders = orders.filter(is_live()).select(
        "order_id", "groupbuy_id", "member_id", "quantity"
    )
    unpivot = "stack(2, true, order_id, quantity, false, IF(is_new, member_id, NULL), NULL) AS (is_order, id, quantity)"
    return (
        deduplicate_within_batches(live_orders, is_new=["groupbuy_id", "member_id"])
        .selectExpr("groupbuy_id", unpivot)
        .dropna(subset=["groupbuy_id", "id"])
        .dropDuplicates(["groupbuy_id", "is_order", "id"])
        .groupBy("groupbuy_id")
        .agg(
            expr("count_if(is_order) AS order_count"),
            total("quantity").alias("ordered_qty"),
            expr("count_if(NOT is_order) AS participant_count"),
        )
    )


def stream_groupbuy_progress(
    spark: SparkSession, source: Source, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``live_progress`` with the running totals and target status of each group buy that has orders."""
    store = Store(spark, target)
    groupbuy_targets = facts.get_groupbuys(Database.open(spark, source), "target_qty")

    def stage_batch(updates: DataFrame) -> Tables:
        progress = updates.join(groupbuy_targets, "groupbuy_id").selectExpr(
            *groupbuy_targets.columns,
            *updates.columns[1:],
            "ordered_qty >= target_qty AS target_reached",
        )
        return {PROGRESS: store.stage_upsert(PROGRESS, progress, ["groupbuy_id"])}

    publish_batches(
        compute_running_totals(read_stream(spark, source, ORDER, pace)),
        store,
        PROGRESS,
        stage_batch,
        pace,
    )
    return store.read(PROGRESS)


def count_buyers_per_window(orders: DataFrame) -> DataFrame:
    """Count distinct buyers per group buy in an order stream, using 24-hour windows that slide every 6 hours."""
    slot = window("ordered_at", "6 hours")["start"].alias("slot")
    buyer_events = (
        orders.filter(is_live()).select(slot, "groupbuy_id", "member_id").dropna()
    )
    return (
        deduplicate_within_batches(buyer_events)
        .select(
            window("slot", "24 hours", "6 hours")["start"].alias("window_start"),
            "groupbuy_id",
            "member_id",
        )
        .dropDuplicates()
        .groupBy("window_start", "groupbuy_id")
        .agg(count("*").alias("buyer_count"))
    )


def stream_trending_groupbuys(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    top: int = 5,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``trending_groupbuys`` with the ``top`` group buys by buyer count in each 24-hour sliding window."""
    store = Store(spark, target)
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("buyer_count"), "groupbuy_id"
    )

    def select_top_n(counts: DataFrame) -> DataFrame:
        rank_no = row_number().over(rank_window).alias("rank_no")
        return counts.select(
            "window_start", rank_no, "groupbuy_id", "buyer_count"
        ).filter(col("rank_no") <= top)

    def stage_batch(updates: DataFrame) -> Tables:
        if TRENDING not in store:
            return {TRENDING: select_top_n(updates)}
        # Counts only increase, so merging the stored and updated top N suffices. Each task takes a local top N first.
        candidates = (
            select_top_n(updates)
            .unionByName(store.read(TRENDING))
            .groupBy("window_start", "groupbuy_id")
        )
        return {
            TRENDING: select_top_n(
                candidates.agg(F.max("buyer_count").alias("buyer_count"))
            )
        }

    publish_batches(
        count_buyers_per_window(read_stream(spark, source, ORDER, pace)),
        store,
        TRENDING,
        stage_batch,
        pace,
        top=top,
    )
    return store.read(TRENDING)
