"""Approximate dashboard metrics from mergeable sketches, whose size is bounded regardless of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import is_live, month_of, order_amount
from poolbuy.schema import ORDER

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% on distinct buyer counts.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500

# Per-partition sketches are first merged into this many buckets, so no single task has to merge them all.
MERGE_FAN_IN = 256


def estimate_supplier_buyers(db: Database) -> DataFrame:
    """Estimate each supplier's distinct buyers per month and, by merging the monthly sketches, to date."""
    orders = (
        db[ORDER]
        .filter(is_live() & expr("member_id IS NOT NULL AND ordered_at IS NOT NULL"))
        .select("groupbuy_id", "member_id", month_of("ordered_at").alias("order_month"))
    )
    cumulative_window = Window.partitionBy("supplier_id").orderBy("order_month")
    return (
        orders.join(
            facts.get_groupbuys_with_supplier(db).filter("supplier_id IS NOT NULL"),
            "groupbuy_id",
        )
        .groupBy("supplier_id", "order_month")
        .agg(hll_sketch_agg("member_id", HLL_LOG_REGISTERS).alias("buyers"))
        .select(
            "supplier_id",
            "order_month",
            hll_sketch_estimate("buyers").alias("month_buyers"),
            hll_sketch_estimate(hll_union_agg("buyers").over(cumulative_window)).alias(
                "buyers_to_date"
            ),
        )
    )


def estimate_order_amount_quantiles(db: Database) -> DataFrame:
    """Return the monthly count and approximate p50, p90 and p99 amounts of priced, non-cancelled orders."""
    return (
        facts.get_non_cancelled_orders(
            db, "groupbuy_id", "quantity", month_of("ordered_at").alias("order_month")
        )
        .join(facts.get_groupbuys(db, "group_price"), "groupbuy_id")
        .select("order_month", order_amount().alias("amount"))
        .dropna()
        .groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "order_month",
            "order_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_busiest_groupbuys(db: Database, min_share: float) -> DataFrame:
    """Return all group buys with at least ``min_share`` of the order rows, and none with less than half that share.

    Duplicate rows are counted because they add load like any other row. A single-column scan builds frequent-items
    sketches whose error is below ``min_share / 10`` of all rows, without shuffling any orders.
    """
    max_items_tracked = math.ceil(32 / min_share)
    return (
        db[ORDER]
        .filter("groupbuy_id IS NOT NULL")
        .select(
            "groupbuy_id", pmod(spark_partition_id(), lit(MERGE_FAN_IN)).alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(
                f"approx_top_k_accumulate(groupbuy_id, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant because Spark fails to combine sketches on an empty partition.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total_rows",
        )
        .toDF("groupbuy_id", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )
