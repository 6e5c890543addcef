"""Sales reports: organizer performance, revenue, top products, order funnel and cohort retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    lag,
    row_number,
    struct,
    when,
)

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.functions import (
    first_that_applies,
    has_ended,
    is_live,
    is_sent,
    money,
    month_of,
    order_amount,
    total,
)
from poolbuy.operators.ordered import with_window_measures, sum_before
from poolbuy.schema import FULFILLMENT, ORDER, PRODUCT
from poolbuy.sources.scratch import materialize


def organizer_scorecard(db: Database, as_of: datetime) -> DataFrame:
    """Rank organizers by order amount, with their success rate for ended group buys and repeat buyer count."""
    organizer_metrics = (
        facts.with_ordered_qty(
            db,
            facts.get_groupbuys(
                db, "organizer_id", "target_qty", "group_price", "end_at"
            ),
        )
        .filter("organizer_id IS NOT NULL")
        .withColumn(
            "succeeded", when(has_ended(as_of), expr("int(ordered_qty >= target_qty)"))
        )
        .groupBy("organizer_id")
        .agg(
            count("*").alias("groupbuy_count"),
            count("succeeded").alias("ended_count"),
            avg("succeeded").alias("success_rate"),
            money(total(order_amount("ordered_qty"))).alias("order_amount"),
        )
    )
    buyer_counts = (
        facts.count_member_organizer_groupbuys(db)
        .groupBy("organizer_id")
        .agg(
            count("*").alias("buyer_count"),
            expr("count_if(groupbuy_count >= 2) AS repeat_buyer_count"),
        )
    )
    scorecards = materialize(
        organizer_metrics.join(buyer_counts, "organizer_id", "left")
        .fillna({"buyer_count": 0, "repeat_buyer_count": 0})
        .select(
            *organizer_metrics.columns[:-1],
            "buyer_count",
            "repeat_buyer_count",
            "order_amount",
        )
    )

    amount_counts = (
        scorecards.groupBy("order_amount")
        .count()
        .withColumn("descending", -col("order_amount"))
    )
    ranks = with_window_measures(
        amount_counts, [], ["descending"], ahead=sum_before(col("count"))
    )
    return scorecards.join(ranks, "order_amount").selectExpr(
        *scorecards.columns, "ahead + 1 AS amount_rank"
    )


def revenue_rollup(db: Database) -> DataFrame:
    """Aggregate non-cancelled orders by supplier, product and month, with subtotals and a grand total.

    Additive measures are pre-aggregated by group buy and month. Distinct buyer counts are non-additive and are
    computed separately, because a combined rollup would shuffle every measure for every order once per level.
    """
    order_month = month_of("ordered_at").alias("order_month")
    groupbuys = facts.get_groupbuys_with_supplier(db, "group_price")
    groupbuy_totals = (
        facts.with_paid_amount(
            db,
            facts.get_non_cancelled_orders(db, "groupbuy_id", "quantity", order_month),
        )
        .groupBy("groupbuy_id", "order_month")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum("paid_amount").alias("paid"),
        )
    )
    rollup_totals = _aggregate_rollup_levels(
        groupbuy_totals.join(groupbuys, "groupbuy_id", "left"),
        order_count=F.sum("orders"),
        ordered_qty=total("quantity"),
        order_amount=money(total(expr("quantity * group_price"))),
        paid_amount=money(total("paid")),
    )
    purchases = (
        db[ORDER].filter(is_live()).select("groupbuy_id", "member_id", order_month)
    )
    buyer_counts = _aggregate_rollup_levels(
        purchases.join(groupbuys, "groupbuy_id", "left"),
        buyer_count=count_distinct("member_id"),
    )
    return rollup_totals.join(buyer_counts, "cell").select(
        "cell.*",
        "order_count",
        "buyer_count",
        "ordered_qty",
        "order_amount",
        "paid_amount",
    )


def _aggregate_rollup_levels(df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate ``measures`` per rollup ``cell``, a struct of level and keys that serves as a null-safe join key."""
    keys = ["supplier_id", "product_id", "order_month"]
    level = first_that_applies(
        {
            name: grouping(key) == 1
            for name, key in zip(("total", "supplier", "product"), keys)
        },
        otherwise="month",
    )
    rolled_up = df.rollup(*keys).agg(
        level.alias("level"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return rolled_up.select(struct("level", *keys).alias("cell"), *measures)


def monthly_top_products(db: Database, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` products by ordered quantity, with their quantity in the previous month."""
    is_eligible = is_live() & expr("quantity IS NOT NULL AND ordered_at IS NOT NULL")
    monthly_sales = (
        db.rows(
            ORDER,
            "groupbuy_id",
            "quantity",
            month_of("ordered_at").alias("order_month"),
            where=is_eligible,
        )
        .groupBy("groupbuy_id", "order_month")
        .agg(F.sum("quantity").alias("quantity"))
        .join(facts.get_groupbuys(db, "product_id"), "groupbuy_id")
        .groupBy("product_id", "order_month")
        .agg(F.sum("quantity").alias("ordered_qty"))
        .join(db.rows(PRODUCT, "product_name"), "product_id")
    )
    # Each product has one row per month, and Spark limits each partition to the monthly top N before ranking.
    product_window = Window.partitionBy("product_id").orderBy("order_month")
    rank_window = Window.partitionBy("order_month").orderBy(
        desc("ordered_qty"), "product_id"
    )
    sold_last_month = lag("order_month").over(product_window) == add_months(
        "order_month", -1
    )
    return (
        monthly_sales.withColumn(
            "previous_qty",
            when(sold_last_month, lag("ordered_qty").over(product_window)).otherwise(0),
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            "order_month",
            "rank_no",
            "product_id",
            "product_name",
            "ordered_qty",
            "previous_qty",
        )
    )


def order_funnel(db: Database) -> DataFrame:
    """Count the orders that reached each successive funnel stage, by order month."""
    orders = db.rows(
        ORDER,
        "groupbuy_id",
        "quantity",
        is_live().alias("is_live"),
        month_of("ordered_at").alias("order_month"),
    )
    shipments = (
        db[FULFILLMENT]
        .filter(is_sent())
        .groupBy("order_id")
        .agg(expr("max(status = 'delivered') AS is_delivered"))
    )
    return (
        facts.with_paid_amount(db, orders)
        .join(shipments, "order_id", "left")
        .join(facts.get_groupbuys(db, "group_price"), "groupbuy_id", "left")
        .withColumn(
            "is_paid", expr("is_live AND paid_amount >= quantity * group_price")
        )
        .groupBy("order_month")
        .agg(
            expr("count(*) AS placed_count"),
            expr("count_if(is_live) AS live_count"),
            expr("count_if(is_paid) AS paid_count"),
            expr("count_if(is_paid AND is_delivered IS NOT NULL) AS sent_count"),
            expr("count_if(is_paid AND is_delivered) AS delivered_count"),
        )
    )


def cohort_retention(db: Database) -> DataFrame:
    """Compute monthly retention for member cohorts defined by first order month."""
    # Both windows run on monthly-grain rows rather than individual orders.
    cohort_month = F.min("order_month").over(Window.partitionBy("member_id"))
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort_month"))
    months_since = expr(
        "(year(order_month) - year(cohort_month)) * 12 + month(order_month) - month(cohort_month)"
    )
    return (
        db[ORDER]
        .filter(is_live() & expr("member_id IS NOT NULL AND ordered_at IS NOT NULL"))
        .select("member_id", month_of("ordered_at").alias("order_month"))
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_members"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_members",
        )
        .withColumn("retention", expr("active_members / cohort_size"))
    )
