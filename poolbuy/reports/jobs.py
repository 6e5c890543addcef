"""Job entry points that run each report on the tables in a source directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF
from poolbuy.operators.frames import clustered_by
from poolbuy.reports import (
    estimates,
    groupbuys,
    names,
    network,
    payments,
    rings,
    sales,
    supply,
    timelines,
)
from poolbuy.sources.store import Store


def reconcile_payments(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders that are unpaid, underpaid, owed a refund, unpriced or unknown."""
    return payments.open_balances(Database.open(spark, source))


def find_double_charges(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Find payments made within ``within_seconds`` of the previous payment for the same order and amount."""
    return payments.double_charges(Database.open(spark, source), within_seconds)


def audit_order_timelines(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders whose status, group buy, payments and fulfillment steps are inconsistent."""
    return timelines.contradictions(Database.open(spark, source))


def member_statement(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish every member's account statement, clustered for lookup by member."""
    return Store(spark, target).save(
        "member_statement", payments.statements(Database.open(spark, source))
    )


def allocate_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's stock to its open orders, oldest first."""
    return supply.stock_allocation(Database.open(spark, source))


def supplier_dispatch_list(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each supplier's shipping backlog, clustered for lookup by supplier."""
    backlog = supply.dispatch_list(Database.open(spark, source))
    return Store(spark, target).save(
        "dispatch_list", clustered_by(backlog, "supplier_id", "product_id")
    )


def supplier_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many days each supplier takes to deliver once a group buy has ended."""
    return supply.delivery_times(Database.open(spark, source))


def groupbuy_daily_progress(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each group buy's daily progress, including days with no orders."""
    return groupbuys.daily_progress(Database.open(spark, source), as_of)


def groupbuy_tipping_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find the order that took each group buy to its target."""
    return groupbuys.tipping_orders(Database.open(spark, source))


def competing_groupbuys(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize overlapping group buys for the same product and flag those that are undercut."""
    return groupbuys.summarize_competing_groupbuys(Database.open(spark, source))


def organizer_scorecard(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank organizers by total order amount, with their success rate and repeat buyer count."""
    return sales.organizer_scorecard(Database.open(spark, source), as_of)


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ordered and paid amounts by supplier, product and month, with subtotals."""
    return sales.revenue_rollup(Database.open(spark, source))


def top_products_by_month(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """List each month's best-selling products with their sales in the previous month."""
    return sales.monthly_top_products(Database.open(spark, source), top)


def order_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly order funnel from placement through payment to delivery."""
    return sales.order_funnel(Database.open(spark, source))


def member_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each month's new buyers who order again in later months."""
    return sales.cohort_retention(Database.open(spark, source))


def products_bought_together(
    spark: SparkSession, source: Source, min_buyers: int = 5
) -> DataFrame:
    """Find product pairs with common buyers, as recommendations for an organizer's next offer."""
    return network.product_pairs(Database.open(spark, source), min_buyers)


def buying_circles(
    spark: SparkSession, source: Source, min_groupbuys: int = 3
) -> DataFrame:
    """Find communities of organizers and their repeat buyers."""
    return network.buying_circles(Database.open(spark, source), min_groupbuys)


def organizer_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Score organizers with PageRank, giving more weight to buyers who have buyers of their own."""
    return network.compute_organizer_pagerank(Database.open(spark, source))


def flag_inflated_groupbuys(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    min_share: float = 0.05,
) -> DataFrame:
    """Flag group buys whose progress is inflated by rings of members who order together and do not pay."""
    return rings.inflated_groupbuys(Database.open(spark, source), as_of, min_share)


def find_link_order_rings(spark: SparkSession, source: Source) -> DataFrame:
    """List members whose unpaid shared-link orders co-occur more often than expected by chance."""
    return rings.find_link_order_ring_members(Database.open(spark, source))


def match_requested_names(spark: SparkSession, source: Source) -> DataFrame:
    """Flag requested suppliers and products whose name is within edit distance 2 of an existing name."""
    return names.fuzzy_match_requests(Database.open(spark, source))


def approx_supplier_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each supplier's distinct buyers per month and to date."""
    return estimates.estimate_supplier_buyers(Database.open(spark, source))


def approx_order_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 order amounts for each month."""
    return estimates.estimate_order_amount_quantiles(Database.open(spark, source))


def approx_busiest_groupbuys(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find the group buys that account for a large share of all order rows (heavy hitters)."""
    return estimates.find_busiest_groupbuys(Database.open(spark, source), min_share)
