"""Detection of fraud rings that inflate group buy progress with unpaid orders.

A single unpaid order may be an oversight, and non-payers co-occur by chance in any large group buy. Detection
therefore requires three signals: the members rarely pay, their unpaid orders co-occur more often than expected
for group buys of those sizes, and their quantity materially affects the group buy's progress.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, log

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.defaults import PAYMENT_TERM_HOURS
from poolbuy.functions import instant, is_live
from poolbuy.operators.components import connected_components
from poolbuy.operators.cycles import link_baskets_sharing_two_items
from poolbuy.operators.frames import clear_partitioning
from poolbuy.schema import LINK_ORDER, ORDER
from poolbuy.sources.scratch import materialize
from poolbuy.views import admin

# A non-payer has paid in at most this share of their group buys, so an occasional payment does not evade detection.
MAX_PAID_SHARE = 0.25

# Lower bound on the assumed buyer population, regardless of how many members have ordered so far.
MIN_MARKET_SIZE = 1000

# Co-occurrence in a group buy is ignored if at least this many non-payers are expected by chance, unless the
# observed count exceeds the expected count by more than this many standard deviations.
CROWDED_MIN_NON_PAYERS = 20
CROWDED_STDDEV_THRESHOLD = 4

# A ring is significant if fewer than this many similar rings are expected by chance among all non-payers.
MAX_EXPECTED_FALSE_RINGS = 0.01


def get_overdue_positions(db: Database, as_of: datetime) -> DataFrame:
    """Apply ``aggregate_member_positions`` to the orders whose payment is due by ``as_of``."""
    is_due = col("ordered_at") <= instant(as_of - timedelta(hours=PAYMENT_TERM_HOURS))
    orders = db.rows(
        ORDER,
        "groupbuy_id",
        "member_id",
        "quantity",
        where=_is_valid_live_order() & is_due,
    )
    return aggregate_member_positions(facts.with_paid_amount(db, orders))


def aggregate_member_positions(orders: DataFrame) -> DataFrame:
    """Sum ``quantity`` per group buy and member, setting ``is_unpaid`` on the unpaid positions of non-payers."""
    agg_exprs = [
        F.sum("quantity").alias("quantity"),
        expr("sum(paid_amount) > 0 AS has_paid"),
    ]
    positions = materialize(orders.groupBy("groupbuy_id", "member_id").agg(*agg_exprs))
    payment_rates = positions.groupBy("member_id").agg(
        expr("avg(int(has_paid)) AS paid_share")
    )
    is_unpaid = ~col("has_paid") & (col("paid_share") <= MAX_PAID_SHARE)
    return positions.join(
        clear_partitioning(payment_rates, "member_id"), "member_id"
    ).select("groupbuy_id", "member_id", "quantity", is_unpaid.alias("is_unpaid"))


def find_ring_members(unpaid_positions: DataFrame) -> DataFrame:
    """Return ``member_id`` and ``ring_id``, the lowest member ID in each connected component of non-payers.

    Members are linked if they have unpaid positions in the same two group buys.
    """
    edges = link_baskets_sharing_two_items(
        unpaid_positions.selectExpr("member_id AS basket", "groupbuy_id AS item")
    )
    return connected_components(edges, "a", "b").selectExpr(
        "node AS member_id", "component AS ring_id"
    )


def find_significant_rings(positions: DataFrame) -> DataFrame:
    """Return the members of statistically significant rings, using ``find_ring_members`` to find candidates.

    Under the null hypothesis, members join a group buy independently with probability ``reach``, its share of all
    buyers. A ring's evidence is the negative log probability of its participation counts, so small group buys
    contribute heavily and very large ones not at all. The evidence must exceed the log of the number of ways to
    choose that many non-payers, which corrects for multiple comparisons.
    """
    count_exprs = [
        count("*").alias("buyers"),
        count_if("is_unpaid").alias("non_payers"),
    ]
    total_buyers, total_non_payers = (
        positions.groupBy("member_id")
        .agg(F.max("is_unpaid").alias("is_unpaid"))
        .agg(*count_exprs)
        .first()
    )
    groupbuy_sizes = (
        positions.groupBy("groupbuy_id")
        .agg(*count_exprs)
        .withColumn("reach", col("buyers") / max(total_buyers, MIN_MARKET_SIZE))
    )
    expected_count = col("reach") * total_non_payers
    is_crowded = (expected_count >= CROWDED_MIN_NON_PAYERS) & (
        col("non_payers")
        <= expected_count + CROWDED_STDDEV_THRESHOLD * expected_count**0.5
    )
    informative_groupbuys = clear_partitioning(
        groupbuy_sizes.filter(~is_crowded & (col("non_payers") > 1)), "groupbuy_id"
    )
    unpaid_positions = materialize(
        positions.filter("is_unpaid").join(informative_groupbuys, "groupbuy_id")
    )
    ring_members = materialize(find_ring_members(unpaid_positions))

    # Negative log Chernoff bound on the participation count, corrected for selecting any group buy a member is in.
    surprisal = expr(
        "came * ln(came / (size * reach)) + coalesce((size - came) * ln(try_divide(1 - came / size, 1 - reach)), 0)"
        " + ln(least(size * reach, 1))"
    )
    ring_sizes = clear_partitioning(
        ring_members.groupBy("ring_id").agg(count("*").alias("size")), "ring_id"
    )
    log_combinations = col("size") * (1 + log(total_non_payers / col("size")))
    significant_rings = (
        unpaid_positions.join(ring_members, "member_id")
        .groupBy("ring_id", "groupbuy_id", "reach")
        .agg(count("*").alias("came"))
        .join(ring_sizes, "ring_id")
        .filter("came > greatest(1, size * reach)")
        .groupBy("ring_id", "size")
        .agg(F.sum(surprisal).alias("evidence"))
        .filter(
            col("evidence") >= log_combinations - math.log(MAX_EXPECTED_FALSE_RINGS)
        )
    )
    return ring_members.join(
        clear_partitioning(significant_rings, "ring_id"), "ring_id", "left_semi"
    ).select(ring_members.columns)


def inflated_groupbuys(db: Database, as_of: datetime, min_share: float) -> DataFrame:
    """Return each group buy with unpaid quantity from non-payers, including the quantity attributed to rings.

    ``is_inflated`` is true if rings account for at least ``min_share`` of the ordered quantity, or if the group buy
    only reaches its target because of them.
    """
    positions = materialize(get_overdue_positions(db, as_of))
    unpaid_totals = (
        positions.filter("is_unpaid")
        .groupBy("groupbuy_id")
        .agg(F.sum("quantity").alias("non_payer_qty"))
    )
    groupbuys = facts.get_groupbuys(db, "organizer_id", "status", "target_qty")
    return (
        facts.with_ordered_qty(db, groupbuys)
        .join(unpaid_totals, "groupbuy_id")
        .join(_aggregate_ring_activity(db, positions), "groupbuy_id", "left")
        .fillna({"ring_members": 0, "dormant_members": 0, "ring_qty": 0})
        .selectExpr(
            "*",
            "ring_qty / greatest(ordered_qty, non_payer_qty) AS ring_share",
            "(ordered_qty >= target_qty AND ordered_qty - ring_qty < target_qty) IS TRUE AS decides_target",
        )
        .withColumn(
            "is_inflated", col("decides_target") | (col("ring_share") >= min_share)
        )
    )


def find_link_order_ring_members(db: Database) -> DataFrame:
    """Return ring members found in shared-link orders, with their unpaid group buy count and quantity.

    Orders with a null ``paid_amount`` are ignored.
    """
    is_eligible = _is_valid_live_order() & isnotnull("paid_amount")
    orders = db.rows(
        LINK_ORDER,
        "groupbuy_id",
        "member_id",
        "quantity",
        "paid_amount",
        where=is_eligible,
    )
    positions = materialize(aggregate_member_positions(orders))
    unpaid_by_member = positions.filter("is_unpaid").groupBy("member_id")
    unpaid_totals = unpaid_by_member.agg(
        count("*").alias("unpaid_groupbuys"), F.sum("quantity").alias("unpaid_qty")
    )
    return find_significant_rings(positions).join(unpaid_totals, "member_id")


def _is_valid_live_order() -> Column:
    return is_live() & expr(
        "groupbuy_id IS NOT NULL AND member_id IS NOT NULL AND quantity > 0"
    )


def _aggregate_ring_activity(db: Database, positions: DataFrame) -> DataFrame:
    """Aggregate member counts and unpaid quantity per group buy, for rings with at least two members in it.

    ``ring_id`` is the ring with the largest quantity. ``dormant_members`` counts inactive or missing accounts.
    """
    active_accounts = admin.active_members(db).selectExpr(
        "member_id", "true AS is_active"
    )
    ring_members = find_significant_rings(positions).join(
        active_accounts, "member_id", "left"
    )
    return (
        positions.filter("is_unpaid")
        .join(clear_partitioning(ring_members, "member_id"), "member_id")
        .groupBy("groupbuy_id", "ring_id")
        .agg(
            count("*").alias("members"),
            count("is_active").alias("active"),
            F.sum("quantity").alias("quantity"),
        )
        .filter("members >= 2")
        .groupBy("groupbuy_id")
        .agg(
            expr("min_by(ring_id, struct(-quantity, ring_id)) AS ring_id"),
            expr("sum(members) AS ring_members"),
            expr("sum(members - active) AS dormant_members"),
            expr("sum(quantity) AS ring_qty"),
        )
    )
