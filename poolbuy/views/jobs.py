"""Job entry points that compute each view from the source tables, named after the view's SQL name.

Views with ``create`` or ``delete`` in their name list the rows relevant to that operation. They are
read-only; the write operations are in ``poolbuy.writes``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF, ORGANIZER_ID
from poolbuy.views import admin, catalog, member, organizer


def register_views(
    spark: SparkSession,
    source: Source,
    role: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Register temporary views for one role, or for all roles, and return their row counts."""
    return catalog.count_view_rows(
        spark, catalog.register(Database.open(spark, source), role, as_of)
    )


def v_m_active_product_list(spark: SparkSession, source: Source) -> DataFrame:
    """List the active products with their supplier's name."""
    return member.active_product_list(Database.open(spark, source))


def v_m_available_product_for_groupbuy(
    spark: SparkSession, source: Source
) -> DataFrame:
    """List the products eligible for a new group buy."""
    return member.available_products(Database.open(spark, source))


def v_m_open_groupbuy_list(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """List the group buys that are open for orders at ``as_of``."""
    return member.open_groupbuys(Database.open(spark, source), as_of)


def v_m_groupbuy_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Show each group buy's progress toward its target quantity."""
    return member.groupbuy_progress(Database.open(spark, source))


def v_m_create_active_groupbuy(spark: SparkSession, source: Source) -> DataFrame:
    """List the active group buys, including newly created ones."""
    return member.active_groupbuys(Database.open(spark, source))


def v_m_create_pending_order(spark: SparkSession, source: Source) -> DataFrame:
    """List the pending orders, including newly placed ones."""
    return member.pending_orders(Database.open(spark, source))


def v_m_delete_pending_order(spark: SparkSession, source: Source) -> DataFrame:
    """List the pending orders, the only ones a buyer can request to delete."""
    return member.pending_orders(Database.open(spark, source))


def v_o_my_groupbuy_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders per group buy for all organizers."""
    return organizer.groupbuy_summary(Database.open(spark, source))


def v_o_my_groupbuy_summary_by_organizer(
    spark: SparkSession, source: Source, organizer_id: int = ORGANIZER_ID
) -> DataFrame:
    """Aggregate orders per group buy for one organizer."""
    return organizer.groupbuy_summary(
        organizer.filter_by_organizer(Database.open(spark, source), organizer_id)
    )


def v_o_my_groupbuy_orders(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders in every organizer's group buys, with buyer and amount."""
    return organizer.groupbuy_orders(Database.open(spark, source))


def v_o_my_groupbuy_orders_by_organizer(
    spark: SparkSession, source: Source, organizer_id: int = ORGANIZER_ID
) -> DataFrame:
    """List the orders in one organizer's group buys, with buyer and amount."""
    return organizer.groupbuy_orders(
        organizer.filter_by_organizer(Database.open(spark, source), organizer_id)
    )


def v_o_delete_active_groupbuy(spark: SparkSession, source: Source) -> DataFrame:
    """List the active group buys, the only ones an organizer can request to delete."""
    return member.active_groupbuys(Database.open(spark, source))


def v_a_member_full_list(spark: SparkSession, source: Source) -> DataFrame:
    """List all members."""
    return admin.member_list(Database.open(spark, source))


def v_a_supplier_full_list(spark: SparkSession, source: Source) -> DataFrame:
    """List all suppliers."""
    return admin.supplier_list(Database.open(spark, source))


def v_a_product_full_list(spark: SparkSession, source: Source) -> DataFrame:
    """List all products with their supplier."""
    return admin.product_list(Database.open(spark, source))


def v_a_groupbuy_full_list(spark: SparkSession, source: Source) -> DataFrame:
    """List all group buys with their organizer, product and supplier."""
    return admin.groupbuy_list(Database.open(spark, source))


def v_a_order_payment_fulfillment_detail(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Show each order's payment and fulfillment status."""
    return admin.order_detail(Database.open(spark, source))


def v_a_create_active_member(spark: SparkSession, source: Source) -> DataFrame:
    """List the active members, including newly created ones."""
    return admin.active_members(Database.open(spark, source))


def v_a_create_active_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """List the active suppliers, including newly created ones."""
    return admin.active_suppliers(Database.open(spark, source))


def v_a_create_active_product(spark: SparkSession, source: Source) -> DataFrame:
    """List the active products, including newly created ones."""
    return admin.active_products(Database.open(spark, source))


def v_a_delete_inactive_member(spark: SparkSession, source: Source) -> DataFrame:
    """List the inactive members, the only ones the admin can request to delete."""
    return admin.inactive_members(Database.open(spark, source))


def v_a_delete_inactive_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """List the inactive suppliers, the only ones the admin can request to delete."""
    return admin.inactive_suppliers(Database.open(spark, source))


def v_a_delete_inactive_product(spark: SparkSession, source: Source) -> DataFrame:
    """List the inactive products, the only ones the admin can request to delete."""
    return admin.inactive_products(Database.open(spark, source))
