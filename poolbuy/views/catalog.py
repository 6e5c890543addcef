"""Catalog of views by role and SQL name.

A role only selects a set of views. It is not a security boundary: anyone with file access can read every table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Database
from poolbuy.defaults import AS_OF
from poolbuy.views import admin, member, organizer

View = Callable[[Database], DataFrame]


def get_views_by_role(as_of: datetime = AS_OF) -> dict[str, dict[str, View]]:
    """Return each role's views, keyed by SQL name."""
    return {
        "member": {
            "v_m_active_product_list": member.active_product_list,
            "v_m_available_product_for_groupbuy": member.available_products,
            "v_m_open_groupbuy_list": partial(member.open_groupbuys, as_of=as_of),
            "v_m_groupbuy_progress": member.groupbuy_progress,
            "v_m_create_active_groupbuy": member.active_groupbuys,
            "v_m_create_pending_order": member.pending_orders,
            "v_m_delete_pending_order": member.pending_orders,
        },
        "organizer": {
            "v_o_my_groupbuy_summary": organizer.groupbuy_summary,
            "v_o_my_groupbuy_orders": organizer.groupbuy_orders,
            "v_o_delete_active_groupbuy": member.active_groupbuys,
        },
        "admin": {
            "v_a_member_full_list": admin.member_list,
            "v_a_supplier_full_list": admin.supplier_list,
            "v_a_product_full_list": admin.product_list,
            "v_a_groupbuy_full_list": admin.groupbuy_list,
            "v_a_order_payment_fulfillment_detail": admin.order_detail,
            "v_a_create_active_member": admin.active_members,
            "v_a_create_active_supplier": admin.active_suppliers,
            "v_a_create_active_product": admin.active_products,
            "v_a_delete_inactive_member": admin.inactive_members,
            "v_a_delete_inactive_supplier": admin.inactive_suppliers,
            "v_a_delete_inactive_product": admin.inactive_products,
        },
    }


def register(
    db: Database, role: str | None = None, as_of: datetime = AS_OF
) -> list[tuple[str, str]]:
    """Register temporary views for one role, or for all roles, and return their (role, name) pairs."""
    catalog = get_views_by_role(as_of)
    if role is not None and role not in catalog:
        raise ValueError(f"Unknown role {role!r}; the roles are {', '.join(catalog)}.")
    registered = [
        (view_role, name)
        for view_role, views in catalog.items()
        if role in (None, view_role)
        for name in views
    ]
    for view_role, name in registered:
        catalog[view_role][name](db).createOrReplaceTempView(name)
    return registered


def count_view_rows(
    spark: SparkSession, registered: list[tuple[str, str]]
) -> DataFrame:
    """Query each registered view by name and return its ``role``, ``view_name`` and ``row_count``."""
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{role}' AS role, '{name}' AS view_name, count(*) AS row_count FROM {name}"
            for role, name in registered
        )
    )
