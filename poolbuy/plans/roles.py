"""Materialize each role's views in a separate directory for access control.

Spark has no grants, and a view over Parquet does not restrict anyone who can read the underlying tables. With
materialized views, an account that can read only one role's directory sees that role's views and no base tables.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF
from poolbuy.operators.frames import clustered_by, union_all
from poolbuy.schema import BASE_TABLES
from poolbuy.session import run_in_parallel
from poolbuy.sources import files, scratch
from poolbuy.sources.store import Store
from poolbuy.views import catalog

# Clustering columns for the views that are queried by organizer.
_LAYOUTS = {
    "v_o_my_groupbuy_summary": ("organizer_id", "groupbuy_id"),
    "v_o_my_groupbuy_orders": ("organizer_id", "order_id"),
}


def publish_role_views(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write each role's views to a separate store so that directory permissions control access.

    The stores are created under ``target`` and named after the roles. All reflect the same source version, and
    each is published atomically. Returns the row count read back for each role and view.
    """
    db = Database.open(spark, source).check(*BASE_TABLES)
    root = target or scratch.new_scratch_path(spark, "roles")
    views_by_role = catalog.get_views_by_role(as_of)
    stores = {role: Store(spark, files.join(root, role)) for role in views_by_role}
    run_in_parallel(
        spark,
        lambda role: _publish_views(db, views_by_role[role], stores[role]),
        views_by_role,
    )
    return union_all(
        store.read(name).selectExpr(
            f"'{role}' AS role", f"'{name}' AS view_name", "count(*) AS row_count"
        )
        for role, store in stores.items()
        for name in views_by_role[role]
    )


def _publish_views(db: Database, views: dict[str, catalog.View], store: Store) -> None:
    """Publish one role's views. Aliases of the same view share the same files."""
    canonical_names = {view: name for name, view in views.items()}
    staged = store.stage_all(
        {
            name: partial(_apply_layout, db, name, view)
            for view, name in canonical_names.items()
        }
    )
    store.publish({name: staged[canonical_names[view]] for name, view in views.items()})


def _apply_layout(db: Database, name: str, view: catalog.View) -> DataFrame:
    return clustered_by(view(db), *_LAYOUTS[name]) if name in _LAYOUTS else view(db)
