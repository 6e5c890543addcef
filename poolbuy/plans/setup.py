"""Initial load of an export into a database that all three roles can query."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Source
from poolbuy.defaults import AS_OF
from poolbuy.operators.frames import create_literal_df, union_all
from poolbuy.plans import integrity, loading
from poolbuy.run import Run
from poolbuy.schema import BASE_TABLES
from poolbuy.sources.store import Store, StoredTable
from poolbuy.views import catalog


def setup_database(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create and load the base tables, register their views and record the view grants for each role.

    Invalid rows are still loaded, and are counted in ``validation_report``. The result has one row per stage and
    object (table, view or role).
    """
    run = Run("setup_database", spark, source, target, BASE_TABLES, as_of)
    _create_missing_tables(run.store)
    run.steps(loading.deduplicate_tables(run.db))
    loaded_db = run.next_db
    # Views are session-scoped, so register them even if setup has already finished.
    views = catalog.register(loaded_db, as_of=as_of)

    if not run.is_finished:
        grants = create_literal_df(spark, views, "role string, view_name string")
        report = _build_stage_report(
            define=create_literal_df(
                spark,
                [(table.name, 0) for table in BASE_TABLES],
                "name string, rows bigint",
            ),
            load=loading.get_row_counts(loaded_db),
            publish=catalog.count_view_rows(spark, views).drop("role"),
            authorize=grants.groupBy("role").count(),
        )
        run.finish(
            {
                "validation_report": integrity.violations(loaded_db),
                "role_views": grants,
                "setup_report": report,
            }
        )
    return run.read("setup_report")


def _create_missing_tables(store: Store) -> None:
    """Publish an empty table for each missing base table. Existing tables stay readable during the load."""
    if missing_tables := [table for table in BASE_TABLES if table.name not in store]:
        store.publish(
            {table.name: StoredTable.empty(table.schema) for table in missing_tables}
        )


def _build_stage_report(**stages: DataFrame) -> DataFrame:
    """Union each stage's (name, count) rows into one report, numbering the stages in argument order."""
    return union_all(
        counts.toDF("object_name", "row_count").selectExpr(
            f"{stage_no} AS stage_no", f"'{stage}' AS stage", "*"
        )
        for stage_no, (stage, counts) in enumerate(stages.items(), start=1)
    )
