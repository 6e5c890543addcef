"""Purge every stale row that repeated guarded deletes would eventually remove.

Deleting stale rows iteratively would unblock one level of parents per pass. Because the foreign key graph is
acyclic, processing each table once, children first, gives the same result: a stale row is purged if all its
children are, one pass after the last of them.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF
from poolbuy.functions import has_ended
from poolbuy.operators.frames import union_all
from poolbuy.run import Run
from poolbuy.schema import (
    BASE_TABLES,
    TABLES_BY_DEPENDENCY_LEVEL,
    GROUPBUY,
    ORDER,
    WRITABLE_TABLES,
    Table,
)
from poolbuy.sources.store import Tables


def purge_stale_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the tables without their stale, unreferenced rows, and list each purged row with its pass number.

    ``round_no`` is 1 for a row with no children, and otherwise one more than the highest among its children.
    """
    run = Run("purge_stale_rows", spark, source, target, BASE_TABLES, as_of)
    if not run.is_finished:
        purged: dict[Table, DataFrame] = {}
        retained: Tables = {}
        for level in reversed(TABLES_BY_DEPENDENCY_LEVEL):
            # Find this level's purgeable rows while writing the retained rows of the child level.
            tables = [table for table in level if table in WRITABLE_TABLES]
            purge_steps = {
                f"{table}_purged": partial(purgeable_rows, run.db, table, purged, as_of)
                for table in tables
            }
            run.steps({**purge_steps, **retained})
            purged |= {table: run.read(f"{table}_purged") for table in tables}
            retained = {
                table.name: run.db.without(table, purged[table]).rows(table)
                for table in tables
            }
        run.finish(retained)
    return union_all(
        run.read(f"{table}_purged").selectExpr(
            f"'{table}' AS table_name", f"{table.key} AS row_id", "round_no"
        )
        for table in WRITABLE_TABLES
    )


def find_stale_rows(db: Database, table: Table, as_of: datetime) -> DataFrame:
    """Return pending orders of ended group buys, ended group buys still active, or any other table's inactive rows."""
    ended_groupbuys = db[GROUPBUY].filter(has_ended(as_of))
    if table is ORDER:
        return facts.filter_orders_by_groupbuys(db, ended_groupbuys)[ORDER].filter(
            "status = 'pending'"
        )
    if table is GROUPBUY:
        return ended_groupbuys.filter("status = 'active'")
    return db[table].filter("status = 'inactive'")


def purgeable_rows(
    db: Database, table: Table, purged: dict[Table, DataFrame], as_of: datetime
) -> DataFrame:
    """Return the key, foreign keys, ``copies`` and ``round_no`` of stale rows whose children are all ``purged``.

    Purged children are subtracted from the child count in the same aggregation, which avoids a join.
    """
    count_dfs = [
        find_stale_rows(db, table, as_of).selectExpr(
            table.key, *table.parents, "1 AS copies", "0 AS round_no"
        )
    ]
    for child, column in table.children:
        count_dfs.append(
            db[child].selectExpr(f"{column} AS {table.key}", "1 AS children")
        )
        if child in purged:
            count_dfs.append(
                purged[child].selectExpr(
                    f"{column} AS {table.key}", "-copies AS children", "round_no"
                )
            )
    return (
        union_all(count_dfs)
        .groupBy(table.key)
        .agg(
            *(F.max(column).alias(column) for column in table.parents),
            expr("sum(copies) AS copies"),
            expr("max(round_no) + 1 AS round_no"),
            expr("coalesce(sum(children), 0) AS children"),
        )
        .filter("copies > 0 AND children = 0")
        .drop("children")
    )
