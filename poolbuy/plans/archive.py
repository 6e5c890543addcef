"""Move old, finished group buys and their dependent rows from the active tables to archive tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when, xxhash64
from pyspark.sql.types import DataType, DateType

from poolbuy.database import Source
from poolbuy.defaults import ARCHIVE_CUTOFF
from poolbuy.functions import instant, month_of
from poolbuy.operators.children import distinct_with_parent, estimate_num_partitions
from poolbuy.operators.frames import clustered_by, union_all
from poolbuy.plans import integrity
from poolbuy.run import Run
from poolbuy.schema import FULFILLMENT, GROUPBUY, ID, ORDER, PAYMENT, Table
from poolbuy.session import run_in_parallel
from poolbuy.sources.store import StoredTable

TABLES = (GROUPBUY, ORDER, PAYMENT, FULFILLMENT)
MOVES_TABLE = "archive_moves"


def archive_finished_groupbuys(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive closed or cancelled group buys that ended before the cutoff, and return a record of every moved row.

    Their orders, payments and fulfillments are archived too. Rows are appended to ``<table>_archive``, organized for
    lookup by ``archive_month``, the month the group buy ended; this run's rows are also in ``<table>_moved``. Nothing
    is published unless the moved and retained rows together equal the deduplicated input.
    """
    run = Run("archive_finished_groupbuys", spark, source, target, TABLES, cutoff)
    if not run.is_finished:
        _split_groupbuys(run, cutoff)
        _split_children(run, GROUPBUY)
        _split_children(run, ORDER)
        run.steps({MOVES_TABLE: partial(_get_moved_rows, run)})
        run_in_parallel(spark, partial(_reconcile_rows, run), TABLES)
        run.finish(
            {
                f"{table}_archive": partial(_append_to_archive, run, table)
                for table in TABLES
            }
        )
    return run.read(MOVES_TABLE)


def _split_groupbuys(run: Run, cutoff: datetime) -> None:
    """Write retained and moved group buys separately, adding ``archive_month`` to the moved ones."""
    is_finished = col("status").isin("closed", "cancelled") & (
        col("end_at") < instant(cutoff)
    )
    groupbuys = run.db.rows(GROUPBUY).withColumn(
        "archive_month", when(is_finished, month_of("end_at"))
    )
    moved = clustered_by(
        groupbuys.filter("archive_month IS NOT NULL"), "archive_month", GROUPBUY.key
    )
    run.steps(
        {
            GROUPBUY.name: groupbuys.filter("archive_month IS NULL").drop(
                "archive_month"
            ),
            f"{GROUPBUY}_moved": moved,
        }
    )


def _split_children(run: Run, parent: Table) -> None:
    """Write each child table's retained and moved rows in one pass. A row is moved if its parent row was."""
    moved_parents = _moved(run, parent).select(
        *dict.fromkeys([parent.key, "groupbuy_id", "archive_month"])
    )

    def split_table(table: Table) -> dict[str, StoredTable]:
        joined = distinct_with_parent(
            run.db[table], table.key, moved_parents, parent.key
        )
        sorted_rows = joined.sortWithinPartitions(
            isnotnull("archive_month"), "archive_month", table.key
        )
        retained, moved = run.store.stage_apart(
            table.name, sorted_rows, "archive_month", by_value=True
        )
        return {
            table.name: _with_visible_columns(retained, table),
            f"{table}_moved": _with_visible_columns(
                moved, table, archive_month=DateType()
            ),
        }

    pending_tables = [
        child for child, _ in parent.children if child.name not in run.written
    ]
    for outputs in run_in_parallel(run.db.spark, split_table, pending_tables).values():
        run.steps(outputs)


def _with_visible_columns(
    written: StoredTable, table: Table, **extra_columns: DataType
) -> StoredTable:
    """Set the read schema to the columns of ``table`` plus ``extra_columns``, without rewriting any files."""
    return replace(
        written,
        schema=replace(table, columns={**table.columns, **extra_columns}).schema.json(),
    )


def _moved(run: Run, table: Table) -> DataFrame:
    """Read this run's moved rows with ``groupbuy_id``, which the files contain even if the table schema does not."""
    return run.store.read(
        _with_visible_columns(
            run.written[f"{table}_moved"],
            table,
            groupbuy_id=ID,
            archive_month=DateType(),
        )
    )


def _get_moved_rows(run: Run) -> DataFrame:
    """Return the ``table_name``, ``row_id``, ``groupbuy_id`` and ``archive_month`` of each moved row."""
    lineage_cols = ("groupbuy_id", "archive_month")
    return union_all(
        _moved(run, table).selectExpr(
            f"'{table}' AS table_name", f"{table.key} AS row_id", *lineage_cols
        )
        for table in TABLES
    )


def _reconcile_rows(run: Run, table: Table) -> None:
    """Raise ``IntegrityError`` unless the retained and moved rows together equal the deduplicated input.

    Missing, duplicated or modified rows are detected from the row count and the exact sum of row hashes, which
    avoids shuffling the output. If either differs, the rows are compared by key.
    """
    checksum_exprs = ("count(*)", "sum(CAST(digest AS decimal(20, 0)))")
    output_names = (table.name, f"{table}_moved")
    num_partitions = estimate_num_partitions(
        run.db.spark,
        sum(
            count
            for name in output_names
            for count in run.written[name].folders.values()
        ),
    )
    expected = (
        run.db[table]
        .select(_digest(table))
        .repartition(num_partitions, "digest")
        .distinct()
    )
    actual = union_all(run.read(name).select(_digest(table)) for name in output_names)
    if (
        expected.selectExpr(*checksum_exprs).first()
        != actual.selectExpr(*checksum_exprs).first()
    ):
        integrity.require_none(_count_unreconciled_rows(run, table))


def _digest(table: Table) -> Column:
    return xxhash64(*table.columns, *map(isnull, table.columns)).alias("digest")


def _count_unreconciled_rows(run: Run, table: Table) -> DataFrame:
    """Count the (key, digest) pairs that are missing from the input or do not appear exactly once in the output."""
    datasets = (
        (run.db[table], True),
        (run.read(table.name), False),
        (run.read(f"{table}_moved"), False),
    )
    return (
        union_all(
            df.select(table.key, _digest(table), lit(is_input).alias("is_input"))
            for df, is_input in datasets
        )
        .groupBy(table.key, "digest")
        .agg(expr("any(is_input) AND count_if(NOT is_input) = 1 AS is_sound"))
        .selectExpr(
            f"'{table}' AS table_name",
            "'unaccounted_row' AS rule",
            "count_if(NOT is_sound) AS violations",
        )
    )


def _append_to_archive(run: Run, table: Table) -> StoredTable:
    """Append moved rows whose keys are not yet in the archive, so archiving the same export twice is idempotent."""
    archive_name = f"{table}_archive"
    moved_name = f"{table}_moved"
    if archive_name not in run.store:
        return run.written[moved_name]
    return run.store.stage_append(
        archive_name,
        run.read(moved_name).join(run.store.read(archive_name), table.key, "left_anti"),
    )
