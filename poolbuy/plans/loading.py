"""Load the base tables into a store (as is, with validation or from a SQL script) and export them as a script."""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
    xxhash64,
)

from poolbuy.database import Database, Source
from poolbuy.functions import any_null, first_that_applies
from poolbuy.operators.frames import create_literal_df, union_all
from poolbuy.plans import integrity
from poolbuy.run import Run
from poolbuy.schema import BASE_TABLES, TABLES_BY_DEPENDENCY_LEVEL, SCRIPT_LINE, Table
from poolbuy.session import run_in_parallel
from poolbuy.sources import files, values_script
from poolbuy.sources.store import Tables, StoredTable

log = logging.getLogger(__name__)


def load_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy the base tables to a store, deduplicated but otherwise unchanged, and return the row counts."""
    run = Run("load_tables", spark, source, target, BASE_TABLES)
    if not run.is_finished:
        run.finish(deduplicate_tables(run.db))
    counts = [
        get_row_counts(run.db).withColumnRenamed("row_count", "source_rows"),
        get_row_counts(run.next_db),
    ]
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("row_count").alias("row_count"),
        )
    )


def deduplicate_tables(db: Database) -> Tables:
    """Deduplicate all base tables, even those expected to be distinct, because store readers assume no duplicates."""
    return {table.name: db[table].distinct() for table in BASE_TABLES}


def get_row_counts(db: Database) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each base table. Spark reads the counts from the file footers."""
    return union_all(
        db[table].selectExpr(f"'{table}' AS table_name", "count(*) AS row_count")
        for table in BASE_TABLES
    )


def load_with_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the valid rows, write invalid rows in full to ``<table>_quarantine``, and list the rejections.

    ``reason`` is the first match among ``missing_value``, ``unknown_status``, ``orphan`` and ``parent_refused``.
    ``parent_refused`` cascades a rejection to all dependent rows, so the loaded tables pass validation.
    """
    run = Run("load_with_quarantine", spark, source, target, BASE_TABLES)
    if not run.is_finished:
        rejected_by_table: dict[Table, DataFrame] = {}

        def validate_and_stage(table: Table) -> tuple[StoredTable, StoredTable]:
            flagged_rows = _deduplicate_and_check_keys(run.db, table).join(
                find_rejected_rows(run.next_db, table, rejected_by_table),
                table.key,
                "left",
            )
            return run.store.stage_apart(table.name, flagged_rows, "reason")

        for level in TABLES_BY_DEPENDENCY_LEVEL:
            staged = run_in_parallel(
                spark,
                validate_and_stage,
                [table for table in level if table.name not in run.written],
            )
            for table, (accepted, rejected) in staged.items():
                run.steps({table.name: accepted, f"{table}_quarantine": rejected})
            rejected_by_table |= {
                table: run.read(f"{table}_quarantine") for table in level
            }
        integrity.require_none(integrity.violations(run.next_db))
        run.finish()
    return union_all(
        run.read(f"{table}_quarantine").selectExpr(
            f"'{table}' AS table_name", f"{table.key} AS row_id", "reason"
        )
        for table in BASE_TABLES
    )


def find_rejected_rows(
    db: Database, table: Table, rejected_by_table: dict[Table, DataFrame]
) -> DataFrame:
    """Return the key and first rejection ``reason`` of each invalid row. Only keys and one flag are shuffled.

    For the parent tables, ``db`` must hold the accepted rows and ``rejected_by_table`` the rejected ones.
    """
    row_checks = {
        "missing_value": any_null(table.required),
        "unknown_status": integrity.has_unknown_status(table),
    }
    rows = db[table].select(
        table.key, *table.parents, first_that_applies(row_checks).alias("fault")
    )
    is_orphan = has_rejected_parent = lit(False)
    for column, parent in table.parents.items():
        flag_column = f"{column}_is_refused"
        parent_keys = union_all(
            df.selectExpr(
                f"{parent.key} AS {column}", f"{is_rejected} AS {flag_column}"
            )
            for df, is_rejected in (
                (db[parent], "false"),
                (rejected_by_table[parent], "true"),
            )
        )
        rows = rows.join(parent_keys, column, "left")
        is_orphan = is_orphan | isnull(flag_column)
        has_rejected_parent = has_rejected_parent | col(flag_column)
    reason = coalesce(
        "fault",
        first_that_applies(
            {"orphan": is_orphan, "parent_refused": has_rejected_parent}
        ),
    )
    return (
        rows.select(table.key, reason.alias("reason"))
        .filter("reason IS NOT NULL")
        .dropDuplicates([table.key])
    )


def _deduplicate_and_check_keys(db: Database, table: Table) -> DataFrame:
    """Deduplicate full rows, leaving them partitioned for a join on the key. Conflicting rows for a key fail the job."""
    _, *value_columns = table.columns
    row_hash = xxhash64(*value_columns, *map(isnull, value_columns))
    error_message = format_string(
        f"{table} has different rows with the key %d", table.key
    )
    return (
        db[table]
        .groupBy(table.key)
        .agg(
            *(first(column).alias(column) for column in value_columns),
            (F.min(row_hash) == F.max(row_hash)).alias("agree"),
        )
        .withColumn(
            "status",
            when(col("agree"), col("status")).otherwise(raise_error(error_message)),
        )
        .drop("agree")
    )


def load_values_script(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the base tables from a script of INSERT statements and return the outcome of each tuple.

    Input that cannot be loaded goes to ``script_quarantine``. Duplicate tuples and keys are loaded as is.
    """
    run = Run("load_values_script", spark, source, target, [SCRIPT_LINE])
    metadata_columns = ["line_id", "tuple_no", "table_name", "outcome"]
    if not run.is_finished:
        parsed = run.step(
            "script_tuples", lambda: values_script.parse(run.db[SCRIPT_LINE])
        )
        tables = {
            table.name: values_script.extract_table_rows(parsed, table)
            for table in BASE_TABLES
        }
        tables["script_quarantine"] = parsed.filter("outcome <> 'ok'").select(
            *metadata_columns, "text"
        )
        run.finish(
            {
                name: replace(staged, has_copies=True)
                for name, staged in run.store.stage_all(tables).items()
            }
        )
    return run.read("script_tuples").select(*metadata_columns, "row_values")


def dump_values_script(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the base tables as a script of INSERT statements and count the rows that are not fully exported.

    The script is a directory of text part files under the target, with its path recorded in ``script_report``.
    In filename order, parents precede children, so the files can seed a SQL database, or a store via
    ``load_values_script``.

    Unexported data goes to ``<table>_unscripted``. Rows with a null, a line break or fractional seconds are stored
    there in full and counted as ``omitted_rows``. For ``partial_rows``, it stores the key and the optional columns.
    """
    run = Run("dump_values_script", spark, source, target, BASE_TABLES)
    if not run.is_finished:

        def write_script() -> DataFrame:
            script_path = files.join(
                run.store.root, "scripts", f"{uuid.uuid4().hex}.sql"
            )
            counts = values_script.write_script(
                {table: run.db[table] for table in BASE_TABLES}, script_path
            )
            log.info("Wrote the script to %s", script_path)
            rows = [(*name_and_count, script_path) for name_and_count in counts.items()]
            return create_literal_df(
                spark, rows, "table_name string, scripted_rows long, script string"
            )

        unexported_tables = {
            f"{table}_unscripted": values_script.get_unexported_rows(
                run.db[table], table
            )
            for table in BASE_TABLES
        }
        run.steps({**unexported_tables, "script_counts": write_script})
        unexported_counts = union_all(
            run.read(f"{table}_unscripted").selectExpr(
                f"'{table}' AS table_name",
                "count_if(NOT in_script) AS omitted_rows",
                "count_if(in_script) AS partial_rows",
            )
            for table in BASE_TABLES
        )
        run.finish(
            {
                "script_report": run.read("script_counts").join(
                    unexported_counts, "table_name"
                )
            }
        )
    return run.read("script_report").drop("script")
