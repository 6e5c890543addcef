"""Validate the declared constraints, which Parquet does not enforce.

Primary keys and the foreign keys that reference them are aggregated together, once per table. Finding duplicate
keys and orphans therefore takes one shuffle and no join, and hot keys are pre-aggregated on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from poolbuy.database import Database, Source
from poolbuy.functions import any_null
from poolbuy.operators.frames import (
    prepare_semi_join_keys,
    clear_partitioning,
    union_all,
)
from poolbuy.schema import BASE_TABLES, Table

_KEY_COLUMNS = ["owner", "key"]


class IntegrityError(RuntimeError):
    """Raised when tables about to be published violate a constraint that the job guarantees."""


def has_unknown_status(table: Table) -> Column:
    """Check for a status outside the allowed values. A null status yields null, as it counts as a missing value."""
    return ~col("status").isin(*table.statuses)


def violations(db: Database) -> DataFrame:
    """Return ``table_name``, ``rule`` and the ``violations`` count for every rule. Duplicate rows each count."""
    return union_all(_violations_by_key(db, table) for table in BASE_TABLES)


def validate_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the base table schemas and count nulls, duplicate keys, unknown statuses and orphans."""
    return violations(Database.open(spark, source).check(*BASE_TABLES))


def find_new_violations(
    before: Database,
    after: Database,
    tables: Sequence[Table],
    affected_keys: DataFrame | None = None,
) -> DataFrame:
    """Like ``violations``, but count only duplicates and orphans of the keys of ``tables`` that are new in ``after``.

    Versions are compared per key so that a resolved violation cannot mask a new one. If ``affected_keys`` (output
    of ``extract_keys``) is given, only those keys are counted, and if the set is small no other keys are shuffled.
    Each version of a table is scanned once.
    """
    source_tables = list(
        dict.fromkeys(
            [*tables, *(child for table in tables for child, _ in table.children)]
        )
    )
    scans, flags = [], []
    for source_table in source_tables:
        old_flag = f"old_{source_table}"
        new_flag = f"new_{source_table}"
        has_same_paths = before.paths(source_table) and before.paths(
            source_table
        ) == after.paths(source_table)
        for db, flag_names in (
            [(before, [old_flag, new_flag])]
            if has_same_paths
            else [(before, [old_flag]), (after, [new_flag])]
        ):
            flags += [f"scan = {len(scans)} AS {flag_name}" for flag_name in flag_names]
            scans.append(
                extract_keys(db[source_table], source_table, tables).selectExpr(
                    "*", f"{len(scans)} AS scan"
                )
            )
    key_occurrences = union_all(scans)
    if affected_keys is not None:
        # Spark would repeat a semi join for every scan, whereas an inner join on distinct keys runs once.
        keys = prepare_semi_join_keys(
            clear_partitioning(
                affected_keys.select(*_KEY_COLUMNS).distinct(), *_KEY_COLUMNS
            ),
            *_KEY_COLUMNS,
            hashed=True,
        )
        key_occurrences = clear_partitioning(
            key_occurrences.join(keys, _KEY_COLUMNS), *_KEY_COLUMNS
        )

    rules = {}
    for table_index, table in enumerate(tables):
        delta_exprs = {
            (table, "duplicate_key"): f"new_{table} - greatest(old_{table}, 1)"
        } | {
            (
                child,
                f"orphan_{column}",
            ): f"IF(new_{table} = 0, new_{child} - IF(old_{table} = 0, old_{child}, 0), 0)"
            for child, column in table.children
        }
        rules |= {
            rule: f"IF(owner = {table_index}, greatest({delta_expr}, 0), 0)"
            for rule, delta_expr in delta_exprs.items()
        }
    return _count_by_key(
        key_occurrences.selectExpr(*_KEY_COLUMNS, *flags), rules, _KEY_COLUMNS
    )


def extract_keys(
    rows: DataFrame, source_table: Table, tables: Sequence[Table]
) -> DataFrame:
    """Unpivot non-null primary and foreign keys to ``key`` and ``owner``, the key's table index in ``tables``."""
    tables_by_column = {source_table.key: source_table, **source_table.parents}
    stack_pairs = [
        f"{tables.index(tables_by_column[column])}, {column}"
        for column in rows.columns
        if tables_by_column.get(column) in tables
    ]
    return rows.selectExpr(
        f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) AS (owner, key)"
    ).filter("key IS NOT NULL")


def require_none(report: DataFrame) -> None:
    """Raise ``IntegrityError`` if the report (one row per rule) contains any violations."""
    if failed_rules := report.filter("violations > 0").collect():
        raise IntegrityError(
            ", ".join(
                f"{row.table_name}: {row.violations} x {row.rule}"
                for row in failed_rules
            )
        )


def _violations_by_key(db: Database, table: Table) -> DataFrame:
    """Count the violations in a table's rows and in the foreign keys that reference it."""
    flags = {
        "null_value": any_null(table.required),
        "unknown_status": has_unknown_status(table),
    }
    rules = {(table, flag): flag for flag in flags}
    rules[table, "duplicate_key"] = "greatest(own - 1, 0)"
    rules |= {
        (child, f"orphan_{column}"): f"IF(own = 0, {child}, 0)"
        for child, column in table.children
    }
    return _count_by_key(_get_key_occurrences(db, table, **flags), rules, ["key"])


def _get_key_occurrences(db: Database, table: Table, **flags: Column) -> DataFrame:
    """Return one row per occurrence of a ``key`` of ``table``, flagged in ``own`` or a column named after the child."""
    primary_keys = db[table].select(
        expr(f"{table.key} AS key"),
        expr("true AS own"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    foreign_keys = (
        db[child]
        .filter(f"{column} IS NOT NULL")
        .selectExpr(f"{column} AS key", f"true AS {child}")
        for child, column in table.children
    )
    return union_all([primary_keys, *foreign_keys])


def _count_by_key(
    key_occurrences: DataFrame, rules: dict[tuple[Table, str], str], by: Sequence[str]
) -> DataFrame:
    """Count each flag in ``key_occurrences`` per key, then sum each rule's expression over those counts."""
    flag_counts = (
        expr(f"count_if({flag}) AS {flag}")
        for flag in key_occurrences.columns
        if flag not in by
    )
    rule_structs = ", ".join(
        f"struct('{table}' AS table_name, '{rule}' AS rule, coalesce(sum({per_key_expr}), 0) AS violations)"
        for (table, rule), per_key_expr in rules.items()
    )
    return (
        key_occurrences.groupBy(*by)
        .agg(*flag_counts)
        .selectExpr(f"inline(array({rule_structs}))")
    )
