"""Redact the PII of departing members from rows that must be retained for accounting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from poolbuy.database import Database, Source
from poolbuy.operators.frames import clear_partitioning, union_all
from poolbuy.plans import integrity
from poolbuy.run import Run
from poolbuy.schema import (
    CREATE_REQUEST,
    DELETE_REQUEST,
    MEMBER,
    ORDER,
    ORDER_CHANGE,
    Table,
)
from poolbuy.writes.rules import DELETE_MEMBER

ERASED = "[erased]"
LOG_TABLE = "erasure_log"

# Maps each table to its PII column and the join key that links its rows to a member.
PII_COLUMNS = {
    MEMBER: ("member_name", "member_id"),
    CREATE_REQUEST: ("member_name", "member_id"),
    ORDER: ("note", "order_id"),
    ORDER_CHANGE: ("note", "order_id"),
}


def erase_member_data(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Redact the names and order notes of inactive members with a delete request, and return the erasure log.

    ``erasure_log`` records only the length of each erased value, never its content. Earlier store versions still
    contain the values until their directories, listed by ``expired``, are deleted.
    """
    run = Run(
        "erase_member_data", spark, source, target, [DELETE_REQUEST, *PII_COLUMNS]
    )
    if not run.is_finished:
        log = run.step(LOG_TABLE, partial(personal_texts, run.db))
        run.steps({table.name: _erased(run.db, table, log) for table in PII_COLUMNS})
        remaining_pii = personal_texts(run.next_db).groupBy(
            "table_name", lit("personal_text").alias("rule")
        )
        integrity.require_none(remaining_pii.agg(count("*").alias("violations")))
        run.finish()
    return run.read(LOG_TABLE)


def personal_texts(db: Database) -> DataFrame:
    """Return the ``table_name``, ``row_id``, departing ``member_id`` and length of each PII value to erase.

    An order is attributed to any departing member who has ever owned it. If several have, the lowest ID is used.
    """
    requested_ids = (
        db[DELETE_REQUEST]
        .filter(DELETE_MEMBER.is_requested())
        .select("member_id")
        .distinct()
    )
    departing_members = (
        db[MEMBER]
        .filter("status = 'inactive'")
        .join(requested_ids, "member_id", "left_semi")
    )
    departing_members = clear_partitioning(
        departing_members.selectExpr("member_id", "member_id AS owner_id").distinct(),
        "member_id",
    )
    order_members = union_all(
        db[table].select("order_id", "member_id") for table in (ORDER, ORDER_CHANGE)
    )
    order_owners = (
        order_members.join(departing_members, "member_id")
        .groupBy("order_id")
        .agg(F.min("owner_id").alias("owner_id"))
    )
    owners_by_key = {
        "member_id": departing_members,
        "order_id": clear_partitioning(order_owners, "order_id"),
    }

    def find_pii_rows(table: Table, pii_column: str, join_key: str) -> DataFrame:
        unredacted_rows = db[table].filter(col(pii_column) != ERASED)
        matched_rows = unredacted_rows.selectExpr(
            f"{table.key} AS row_id", join_key, f"length({pii_column}) AS chars"
        ).join(owners_by_key[join_key], join_key)
        return matched_rows.selectExpr(
            f"'{table}' AS table_name",
            "row_id",
            "owner_id AS member_id",
            "chars AS erased_chars",
        )

    return union_all(
        find_pii_rows(table, *columns) for table, columns in PII_COLUMNS.items()
    ).distinct()


def _erased(db: Database, table: Table, log: DataFrame) -> DataFrame:
    pii_column, _ = PII_COLUMNS[table]
    redactions = log.filter(col("table_name") == table.name).selectExpr(
        f"row_id AS {table.key}", f"'{ERASED}' AS mark"
    )
    rows = db.rows(table, *list(table.columns)[1:]).join(redactions, table.key, "left")
    return rows.withColumn(pii_column, coalesce("mark", pii_column)).drop("mark")
