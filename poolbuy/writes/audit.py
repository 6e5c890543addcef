"""Audit write requests against the role required for each operation. Roles do not inherit from one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from poolbuy.database import Database
from poolbuy.operators.frames import union_all
from poolbuy.writes.guards import Create, Delete, Write
from poolbuy.writes.rules import WRITES


def role_mismatches(db: Database) -> DataFrame:
    """Return requests not made under the ``required_role``, which is null if no write handles the target table."""
    return union_all(
        db[write_type.request_table]
        .filter(~_is_permitted(write_type))
        .select(
            lit(write_type.action).alias("action"),
            "request_id",
            "target_table",
            "actor_role",
            _required_role(write_type).alias("required_role"),
            "requested_at",
        )
        for write_type in (Create, Delete)
    )


def drop_role_mismatches(db: Database) -> Database:
    """Return the database with only the requests that were made under the required role."""
    for write_type in (Create, Delete):
        db = db.replace(
            write_type.request_table,
            db[write_type.request_table].filter(_is_permitted(write_type)),
        )
    return db


def _required_role(write_type: type[Write]) -> Column:
    return coalesce(
        *(
            when(write.is_requested(), write.role)
            for write in WRITES
            if isinstance(write, write_type)
        )
    )


def _is_permitted(write_type: type[Write]) -> Column:
    return coalesce(col("actor_role") == _required_role(write_type), lit(False))
