"""Validate and apply batches of create and delete requests.

Every request is validated against the pre-batch snapshot of the tables, so results do not depend on request
order. A request's ``outcome`` is ``ok`` or the name of the first check that it fails.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit

from poolbuy.database import Database
from poolbuy.functions import any_null, first_that_applies
from poolbuy.operators.frames import (
    prepare_semi_join_keys,
    clear_partitioning,
    union_all,
)
from poolbuy.schema import CREATE_REQUEST, DELETE_REQUEST, Table

# Returns the parent rows that a new row may reference as of a given timestamp.
EligibleParents = Callable[[Database, datetime], DataFrame]


@dataclass(frozen=True, eq=False)
class Write(ABC):
    """A write operation on ``table``, exposed to ``role`` through a view of the rows with ``status``."""

    action: ClassVar[str]
    request_table: ClassVar[Table]

    table: Table
    role: str
    status: str

    @property
    def name(self) -> str:
        return f"{self.action}_{self.status}_{self.table.name.removeprefix('gb_')}"

    @property
    def outcome_table(self) -> str:
        return f"{self.name}_outcomes"

    def is_requested(self) -> Column:
        """Return a predicate that selects the requests targeting this write's table."""
        return col("target_table") == self.table.name

    @property
    @abstractmethod
    def inputs(self) -> list[Table]:
        """All tables read to validate and apply the write."""

    @abstractmethod
    def decide(self, db: Database, as_of: datetime) -> DataFrame:
        """Validate the requests and return one row for each, with its ``request_id``, key and ``outcome``."""

    @abstractmethod
    def apply(self, db: Database, outcomes: DataFrame) -> Database:
        """Return the database after applying the requests that ``decide`` accepted."""

    @abstractmethod
    def report(self, outcomes: DataFrame) -> DataFrame:
        """Format the outcomes as the job's result: request id, key and outcome."""


@dataclass(frozen=True, eq=False)
class Create(Write):
    """Inserts rows that have all required values, an unused primary key and eligible parents.

    ``bad_value`` is a SQL predicate that matches invalid requests. ``consults`` lists the tables read to check
    the eligibility of ``parents``. ``derived`` populates optional columns from request columns.
    """

    action: ClassVar[str] = "create"
    request_table: ClassVar[Table] = CREATE_REQUEST

    bad_value: str = "false"
    parents: Mapping[str, EligibleParents] = field(default_factory=dict)
    consults: tuple[Table, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def inputs(self) -> list[Table]:
        return [self.request_table, self.table, *self.consults]

    def row_faults(self) -> dict[str, Column]:
        """Return the row-level failure conditions, which depend only on the request itself."""
        return {
            "missing_value": any_null(self.table.required),
            "bad_status": col("status") != self.status,
            "bad_value": expr(self.bad_value),
        }

    def decide(self, db: Database, as_of: datetime) -> DataFrame:
        """Return each request with the values to insert and its ``outcome``.

        Requests that share a key are all rejected, since there is no way to tell which one is correct.
        """
        key = self.table.key
        columns = ["request_id", "requested_at", *self.table.required]
        requests = db[CREATE_REQUEST].filter(self.is_requested()).select(*columns)

        requested_keys = requests.select(key)
        lookup_keys = prepare_semi_join_keys(
            requested_keys.distinct(), key, hashed=True
        )
        existing_keys = (
            db[self.table].select(key).join(lookup_keys, key, "left_semi").distinct()
        )
        duplicate_keys = (
            requested_keys.unionByName(existing_keys)
            .groupBy(key)
            .agg(count("*").alias("claims"))
            .filter("claims > 1")
        )
        joined = requests.join(clear_partitioning(duplicate_keys, key), key, "left")

        has_ineligible_parent = lit(False)
        for column, get_eligible_parents in self.parents.items():
            parent_key = self.table.parents[column].key
            flag_column = f"{column}_is_eligible"
            parents = get_eligible_parents(db, as_of).selectExpr(
                f"{parent_key} AS {column}", f"true AS {flag_column}"
            )
            joined = joined.join(parents, column, "left")
            has_ineligible_parent |= isnull(flag_column)

        checks = self.row_faults() | {
            "duplicate_key": isnotnull("claims"),
            "parent_not_eligible": has_ineligible_parent,
        }
        return joined.select(
            *columns, first_that_applies(checks, "ok").alias("outcome")
        )

    def new_rows(self, outcomes: DataFrame) -> DataFrame:
        """Project the accepted requests onto the table's schema."""
        optional_columns = {
            column: expr(self.derived.get(column, "NULL")).cast(
                self.table.columns[column]
            )
            for column in self.table.optional
        }
        return (
            outcomes.filter("outcome = 'ok'")
            .withColumns(optional_columns)
            .select(*self.table.columns)
        )

    def apply(self, db: Database, outcomes: DataFrame) -> Database:
        """Return the database with the accepted rows appended."""
        return db.replace(
            self.table, db[self.table].unionByName(self.new_rows(outcomes))
        )

    def report(self, outcomes: DataFrame) -> DataFrame:
        """Return each request's id, key and outcome."""
        return outcomes.select("request_id", self.table.key, "outcome")


@dataclass(frozen=True, eq=False)
class Delete(Write):
    """Deletes rows that no foreign key references. Deletes do not cascade.

    ``owner`` names the column that identifies the only member authorized to delete a row.
    """

    action: ClassVar[str] = "delete"
    request_table: ClassVar[Table] = DELETE_REQUEST

    owner: str | None = None

    @property
    def inputs(self) -> list[Table]:
        return [
            self.request_table,
            self.table,
            *(child for child, _ in self.table.children),
        ]

    def decide(self, db: Database, as_of: datetime) -> DataFrame:
        """Return each request with its key, actor and ``outcome``."""
        key = self.table.key
        requests = (
            db[DELETE_REQUEST]
            .filter(self.is_requested())
            .select("request_id", key, "actor_id")
        )

        # A single groupBy summarizes the table and its child tables per key. Partial aggregation combines hot keys
        # before the shuffle, and Spark pushes the semi join below the aggregate if the batch is small.
        targets = db[self.table].selectExpr(
            key,
            f"status <=> '{self.status}' AS has_status",
            f"CAST({self.owner or 'NULL'} AS bigint) AS owner_id",
        )
        children = [
            db[child].selectExpr(f"{column} AS {key}", "true AS has_children")
            for child, column in self.table.children
        ]
        key_summary = (
            union_all([targets, *children])
            .groupBy(key)
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in ("has_status", "owner_id", "has_children")
                )
            )
            .join(requests.select(key).distinct(), key, "left_semi")
        )

        checks = {
            "not_found": isnull("has_status"),
            "bad_status": ~col("has_status"),
            "not_owner": expr(
                "(actor_id = owner_id) IS NOT TRUE" if self.owner else "false"
            ),
            "referenced": col("has_children"),
        }
        return requests.join(clear_partitioning(key_summary, key), key, "left").select(
            "request_id",
            key,
            "actor_id",
            first_that_applies(checks, "ok").alias("outcome"),
        )

    def apply(self, db: Database, outcomes: DataFrame) -> Database:
        """Return the database with the accepted deletes applied."""
        return db.without(
            self.table,
            outcomes.filter("outcome = 'ok'").select(self.table.key).distinct(),
        )

    def report(self, outcomes: DataFrame) -> DataFrame:
        """Deduplicate the outcomes of equivalent requests, keeping the lowest ``request_id``."""
        dedup_keys = [self.table.key, "actor_id"] if self.owner else [self.table.key]
        deduplicated = outcomes.groupBy(*dedup_keys, "outcome").agg(
            F.min("request_id").alias("request_id")
        )
        return deduplicated.select("request_id", *dedup_keys, "outcome")
