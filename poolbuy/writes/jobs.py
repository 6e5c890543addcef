"""Standalone jobs, one per write operation.

Each job atomically publishes the table's next version and ``<job>_outcomes`` to ``target`` and returns
the outcomes. ``poolbuy.plans.flows`` chains several writes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF
from poolbuy.run import Run
from poolbuy.writes import audit, rules
from poolbuy.writes.batch import Batch
from poolbuy.writes.guards import Write


def _publish(
    write: Write,
    spark: SparkSession,
    source: Source,
    target: str | None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    run = Run(write.name, spark, source, target, write.inputs, as_of, once=True)
    if not run.is_finished:
        run.finish(Batch(run, run.db, [write], as_of).next_tables())
    return write.report(run.read(write.outcome_table))


def create_active_member(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the requested members that are active and have all required values and an unused id."""
    return _publish(rules.CREATE_MEMBER, spark, source, target)


def create_active_supplier(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the requested suppliers that are active and have all required values and an unused id."""
    return _publish(rules.CREATE_SUPPLIER, spark, source, target)


def create_active_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the requested products that have an active supplier and non-negative price and stock."""
    return _publish(rules.CREATE_PRODUCT, spark, source, target)


def create_active_groupbuy(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the requested group buys that have valid terms, an active organizer and an available product."""
    return _publish(rules.CREATE_GROUPBUY, spark, source, target)


def create_pending_order(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert the requested orders that reference an active member and an open group buy."""
    return _publish(rules.CREATE_ORDER, spark, source, target, as_of)


def delete_pending_order(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete pending orders at the buyer's request, unless payment or fulfillment has begun."""
    return _publish(rules.DELETE_ORDER, spark, source, target)


def delete_active_groupbuy(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete active group buys at the organizer's request, unless they have orders."""
    return _publish(rules.DELETE_GROUPBUY, spark, source, target)


def delete_inactive_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested inactive products that no group buy references."""
    return _publish(rules.DELETE_PRODUCT, spark, source, target)


def delete_inactive_supplier(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested inactive suppliers that no product references."""
    return _publish(rules.DELETE_SUPPLIER, spark, source, target)


def delete_inactive_member(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested inactive members that no order or group buy references."""
    return _publish(rules.DELETE_MEMBER, spark, source, target)


def audit_request_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests made under a role whose views do not expose the requested write."""
    return audit.role_mismatches(Database.open(spark, source))
