"""Streaming jobs for order intake, order change data capture (CDC) and fulfillment tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from poolbuy.database import Database, Source
from poolbuy.functions import first_that_applies, is_running
from poolbuy.operators.frames import clustered_by, clear_partitioning, union_all
from poolbuy.plans.changes import get_latest_changes
from poolbuy.schema import CREATE_REQUEST, FULFILLMENT, ORDER, ORDER_CHANGE
from poolbuy.sources.scratch import materialize_all
from poolbuy.sources.store import Store, Tables
from poolbuy.streaming.runtime import (
    NO_BATCH,
    Pace,
    cached,
    publish_batches,
    read_stream,
)
from poolbuy.views import admin, member
from poolbuy.writes.rules import CREATE_ORDER

ACCEPTED = "accepted_orders"
REFUSED = "refused_order_requests"
MIRROR = "order_mirror"
FULFILLMENT_STATE = "latest_fulfillment"


def stream_order_intake(
    spark: SparkSession, source: Source, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Validate incoming order requests and route them to ``accepted_orders`` or ``refused_order_requests``.

    The validation rules match the batch job's, with two differences: the group buy must have been open at
    request time, and if an order has several valid requests, the first is accepted. Return the request
    count per order and outcome.
    """
    store = Store(spark, target)
    db = Database.open(spark, source)
    requests = read_stream(spark, source, CREATE_REQUEST, pace).filter(
        CREATE_ORDER.is_requested()
    )
    # Materialize the lookups once, sorted by ID, so each micro-batch can skip files outside its ID range.
    lookup_sources = [
        db[ORDER].selectExpr("order_id", "true AS is_taken").distinct(),
        admin.active_members(db).selectExpr("member_id", "true AS may_order"),
        member.get_offered_groupbuys(db).select("groupbuy_id", "start_at", "end_at"),
    ]
    lookups = materialize_all(
        *(clustered_by(df, df.columns[0]) for df in lookup_sources)
    )

    def stage_batch(batch: DataFrame) -> Tables:
        with cached(_validate_requests(batch, lookups)) as validated:
            outcomes = _with_outcome(
                validated, store.read(ACCEPTED) if ACCEPTED in store else None
            )
            return {
                ACCEPTED: store.stage_append(ACCEPTED, CREATE_ORDER.new_rows(outcomes)),
                REFUSED: store.stage_append(
                    REFUSED, outcomes.filter("outcome <> 'ok'")
                ),
            }

    publish_batches(
        requests.select("request_id", "requested_at", *ORDER.required),
        store,
        "order_intake",
        stage_batch,
        pace,
    )
    outcomes = [
        store.read(ACCEPTED).selectExpr("order_id", "'ok' AS outcome"),
        store.read(REFUSED),
    ]
    return (
        union_all(outcomes)
        .groupBy("order_id", "outcome")
        .agg(count("*").alias("request_count"))
    )


def _validate_requests(requests: DataFrame, lookups: list[DataFrame]) -> DataFrame:
    """Add a ``fault`` column with the first rule each request fails, evaluated independently of other requests."""
    enriched = requests
    join_keys = [lookup.columns[0] for lookup in lookups]
    key_ranges = requests.agg(
        *(struct(F.min(key), F.max(key)) for key in join_keys)
    ).first()
    for lookup, key, (min_key, max_key) in zip(lookups, join_keys, key_ranges):
        request_keys = requests.select(key).distinct()
        matched = lookup.filter(col(key).between(min_key, max_key)).join(
            request_keys, key, "left_semi"
        )
        enriched = enriched.join(clear_partitioning(matched, key), key, "left")
    is_eligible = coalesce(
        col("may_order") & is_running(col("requested_at")), lit(False)
    )
    checks = CREATE_ORDER.row_faults() | {
        "duplicate_key": col("is_taken"),
        "parent_not_eligible": ~is_eligible,
    }
    return enriched.select(*requests.columns, first_that_applies(checks).alias("fault"))


def _with_outcome(validated: DataFrame, accepted: DataFrame | None) -> DataFrame:
    """Add an ``outcome`` column, accepting the first valid request for each order not already in ``accepted``."""
    to_accept = (
        validated.filter("fault IS NULL")
        .groupBy("order_id")
        .agg(F.min("request_id").alias("request_id"))
    )
    if accepted is not None:
        to_accept = to_accept.join(
            accepted.join(to_accept, "order_id", "left_semi"), "order_id", "left_anti"
        )
    return (
        validated.join(
            to_accept.selectExpr("request_id", "'ok' AS outcome"), "request_id", "left"
        )
        .withColumn("outcome", coalesce("fault", "outcome", lit("duplicate_key")))
        .drop("fault")
    )


def stream_merge_order_changes(
    spark: SparkSession, source: Source, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Merge the order change log into a replica of the order table, tolerating out-of-order changes.

    Upserts are sequenced by ``last_change_id``, so a late change cannot overwrite a newer one or restore a
    deleted order, and the streaming query itself is stateless.
    """
    store = Store(spark, target)
    if MIRROR not in store.marks:
        snapshot = Database.open(spark, source).check(ORDER).rows(ORDER)
        store.publish(
            {ORDER.name: snapshot.selectExpr("*", "bigint(NULL) AS last_change_id")},
            {MIRROR: NO_BATCH},
        )

    def stage_batch(changes: DataFrame) -> Tables:
        latest = get_latest_changes(changes)
        return {
            ORDER.name: store.stage_upsert(
                ORDER.name, latest, ["order_id"], "last_change_id", "is_deleted"
            )
        }

    publish_batches(
        read_stream(spark, source, ORDER_CHANGE, pace), store, MIRROR, stage_batch, pace
    )
    return store.read(ORDER.name)


def track_fulfillment_states(events: DataFrame) -> DataFrame:
    """Aggregate a fulfillment stream into each order's latest status and first delivery time.

    Min and max are idempotent and order-independent, so duplicate and late events need no special handling.
    """
    return (
        events.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expr("max(struct(updated_at, fulfillment_id, status)) AS latest"),
            expr(
                "min(IF(status = 'delivered', updated_at, NULL)) AS first_delivered_at"
            ),
        )
        .selectExpr(
            "order_id",
            "latest.fulfillment_id",
            "latest.status AS fulfillment_status",
            "latest.updated_at AS fulfillment_at",
            "first_delivered_at",
        )
    )


def stream_latest_fulfillment(
    spark: SparkSession, source: Source, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``latest_fulfillment`` with each order's latest fulfillment status and first delivery time."""
    store = Store(spark, target)

    def stage_batch(updates: DataFrame) -> Tables:
        return {
            FULFILLMENT_STATE: store.stage_upsert(
                FULFILLMENT_STATE, updates, ["order_id"]
            )
        }

    states = track_fulfillment_states(read_stream(spark, source, FULFILLMENT, pace))
    publish_batches(states, store, FULFILLMENT_STATE, stage_batch, pace)
    return store.read(FULFILLMENT_STATE)
