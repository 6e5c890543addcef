import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from poolbuy import Store
from poolbuy.definitions import sql
from poolbuy.schema import CREATE_REQUEST, FULFILLMENT, ORDER, ORDER_CHANGE, PAYMENT
from poolbuy.streaming import groupbuys, orders, payments
from poolbuy.streaming.runtime import NO_BATCH, Pace
from poolbuy.views import jobs as views
from tests import marketplace
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan, query
from tests.failures import Stopped
from tests.marketplace import january, make_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1, partitions=2)

STREAMS = [
    (orders.stream_order_intake, [CREATE_REQUEST], sql("streaming", "intake_outcomes")),
    (orders.stream_merge_order_changes, [ORDER_CHANGE], sql("plans", "merged_orders")),
    (
        orders.stream_latest_fulfillment,
        [FULFILLMENT],
        sql("streaming", "latest_fulfillment"),
    ),
    (groupbuys.stream_groupbuy_progress, [ORDER], sql("streaming", "live_progress")),
    (
        groupbuys.stream_trending_groupbuys,
        [ORDER],
        sql("streaming", "trending_groupbuys"),
    ),
    (payments.stream_hourly_payments, [PAYMENT], sql("streaming", "hourly_payments")),
    (
        payments.stream_unpaid_orders,
        [ORDER, PAYMENT],
        sql("streaming", "unpaid_orders"),
    ),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "streamed", "definition"),
    STREAMS,
    ids=[job.__name__ for job, _, _ in STREAMS],
)


def run_with_injected_failure(job, spark, export, target, *, after_publishing):
    """Run a stream and fail its next micro-batch just before or just after it is published."""
    original_publish = Store.publish

    def failing_publish(store, tables, marks):
        is_batch = any(
            isinstance(mark, int) and mark != NO_BATCH for mark in marks.values()
        )
        staged = store.stage_all(tables)
        if after_publishing or not is_batch:
            original_publish(store, staged, marks)
        if is_batch:
            raise Stopped

    with mock.patch.object(Store, "publish", failing_publish), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, export, target, pace=ONE_FILE_PER_BATCH)


@parametrize_streams
def test_stream_matches_sql_definition(spark, sample, job, streamed, definition):
    assert_matches_sql(job(spark, sample), sample, definition)


@parametrize_streams
def test_stream_handles_out_of_order_batches_and_restarts(
    spark, messy_tables, tmp_path, target, job, streamed, definition
):
    rng = random.Random(11)
    export = str(tmp_path / "export")
    for table, rows in messy_tables.items():
        shuffled = rng.sample(rows, len(rows))
        num_files = 3 if table in streamed else 1
        for file_index in range(num_files):
            marketplace.add_file(export, table, shuffled[file_index::num_files])

    run_with_injected_failure(job, spark, export, target, after_publishing=True)
    run_with_injected_failure(job, spark, export, target, after_publishing=False)
    assert_matches_sql(
        job(spark, export, target, pace=ONE_FILE_PER_BATCH), export, definition
    )


def test_incremental_trending_batch_applies_top_n_before_shuffle(
    spark, tmp_path, target, monkeypatch
):
    export = str(tmp_path / "export")
    plans = []
    original_stage = Store.stage

    def capture_plan_and_stage(store, name, df):
        plans.append(get_physical_plan(df))
        return original_stage(store, name, df)

    monkeypatch.setattr(Store, "stage", capture_plan_and_stage)
    # Group buys 1 and 2 lead after the first batch. Both are then overtaken, although 1 gains a buyer (2 gains none).
    first_batch = [(1, 1), (1, 2), (2, 1), (3, None), (None, 1)]
    second_batch = [
        (1, 1),
        (1, 3),
        *(
            (groupbuy_id, member_id)
            for groupbuy_id in (3, 4, 5)
            for member_id in range(4)
        ),
    ]
    for batch_id, id_pairs in enumerate([first_batch, second_batch]):
        order_rows = [
            (100 * batch_id + i, *id_pair, 1, None, january(2))
            for i, id_pair in enumerate(id_pairs)
        ]
        marketplace.add_file(export, ORDER, make_rows(ORDER, *order_rows, *order_rows))
        trending_df = groupbuys.stream_trending_groupbuys(
            spark, export, target, top=2, pace=ONE_FILE_PER_BATCH
        )

    assert_same_rows(
        trending_df.select("rank_no", "groupbuy_id", "buyer_count"),
        [(1, 3, 4), (2, 4, 4)] * 4,
    )
    pre_shuffle_plan = plans[-1].partition("ExistingRDD")[0].rpartition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_late_arriving_on_time_payment_clears_unpaid_flag(spark, tmp_path, target):
    export = marketplace.write_export(
        tmp_path / "export", marketplace.make_sample_tables()
    )

    def get_unpaid_orders():
        return payments.stream_unpaid_orders(spark, export, target).select(
            "order_id", "first_paid_at"
        )

    assert_same_rows(
        get_unpaid_orders(), [(1001, None), (1002, None), (1004, january(8))]
    )
    assert (
        sum(Store(spark, target).tables[payments.UNPAID].folders.values()) == 3
    ), "the paid order has left a row"
    late_payments = make_rows(
        PAYMENT,
        (5, 1001, 270, "paid", january(6)),
        (6, 1002, 90, "paid", january(6, 0, 1)),
    )
    marketplace.add_file(export, PAYMENT, late_payments)
    assert_same_rows(
        get_unpaid_orders(), [(1002, january(6, 0, 1)), (1004, january(8))]
    )


def test_unpaid_orders_are_flagged_as_time_advances_without_new_data(
    spark, tmp_path, target
):
    export = marketplace.write_export(
        tmp_path / "export", marketplace.make_sample_tables()
    )

    def get_unpaid_orders(day, **options):
        return payments.stream_unpaid_orders(
            spark, export, target, january(day), **options
        ).select("order_id")

    assert_same_rows(get_unpaid_orders(5), [])
    assert_same_rows(get_unpaid_orders(6), [(1001,), (1002,)])
    marketplace.add_file(
        export, PAYMENT, make_rows(PAYMENT, (5, 1001, 270, "paid", january(5)))
    )
    assert_same_rows(get_unpaid_orders(6), [(1002,)])
    assert_same_rows(get_unpaid_orders(9), [(1002,), (1004,)])
    with pytest.raises(ValueError, match="going back"):
        get_unpaid_orders(8)
    with pytest.raises(ValueError, match="was started with"):
        get_unpaid_orders(9, term_hours=24)


def test_out_of_order_update_does_not_restore_deleted_order(spark, tmp_path, target):
    export = marketplace.write_export(
        tmp_path / "export", marketplace.make_sample_tables()
    )
    for change in [
        (9, "delete", january(17), 1001),
        (8, "update", january(18), 1001, 100, 2, 7, "pending"),
    ]:
        marketplace.add_file(export, ORDER_CHANGE, make_rows(ORDER_CHANGE, change))
        orders.stream_merge_order_changes(spark, export, target)
    assert_same_rows(
        views.v_m_create_pending_order(spark, target).select("order_id"), [(1002,)]
    )


def test_invalid_payments_are_quarantined_once(spark, messy, target):
    payments.stream_hourly_payments(spark, messy, target)
    expected = """SELECT DISTINCT *, IF(paid_at IS NULL, 'missing_time', 'unknown_status') FROM gb_payment
                  WHERE paid_at IS NULL OR status IS NULL OR status NOT IN ('paid', 'failed')"""
    assert_same_rows(
        Store(spark, target).read(payments.QUARANTINE), query(messy, expected)
    )


def test_intake_accepts_previously_rejected_order_exactly_once(spark, tmp_path, target):
    export = marketplace.write_export(
        tmp_path / "export", marketplace.make_sample_tables()
    )
    order = {
        "target_table": "gb_order",
        "order_id": 7,
        "groupbuy_id": 101,
        "member_id": 2,
        "status": "pending",
    }
    for request_id, day in [(3, 14), (2, 15), (1, 16)]:
        request = order | {
            "request_id": request_id,
            "requested_at": january(day),
            "quantity": day,
        }
        marketplace.add_file(export, CREATE_REQUEST, [request])
        orders.stream_order_intake(spark, export, target)

    store = Store(spark, target)
    assert_same_rows(
        store.read(orders.ACCEPTED), [(7, 101, 2, 15, "pending", january(15), None)]
    )
    rejected_df = store.read(orders.REFUSED).select("request_id", "outcome")
    assert_same_rows(rejected_df, [(3, "parent_not_eligible"), (1, "duplicate_key")])


def test_stream_config_is_isolated_from_session(spark, handmade, target):
    original_conf = spark.conf.getAll
    orders.stream_latest_fulfillment(spark, handmade, target, Pace(partitions=3))
    assert spark.conf.getAll == original_conf and spark.streams.active == []
    offset_log = Path(
        target, "checkpoints", orders.FULFILLMENT_STATE, "offsets", "0"
    ).read_text()
    assert (
        "RocksDBStateStoreProvider" in offset_log
        and '"spark.sql.shuffle.partitions":"3"' in offset_log
    )


def test_checkpoint_records_session_shuffle_partitions(
    spark, configure, handmade, target
):
    configure("spark.sql.shuffle.partitions", 5)
    orders.stream_latest_fulfillment(spark, handmade, target)
    offset_log = Path(
        target, "checkpoints", orders.FULFILLMENT_STATE, "offsets", "0"
    ).read_text()
    assert '"spark.sql.shuffle.partitions":"5"' in offset_log


def test_stream_without_files_publishes_empty_table_and_resumes(
    spark, tmp_path, target
):
    export = tmp_path / "export"
    (export / "gb_payment.parquet").mkdir(parents=True)
    assert payments.stream_hourly_payments(spark, str(export), target).isEmpty()
    marketplace.add_file(
        export, PAYMENT, make_rows(PAYMENT, (1, 1, 5, "paid", january(2, 9, 59)))
    )
    assert_same_rows(
        payments.stream_hourly_payments(spark, str(export), target),
        [(january(2, 9), 1, 0, 5, 0.0)],
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path, target
):
    export = marketplace.write_export(
        tmp_path / "export", marketplace.make_sample_tables()
    )

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Store(spark, target).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            orders.stream_latest_fulfillment,
            spark,
            export,
            target,
            Pace(interval="200 milliseconds"),
        )
        try:
            wait_for_version(1)
            marketplace.add_file(
                export,
                FULFILLMENT,
                make_rows(FULFILLMENT, (4, 1000, january(13), "delivered")),
            )
            wait_for_version(2)
        finally:
            for active_query in spark.streams.active:
                active_query.processAllAvailable()
                active_query.stop()
    assert_same_rows(
        future.result().select("order_id", "first_delivered_at"),
        [(1000, january(13)), (1004, january(14))],
    )
