"""Tests for the database maintenance jobs: CDC merge, settlement and purge."""

from poolbuy import Store
from poolbuy.definitions import sql
from poolbuy.plans import changes, history, loading, progress, purge, settlement
from poolbuy.schema import (
    GROUPBUY,
    MEMBER,
    ORDER,
    ORDER_CHANGE,
    PRODUCT,
    SUPPLIER,
    WRITABLE_TABLES,
)
from poolbuy.views import jobs as views
from tests import marketplace
from tests.by_hand import ReferenceDatabase
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.failures import stop_before_writing, written_tables
from tests.marketplace import january, make_rows


def test_merge_matches_sql_and_is_idempotent(spark, export, target):
    merged_df = changes.merge_order_changes(spark, export, target)
    assert_matches_sql(merged_df, export, sql("plans", "merged_orders"))
    assert_same_rows(changes.merge_order_changes(spark, [target, export]), merged_df)


def test_interrupted_merge_leaves_previous_version_readable(
    spark, handmade, messy, target
):
    previous_rows = rows(changes.merge_order_changes(spark, handmade, target))
    with stop_before_writing("gb_order"):
        changes.merge_order_changes(spark, messy, target)
    assert_same_rows(Store(spark, target).read("gb_order"), previous_rows)


def test_late_arriving_changes_do_not_overwrite_newer_changes(
    spark, handmade, tmp_path, target
):
    def merge(name, *change_log):
        marketplace.add_file(
            tmp_path / name, ORDER_CHANGE, make_rows(ORDER_CHANGE, *change_log)
        )
        merged_df = changes.merge_order_changes(
            spark, [target, tmp_path / name], target
        )
        return merged_df.filter("order_id < 1003").select(
            "order_id", "quantity", "last_change_id"
        )

    late_changes = [
        (change_id, "update", january(16), key, 100, 1, change_id)
        for change_id, key in ((7, 1001), (8, 1000), (6, 1002))
    ]
    loading.load_tables(spark, handmade, target)
    merge(
        "first",
        (9, "delete", january(17), 1001),
        (10, "update", january(17), 1000, 100, 1, 10),
    )
    assert_same_rows(merge("second", *late_changes), [(1000, 10, 10), (1002, 6, 6)])

    loading.load_with_quarantine(spark, handmade, target)
    assert_same_rows(
        merge("after_reload", *late_changes), [(1000, 8, 8), (1001, 7, 7), (1002, 6, 6)]
    )


def assert_totals_match_recomputed(spark, export, target, merged_path):
    changes.merge_order_changes(spark, export, str(merged_path))
    totals_df = Store(spark, target).read(progress.TOTALS_TABLE)
    assert_same_rows(
        totals_df,
        views.v_m_groupbuy_progress(spark, [merged_path, export]).select(
            *totals_df.columns
        ),
    )


def test_incremental_refresh_matches_full_recompute(spark, export, target, tmp_path):
    progress_changes_df = progress.refresh_progress_from_changes(spark, export, target)
    assert_matches_sql(progress_changes_df, export, sql("plans", "progress_moves"))
    assert_totals_match_recomputed(spark, export, target, tmp_path / "merged")
    with written_tables() as written:
        assert_same_rows(
            progress.refresh_progress_from_changes(spark, export, target),
            progress_changes_df,
        )
    assert written == []


def test_appended_change_can_revert_earlier_progress_change(spark, tmp_path, target):
    export = marketplace.write_export(
        tmp_path / "export", marketplace.make_sample_tables()
    )
    marketplace.add_file(
        export,
        ORDER_CHANGE,
        make_rows(ORDER_CHANGE, (1, "update", january(16), 1000, 101, 1, 8)),
    )
    assert_same_rows(
        progress.refresh_progress_from_changes(spark, export, target),
        [(100, 12, 4, 2, 1, "lost"), (101, 0, 8, 0, 1, "reached")],
    )

    marketplace.add_file(
        export,
        ORDER_CHANGE,
        make_rows(ORDER_CHANGE, (2, "update", january(17), 1000, 100, 1, 9)),
    )
    with written_tables() as written:
        assert_same_rows(
            progress.refresh_progress_from_changes(spark, export, target),
            [(100, 12, 13, 2, 2, "none")],
        )
    assert written == [progress.PROGRESS_CHANGES_TABLE, progress.TOTALS_TABLE]
    assert_totals_match_recomputed(spark, export, target, tmp_path / "merged")


def test_status_history_matches_sql(spark, export):
    assert_matches_sql(
        history.order_status_history(spark, export),
        export,
        sql("plans", "status_history"),
    )


def test_status_history_collapses_repeated_statuses_and_tracks_reinserts(
    spark, tmp_path
):
    change_log = make_rows(
        ORDER_CHANGE,
        (4, "insert", january(18), 7, 1, 1, 1, "pending"),
        (1, "update", january(16), 7, 1, 1, 2, "pending"),
        (3, "delete", january(18), 7),
        (2, "update", january(17), 7, 1, 1, 2, None),
    )
    export = marketplace.write_export(
        tmp_path,
        {ORDER: make_rows(ORDER, (7, 1, 1, 1, "pending")), ORDER_CHANGE: change_log},
    )
    assert_same_rows(
        history.order_status_history(spark, export),
        [
            (7, 1, "pending", False, None, january(17), False),
            (7, 2, None, False, january(17), january(18), False),
            (7, 3, None, True, january(18), january(18), False),
            (7, 4, "pending", False, january(18), None, True),
        ],
    )


def test_settlement_updates_only_statuses_and_is_idempotent(spark, export, target):
    report_df = settlement.settle_expired_groupbuys(spark, export, target)
    assert_matches_sql(report_df, export, sql("plans", "settlements"))

    ref_db = ReferenceDatabase(export)
    store = Store(spark, target)
    new_statuses = dict(rows(report_df.select("groupbuy_id", "new_status")))
    cancelled_orders = [
        order
        for order in ref_db.tables[ORDER].values()
        if new_statuses.get(order["groupbuy_id"]) == "cancelled"
        and order["status"] != "cancelled"
    ]
    for order in cancelled_orders:
        order["status"] = "cancelled"
    for key, status in new_statuses.items():
        ref_db.tables[GROUPBUY][key]["status"] = status
    for table in (GROUPBUY, ORDER):
        assert_same_rows(store.read(table.name), ref_db.tuples(table))
    assert_same_rows(
        store.read("order_refunds").select("order_id"),
        [(order["order_id"],) for order in cancelled_orders],
    )
    assert settlement.settle_expired_groupbuys(spark, [target, export]).isEmpty()


def test_settlement_refunds_orders_on_missed_target_and_publishes_atomically(
    spark, handmade, target
):
    with stop_before_writing("gb_order"):
        settlement.settle_expired_groupbuys(spark, handmade, target)
    assert Store(spark, target).tables == {}
    assert_same_rows(
        settlement.settle_expired_groupbuys(spark, handmade, target),
        [(102, 4, 1, "cancelled", 1, 80)],
    )
    assert_same_rows(Store(spark, target).read("order_refunds"), [(1004, 102, 2, 80)])


def test_in_place_settlement_reports_each_groupbuy_once_and_keeps_earlier_refunds(
    spark, handmade, target
):
    def settle(day):
        return settlement.settle_expired_groupbuys(
            spark, [target, handmade], target, january(day)
        )

    assert_same_rows(settle(15).select("groupbuy_id"), [(102,)])
    assert settle(15).isEmpty()
    assert_same_rows(
        settle(31), [(100, 10, 12, "closed", 0, 0), (101, 5, 0, "cancelled", 0, 0)]
    )
    assert_same_rows(Store(spark, target).read("order_refunds"), [(1004, 102, 2, 80)])


def test_purge_matches_iterative_deletion(spark, export, target):
    ref_db = ReferenceDatabase(export)
    assert_same_rows(purge.purge_stale_rows(spark, export, target), ref_db.purge())
    for table in WRITABLE_TABLES:
        assert_same_rows(Store(spark, target).read(table.name), ref_db.tuples(table))


def test_purge_deletes_full_dependency_chain_and_is_idempotent(spark, tmp_path, target):
    tables = {
        MEMBER: make_rows(MEMBER, (1, "Al", "inactive"), (2, "Bo", "inactive")),
        SUPPLIER: make_rows(SUPPLIER, (3, "Old Mill", "inactive")),
        PRODUCT: make_rows(PRODUCT, (4, 3, "Flour", 15, 5, "inactive")),
        GROUPBUY: make_rows(
            GROUPBUY, (5, 1, 4, 10, 12, january(1), january(15), "active")
        ),
        ORDER: make_rows(ORDER, (6, 5, 2, 1, "pending")) * 2,
    }
    export = marketplace.write_export(tmp_path / "export", tables)
    assert_same_rows(
        purge.purge_stale_rows(spark, export, target).drop("table_name"),
        [(6, 1), (5, 2), (2, 2), (4, 3), (1, 3), (3, 4)],
    )
    assert purge.purge_stale_rows(spark, [target, export]).isEmpty()
    assert purge.purge_stale_rows(spark, [target, export], target).isEmpty()
