from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from poolbuy import Store
from poolbuy.definitions import sql
from poolbuy.plans import flows, loading
from poolbuy.plans.integrity import IntegrityError
from poolbuy.schema import (
    CREATE_REQUEST,
    DELETE_REQUEST,
    GROUPBUY,
    MEMBER,
    ORDER,
    PRODUCT,
    SUPPLIER,
    WRITABLE_TABLES,
)
from poolbuy.views import jobs as views
from poolbuy.writes import rules
from tests.by_hand import ReferenceDatabase
from tests.compare import assert_same_rows, query, rows
from tests.failures import stop_before_writing, written_tables


def assert_tables_equal(store, ref_db, tables):
    for table in tables:
        assert_same_rows(store.read(table.name), ref_db.tuples(table))


def apply_reference_batch(ref_db):
    step_outcomes = {
        "create": [
            ref_db.create(table)
            for table in (MEMBER, SUPPLIER, PRODUCT, GROUPBUY, ORDER)
        ],
        "delete": [
            ref_db.delete(table)
            for table in (ORDER, GROUPBUY, PRODUCT, SUPPLIER, MEMBER)
        ],
    }
    expected = []
    for action, request_table in (
        ("create", CREATE_REQUEST),
        ("delete", DELETE_REQUEST),
    ):
        outcomes = {
            request_id: outcome
            for step in step_outcomes[action]
            for request_id, outcome in step.items()
        }
        expected += [
            (
                action,
                row["request_id"],
                row["target_table"],
                outcomes.get(row["request_id"], "unknown_table"),
            )
            for row in ref_db.exported[request_table]
        ]
    return expected


def test_member_flow(spark, export, target):
    ref_db = ReferenceDatabase(export)
    old_groupbuy_ids = set(ref_db.tables[GROUPBUY])
    old_order_ids = set(ref_db.tables[ORDER])
    ref_db.create(GROUPBUY)
    ref_db.create(ORDER)
    all_orders = dict(ref_db.tables[ORDER])
    ref_db.delete(ORDER)
    insert_counts = Counter(
        all_orders[key]["groupbuy_id"] for key in all_orders.keys() - old_order_ids
    )
    delete_counts = Counter(
        all_orders[key]["groupbuy_id"]
        for key in all_orders.keys() - ref_db.tables[ORDER].keys()
    )
    ordered_qty = ref_db.ordered_qty()

    assert_same_rows(
        flows.member_flow(spark, export, target),
        [
            (
                key,
                key not in old_groupbuy_ids,
                insert_counts[key],
                delete_counts[key],
                ordered_qty[key],
            )
            + (
                (
                    None
                    if row["target_qty"] is None
                    else ordered_qty[key] >= row["target_qty"]
                ),
            )
            for key, row in ref_db.tables[GROUPBUY].items()
        ],
    )
    assert_tables_equal(Store(spark, target), ref_db, [GROUPBUY, ORDER])
    progress_df = spark.sql(
        "SELECT groupbuy_id, ordered_qty FROM v_m_groupbuy_progress"
    )
    assert_same_rows(
        progress_df, [(key, ordered_qty[key]) for key in ref_db.tables[GROUPBUY]]
    )


def test_organizer_flow(spark, export, target):
    ref_db = ReferenceDatabase(export)
    old_groupbuys = dict(ref_db.tables[GROUPBUY])
    ordered_qty = ref_db.ordered_qty()
    ref_db.delete(GROUPBUY)
    order_counts = Counter(
        order["groupbuy_id"]
        for order in ref_db.tables[ORDER].values()
        if order["member_id"] in ref_db.tables[MEMBER]
    )
    metrics = defaultdict(list)
    for key, row in old_groupbuys.items():
        retained_metrics = (
            0,
            1,
            order_counts[key],
            ordered_qty[key],
            ordered_qty[key] * (row["group_price"] or 0),
        )
        metrics[row["organizer_id"]].append(
            retained_metrics if key in ref_db.tables[GROUPBUY] else (1, 0, 0, 0, 0)
        )
    metrics.pop(None, None)

    report_df = flows.organizer_flow(spark, export, target)
    assert_same_rows(
        report_df,
        [(organizer, *map(sum, zip(*values))) for organizer, values in metrics.items()],
    )
    store = Store(spark, target)
    assert_tables_equal(store, ref_db, [GROUPBUY])
    assert_same_rows(
        store.read("organizer_summary"),
        views.v_o_my_groupbuy_summary(spark, [target, export]),
    )
    assert_same_rows(
        store.read("organizer_orders"),
        views.v_o_my_groupbuy_orders(spark, [target, export]),
    )


def test_organizer_flow_rerun_overwrites_exports(spark, messy, handmade, target):
    flows.organizer_flow(spark, messy, target)
    flows.organizer_flow(spark, handmade, target)
    assert_same_rows(
        Store(spark, target).read("organizer_orders"),
        views.v_o_my_groupbuy_orders(spark, handmade),
    )


def test_admin_flow(spark, export, target):
    ref_db = ReferenceDatabase(export)
    tables = (MEMBER, SUPPLIER, PRODUCT)
    old_tables = {table: dict(ref_db.tables[table]) for table in tables}
    for table in tables:
        ref_db.create(table)
    for table in reversed(tables):
        ref_db.delete(table)

    def get_change_type(table, key):
        return (
            "added"
            if key not in old_tables[table]
            else "kept" if key in ref_db.tables[table] else "removed"
        )

    assert_same_rows(
        flows.admin_flow(spark, export, target),
        [
            (
                table.name,
                key,
                row[table.key.replace("_id", "_name")],
                row["status"],
                get_change_type(table, key),
            )
            for table in tables
            for key, row in (old_tables[table] | ref_db.tables[table]).items()
        ],
    )
    assert_tables_equal(Store(spark, target), ref_db, tables)
    assert_same_rows(spark.table("v_a_member_full_list"), ref_db.tuples(MEMBER))


def test_write_batch(spark, sample, target):
    ref_db = ReferenceDatabase(sample)
    assert_same_rows(
        flows.apply_write_batch(spark, sample, target), apply_reference_batch(ref_db)
    )
    assert_tables_equal(Store(spark, target), ref_db, WRITABLE_TABLES)


def test_unauthorized_requests_are_rejected_without_blocking_others(
    spark, messy, target
):
    ref_db, rejected = ReferenceDatabase(messy), {}
    for action, request_id, table, _, required_role, _ in query(
        messy, sql("writes", "role_mismatches")
    ):
        if required_role:
            rejected[action, request_id] = (action, request_id, table, "not_permitted")
    for action, request_table in (
        ("create", CREATE_REQUEST),
        ("delete", DELETE_REQUEST),
    ):
        requests = ref_db.exported[request_table]
        ref_db.exported[request_table] = [
            row for row in requests if (action, row["request_id"]) not in rejected
        ]

    assert_same_rows(
        flows.apply_permitted_writes(spark, messy, target),
        [*apply_reference_batch(ref_db), *rejected.values()],
    )
    assert_tables_equal(Store(spark, target), ref_db, WRITABLE_TABLES)


def test_interrupted_batch_leaves_database_unchanged_and_resumes(spark, messy, target):
    loading.load_tables(spark, messy, target)
    loaded_tables = Store(spark, target).tables
    sources = [target, messy]
    for table in ("create_pending_order_outcomes", "gb_order"):
        with stop_before_writing(table):
            flows.apply_write_batch(spark, sources, target)
        assert Store(spark, target).tables == loaded_tables

    ref_db = ReferenceDatabase(messy)
    with written_tables() as written:
        outcomes = rows(flows.apply_write_batch(spark, sources, target))
    assert not {write.outcome_table for write in rules.WRITES} & set(written)
    assert_same_rows(outcomes, apply_reference_batch(ref_db))
    assert_tables_equal(Store(spark, target), ref_db, WRITABLE_TABLES)

    with written_tables() as written:
        assert_same_rows(flows.apply_write_batch(spark, sources, target), outcomes)
    assert written == []


def test_batch_that_creates_orphan_rows_is_not_published(
    spark, messy, target, monkeypatch
):
    rule_without_fk_checks = replace(rules.CREATE_PRODUCT, parents={})
    monkeypatch.setattr(rules, "WRITES", (rule_without_fk_checks,))
    with pytest.raises(IntegrityError, match="gb_product: .* orphan_supplier_id"):
        flows.apply_write_batch(spark, messy, target)
    assert Store(spark, target).tables == {}
