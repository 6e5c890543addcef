import pytest

from poolbuy import Database, Store
from poolbuy.defaults import AS_OF
from poolbuy.definitions import sql
from poolbuy.schema import DELETE_REQUEST, ORDER
from poolbuy.writes import jobs
from poolbuy.writes.guards import Delete
from poolbuy.writes.rules import WRITES
from tests import marketplace
from tests.by_hand import ReferenceDatabase
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import stop_before_writing

parametrize_writes = pytest.mark.parametrize(
    "write", WRITES, ids=lambda write: write.name
)


@parametrize_writes
def test_write_publishes_expected_outcomes_and_updated_table(
    spark, export, target, write
):
    report_df = getattr(jobs, write.name)(spark, export, target)
    definition = sql(
        "writes", f"{write.table.name.removeprefix('gb_')}_{write.action}_outcomes"
    )
    assert_matches_sql(report_df, export, definition)

    reference_db = ReferenceDatabase(export)
    store = Store(spark, target)
    expected_outcomes = getattr(reference_db, write.action)(write.table)
    assert "ok" in expected_outcomes.values()
    assert_same_rows(
        store.read(write.outcome_table).select("request_id", "outcome"),
        expected_outcomes.items(),
    )
    assert store.read(write.table.name).schema == write.table.schema
    assert_same_rows(store.read(write.table.name), reference_db.tuples(write.table))

    replayed_df = write.decide(Database.open(spark, [target, export]), AS_OF)
    assert replayed_df.filter("outcome = 'ok'").isEmpty()


@parametrize_writes
def test_messy_export_covers_every_rejection_reason(messy, write):
    if isinstance(write, Delete):
        reasons = {"not_found", "bad_status", "referenced"} | (
            {"not_owner"} if write.owner else set()
        )
    else:
        reasons = {"missing_value", "bad_status", "duplicate_key"}
        reasons |= {"bad_value", "parent_not_eligible"} if write.parents else set()
    assert set(
        getattr(ReferenceDatabase(messy), write.action)(write.table).values()
    ) == reasons | {"ok"}


@parametrize_writes
def test_write_reads_only_declared_inputs(spark, messy, write):
    full_db = Database.open(spark, messy)
    inputs_db = Database.of(spark, {table: full_db[table] for table in write.inputs})
    assert write.apply(inputs_db, write.decide(inputs_db, AS_OF)).rows(
        write.table
    ).columns == list(write.table.columns)


def test_owner_delete_requests_remove_only_unreferenced_rows(spark, tmp_path):
    tables = marketplace.make_sample_tables()
    deletes = [write for write in WRITES if isinstance(write, Delete)]
    requests = [
        {
            "target_table": write.table.name,
            "actor_id": row.get(write.owner),
            write.table.key: row[write.table.key],
        }
        for write in deletes
        for row in tables[write.table]
    ]
    tables[DELETE_REQUEST] = [
        request | {"request_id": request_id}
        for request_id, request in enumerate(requests)
    ]
    db = Database.open(spark, marketplace.write_export(tmp_path, tables))
    deleted_keys = {
        write.table.name: [
            row[1] for row in write.decide(db, AS_OF).filter("outcome = 'ok'").collect()
        ]
        for write in deletes
    }
    assert deleted_keys == dict(
        gb_order=[1002],
        gb_groupbuy=[101],
        gb_product=[14],
        gb_supplier=[3],
        gb_member=[4],
    )


def test_create_in_same_store_appends_only_new_rows(spark, messy, target):
    store = Store(spark, target)
    old_files = store.save(
        "gb_order", Database.open(spark, messy).rows(ORDER)
    ).inputFiles()
    jobs.create_pending_order(spark, [f"file://{target}/", messy], target)

    reference_db = ReferenceDatabase(messy)
    orders_df = Store(spark, target).read("gb_order")
    reference_db.create(ORDER)
    assert_same_rows(orders_df, reference_db.tuples(ORDER))
    assert set(old_files) < set(orders_df.inputFiles())


def test_interrupted_write_publishes_no_outcomes(spark, messy, target):
    with stop_before_writing("gb_member"):
        jobs.create_active_member(spark, messy, target)
    assert Store(spark, target).tables == {}


def test_role_audit_matches_sql_definition(spark, export):
    assert_matches_sql(
        jobs.audit_request_roles(spark, export),
        export,
        sql("writes", "role_mismatches"),
    )
