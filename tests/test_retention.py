"""Tests for period close, archiving and PII erasure."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from poolbuy import Store
from poolbuy.defaults import PERIOD_END
from poolbuy.definitions import sql
from poolbuy.plans import archive, changes, erasure, period, settlement
from poolbuy.plans.integrity import IntegrityError
from poolbuy.reports import jobs as reports
from poolbuy.schema import ORDER
from tests.compare import assert_matches_sql, assert_same_rows, query, rows
from tests.failures import stop_before_writing, written_tables


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (period.close_period, "period_standings"),
        (archive.archive_finished_groupbuys, "archive_moves"),
        (erasure.erase_member_data, "erased_texts"),
    ],
)
def test_job_matches_sql_definition(spark, sample, job, definition):
    assert_matches_sql(job(spark, sample), sample, sql("plans", definition))


def test_close_period_resumes_and_matches_its_four_jobs_run_separately(
    spark, messy, target, tmp_path
):
    with stop_before_writing(period.DISPATCH_TABLE):
        period.close_period(spark, messy, target)
    assert Store(spark, target).tables == {}
    with written_tables() as written:
        assert_matches_sql(
            period.close_period(spark, messy, target),
            messy,
            sql("plans", "period_standings"),
        )
    assert ORDER.name not in written

    baseline_path = str(tmp_path / "apart")
    changes.merge_order_changes(spark, messy, baseline_path)
    settlement.settle_expired_groupbuys(
        spark, [baseline_path, messy], baseline_path, PERIOD_END
    )
    store = Store(spark, target)
    for name in ("gb_groupbuy", "gb_order", "order_refunds", ORDER.companion):
        assert_same_rows(store.read(name), Store(spark, baseline_path).read(name))
    assert_same_rows(
        store.read(period.BALANCES_TABLE),
        reports.reconcile_payments(spark, [baseline_path, messy]),
    )
    assert_same_rows(
        store.read(period.DISPATCH_TABLE),
        reports.supplier_dispatch_list(spark, [baseline_path, messy]),
    )

    remerged_df = changes.merge_order_changes(spark, [target, messy], target)
    assert_same_rows(remerged_df.drop("last_change_id"), store.read("gb_order"))


@pytest.mark.parametrize("in_place", [True, False])
def test_later_cutoff_extends_archive_without_losing_or_duplicating_rows(
    spark, messy, target, in_place
):
    first_moves = rows(archive.archive_finished_groupbuys(spark, messy, target))
    assert_same_rows(first_moves, query(messy, sql("plans", "archive_moves")))
    source = [target, messy] if in_place else messy
    second_moves = rows(
        archive.archive_finished_groupbuys(spark, source, target, datetime(2024, 1, 10))
    )
    assert (
        first_moves
        and set(second_moves) - set(first_moves)
        and set(first_moves).isdisjoint(second_moves) == in_place
    )

    store = Store(spark, target)
    for table in archive.TABLES:
        archived = rows(store.read(f"{table}_archive"))
        moved = {
            (key, month)
            for name, key, _, month in first_moves + second_moves
            if name == table.name
        }
        assert_same_rows([(row[0], row[-1]) for row in archived], moved)
        all_rows = rows(store.read(table.name)) + [row[:-1] for row in archived]
        assert_same_rows(all_rows, query(messy, f"SELECT DISTINCT * FROM {table}"))


def test_archive_with_missing_rows_is_not_published(
    spark, handmade, target, monkeypatch
):
    monkeypatch.setattr(archive, "clustered_by", lambda df, *_: df.limit(0))
    with pytest.raises(IntegrityError, match="gb_groupbuy: 1 x unaccounted_row"):
        archive.archive_finished_groupbuys(spark, handmade, target, PERIOD_END)
    assert Store(spark, target).tables == {}


@pytest.mark.parametrize(
    "damage",
    [
        pytest.param(
            lambda df, is_first, is_second: df.union(df.filter(is_first)), id="doubled"
        ),
        pytest.param(
            lambda df, is_first, is_second: df.filter(~is_first).union(
                df.filter(is_second)
            ),
            id="one lost, one doubled",
        ),
        pytest.param(
            lambda df, is_first, is_second: df.withColumn(
                "status", when(~is_first, col("status"))
            ),
            id="changed",
        ),
    ],
)
def test_archive_with_corrupted_rows_is_not_published(
    spark, handmade, target, monkeypatch, damage
):
    predicates = [
        col("payment_id") == key
        for (key,) in query(handmade, "SELECT DISTINCT payment_id FROM gb_payment")
    ]
    original_join = archive.distinct_with_parent

    def join_and_corrupt(children_df, key, *parent_args):
        joined_df = original_join(children_df, key, *parent_args)
        return damage(joined_df, *predicates[:2]) if key == "payment_id" else joined_df

    monkeypatch.setattr(archive, "distinct_with_parent", join_and_corrupt)
    with pytest.raises(IntegrityError, match="gb_payment: [12] x unaccounted_row"):
        archive.archive_finished_groupbuys(spark, handmade, target, PERIOD_END)
    assert Store(spark, target).tables == {}


def test_interrupted_archive_resumes_and_writes_one_month_per_file(
    spark, messy, target
):
    with stop_before_writing(archive.MOVES_TABLE):
        archive.archive_finished_groupbuys(spark, messy, target)
    assert Store(spark, target).tables == {}
    assert_matches_sql(
        archive.archive_finished_groupbuys(spark, messy, target),
        messy,
        sql("plans", "archive_moves"),
    )
    files = Store(spark, target).read("gb_order_archive").inputFiles()
    assert {len(pq.read_table(file)["archive_month"].unique()) for file in files} == {1}


def test_erasure_changes_only_logged_values_and_is_idempotent(spark, messy, target):
    log_df = erasure.erase_member_data(spark, messy, target)
    assert_matches_sql(log_df, messy, sql("plans", "erased_texts"))
    logged_keys = {row[:2] for row in rows(log_df)}
    store = Store(spark, target)
    for table, (column, _) in erasure.PII_COLUMNS.items():
        expected = [
            dict(zip(table.columns, row))
            for row in query(messy, f"SELECT DISTINCT * FROM {table}")
        ]
        erased_rows = [
            row for row in expected if (table.name, row[table.key]) in logged_keys
        ]
        for row in erased_rows:
            row[column] = erasure.ERASED
        assert erased_rows
        assert_same_rows(store.read(table.name), [row.values() for row in expected])
    assert erasure.erase_member_data(spark, [target, messy], target).isEmpty()


def test_tables_with_remaining_pii_are_not_published(spark, messy, target, monkeypatch):
    monkeypatch.setattr(erasure, "_erased", lambda db, table, _: db.rows(table))
    with pytest.raises(IntegrityError, match="personal_text"):
        erasure.erase_member_data(spark, messy, target)
    assert Store(spark, target).tables == {}
