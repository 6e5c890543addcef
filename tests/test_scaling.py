"""Tests for query plan properties that only affect performance on large inputs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from poolbuy import Database, Store
from poolbuy.defaults import AS_OF
from poolbuy.definitions import sql
from poolbuy.models import recommendations
from poolbuy.operators import children, frames, ordered, pagerank
from poolbuy.plans import archive, flows, integrity, loading, progress
from poolbuy.reports import groupbuys, payments, sales, supply, timelines
from poolbuy.reports import jobs as reports
from poolbuy.schema import (
    CREATE_REQUEST,
    DELETE_REQUEST,
    FULFILLMENT,
    GROUPBUY,
    MEMBER,
    ORDER,
    PAYMENT,
)
from poolbuy.sources import scratch
from poolbuy.sources.scratch import materialize
from poolbuy.streaming.orders import stream_order_intake
from poolbuy.views import admin, catalog, organizer
from poolbuy.views import jobs as views
from poolbuy.writes import rules
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)


def find_file_scans(df, table):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and f"/{table.name}." in line
    ]


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that jobs write, keyed by output folder."""
    dfs_by_folder = {}
    original_write = scratch.write_measured

    def capture_and_write(df, folder, **options):
        dfs_by_folder[folder] = df
        return original_write(df, folder, **options)

    monkeypatch.setattr(scratch, "write_measured", capture_and_write)
    return dfs_by_folder


def get_operators_above_scans(df, substring):
    """Return the operator path from scan to plan root for each scan whose description contains ``substring``."""
    operators_by_depth, paths = {}, []
    for line in get_physical_plan(df).splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        operators_by_depth = {
            level: op for level, op in operators_by_depth.items() if level < depth
        } | {depth: operator}
        if operator.startswith("FileScan") and substring in operator:
            paths.append(list(reversed(operators_by_depth.values())))
    assert paths
    return paths


def is_cut_down_before_any_shuffle(way):
    return next(
        op for op in way if re.match("Exchange|BroadcastHashJoin", op)
    ).startswith("BroadcastHashJoin")


def test_filters_are_pushed_down_to_scans(spark, sample):
    (order_scan,) = find_file_scans(
        views.v_m_create_pending_order(spark, sample), ORDER
    )
    assert "EqualTo(status,pending)" in order_scan
    (groupbuy_scan,) = find_file_scans(
        views.v_m_open_groupbuy_list(spark, sample), GROUPBUY
    )
    assert (
        "LessThanOrEqual(start_at," in groupbuy_scan
        and "GreaterThan(end_at," in groupbuy_scan
    )
    summary_scans = find_file_scans(
        views.v_o_my_groupbuy_summary_by_organizer(spark, sample), GROUPBUY
    )
    assert summary_scans and all(
        "EqualTo(organizer_id,1)" in scan for scan in summary_scans
    )


def test_progress_prunes_unused_order_columns(spark, sample):
    (order_scan,) = find_file_scans(views.v_m_groupbuy_progress(spark, sample), ORDER)
    assert "note" not in order_scan and "ordered_at" not in order_scan


def test_loaded_table_needs_no_deduplication_shuffle(spark, sample, target):
    Store(spark, target).publish({ORDER.name: Database.open(spark, sample).rows(ORDER)})
    assert "Exchange" in get_physical_plan(
        views.v_m_create_pending_order(spark, sample)
    )
    assert "Exchange" not in get_physical_plan(
        views.v_m_create_pending_order(spark, target)
    )


@pytest.mark.parametrize(
    ("most_ids", "join"), [(1000, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_organizer_groupbuys_are_broadcast_only_within_limit(
    spark, sample, configure, monkeypatch, most_ids, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", most_ids)
    assert re.search(
        f"{join} .* LeftSemi",
        get_physical_plan(views.v_o_my_groupbuy_orders_by_organizer(spark, sample)),
    )


@pytest.mark.parametrize("view", ["v_o_my_groupbuy_summary", "v_o_my_groupbuy_orders"])
def test_organizer_filter_is_applied_before_order_deduplication(spark, sample, view):
    catalog.register(Database.open(spark, sample), "organizer")
    result_df = spark.sql(f"SELECT * FROM {view} WHERE organizer_id = 1")
    assert all(
        "EqualTo(organizer_id,1)" in scan
        for scan in find_file_scans(result_df, GROUPBUY)
    )
    assert all(
        map(
            is_cut_down_before_any_shuffle,
            get_operators_above_scans(result_df, "/gb_order."),
        )
    )


def test_load_with_quarantine_shuffles_note_column_once(
    spark, handmade, configure, written
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    loading.load_with_quarantine(spark, handmade)
    (path,) = (
        path
        for df in written.values()
        if "note#" in get_physical_plan(df)
        for path in get_operators_above_scans(df, "note#")
    )
    assert sum(op.startswith("Exchange") for op in path) == 1


def test_archiving_splits_each_large_table_in_one_shuffle(
    spark, messy, configure, written
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    archive.archive_finished_groupbuys(spark, messy)
    for table in (ORDER, PAYMENT, FULFILLMENT):
        (df,) = (df for df in written.values() if find_file_scans(df, table))
        (path,) = (
            path
            for path in get_operators_above_scans(df, f"/{table}.")
            if "status#" in path[0]
        )
        assert sum(op.startswith("Exchange") for op in path) == 1


def test_archiving_scans_large_table_only_for_sizing_splitting_and_validation(
    spark, messy, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_getitem = Database.__getitem__
    n_payments = Database.open(spark, messy)[PAYMENT].count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def counting_getitem(db, table):
        return (
            original_getitem(db, table).mapInArrow(count_rows, table.schema)
            if table is PAYMENT
            else original_getitem(db, table)
        )

    monkeypatch.setattr(Database, "__getitem__", counting_getitem)
    archive.archive_finished_groupbuys(spark, messy)
    assert rows_read.value == 3 * n_payments


@pytest.mark.parametrize("n_items", [0, 3000])
def test_partition_estimate_includes_duplicate_and_null_key_children(
    spark, monkeypatch, n_items
):
    monkeypatch.setattr(children, "TASK_ROWS", 50)
    monkeypatch.setattr(children, "LANE_ROWS", 300)
    items_df = spark.range(n_items).selectExpr(
        "nullif(id % 900, 7) AS item", "nullif(id % 3, 0) AS parent"
    )
    parents_df = spark.range(2).selectExpr("id AS parent", "-id AS label")
    joined_df = children.distinct_with_parent(items_df, "item", parents_df, "parent")
    assert_same_rows(
        joined_df,
        items_df.distinct()
        .join(parents_df, "parent", "left")
        .select("item", "parent", "label"),
    )
    assert (
        not n_items
        or joined_df.rdd.getNumPartitions()
        == children.estimate_num_partitions(spark, n_items)
    )


@pytest.mark.parametrize("crowded", ["1", "NULL"])
def test_children_of_hot_parent_key_are_spread_across_partitions(
    spark, configure, monkeypatch, crowded
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(children, "TASK_ROWS", 2000)
    monkeypatch.setattr(children, "LANE_ROWS", 200)
    items_df = spark.range(30_000).selectExpr(
        "id % 20000 AS item", f"IF(id % 2 = 0, {crowded}, id % 1000) AS parent"
    )
    parents_df = spark.range(500).selectExpr("id AS parent", "-id AS label")
    joined_df = children.distinct_with_parent(items_df, "item", parents_df, "parent")
    assert_same_rows(
        joined_df,
        items_df.distinct()
        .join(parents_df, "parent", "left")
        .select("item", "parent", "label"),
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 20_000 / 5
    )


def test_write_batch_reads_requests_once_and_validates_only_affected_keys(
    spark, messy, monkeypatch, written
):
    validation_dfs = []
    monkeypatch.setattr(integrity, "require_none", validation_dfs.append)
    flows.apply_write_batch(spark, messy)
    decision_dfs = [
        df for folder, df in written.items() if re.search("/(create|delete)_", folder)
    ]
    assert len(decision_dfs) == len(rules.WRITES)
    assert not any(
        find_file_scans(df, table)
        for df in decision_dfs
        for table in (CREATE_REQUEST, DELETE_REQUEST)
    )
    assert all(
        map(
            is_cut_down_before_any_shuffle,
            get_operators_above_scans(validation_dfs[0], "/gb_"),
        )
    )
    assert (
        len(find_file_scans(validation_dfs[0], PAYMENT))
        == len(find_file_scans(validation_dfs[0], ORDER))
        == 1
    )


def test_large_batch_validation_joins_keys_once_without_sorting(
    spark, messy, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    before = Database.open(spark, messy)
    tables = [MEMBER, GROUPBUY]
    deleted_df = before[MEMBER].filter("member_id % 2 = 0")
    duplicated_df = before[GROUPBUY].filter("groupbuy_id % 2 = 0")
    after = before.replace(MEMBER, before[MEMBER].filter("member_id % 2 != 0"))
    after = after.replace(GROUPBUY, before[GROUPBUY].union(duplicated_df))
    affected_keys_df = integrity.extract_keys(deleted_df, MEMBER, tables).union(
        integrity.extract_keys(duplicated_df, GROUPBUY, tables)
    )

    report_df = integrity.find_new_violations(
        before, after, tables, affected_keys_df.union(affected_keys_df)
    )
    assert re.findall(r"\w+Join|Sort ", get_physical_plan(report_df)) == [
        "ShuffledHashJoin"
    ]
    expected = integrity.find_new_violations(before, after, tables).collect()
    assert {row.rule for row in expected if row.violations} >= {
        "duplicate_key",
        "orphan_member_id",
    }
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize(
    ("most_ids", "join"), [(100_000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_existing_key_lookup_does_not_buffer_table_keys(
    spark, messy, configure, monkeypatch, most_ids, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", most_ids)
    outcomes_df = rules.CREATE_ORDER.decide(Database.open(spark, messy), AS_OF)
    (path,) = get_operators_above_scans(outcomes_df, "/gb_order.")
    assert next(
        op for op in path if re.match(r"Sort|HashAggregate|\w+Join", op)
    ).startswith(join)
    assert_matches_sql(
        rules.CREATE_ORDER.report(outcomes_df),
        messy,
        sql("writes", "order_create_outcomes"),
    )


def test_progress_refresh_shuffles_only_rows_affected_by_change_log(
    spark, messy, configure, written
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    progress.refresh_progress_from_changes(spark, messy)
    *_, changes_df, deltas_df, totals_df = written.values()
    for df, substring in (
        (changes_df, "/gb_order."),
        (deltas_df, "/exported_"),
        (totals_df, "/exported_"),
    ):
        assert all(
            map(
                is_cut_down_before_any_shuffle, get_operators_above_scans(df, substring)
            )
        )


def test_order_intake_scans_only_stored_keys_in_batch_range(spark, messy, written):
    stream_order_intake(spark, messy)
    (accepted_df,) = (
        df for folder, df in written.items() if "/accepted_orders/" in folder
    )
    assert not find_file_scans(accepted_df, ORDER) and not find_file_scans(
        accepted_df, MEMBER
    )
    assert all(
        "GreaterThanOrEqual(order_id," in path[0]
        for path in get_operators_above_scans(accepted_df, "is_taken")
    )


def test_top_market_candidates_are_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    preferences_df = spark.range(60_000).selectExpr(
        "id AS member_id", "'market' AS shelf", "1D AS weight", "1 AS owned"
    )
    rankings_df = spark.range(40).selectExpr(
        "'market' AS shelf", "id + 1 AS place", "id AS product_id", "1D AS share"
    )
    candidates_df = recommendations.generate_candidates(
        materialize(preferences_df), materialize(rankings_df), top=2
    )
    partition_sizes = [
        row["count"]
        for row in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3 * 60_000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.fixture
def lopsided(spark, sample, configure, monkeypatch):
    """Disable broadcasts and skew the data: a third of orders share one group buy, a third of requests one order."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    db = Database.open(spark, sample)
    for table, column in (
        (ORDER, "groupbuy_id"),
        (CREATE_REQUEST, "order_id"),
        (DELETE_REQUEST, "order_id"),
    ):
        skewed_key = expr(f"IF(pmod(xxhash64({table.key}), 3) = 0, 1, {column})")
        db = db.replace(
            table, materialize(db[table].withColumn(column, skewed_key).repartition(4))
        )
    return db


def make_empty_rejections(db):
    return {parent: db[parent].limit(0) for parent in (GROUPBUY, MEMBER)}


@pytest.mark.parametrize(
    ("build", "hot_key"),
    [
        pytest.param(admin.order_detail, "groupbuy_id", id="order detail"),
        pytest.param(organizer.groupbuy_orders, "groupbuy_id", id="organizers' orders"),
        pytest.param(sales.order_funnel, "groupbuy_id", id="funnel"),
        pytest.param(timelines.contradictions, "groupbuy_id", id="contradictions"),
        pytest.param(
            lambda db: groupbuys.daily_progress(db, AS_OF),
            "groupbuy_id",
            id="daily progress",
        ),
        pytest.param(
            lambda db: organizer.groupbuy_summary(organizer.filter_by_organizer(db, 1)),
            "groupbuy_id",
            id="summary",
        ),
        pytest.param(
            lambda db: loading.find_rejected_rows(db, ORDER, make_empty_rejections(db)),
            "groupbuy_id",
            id="quarantine",
        ),
        pytest.param(
            lambda db: rules.CREATE_ORDER.decide(db, AS_OF), "order_id", id="create"
        ),
        pytest.param(
            lambda db: rules.DELETE_ORDER.decide(db, AS_OF), "order_id", id="delete"
        ),
    ],
)
def test_aqe_splits_skewed_join_on_hot_key(lopsided, build, hot_key):
    result_df = build(lopsided)
    result_df.collect()
    assert re.search(rf"Join\(skew=true\) \[{hot_key}#", get_physical_plan(result_df))


@pytest.mark.parametrize(
    "build", [groupbuys.tipping_orders, supply.stock_allocation, payments.statements]
)
def test_aqe_splits_skewed_join_before_running_sum(lopsided, written, build):
    build(lopsided)
    joined_df = next(iter(written.values()))
    joined_df.collect()
    assert re.search(r"Join\(skew=true\) \[groupbuy_id#", get_physical_plan(joined_df))


def test_aqe_splits_skewed_pagerank_join_on_high_degree_node(spark, lopsided):
    edges_df = materialize(
        spark.range(0, 30_000, 1, 4).selectExpr(
            "IF(id % 3 = 0, 1, id) AS source", "id AS target"
        )
    )
    scores_df = materialize(spark.range(30_000).selectExpr("id AS node", "1D AS score"))
    for _ in range(2):
        scores_df = pagerank._propagate(
            scores_df,
            edges_df.selectExpr("*", "1 / (1 + target) AS share"),
            {},
            "score",
            "score",
        )
    scores_df.collect()
    assert (
        len(re.findall(r"Join\(skew=true\) \[source#", get_physical_plan(scores_df)))
        == 2
    )


def test_window_spreads_large_group_with_tied_timestamps_across_partitions(
    spark, configure
):
    configure(ordered.SLICE_ROWS_SETTING, 200)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(60_000).selectExpr(
        "1 AS team", "CAST(NULL AS timestamp_ntz) AS time", "id"
    )
    numbered_df = ordered.with_window_measures(
        df, ["team"], ["time", "id"], place=ordered.sum_before(lit(1))
    )
    partition_sizes_df = (
        numbered_df.filter("place = id").groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.selectExpr(
        "sum(count) = 60000 AND max(count) < 60000 / 6"
    ).first()[0]


def test_statement_files_are_range_partitioned_and_sorted_by_member(
    spark, sample, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    files = reports.member_statement(spark, sample).inputFiles()
    member_ids_per_file = sorted(
        pq.read_table(file, columns=["member_id"])["member_id"].to_pylist()
        for file in files
    )
    all_member_ids = [
        member_id for member_ids in member_ids_per_file for member_id in member_ids
    ]
    assert len(files) > 1 and all_member_ids == sorted(all_member_ids)
