import bisect
import random
from collections import Counter

import pytest

from poolbuy.definitions import sql
from poolbuy.operators import cycles
from poolbuy.operators.frames import create_literal_df
from poolbuy.reports import jobs, rings
from poolbuy.schema import (
    FULFILLMENT,
    GROUPBUY,
    LINK_ORDER,
    MEMBER,
    ORDER,
    PAYMENT,
    PRODUCT,
)
from tests import marketplace
from tests.compare import assert_matches_sql, assert_same_rows, query, rows
from tests.graphs import exact_pagerank
from tests.marketplace import january, make_rows

DEFINITIONS = {
    "reconcile_payments": "open_balances",
    "find_double_charges": "double_charges",
    "audit_order_timelines": "order_contradictions",
    "member_statement": "statements",
    "allocate_stock": "stock_allocation",
    "supplier_dispatch_list": "dispatch_list",
    "supplier_delivery_times": "delivery_times",
    "groupbuy_daily_progress": "daily_progress",
    "groupbuy_tipping_order": "tipping_orders",
    "competing_groupbuys": "rivalry",
    "organizer_scorecard": "organizer_scorecard",
    "revenue_rollup": "revenue_rollup",
    "top_products_by_month": "monthly_top_products",
    "order_funnel": "order_funnel",
    "member_cohort_retention": "cohort_retention",
    "products_bought_together": "product_pairs",
    "buying_circles": "buying_circles",
    "flag_inflated_groupbuys": "inflated_groupbuys",
}

LIVE_ORDERS = (
    "(SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled')"
)


@pytest.mark.parametrize("report", DEFINITIONS)
def test_report_matches_sql_definition(spark, export, report):
    definition = sql("reports", DEFINITIONS[report])
    assert query(export, definition), "the export gives this report nothing to show"
    assert_matches_sql(getattr(jobs, report)(spark, export), export, definition)


def test_statement_sorts_charge_before_payment_on_timestamp_tie(spark, handmade):
    statement_df = jobs.member_statement(spark, handmade).filter("member_id = 1")
    assert_same_rows(
        statement_df.select("entry_type", "entry_id", "balance"),
        [("charge", 1000, 720), ("payment", 1, 320), ("payment", 2, 0)],
    )


def test_double_charge_interval_is_measured_from_previous_charge(spark, tmp_path):
    charges = [
        (payment_id, 9, 50, "paid", january(2, 12, minute))
        for payment_id, minute in enumerate([0, 10, 20, 31])
    ]
    export = marketplace.write_export(
        tmp_path, {PAYMENT: make_rows(PAYMENT, *charges, charges[-1])}
    )
    assert_same_rows(
        jobs.find_double_charges(spark, export).select(
            "payment_id", "previous_payment_id"
        ),
        [(1, 0), (2, 1)],
    )


def test_timeline_audit_allows_equal_timestamps_and_reports_multiple_findings_per_order(
    spark, tmp_path
):
    tables = {
        GROUPBUY: make_rows(
            GROUPBUY,
            (1, 1, 1, 5, 9, january(2), january(9), "closed"),
            (2, 1, 1, 5, 9, None, january(9), "cancelled"),
        ),
        ORDER: make_rows(
            ORDER,
            (1, 1, 1, 1, "completed", january(2)),
            (2, 2, 1, 1, "completed", january(9)),
            (3, 2, 1, 1, "cancelled", None),
            (4, None, None, None, None, january(1)),
        ),
        PAYMENT: make_rows(
            PAYMENT,
            (1, 1, 9, "paid", january(2)),
            (2, 2, 9, "paid", january(8)),
            (3, 3, 9, "failed"),
        ),
        FULFILLMENT: make_rows(
            FULFILLMENT,
            (1, 1, january(2), "delivered"),
            (2, 1, january(2), "shipped"),
            (3, 2, january(8), "shipped"),
            (4, 3, january(4), "delivered"),
            (5, 3, january(5), "preparing"),
        ),
    }
    duplicated_tables = {
        table: values * 2 for table, values in tables.items() if table.redelivered
    }
    export = marketplace.write_export(tmp_path, tables | duplicated_tables)
    assert_same_rows(
        jobs.audit_order_timelines(spark, export).select("order_id", "finding"),
        [
            (2, "ordered_outside_window"),
            (2, "live_in_cancelled_groupbuy"),
            (2, "paid_before_ordered"),
            (2, "sent_before_ordered"),
            (2, "completed_without_delivery"),
            (3, "sent_though_cancelled"),
            (3, "sent_without_payment"),
            (3, "step_after_delivery"),
        ],
    )


def test_organizer_influence_matches_exact_pagerank_within_tolerance(spark, export):
    edges = query(
        export,
        f"""SELECT member_id, organizer_id, count(DISTINCT groupbuy_id)
            FROM {LIVE_ORDERS} JOIN gb_groupbuy USING (groupbuy_id)
            WHERE member_id <> organizer_id GROUP BY ALL""",
    )
    exact_scores = exact_pagerank(edges)
    buyer_counts = Counter(organizer for _, organizer, _ in edges)
    actual = rows(jobs.organizer_influence(spark, export))
    assert_same_rows([row[:2] for row in actual], buyer_counts.items())
    assert all(
        influence == pytest.approx(exact_scores[organizer], rel=1e-3)
        for organizer, _, influence in actual
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a multi-file export with enough buyers, amounts and group buys to force every sketch to approximate."""
    rng = random.Random(3)
    export = tmp_path_factory.mktemp("crowded")
    tables = {
        PRODUCT: make_rows(PRODUCT, *((key, key % 3) for key in range(6))),
        GROUPBUY: make_rows(
            GROUPBUY,
            *((key, 1, key % 6, 10, rng.randrange(-5, 5000)) for key in range(60_000)),
        ),
    }
    marketplace.write_export(export, tables)
    for file_index in range(4):
        orders = [
            (
                key,
                int(rng.paretovariate(0.6)) if key % 3 == 0 else rng.randrange(60_000),
                rng.randrange(10**6),
            )
            + (
                rng.randrange(1, 9),
                "pending",
                january(1).replace(month=rng.randrange(1, 4)),
            )
            for key in range(file_index * 50_000, (file_index + 1) * 50_000)
        ]
        marketplace.add_file(export, ORDER, make_rows(ORDER, *orders))
    return str(export)


@pytest.fixture(params=["messy", "crowded"])
def sketched(request):
    return request.getfixturevalue(request.param)


def test_approx_buyer_counts_are_within_tolerance(spark, sketched):
    exact = query(
        sketched,
        f"""WITH visits AS (
                SELECT DISTINCT supplier_id, date_trunc('month', ordered_at)::DATE AS month, member_id
                FROM {LIVE_ORDERS} JOIN gb_groupbuy USING (groupbuy_id) JOIN gb_product USING (product_id)
                WHERE member_id IS NOT NULL)
            SELECT m.supplier_id, m.month, count(*) FILTER (v.month = m.month), count(DISTINCT member_id)
            FROM (SELECT DISTINCT supplier_id, month FROM visits) m
            JOIN visits v ON v.supplier_id = m.supplier_id AND v.month <= m.month
            GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(rows(jobs.approx_supplier_buyers(spark, sketched)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        actual[2:] == pytest.approx(expected[2:], rel=0.05)
        for actual, expected in zip(estimated, exact)
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, sketched):
    amounts = dict(
        query(
            sketched,
            f"""SELECT date_trunc('month', ordered_at)::DATE, list_sort(list(quantity::BIGINT * group_price))
                FROM {LIVE_ORDERS} JOIN gb_groupbuy USING (groupbuy_id)
                WHERE ordered_at IS NOT NULL AND quantity IS NOT NULL AND group_price IS NOT NULL GROUP BY ALL""",
        )
    )
    estimated = rows(jobs.approx_order_amount_quantiles(spark, sketched))
    assert_same_rows(
        [row[:2] for row in estimated],
        [(month, len(values)) for month, values in amounts.items()],
    )
    for month, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(amounts[month], value) + 1
            max_rank = bisect.bisect_right(amounts[month], value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= probability * count
                <= max_rank + (0.001 * count + 1)
            )


def test_approx_busiest_groupbuys_are_within_error_bounds(spark, sketched):
    exact = dict(
        query(
            sketched,
            "SELECT groupbuy_id, count(groupbuy_id) FROM gb_order GROUP BY ALL",
        )
    )
    total = sum(exact.values())
    estimated = rows(jobs.approx_busiest_groupbuys(spark, sketched))
    assert {row[0] for row in estimated} >= {
        key for key, count in exact.items() if count >= 0.002 * total
    }
    assert len({row[0] for row in estimated}) == len(estimated)
    for key, estimate, total_rows in estimated:
        assert (
            total_rows == total
            and exact[key] >= 0.001 * total
            and abs(estimate - exact[key]) <= 0.001 * total
        )


def test_flags_only_groupbuys_inflated_by_a_ring(spark, tmp_path):
    orders, payments = [], []

    def add_order(groupbuy, member, quantity, is_paid=False, day=5, status="pending"):
        orders.append((len(orders), groupbuy, member, quantity, status, january(day)))
        payments.append(
            (
                len(orders),
                len(orders) - 1,
                10 * quantity,
                "paid" if is_paid else "failed",
                january(day),
            )
        )

    ring = (21, 22, 23)
    lapsed_payers = (31, 32)
    unrelated_buyers = (41, 42)
    recent_buyers = (51, 52)
    cancelled_buyers = (61, 62)
    for groupbuy in range(1, 7):
        add_order(groupbuy, 10, 600 if groupbuy == 3 else 6, is_paid=True)
        for member in lapsed_payers:
            add_order(groupbuy, member, 1, is_paid=groupbuy < 5)
    for groupbuy in (1, 2, 3):
        for member in ring:
            add_order(groupbuy, member, 2)
    add_order(4, ring[0], 9)
    for groupbuy in (5, 6):
        for member in recent_buyers:
            add_order(groupbuy, member, 5, day=14)
        for member in cancelled_buyers:
            add_order(groupbuy, member, 5, status="cancelled")
    for member in unrelated_buyers:
        add_order(6, member, 5)

    tables = {
        MEMBER: make_rows(MEMBER, (21, "Al", "active"), (22, "Bo", "inactive")),
        GROUPBUY: make_rows(
            GROUPBUY, *((key, 9, 1, 50 if key == 2 else 10, 10) for key in range(1, 7))
        ),
        ORDER: make_rows(ORDER, *orders, *orders[-20:]),
        PAYMENT: make_rows(PAYMENT, *payments),
    }
    flagged_df = jobs.flag_inflated_groupbuys(
        spark, marketplace.write_export(tmp_path, tables)
    )
    assert_same_rows(
        flagged_df.drop("organizer_id", "status"),
        [
            (1, 10, 14, 6, 21, 3, 2, 6, 6 / 14, True, True),
            (2, 50, 14, 6, 21, 3, 2, 6, 6 / 14, False, True),
            (3, 10, 608, 6, 21, 3, 2, 6, 6 / 608, False, False),
            (4, 10, 17, 9, None, 0, 0, 0, 0.0, False, False),
            (6, 10, 28, 10, None, 0, 0, 0, 0.0, False, False),
        ],
    )


def test_detects_injected_rings_without_false_positives(spark, sample, tmp_path):
    # Six synthetic rings of five members each place unpaid orders for part of the target in three group buys per ring.
    tables = marketplace.read_export(sample)
    rng = random.Random(12)
    below_target_sql = f"""SELECT groupbuy_id, target_qty FROM gb_groupbuy JOIN {LIVE_ORDERS} USING (groupbuy_id)
                          GROUP BY ALL HAVING sum(quantity) BETWEEN 1 AND target_qty - 1 ORDER BY ALL"""
    inflated_groupbuys = rng.sample(query(sample, below_target_sql), 18)
    ring_orders = [
        (
            groupbuy,
            -1 - member - 5 * (index // 3),
            1 + target_qty // 20,
            "pending",
            january(2),
        )
        for index, (groupbuy, target_qty) in enumerate(inflated_groupbuys)
        for member in rng.sample(range(5), 4)
    ]
    tables[ORDER] += make_rows(
        ORDER, *((-key, *order) for key, order in enumerate(ring_orders, start=1))
    )
    export = marketplace.write_export(tmp_path, tables)

    flagged_df = jobs.flag_inflated_groupbuys(spark, export)
    assert_matches_sql(flagged_df, export, sql("reports", "inflated_groupbuys"))
    assert_same_rows(
        flagged_df.filter("is_inflated").select("groupbuy_id"),
        [row[:1] for row in inflated_groupbuys],
    )


def test_many_non_payers_form_one_ring_without_enumerating_member_pairs(spark):
    large_ring_df = spark.range(200_000).selectExpr(
        "id % 2 AS groupbuy_id", "10 + id div 2 AS member_id"
    )
    unpaid_by_member = {1: (5, 6, 7), 2: (5, 6), 3: (6, 7), 4: (7, 8)}
    chain_rows = [
        (groupbuy, member)
        for member, groupbuys in unpaid_by_member.items()
        for groupbuy in groupbuys
    ]
    participations_df = large_ring_df.union(
        create_literal_df(spark, chain_rows, large_ring_df.schema)
    )
    assert_same_rows(
        rings.find_ring_members(participations_df).groupBy("ring_id").count(),
        [(1, 3), (10, 100_000)],
    )


def test_few_non_payers_in_every_groupbuy_form_a_ring_without_enumerating_groupbuy_pairs(
    spark,
):
    # Enumerating pairs of each member's group buys would produce 15 billion rows.
    participations_df = spark.range(300_000).selectExpr(
        "id div 3 AS groupbuy_id", "7 + id % 3 AS member_id"
    )
    assert_same_rows(
        rings.find_ring_members(participations_df), [(7, 7), (8, 7), (9, 7)]
    )


def test_dense_ring_is_collapsed_to_one_member_before_cycle_search(spark, monkeypatch):
    search_inputs = []
    original_paths = cycles._descending_paths
    monkeypatch.setattr(
        cycles,
        "_descending_paths",
        lambda df: search_inputs.append(df) or original_paths(df),
    )
    participations_df = spark.range(1_000_000).selectExpr(
        "id div 1000 AS groupbuy_id", "id % 1000 AS member_id"
    )
    assert_same_rows(
        rings.find_ring_members(participations_df).groupBy("ring_id").count(),
        [(0, 1000)],
    )
    assert search_inputs[0].count() <= 1000


def test_random_cooccurrence_in_large_groupbuys_is_not_a_ring(spark):
    rng = random.Random(4)
    participations = [
        (key, member, member < 300)
        for key in range(3)
        for member in range(3000)
        if rng.random() < 0.4
    ]
    participations += [
        (key, member, member < 300)
        for key in range(3, 60)
        for member in rng.sample(range(3000), 100)
    ]
    participations += [
        (key, member, True) for key in (60, 61, 62) for member in (-1, -2, -3, -4)
    ]
    participations += [(key, -1, True) for key in range(3)]
    df = create_literal_df(
        spark, participations, "groupbuy_id long, member_id long, is_unpaid boolean"
    )
    assert_same_rows(
        rings.find_significant_rings(df), [(member, -4) for member in (-1, -2, -3, -4)]
    )


def test_link_order_rings_include_only_groups_that_never_pay(spark, tmp_path):
    # The buyers are synthetic. The last group's membership rotates from one group buy to the next.
    rng = random.Random(2)
    paid_by_group = {1000: 0, 2000: 5, 3000: None}
    participations = [
        (key, member, 5 * (member % 4))
        for member in range(900)
        for key in (0, rng.randrange(1, 300))
    ]
    for base_id, paid in paid_by_group.items():
        participations += [
            (key, base_id + member, paid)
            for key in rng.sample(range(1, 300), 4)
            for member in range(4)
        ]
    participations += [
        (300 + offset, 4000 + (offset + member) % 8, 0)
        for offset in range(8)
        for member in range(4)
    ]
    orders = [
        (key, *row[:2], 3, "pending", january(2), row[2])
        for key, row in enumerate(participations)
    ]

    export = marketplace.write_export(
        tmp_path, {LINK_ORDER: make_rows(LINK_ORDER, *orders, *orders[-9:])}
    )
    assert_same_rows(
        jobs.find_link_order_rings(spark, export),
        [
            (base_id + member, base_id, 4, 12)
            for base_id, size in ((1000, 4), (4000, 8))
            for member in range(size)
        ],
    )
