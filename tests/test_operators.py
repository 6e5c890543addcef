"""Test the generic operators against brute-force implementations on adversarial inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct, zeroifnull

from poolbuy.operators import cooccurrence, ordered
from poolbuy.operators.components import connected_components
from poolbuy.operators.cycles import link_baskets_sharing_two_items
from poolbuy.operators.frames import create_literal_df
from poolbuy.operators.intervals import overlap_summary
from poolbuy.operators.pagerank import pagerank
from tests.compare import assert_same_rows, rows
from tests.graphs import exact_components, exact_pagerank


@pytest.mark.parametrize("slice_rows", [1, 7, 10**6])
@pytest.mark.parametrize("by", [["team"], []])
def test_sliced_windows_match_native_windows(spark, configure, by, slice_rows):
    configure(ordered.SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(1)
    values = [
        (
            rng.choice([1, 1, None, rng.randrange(30)]),
            rng.choice([None, 5, 5, key]),
            key,
            rng.choice([None, -3, 8]),
        )
        for key in range(400)
    ]
    df = create_literal_df(spark, values, "team long, time long, id long, value long")
    window = Window.partitionBy(*by).orderBy("time", "id")
    assert_same_rows(
        ordered.with_window_measures(
            df,
            by,
            ["time", "id"],
            before=ordered.sum_before(col("value")),
            whole=ordered.group_sum(col("value")),
            previous=ordered.previous_row("id", "value"),
            next=ordered.next_row("value"),
        ),
        df.withColumns(
            {
                "before": zeroifnull(
                    F.sum("value").over(
                        window.rowsBetween(Window.unboundedPreceding, -1)
                    )
                ),
                "whole": F.sum("value").over(Window.partitionBy(*by)),
                "previous": lag(struct("id", "value")).over(window),
                "next": lead(struct("value")).over(window),
            }
        ),
    )


def test_window_handles_max_slice_boundaries(spark, configure):
    configure(ordered.SLICE_ROWS_SETTING, 1)
    row_count = ordered.MAX_BOUNDARIES * ordered.SAMPLES_PER_BOUNDARY + 1000
    numbered_df = ordered.with_window_measures(
        spark.range(row_count), [], ["id"], place=ordered.sum_before(lit(1))
    )
    assert numbered_df.filter("place = id").count() == row_count


def test_overlap_summary_matches_brute_force(spark):
    rng, intervals = random.Random(2), []
    for key in range(500):
        start, group = rng.randrange(80), rng.choice([0, 0, rng.randrange(60)])
        intervals.append(
            (
                key,
                group,
                start,
                start + rng.choice([1, 1, 2, 5, 90]),
                rng.choice([None, *range(300)]),
            )
        )
    expected = []
    for key, group, start, end, value in intervals:
        overlapping_values = [
            row[4]
            for row in intervals
            if row[0] != key and row[1] == group and row[2] < end and start < row[3]
        ]
        expected.append(
            (
                key,
                group,
                value,
                len(overlapping_values),
                min(set(overlapping_values) - {None}, default=None),
            )
        )

    df = create_literal_df(
        spark, intervals, "id long, team long, opens long, closes long, price long"
    )
    assert_same_rows(
        overlap_summary(df, "id", "team", "opens", "closes", "price"), expected
    )


def count_pairs_by_brute_force(basket_items, min_support):
    baskets = defaultdict(list)
    support = Counter(item for _, item in basket_items)
    for basket, item in sorted(basket_items):
        baskets[basket].append(item)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    return [
        (a, b, support[a], support[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_support
    ]


@pytest.mark.parametrize(
    ("min_support", "large_basket"), [(1, 4), (2, 1), (5, 6), (5, 1000)]
)
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, min_support, large_basket
):
    rng = random.Random(4)
    sizes = [60, 55, 40, 30, 30, 20, 20, 12, 9, 7] + [
        rng.randrange(1, 7) for _ in range(120)
    ]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(60), size)
    ]
    df = create_literal_df(spark, basket_items, "basket long, item long")
    pairs_df = cooccurrence.find_frequent_pairs(df, min_support, large_basket)
    assert_same_rows(pairs_df, count_pairs_by_brute_force(basket_items, min_support))


def test_baskets_with_every_item_are_counted_without_pair_explosion(spark):
    # Enumerating all item pairs in these four baskets would produce 20 billion rows.
    large_baskets_df = spark.range(400_000).selectExpr(
        "-1 - id % 4 AS basket", "id div 4 AS item"
    )
    small_baskets_df = spark.range(100_000).selectExpr(
        "IF(id < 3, 0, id) AS basket", "id AS item"
    )
    assert_same_rows(
        cooccurrence.find_frequent_pairs(
            large_baskets_df.union(small_baskets_df), min_support=5
        ),
        [(0, 1, 5, 5, 5), (0, 2, 5, 5, 5), (1, 2, 5, 5, 5)],
    )


@pytest.mark.parametrize(
    ("baskets", "items", "sizes"),
    [(150, 70, [1, 2, 2, 3, 9]), (50, 300, [2, 8, 30]), (2, 2, [2])],
)
def test_links_connect_exactly_the_baskets_that_share_two_items(
    spark, baskets, items, sizes
):
    rng = random.Random(8)
    item_sets = {
        basket: set(rng.sample(range(items), rng.choice(sizes)))
        for basket in range(baskets)
    }
    matching_pairs = [
        (a, b)
        for a, b in combinations(item_sets, 2)
        if len(item_sets[a] & item_sets[b]) >= 2
    ]
    basket_items = [
        (basket, item) for basket in item_sets for item in item_sets[basket]
    ]
    edges = rows(
        link_baskets_sharing_two_items(
            create_literal_df(spark, basket_items, "basket long, item long")
        )
    )
    assert edges and {tuple(sorted(edge)) for edge in edges} <= set(matching_pairs)
    assert_same_rows(exact_components(edges), exact_components(matching_pairs))


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1400))]
    edges += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(160)]
    df = create_literal_df(
        spark, [*edges, *edges[:9], (9000, 9000), (9001, None)], "x long, y long"
    )
    assert_same_rows(connected_components(df, "x", "y"), exact_components(edges))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(1, 2, 1)], id="one edge"),
        pytest.param(
            [(1, 2, 1), (2, 1, 3), *((leaf, 1, 1) for leaf in range(3, 300))],
            id="hub in a closed pair",
        ),
        pytest.param(
            [
                *((node, (node + 1) % 30, 1) for node in range(30)),
                *((leaf, 0, 2) for leaf in range(30, 90)),
            ],
            id="long cycle",
        ),
    ],
)
def test_pagerank_is_within_error_bound(spark, edges):
    expected = exact_pagerank(edges)
    actual = rows(
        pagerank(
            create_literal_df(spark, edges, "source long, target long, weight long")
        )
    )
    assert {node: score for node, _, score in actual} == pytest.approx(
        {target: expected[target] for _, target, _ in edges}, rel=1e-3
    )
