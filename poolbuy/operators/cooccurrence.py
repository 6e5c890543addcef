"""Exact support counts for frequent item pairs, without self-joining the largest baskets.

A pair that shares n baskets still shares one after each item's n - 1 largest baskets are excluded
(the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Candidates are therefore generated from the remaining
entries, and the excluded baskets are looked up only for candidates that could still reach n.
A single basket with millions of items generates no pairs, but still counts fully towards support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    least,
    row_number,
    size,
    when,
)

from poolbuy.operators.frames import clear_partitioning
from poolbuy.sources.scratch import materialize

# Baskets above this size are prefix-filtered where possible. Their remaining entries are paired in tiles this wide.
LARGE_BASKET = 128


def find_frequent_pairs(
    entries: DataFrame, min_support: int, large_basket_size: int = LARGE_BASKET
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``entries`` must contain distinct, non-null (``basket``, ``item``) rows and is scanned several times. ``support``
    is the pair's basket count; ``support_a`` and ``support_b`` are the basket counts of the individual items.
    """
    sizes = (
        entries.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > large_basket_size)
    )
    large_entries = entries.join(clear_partitioning(sizes, "basket"), "basket")
    items = materialize(_find_frequent_items(entries, large_entries, min_support))

    prefix_entries = (
        entries.join(items, "item")
        .filter("NOT array_contains(set_aside, basket)")
        .select("basket", "item", size("set_aside").alias("slack"))
    )
    # A pair's uncounted baskets are large baskets of both items, so the smaller exclusion count is an upper bound.
    candidates = (
        _tiled_pairs(prefix_entries, large_basket_size)
        .groupBy("item_a", "item_b", least("slack_a", "slack_b").alias("slack"))
        .agg(count("*").alias("seen"))
        .filter(col("seen") + col("slack") >= min_support)
    )
    return _with_full_support(candidates, items, large_entries).filter(
        col("support") >= min_support
    )


def _find_frequent_items(
    entries: DataFrame, large_entries: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent items with their ``support`` and up to ``min_support - 1`` excluded baskets (``set_aside``)."""
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    excluded_baskets = (
        large_entries.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_support)
        .groupBy("item")
        .agg(collect_list("basket").alias("set_aside"))
    )
    return (
        entries.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_support)
        .join(excluded_baskets, "item", "left")
        .withColumn("set_aside", coalesce("set_aside", array()))
    )


def _tiled_pairs(entries: DataFrame, width: int) -> DataFrame:
    """Self-join each basket's entries in tiles, limiting each join key to about ``width`` rows per side."""
    bands = (
        entries.groupBy("basket")
        .agg(ceil(count("*") / width).alias("bands"))
        .filter("bands > 1")
    )
    tiles = (
        entries.join(clear_partitioning(bands, "basket"), "basket", "left")
        .fillna({"bands": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(item), bands) AS band",
            "explode(sequence(0, bands - 1)) AS other_band",
        )
    )
    left = tiles.selectExpr(
        "basket",
        "band AS tile_row",
        "other_band AS tile_column",
        *_alias_with_suffix("a", "item", "slack"),
    )
    right = tiles.selectExpr(
        "basket",
        "other_band AS tile_row",
        "band AS tile_column",
        *_alias_with_suffix("b", "item", "slack"),
    )
    # Force a sort-merge join: a broadcast would skip the shuffle by tile that distributes the work.
    return left.join(right.hint("merge"), ["basket", "tile_row", "tile_column"]).filter(
        "item_a < item_b"
    )


def _with_full_support(
    candidates: DataFrame, items: DataFrame, large_entries: DataFrame
) -> DataFrame:
    """Compute each candidate's exact support by adding the excluded baskets that contain both items."""
    for side in "ab":
        candidates = candidates.join(
            items.selectExpr(*_alias_with_suffix(side, *items.columns)), f"item_{side}"
        )
    excluded_baskets = when(col("slack") > 0, array_union("set_aside_a", "set_aside_b"))
    lookups = candidates.withColumn("basket", explode_outer(excluded_baskets))
    for side in "ab":
        memberships = large_entries.selectExpr(
            "basket", f"item AS item_{side}", f"true AS holds_{side}"
        )
        lookups = lookups.join(memberships, ["basket", f"item_{side}"], "left")
    return lookups.groupBy("item_a", "item_b", "support_a", "support_b").agg(
        expr("max(seen) + count_if(holds_a AND holds_b) AS support")
    )


def _alias_with_suffix(suffix: str, *columns: str) -> list[str]:
    return [f"{column} AS {column}_{suffix}" for column in columns]
