"""Link baskets that share two items, without generating all pairs for a large basket or a popular item.

Two baskets and two shared items form a 4-cycle. Each cycle is detected from its highest-degree node, as two
2-hop paths that have the same endpoint and visit only lower-ranked nodes (Chiba and Nishizeki, 1985).
The cost per entry is thus the smaller of its endpoints' degrees. The work is linear for a few baskets that share
millions of items, and for millions of baskets that share a few items. Baskets with identical shared items are
deduplicated before the search, so the work is also linear when many baskets contain the same large item set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from poolbuy.operators.frames import clear_partitioning
from poolbuy.sources.scratch import materialize


def link_baskets_sharing_two_items(entries: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) between baskets sharing at least two items, enough to preserve connectivity.

    ``entries`` must contain distinct, non-null (``basket``, ``item``) rows and is scanned several times. Baskets with
    the same two items may be linked only to the one with the lowest id. The result may contain duplicate edges.
    """
    duplicate_baskets = materialize(_find_duplicate_baskets(entries))
    deduplicated = materialize(entries.join(duplicate_baskets, "basket", "left_anti"))
    paths = _descending_paths(
        materialize(_with_degrees(deduplicated, "basket", "item"))
    )
    endpoint_keys = ["via_basket", "top", "far"]
    cycles = (
        paths.groupBy(*endpoint_keys)
        .agg(count("*").alias("paths"), F.min("middle").alias("anchor"))
        .filter("paths > 1")
    )
    endpoint_edges = cycles.filter("NOT via_basket").select("top", "far")
    midpoint_edges = (
        paths.filter("via_basket")
        .join(clear_partitioning(cycles, "top"), endpoint_keys)
        .select("middle", "anchor")
    )
    return (
        endpoint_edges.union(midpoint_edges)
        .union(duplicate_baskets)
        .toDF("a", "b")
        .filter("a <> b")
    )


def _find_duplicate_baskets(entries: DataFrame) -> DataFrame:
    """Map each duplicate ``basket`` to the lowest basket id (``least``) with the same two or more shared items."""
    digests = (
        bit_xor(xxhash64("item", lit(seed))).alias(f"digest_{seed}") for seed in (0, 1)
    )
    fingerprints = (
        _with_degrees(entries, "item")
        .groupBy("basket")
        .agg(count("*").alias("items"), *digests)
    )
    fingerprints, join_keys = fingerprints.filter("items > 1"), fingerprints.columns[1:]
    representatives = fingerprints.groupBy(join_keys).agg(
        F.min("basket").alias("least")
    )
    return (
        fingerprints.join(clear_partitioning(representatives, *join_keys), join_keys)
        .filter("basket > least")
        .select("basket", "least")
    )


def _with_degrees(entries: DataFrame, *sides: str) -> DataFrame:
    """Add ``<side>_degree`` for each side, dropping degree-1 nodes because they cannot be part of a cycle."""
    result = entries
    for side in sides:
        degrees = (
            entries.groupBy(side)
            .agg(count("*").alias(f"{side}_degree"))
            .filter(f"{side}_degree > 1")
        )
        result = result.join(clear_partitioning(degrees, side), side)
    return result


def _descending_paths(entries: DataFrame) -> DataFrame:
    """Return the paths (``top``, ``middle``, ``far``) where ``top`` ranks highest by degree, then side, then id."""
    edges = entries.selectExpr(
        "stack(2, true, basket, basket_degree, item, item_degree, false, item, item_degree, basket, basket_degree)"
        " AS (via_basket, middle, middle_degree, node, degree)"
    )
    descending_edges = edges.filter(
        "degree > middle_degree OR (degree = middle_degree AND via_basket)"
    ).selectExpr("via_basket", "middle", "node AS top", "degree AS top_degree")
    return (
        descending_edges.join(edges, ["via_basket", "middle"])
        .filter("degree < top_degree OR (degree = top_degree AND node < top)")
        .selectExpr("via_basket", "top", "middle", "node AS far")
    )
