"""Connected components by iterative graph contraction.

In each iteration, every node merges into the highest-degree node among itself and its neighbours. A star collapses
immediately, a chain shrinks by about half because ties are broken by hash, and fully contracted components drop out
of the graph. Few iterations are needed regardless of diameter, and each is cheaper than the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, xxhash64

from poolbuy.operators.frames import clear_partitioning
from poolbuy.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node id in it) and the component's ``size``.

    Edges are undirected. Self-loops and edges with a null endpoint are ignored.
    """
    active_edges, _ = _deduplicate_edges(
        edges.selectExpr(f"{src_col} AS a", f"{dst_col} AS b")
    )
    merges: list[DataFrame] = []
    while True:
        representatives = materialize(
            _choose_representatives(active_edges, seed=len(merges))
        )
        merges.append(representatives)
        for endpoint in "ab":
            active_edges = (
                active_edges.join(representatives.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        active_edges, edge_count = _deduplicate_edges(active_edges)
        if not edge_count:
            break

    labels = _compose_merges(merges)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(clear_partitioning(components, "leader"), "leader").select(
        "node", "component", "size"
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    distinct_edges, metrics = materialize_with_metrics(distinct_edges, count=count("*"))
    return distinct_edges, metrics["count"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the representative (``leader``) it merges into, which may be itself."""

    def priority(node_col: str, degree: Column) -> Column:
        return struct(
            degree.alias("degree"),
            xxhash64(node_col, lit(seed)).alias("luck"),
            col(node_col).alias("id"),
        )

    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    degrees = neighbours.groupBy("neighbour").agg(count("*").alias("degree"))
    best = greatest(
        priority("node", count("*")), F.max(priority("neighbour", col("degree")))
    )
    return (
        neighbours.join(clear_partitioning(degrees, "neighbour"), "neighbour")
        .groupBy("node")
        .agg(best["id"].alias("leader"))
    )


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Resolve each node to its final representative, joining the smaller mappings from later iterations first."""
    *earlier_merges, labels = merges
    for representatives in reversed(earlier_merges):
        labels = representatives.join(
            labels.toDF("leader", "last_leader"), "leader", "left"
        ).select("node", coalesce("last_leader", "leader").alias("leader"))
    return materialize(labels) if earlier_merges else labels
