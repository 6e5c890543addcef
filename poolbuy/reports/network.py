"""Graph analysis of the buyers, organizers and products linked by orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from poolbuy import facts
from poolbuy.database import Database
from poolbuy.operators.components import connected_components
from poolbuy.operators.cooccurrence import find_frequent_pairs
from poolbuy.operators.pagerank import pagerank
from poolbuy.sources.scratch import materialize


def product_pairs(db: Database, min_buyers: int) -> DataFrame:
    """Return product pairs with at least ``min_buyers`` buyers in common.

    ``lift`` is above 1 if a pair shares more buyers than expected for independent purchases.
    """
    purchases = materialize(
        facts.get_participations(db)
        .join(facts.get_groupbuys(db, "product_id"), "groupbuy_id")
        .selectExpr("member_id AS basket", "product_id AS item")
        .filter("item IS NOT NULL")
        .distinct()
    )
    total_buyers = purchases.select(count_distinct("basket").cast("double")).scalar()
    return (
        find_frequent_pairs(purchases, min_buyers)
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "support AS pair_buyers",
            "support_a AS buyers_a",
            "support_b AS buyers_b",
        )
        .withColumn(
            "lift",
            col("pair_buyers") * total_buyers / expr("double(buyers_a) * buyers_b"),
        )
    )


def buying_circles(db: Database, min_groupbuys: int) -> DataFrame:
    """Return each member's community, identified by its lowest member ID.

    An edge links a buyer to an organizer if the buyer ordered in at least ``min_groupbuys`` of the organizer's
    group buys. Communities are the connected components of this graph.
    """
    edges = facts.count_member_organizer_groupbuys(db).filter(
        col("groupbuy_count") >= min_groupbuys
    )
    return connected_components(edges, "member_id", "organizer_id").toDF(
        "member_id", "circle_id", "circle_size"
    )


def compute_organizer_pagerank(db: Database) -> DataFrame:
    """Compute each organizer's PageRank to within 0.1%, normalized so that the average member scores 1.

    Edges point from a buyer to each organizer they bought from, weighted by the number of group buys.
    """
    edges = (
        facts.count_member_organizer_groupbuys(db)
        .filter("member_id <> organizer_id")
        .selectExpr(
            "member_id AS source", "organizer_id AS target", "groupbuy_count AS weight"
        )
    )
    return pagerank(edges).toDF("organizer_id", "buyer_count", "influence")
