"""Recommend products by organizer affinity. Members tend to buy from a few organizers, who relist their products.

The model has two tables. *Rankings* order the products in each group (the ``shelf`` column) by their share of
its interactions. There is one group per organizer, plus a global group for the whole marketplace. *Affinities*
weight a member's groups by how much the member has bought from each. A product's score is the maximum of
weight times share across those groups.

Because each score comes from a single group, a member's top n new products fall within the first n + k ranks of
their groups, where k is the number of products already purchased. The ranking is therefore exact without a
member-product cross join or any pairwise comparison of members.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import RECOMMENDATION_CUTOFF
from poolbuy.functions import instant
from poolbuy.operators.frames import clustered_by, clear_partitioning, union_all
from poolbuy.operators.ordered import group_sum, with_window_measures, sum_before
from poolbuy.sources.scratch import materialize, materialize_all
from poolbuy.sources.store import Store

GLOBAL_GROUP = "market"

# Every member's affinity for the global group. A member's organizer affinities sum to 1.
GLOBAL_WEIGHT = 0.01

# Rankings are joined by page. The first holds this many ranks; each later page holds as many as all earlier pages.
FIRST_PAGE_SIZE = 32

# A page gets one replica per this many requesting members. Only the most requested pages are replicated, up to the cap.
MEMBERS_PER_REPLICA = 2000
MAX_REPLICATED_PAGES = 10_000


def get_purchases(db: Database) -> DataFrame:
    """Return the buyer, product, organizer and time of each non-cancelled order. Only the organizer is nullable."""
    return (
        facts.get_non_cancelled_orders(db, "groupbuy_id", "member_id", "ordered_at")
        .join(facts.get_groupbuys(db, "product_id", "organizer_id"), "groupbuy_id")
        .select("member_id", "product_id", "organizer_id", "ordered_at")
        .dropna(subset=["member_id", "product_id", "ordered_at"])
    )


def get_group_interactions(purchases: DataFrame) -> DataFrame:
    """Return distinct (``member_id``, ``product_id``, ``shelf``) rows for the organizer groups and the global group."""
    groups = expr(f"explode(array(string(organizer_id), '{GLOBAL_GROUP}')) AS shelf")
    return (
        purchases.select("member_id", "product_id", groups)
        .filter("shelf IS NOT NULL")
        .distinct()
    )


def rank_products_by_group(picks: DataFrame) -> DataFrame:
    """Return each group's products with their 1-based rank (``place``) and ``share`` of the group's interactions."""
    counts = (
        picks.groupBy("shelf", "product_id")
        .count()
        .withColumn("descending", -col("count"))
    )
    ranked_df = with_window_measures(
        counts,
        ["shelf"],
        ["descending", "product_id"],
        ahead=sum_before(lit(1)),
        picks=group_sum(col("count")),
    )
    return ranked_df.selectExpr(
        "shelf", "ahead + 1 AS place", "product_id", "count / picks AS share"
    )


def compute_group_affinities(picks: DataFrame) -> DataFrame:
    """Return each member's ``weight`` per group and their count of distinct purchased products (``owned``)."""
    counts = picks.groupBy("member_id", "shelf").count()
    is_global = col("shelf") == GLOBAL_GROUP
    member_totals = counts.groupBy("member_id").agg(
        F.sum(when(is_global, col("count"))).alias("owned"),
        F.sum(when(~is_global, col("count"))).alias("picks"),
    )
    weight = when(is_global, GLOBAL_WEIGHT).otherwise(col("count") / col("picks"))
    return counts.join(
        clear_partitioning(member_totals, "member_id"), "member_id"
    ).select("member_id", "shelf", weight.alias("weight"), "owned")


def generate_candidates(
    affinities: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Score every product ranked high enough in a member's groups to be among their ``top`` new products.

    The join is skewed: every member matches the whole first page of the global ranking. Adaptive query execution
    only sees the size of a join's inputs, so hot pages are explicitly replicated and members salted across them.
    """
    page_keys = ["shelf", "page"]
    requests = affinities.withColumn("depth", col("owned") + top).withColumn(
        "page", explode(sequence(lit(0), _page_for_rank("depth")))
    )
    replica_counts = requests.groupBy(page_keys).agg(
        ceil(count("*") / MEMBERS_PER_REPLICA).alias("copies")
    )
    hot_pages = broadcast(
        replica_counts.filter("copies > 1")
        .orderBy(desc("copies"), *page_keys)
        .limit(MAX_REPLICATED_PAGES)
    )
    num_replicas = coalesce("copies", lit(1))
    salted_df = requests.join(hot_pages, page_keys, "left").withColumn(
        "copy", pmod(xxhash64("member_id"), num_replicas)
    )
    pages = rankings.withColumn("page", _page_for_rank("place")).join(
        hot_pages, page_keys, "left"
    )
    return (
        salted_df.join(
            pages.withColumn("copy", explode(sequence(lit(0), num_replicas - 1))),
            [*page_keys, "copy"],
        )
        .filter("place <= depth")
        .selectExpr("member_id", "product_id", "weight * share AS score")
    )


def recommend_top_products(
    affinities: DataFrame, rankings: DataFrame, purchased: DataFrame, top: int
) -> DataFrame:
    """Return each member's ``top`` products by score, excluding ``purchased`` ones. Ties go to the lowest ID."""
    rank_window = Window.partitionBy("member_id").orderBy(desc("score"), "product_id")
    return (
        generate_candidates(affinities, rankings, top)
        .groupBy("member_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchased, ["member_id", "product_id"], "left_anti")
        .select(
            "member_id",
            row_number().over(rank_window).alias("rank_no"),
            "product_id",
            "score",
        )
        .filter(col("rank_no") <= top)
    )


def get_holdout_purchases(purchases: DataFrame) -> DataFrame:
    """Return distinct member-product pairs, excluding the period's best seller, which is trivial to recommend."""
    best_seller = (
        purchases.groupBy("product_id")
        .count()
        .orderBy(desc("count"), "product_id")
        .limit(1)
    )
    is_not_best_seller = col("product_id") != best_seller.select("product_id").scalar()
    return (
        purchases.filter(is_not_best_seller)
        .select("member_id", "product_id")
        .distinct()
    )


def recommend_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = RECOMMENDATION_CUTOFF,
    top: int = 10,
) -> DataFrame:
    """Train on purchases before the cutoff and publish the top new products for each buyer.

    ``recommendation_quality`` counts hits on holdout purchases for both the model and a best-seller baseline.
    """
    store = Store(spark, target)
    purchases = materialize(get_purchases(Database.open(spark, source)))
    is_before_cutoff = col("ordered_at") < instant(cutoff)
    interactions, holdout = materialize_all(
        get_group_interactions(purchases.filter(is_before_cutoff)),
        get_holdout_purchases(purchases.filter(~is_before_cutoff)),
    )
    model = store.stage_all(
        {
            "recommendation_tastes": compute_group_affinities(interactions),
            "recommendation_shelves": lambda: rank_products_by_group(interactions),
        }
    )
    affinities, rankings = map(store.read, model.values())

    is_global = col("shelf") == GLOBAL_GROUP
    purchased = interactions.filter(is_global)
    recommendations, best_sellers = materialize_all(
        recommend_top_products(affinities, rankings, purchased, top),
        recommend_top_products(affinities.filter(is_global), rankings, purchased, top),
    )
    metrics = union_all(
        predictions.join(holdout, holdout.columns, "left_semi").selectExpr(
            f"'{method}' AS method", "count(*) AS hits"
        )
        for method, predictions in (
            ("model", recommendations),
            ("best_sellers", best_sellers),
        )
    )
    by_member = clustered_by(recommendations, "member_id", "rank_no")
    store.publish(
        {**model, "recommendations": by_member, "recommendation_quality": metrics}
    )
    return store.read("recommendations")


def _page_for_rank(place: str) -> Column:
    return expr(
        f"IF({place} <= {FIRST_PAGE_SIZE}, 0, length(bin(({place} - 1) div {FIRST_PAGE_SIZE})))"
    )
