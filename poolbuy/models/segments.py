"""Segment members with k-means on recency, frequency and monetary value (RFM) features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF
from poolbuy.functions import instant, money, order_amount
from poolbuy.models.training import Model
from poolbuy.operators.frames import create_literal_df
from poolbuy.sources.scratch import materialize
from poolbuy.sources.store import Store

MODEL_NAME = "segment_model"
RFM_FEATURES = ("recency_days", "order_count", "order_amount")


def compute_rfm_features(db: Database, as_of: datetime) -> DataFrame:
    """Compute ``RFM_FEATURES`` per member from non-cancelled orders before ``as_of`` with a positive amount."""
    return (
        facts.get_non_cancelled_orders(
            db, "groupbuy_id", "member_id", "quantity", "ordered_at"
        )
        .join(facts.get_groupbuys(db, "group_price"), "groupbuy_id")
        .filter(
            isnotnull("member_id")
            & (col("ordered_at") < instant(as_of))
            & (order_amount() > 0)
        )
        .groupBy("member_id")
        .agg(
            datediff(instant(as_of), F.max("ordered_at")).alias("recency_days"),
            count("*").alias("order_count"),
            money(F.sum(order_amount())).alias("order_amount"),
        )
    )


def train(rfm_df: DataFrame, segments: int) -> DataFrame:
    """Fit k-means and return the centroid value and scaling parameters for each segment and feature (``habit``).

    Features are log-scaled so that a few very large buyers do not form their own clusters.
    Segments are numbered by descending spend to keep their meaning stable across runs.
    """
    stats = rfm_df.agg(
        *(
            array(avg(log1p(feature)), stddev_pop(log1p(feature)))
            for feature in RFM_FEATURES
        )
    ).first()
    scaling = {
        feature: (mean or 0.0, stddev or 1.0)
        for feature, (mean, stddev) in zip(RFM_FEATURES, stats)
    }
    if stats[0][0] is None:
        centroids = [[0.0] * len(RFM_FEATURES)]
    else:
        vectors = rfm_df.select(
            array_to_vector(
                array(
                    *(
                        _log_standardize(feature, *scaling[feature])
                        for feature in RFM_FEATURES
                    )
                )
            )
        )
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(k=segments, seed=1, maxIter=50, tol=0.01, solver="row")
        centroids = kmeans.fit(vectors.toDF("features")).clusterCenters()
    rows = [
        (segment, feature, float(value), *scaling[feature])
        for segment, centroid in enumerate(
            sorted(centroids, key=lambda centroid: -centroid[-1])
        )
        for feature, value in zip(RFM_FEATURES, centroid)
    ]
    schema = "segment int, habit string, centre double, mean double, deviation double"
    return create_literal_df(rfm_df.sparkSession, rows, schema)


def assign(model: DataFrame, rfm_df: DataFrame) -> DataFrame:
    """Assign each row to the ``segment`` with the nearest centroid."""
    distances: dict[int, Column] = {}
    for row in model.collect():
        diff = _log_standardize(row.habit, row.mean, row.deviation) - row.centre
        distances[row.segment] = distances.get(row.segment, 0) + diff * diff
    nearest = array_min(
        array(
            *(
                struct(distance, lit(segment).alias("segment"))
                for segment, distance in distances.items()
            )
        )
    )
    return rfm_df.withColumn("segment", nearest["segment"])


def segment_members(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = AS_OF,
    segments: int = 5,
    retrain: bool = True,
) -> DataFrame:
    """Cluster buyers by their RFM features and publish the assignments along with ``segment_model``."""
    store = Store(spark, target)
    rfm_df = materialize(compute_rfm_features(Database.open(spark, source), as_of))
    model = Model.obtain(
        store, MODEL_NAME, as_of, retrain, lambda: {MODEL_NAME: train(rfm_df, segments)}
    )
    model.publish_with(
        {"member_segments": assign(store.read(model.tables[MODEL_NAME]), rfm_df)}
    )
    return store.read("member_segments")


def _log_standardize(feature: str, mean: float, stddev: float) -> Column:
    return (log1p(feature) - mean) / stddev
