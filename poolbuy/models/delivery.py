"""Predict the days from the end of a group buy to delivery, which depend mostly on the supplier.

The model uses each supplier's median delivery time, since the median minimizes absolute error. Estimates for
suppliers with few deliveries are shrunk toward the overall median.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, zeroifnull

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import PREDICTION_CUTOFF
from poolbuy.functions import days_between, instant
from poolbuy.models.training import Model
from poolbuy.operators.frames import union_all
from poolbuy.operators.ordered import group_sum, with_window_measures, sum_before
from poolbuy.sources.scratch import materialize
from poolbuy.sources.store import Store

MODEL_NAME = "delivery_model"

# Prior strength: the overall median has the same weight as this many of a supplier's deliveries.
PRIOR_DELIVERIES = 1


def get_delivery_times(db: Database) -> DataFrame:
    """Return non-cancelled orders with a known ``end_at``, their supplier and ``actual_days`` (null until delivery)."""
    return (
        facts.get_non_cancelled_orders(db, "groupbuy_id")
        .join(facts.get_deliveries(db), "order_id", "left")
        .join(
            facts.get_groupbuys_with_supplier(db, "end_at").filter(
                "end_at IS NOT NULL"
            ),
            "groupbuy_id",
        )
        .select("order_id", "supplier_id", "end_at", "delivered_at")
        .withColumn("actual_days", days_between("end_at", "delivered_at"))
    )


def train(delivery_times: DataFrame) -> DataFrame:
    """Compute the exact ``median_days`` and ``delivery_count`` per supplier and overall (null ``supplier_id``)."""
    supplier_times = delivery_times.filter("supplier_id IS NOT NULL").select(
        "supplier_id", "actual_days"
    )
    histogram = (
        union_all([supplier_times, delivery_times.select("actual_days")])
        .groupBy(supplier_times.columns)
        .count()
    )
    count = col("count")
    ranked_df = with_window_measures(
        histogram,
        ["supplier_id"],
        ["actual_days"],
        quicker=sum_before(count),
        total=group_sum(count),
    )
    return (
        ranked_df.filter("total BETWEEN 2 * quicker AND 2 * (quicker + count)")
        .groupBy("supplier_id")
        .agg(
            avg("actual_days").alias("median_days"),
            F.max("total").alias("delivery_count"),
        )
    )


def predict(model: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` based on ``supplier_id``. Unknown suppliers fall back to the overall median."""
    supplier_weight = expr(
        f"coalesce(delivery_count / (delivery_count + {PRIOR_DELIVERIES}), 0)"
    )
    estimate = supplier_weight * zeroifnull("median_days") + (
        1 - supplier_weight
    ) * _overall_median(model)
    return orders.join(model, "supplier_id", "left").select(
        *orders.columns, estimate.alias("predicted_days")
    )


def predict_delivery_days(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = PREDICTION_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Train on deliveries before the cutoff and predict delivery days for orders whose group buy ends at or after it.

    ``delivery_quality`` compares the mean absolute error on delivered orders with an overall-median baseline.
    """
    store = Store(spark, target)
    delivery_times = materialize(get_delivery_times(Database.open(spark, source)))
    is_before_cutoff = col("end_at") < instant(cutoff)
    train_df = delivery_times.filter(
        is_before_cutoff & (col("delivered_at") < instant(cutoff))
    )
    model = Model.obtain(
        store, MODEL_NAME, cutoff, retrain, lambda: {MODEL_NAME: train(train_df)}
    )
    medians = store.read(model.tables[MODEL_NAME])
    predictions = predict(medians, delivery_times.filter(~is_before_cutoff)).select(
        "order_id", "predicted_days", "actual_days"
    )
    metrics = predictions.withColumn(
        "baseline_days", _overall_median(medians)
    ).selectExpr(
        "count(actual_days) AS case_count",
        "avg(abs(actual_days - predicted_days)) AS mean_absolute_error",
        "avg(abs(actual_days - baseline_days)) AS baseline_error",
    )
    model.publish_with(
        {"delivery_predictions": predictions, "delivery_quality": metrics}
    )
    return store.read("delivery_predictions")


def _overall_median(model: DataFrame) -> Column:
    """Return the overall median delivery time, or 0 if the model was trained on no deliveries."""
    return zeroifnull(
        model.filter("supplier_id IS NULL").select("median_days").scalar()
    )
