"""Predict order cancellations so organizers can judge how reliable a group buy's progress is."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import PREDICTION_CUTOFF
from poolbuy.functions import days_between, instant, is_live, log_scale
from poolbuy.models.classifier import Classifier, quality
from poolbuy.models.training import Model
from poolbuy.schema import ORDER
from poolbuy.sources.scratch import materialize
from poolbuy.sources.store import Store

MODEL = Classifier(
    "cancellation_model",
    features=("log_quantity", "log_price", "log_days_left"),
    parties=("member_id",),
)


def build_order_examples(db: Database) -> DataFrame:
    """Build order-time features and the cancellation label (``outcome``) for each order with a timestamp."""
    columns = [
        "groupbuy_id",
        "member_id",
        "quantity",
        "ordered_at",
        (~is_live()).alias("outcome"),
    ]
    return (
        db.rows(ORDER, *columns, where="ordered_at IS NOT NULL")
        .join(facts.get_groupbuys(db, "group_price", "end_at"), "groupbuy_id", "left")
        .select(
            "order_id",
            "ordered_at",
            *MODEL.parties,
            log_scale(col("quantity")).alias("log_quantity"),
            log_scale(col("group_price")).alias("log_price"),
            log_scale(days_between("ordered_at", "end_at")).alias("log_days_left"),
            "outcome",
        )
    )


def predict_order_cancellation(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = PREDICTION_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Train on orders placed before the cutoff and predict the cancellation probability of the rest.

    ``cancellation_quality`` is evaluated on all scored orders.
    """
    store = Store(spark, target)
    examples = materialize(build_order_examples(Database.open(spark, source)))
    is_before_cutoff = col("ordered_at") < instant(cutoff)
    model = Model.obtain(
        store,
        MODEL.name,
        cutoff,
        retrain,
        partial(MODEL.train, store, examples.filter(is_before_cutoff)),
    )
    predictions = MODEL.predict(
        store, model.tables, examples.filter(~is_before_cutoff)
    ).selectExpr("order_id", "probability", "outcome AS is_cancelled")
    compute_metrics = partial(quality, predictions, "is_cancelled")
    model.publish_with(
        {
            "cancellation_predictions": predictions,
            "cancellation_quality": compute_metrics,
        }
    )
    return store.read("cancellation_predictions")
