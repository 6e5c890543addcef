"""Predict whether a group buy will reach its target, using features available on its start date."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from poolbuy import facts
from poolbuy.database import Database, Source
from poolbuy.defaults import AS_OF, PREDICTION_CUTOFF
from poolbuy.functions import days_between, has_ended, instant, log_scale
from poolbuy.models.classifier import Classifier, quality
from poolbuy.models.training import Model
from poolbuy.schema import GROUPBUY, PRODUCT
from poolbuy.sources.scratch import materialize
from poolbuy.sources.store import Store

MODEL = Classifier(
    "success_model",
    features=("log_target", "log_price", "log_days", "log_price_ratio"),
    parties=("organizer_id", "product_id"),
)


def build_groupbuy_examples(db: Database) -> DataFrame:
    """Build features and the target-reached label (``outcome``) for each group buy with a target and an end time."""
    groupbuys = db.rows(GROUPBUY, where="target_qty > 0 AND end_at IS NOT NULL")
    price_ratio = try_divide(col("group_price").cast("double"), "unit_price")
    return (
        facts.with_ordered_qty(db, groupbuys)
        .join(db.rows(PRODUCT, "unit_price"), "product_id", "left")
        .select(
            "groupbuy_id",
            "end_at",
            *MODEL.parties,
            log_scale(col("target_qty")).alias("log_target"),
            log_scale(col("group_price")).alias("log_price"),
            log_scale(days_between("start_at", "end_at")).alias("log_days"),
            log_scale(price_ratio).alias("log_price_ratio"),
            expr("ordered_qty >= target_qty AS outcome"),
        )
    )


def predict_groupbuy_success(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = PREDICTION_CUTOFF,
    as_of: datetime = AS_OF,
    retrain: bool = True,
) -> DataFrame:
    """Train on group buys that ended before the cutoff and predict the success probability of the rest.

    ``success_quality`` is evaluated on the scored group buys that have ended by ``as_of``.
    """
    store = Store(spark, target)
    examples = materialize(build_groupbuy_examples(Database.open(spark, source)))
    is_before_cutoff = col("end_at") < instant(cutoff)
    model = Model.obtain(
        store,
        MODEL.name,
        cutoff,
        retrain,
        partial(MODEL.train, store, examples.filter(is_before_cutoff)),
    )
    predictions = MODEL.predict(
        store, model.tables, examples.filter(~is_before_cutoff)
    ).select(
        "groupbuy_id",
        "probability",
        col("outcome").alias("reached"),
        has_ended(as_of).alias("has_ended"),
    )
    compute_metrics = partial(quality, predictions.filter("has_ended"), "reached")
    model.publish_with(
        {"success_predictions": predictions, "success_quality": compute_metrics}
    )
    return store.read("success_predictions")
