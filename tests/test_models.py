from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from poolbuy import Database, Store
from poolbuy.defaults import PREDICTION_CUTOFF
from poolbuy.models import cancellation, delivery, recommendations, segments, success
from poolbuy.schema import FULFILLMENT, GROUPBUY, ORDER
from tests import marketplace
from tests.compare import assert_same_rows, query, rows
from tests.failures import written_tables
from tests.marketplace import january

LIVE_ORDERS = (
    "(SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled')"
)


def area_under_roc(scores_and_labels):
    """Return the ROC AUC: the probability that a random positive example scores above a random negative one."""
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label is class_label])
        for class_label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def test_success_model_meets_auc_threshold_on_holdout_set(spark, sample, target):
    predictions = rows(success.predict_groupbuy_success(spark, sample, target))
    labels_sql = f"""SELECT groupbuy_id, coalesce(sum(quantity), 0) >= target_qty, end_at <= '2024-01-15'
                FROM gb_groupbuy LEFT JOIN {LIVE_ORDERS} USING (groupbuy_id)
                WHERE target_qty > 0 AND end_at >= '2023-11-01' GROUP BY groupbuy_id, target_qty, end_at"""
    assert_same_rows(
        [(key, reached, ended) for key, _, reached, ended in predictions],
        query(sample, labels_sql),
    )

    auc = area_under_roc(
        [
            (probability, reached)
            for _, probability, reached, ended in predictions
            if ended
        ]
    )
    store = Store(spark, target)
    assert auc >= 0.77
    assert store.read("success_quality").first().area_under_roc == pytest.approx(auc)

    holdout_df = success.build_groupbuy_examples(Database.open(spark, sample)).filter(
        "end_at >= '2023-11-01'"
    )
    rescored_df = success.MODEL.predict(store, store.tables, holdout_df).select(
        "groupbuy_id", "probability"
    )
    assert_same_rows(rescored_df, [row[:2] for row in predictions])


def test_cancellation_model_outperforms_random_baseline(spark, sample, target):
    predictions = rows(cancellation.predict_order_cancellation(spark, sample, target))
    labels_sql = """SELECT DISTINCT order_id, status IS NOT DISTINCT FROM 'cancelled'
               FROM gb_order WHERE ordered_at >= '2023-11-01'"""
    assert_same_rows(
        [(key, cancelled) for key, _, cancelled in predictions],
        query(sample, labels_sql),
    )
    auc = area_under_roc([row[1:] for row in predictions])
    assert auc >= 0.58
    assert Store(spark, target).read(
        "cancellation_quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_delivery_model_outperforms_global_median_baseline(spark, sample, target):
    lead_times = query(
        sample,
        f"""SELECT order_id, epoch(delivered_at - end_at) / 86400, end_at, delivered_at
            FROM {LIVE_ORDERS} JOIN gb_groupbuy USING (groupbuy_id)
            LEFT JOIN (SELECT order_id, min(updated_at) AS delivered_at FROM gb_fulfillment
                       WHERE status = 'delivered' GROUP BY ALL) USING (order_id)
            WHERE end_at IS NOT NULL""",
    )
    predictions = rows(delivery.predict_delivery_days(spark, sample, target))
    assert_same_rows(
        [row[::2] for row in predictions],
        [row[:2] for row in lead_times if row[2] >= PREDICTION_CUTOFF],
    )

    baseline = median(
        days
        for _, days, *times in lead_times
        if days is not None and max(times) < PREDICTION_CUTOFF
    )
    predicted_days, actual_days = np.array(
        [row[1:] for row in predictions if row[2] is not None]
    ).T
    mae = np.abs(predicted_days - actual_days).mean()
    assert mae <= 0.8 * np.abs(baseline - actual_days).mean()
    metrics = Store(spark, target).read("delivery_quality").first()
    assert metrics[1:] == pytest.approx((mae, np.abs(baseline - actual_days).mean()))


def test_delivery_model_does_not_clip_or_round_lead_times(spark):
    lead_times_df = spark.sql(
        "VALUES (1, 500D), (1, 500D), (2, 499.99D), (2, 500.02D) AS waits(supplier_id, actual_days)"
    )
    model = delivery.train(lead_times_df)
    assert_same_rows(model, [(1, 500.0, 2), (2, 500.005, 2), (None, 500.0, 4)])
    assert_same_rows(
        delivery.predict(model, spark.range(2).toDF("supplier_id")),
        [(0, 500.0), (1, 500.0)],
    )


def test_price_ratio_feature_is_not_clipped(spark, tmp_path):
    tables = marketplace.make_sample_tables()
    tables[GROUPBUY][0]["group_price"] = 300
    examples_df = success.build_groupbuy_examples(
        Database.open(spark, marketplace.write_export(tmp_path, tables))
    )
    assert examples_df.filter(
        "groupbuy_id = 100"
    ).first().log_price_ratio == pytest.approx(np.log1p(3))


def perturb_outcomes(tables, job):
    """Return a copy of the tables, altering every field that reveals the labels of the examples ``job`` scores."""
    scored_groupbuy_ids = {
        row["groupbuy_id"]
        for row in tables[GROUPBUY]
        if row["end_at"] and row["end_at"] >= PREDICTION_CUTOFF
    }
    scored_order_ids = {
        row["order_id"]
        for row in tables[ORDER]
        if row["groupbuy_id"] in scored_groupbuy_ids
    }
    table, is_scored, overrides = {
        success.predict_groupbuy_success: (
            ORDER,
            lambda row: row["order_id"] in scored_order_ids,
            {"quantity": 0},
        ),
        delivery.predict_delivery_days: (
            FULFILLMENT,
            lambda row: row["order_id"] in scored_order_ids,
            {"updated_at": january(1).replace(year=2022), "status": "delivered"},
        ),
        cancellation.predict_order_cancellation: (
            ORDER,
            lambda row: row["ordered_at"] and row["ordered_at"] >= PREDICTION_CUTOFF,
            {"status": "cancelled"},
        ),
    }[job]
    return tables | {
        GROUPBUY: [row | {"status": "closed"} for row in tables[GROUPBUY]],
        table: [row | overrides if is_scored(row) else row for row in tables[table]],
    }


@pytest.mark.parametrize(
    "job",
    [
        success.predict_groupbuy_success,
        cancellation.predict_order_cancellation,
        delivery.predict_delivery_days,
    ],
)
def test_predictions_are_finite_and_free_of_label_leakage(
    spark, messy, messy_tables, tmp_path, job
):
    predictions = {row[0]: row[1] for row in rows(job(spark, messy))}
    assert predictions and np.isfinite(list(predictions.values())).all()
    perturbed_export = marketplace.write_export(
        tmp_path, perturb_outcomes(messy_tables, job)
    )
    assert {
        row[0]: row[1] for row in rows(job(spark, perturbed_export))
    } == pytest.approx(predictions, abs=1e-9)


def query_purchases(export):
    return query(
        export,
        f"""SELECT member_id, product_id, organizer_id, ordered_at < '2023-10-01'
            FROM {LIVE_ORDERS} JOIN gb_groupbuy USING (groupbuy_id)
            WHERE member_id IS NOT NULL AND product_id IS NOT NULL AND ordered_at IS NOT NULL""",
    )


def recommend_by_brute_force(history, use_organizers):
    """Return each member's top 10 unpurchased products by scoring every product from all their candidate sources."""
    interactions = {(member, product, "market") for member, product, _ in history}
    interactions |= {
        purchase for purchase in history if use_organizers and purchase[2] is not None
    }
    popularity = defaultdict(Counter)
    affinity = defaultdict(Counter)
    for member, product, source in interactions:
        popularity[source][product] += 1
        affinity[member][source] += 1
    recommended = []
    for member, counts in affinity.items():
        scores = defaultdict(float)
        for source, count in counts.items():
            weight = (
                recommendations.GLOBAL_WEIGHT
                if source == "market"
                else count / (counts.total() - counts["market"])
            )
            source_total = popularity[source].total()
            for product, buyer_count in popularity[source].items():
                if (member, product, "market") not in interactions:
                    scores[product] = max(
                        scores[product], weight * (buyer_count / source_total)
                    )
        top_products = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:10]
        recommended += [
            (member, rank, *item) for rank, item in enumerate(top_products, start=1)
        ]
    return recommended


def test_recommendations_match_brute_force(spark, messy):
    history = [row[:3] for row in query_purchases(messy) if row[3]]
    assert_same_rows(
        recommendations.recommend_products(spark, messy),
        recommend_by_brute_force(history, use_organizers=True),
    )


def test_recommendations_outperform_best_seller_baseline(spark, sample, target):
    purchases = query_purchases(sample)
    history = [row[:3] for row in purchases if row[3]]
    holdout = [row[:2] for row in purchases if not row[3]]
    recommended = rows(recommendations.recommend_products(spark, sample, target))
    assert_same_rows(
        recommended, recommend_by_brute_force(history, use_organizers=True)
    )

    best_seller = Counter(product for _, product in holdout).most_common(1)[0][0]
    relevant_purchases = {
        purchase for purchase in holdout if purchase[1] != best_seller
    }
    hits = {
        method: sum(
            (member, product) in relevant_purchases for member, _, product, _ in results
        )
        for method, results in {
            "model": recommended,
            "best_sellers": recommend_by_brute_force(history, False),
        }.items()
    }
    assert hits["model"] >= 1.2 * hits["best_sellers"]
    assert_same_rows(Store(spark, target).read("recommendation_quality"), hits.items())


def test_segments_are_compact_and_reproducible_from_saved_model(spark, sample, target):
    segments_df = segments.segment_members(spark, sample, target)
    rfm_sql = f"""SELECT member_id, DATE '2024-01-15' - max(ordered_at)::DATE, count(*), sum(quantity * group_price)
                 FROM {LIVE_ORDERS} JOIN gb_groupbuy USING (groupbuy_id)
                 WHERE member_id IS NOT NULL AND ordered_at < '2024-01-15' AND quantity * group_price > 0
                 GROUP BY member_id"""
    assert_same_rows(segments_df.drop("segment"), query(sample, rfm_sql))

    data = np.array(rows(segments_df), dtype=float)
    features, labels = np.log1p(data[:, 1:4]), data[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert_same_rows(
        segments.assign(
            Store(spark, target).read("segment_model"), segments_df.drop("segment")
        ),
        segments_df,
    )


def test_each_buyer_gets_own_segment_when_fewer_buyers_than_segments(spark, handmade):
    assert_same_rows(
        segments.segment_members(spark, handmade),
        [(1, 13, 1, 720, 0), (2, 10, 3, 440, 1)],
    )


@pytest.mark.parametrize(
    ("job", "results"),
    [
        (success.predict_groupbuy_success, {"success_predictions", "success_quality"}),
        (
            cancellation.predict_order_cancellation,
            {"cancellation_predictions", "cancellation_quality"},
        ),
        (delivery.predict_delivery_days, {"delivery_predictions", "delivery_quality"}),
        (segments.segment_members, {"member_segments"}),
    ],
)
def test_saved_model_reproduces_results_without_retraining(
    spark, messy, target, job, results
):
    expected = rows(job(spark, messy, target))
    with written_tables() as written:
        assert_same_rows(job(spark, messy, target, retrain=False), expected)
    assert expected and set(written) == results


def test_saved_model_only_scores_on_or_after_training_cutoff(spark, handmade, target):
    def predict(day, **options):
        return delivery.predict_delivery_days(
            spark, handmade, target, january(day), **options
        )

    with pytest.raises(ValueError, match="train one first"):
        predict(16, retrain=False)
    predict(16)
    for day in (20, 16):
        assert_same_rows(
            predict(day, retrain=False),
            [(1000, -1.0, None), (1001, -1.0, None), (1002, -1.0, None)],
        )
    with pytest.raises(ValueError, match="has learned until"):
        predict(15, retrain=False)
