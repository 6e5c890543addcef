import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from poolbuy.llm import jobs, quality
from poolbuy.llm.quality import ABSTAIN, BAD, GOOD


def test_predictions_match_held_out_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    rows = jobs.judge_quality(spark, sample).filter("NOT base_failed").collect()
    for label in (0, 1):
        predictions = [row.kept for row in rows if labels.get(row.doc_id) == label]
        assert predictions.count(bool(label)) >= 0.95 * len(predictions) > 10


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(label):
        return tuple(
            ABSTAIN if rng.random() < 0.3 else label if rng.random() < a else -label
            for a in accuracies
        )

    counts = Counter(
        simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(50_000)
    )
    model = quality.LabelModel.fit(counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.on_good, *model.on_bad] == pytest.approx(accuracies * 2, abs=0.03)
