import hashlib
import random
import re

import pytest

from poolbuy.llm import substrings


@pytest.fixture
def steps(monkeypatch):
    """Capture the intermediate DataFrames materialized while finding repeats: the seeds, then the matches."""
    captured_dfs = []
    original_materialize = substrings.materialize_and_free

    def record_and_materialize(df):
        captured_dfs.append(df)
        return original_materialize(df)

    monkeypatch.setattr(substrings, "materialize_and_free", record_and_materialize)
    return captured_dfs


def test_salts_hot_anchor_even_if_few_documents_contain_it(spark):
    anchors = spark.range(40_000).selectExpr(
        "id DIV 100 AS doc_id",
        "0L AS text_hash",
        "IF(id DIV 100 % 5 = 0, -1, id) AS anchor",
        "int(id % 100) AS position",
        "4 AS before",
        "4 AS after",
    )
    buckets = (
        substrings._salt_hot_anchors(anchors, n_texts=400, lane_rows=200)
        .groupBy("lane", "is_crowded")
        .count()
        .collect()
    )
    hot_counts = [bucket["count"] for bucket in buckets if bucket.is_crowded]
    assert (
        sum(bucket["count"] for bucket in buckets) == 40_000
        and sum(hot_counts) == 8000
        and max(hot_counts) <= 1000
    )
