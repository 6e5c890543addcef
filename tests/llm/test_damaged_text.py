"""Tests for invalid UTF-8 input. The malformed text and the credential in it are synthetic test data."""

import base64
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from poolbuy.llm import jobs, prefix_counts, unigram
from poolbuy.llm.segments import read_vocabulary

TEXTS = [
    b"caf\xe9 au lait",
    b"\xff",
    b"cut short \xe2\x82",
    b"\xf0 \x80 token=made-up-for-tests \xc3",
]


def count_prefixes(docs):
    return prefix_counts.count_prefixes(docs, read_vocabulary(jobs.COUNTING_VOCABULARY))


def score_words(docs):
    return unigram.score(docs, lit(True))


@pytest.fixture
def damaged(spark):
    table = pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS})
    return (
        spark.createDataFrame(table)
        .withColumn("text", col("text").cast("string"))
        .coalesce(1)
    )


def test_archive_preserves_invalid_utf8_payload_bytes(spark, tmp_path):
    url, html = (
        pa.array([value]).view(pa.string())
        for value in (b"http://example.org/\xe9", TEXTS[0])
    )
    pq.write_table(
        pa.table({"page_id": [1], "url": url, "html": html}), tmp_path / "pages.parquet"
    )
    (page,) = jobs.archive_pages(spark, str(tmp_path)).collect()
    assert page.url == "http://example.org/\ufffd" and page.is_intact
    assert (
        page.payload_digest
        == base64.b32encode(hashlib.sha1(TEXTS[0]).digest()).decode()
    )
