import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from poolbuy.llm import warc

FETCHED_AT = datetime(2024, 3, 1, 12)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic test data, including a page whose content mimics a WARC record boundary.
EDGE_CASE_PAGES = [
    (7, "https://example.org/a", "<p>same</p>"),
    (3, "https://example.org/b\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "https://example.org/c", "<p>same</p>"),
    (9, None, None),
    (8, "https://example.org/漢 字", ""),
    (1, "https://example.org/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😀\x00"),
    *[(2, "https://example.org/e", "twice")] * 2,
    (2, "https://example.org/e", "the same id"),
    (4, "https://example.org/long", "é" + random.Random(0).randbytes(1_500_000).hex()),
    (5, "https://example.org/even", "x" * (2 * warc.CHUNK_BYTES)),
]


def write_pages(data_dir, pages):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, page)) for page in pages], PAGE_SCHEMA
    )
    for name in ("payload", "digest", "record_id", "size", "data"):
        table = table.append_column(name, pa.array(["own"] * len(pages), pa.string()))
    pq.write_table(table, data_dir / "pages.parquet")
    return str(data_dir)


def compute_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_expected_index(pages):
    first_id_by_payload, rows = {}, Counter()
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        record_info = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        rows[(page_id, len(payload), compute_digest(payload), *record_info, True)] += 1
    return rows


def test_records_are_gzip_members_and_chunks_have_cumulative_digests(spark, tmp_path):
    pages = spark.read.parquet(
        write_pages(tmp_path, EDGE_CASE_PAGES) + "/pages.parquet"
    )
    warc_dir = tmp_path / "my archives"
    written = warc.write_archives(
        warc.build_page_records(pages, FETCHED_AT, 1),
        warc.build_page_chunks(pages, 7001),
        str(warc_dir),
    )
    members = []
    for path in warc_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert (
        len(members)
        == len(set(EDGE_CASE_PAGES))
        == sum(row.records for row in written.collect())
    )
    assert sum(b"\r\nWARC-Type: revisit\r\n" in member for member in members) == 2
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-03-01T12:00:00Z" in header
        )
        assert (
            block[int(re.search(rb"\nContent-Length: (\d+)", header)[1]) :]
            == b"\r\n\r\n"
        )

    payloads = {}
    for chunk in (
        warc.read_chunks(spark, str(warc_dir), 50_000)
        .orderBy("record_id", "chunk_no")
        .collect()
    ):
        payload_prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 50_000
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            compute_digest(payload_prefix),
        )
    assert set(payloads.values()) == {
        (html or "").encode() for _, _, html in EDGE_CASE_PAGES
    }

    with pytest.raises(FileExistsError):
        warc.write_archives(
            warc.build_page_records(pages.limit(1), FETCHED_AT),
            warc.build_page_chunks(pages),
            str(warc_dir),
        )


def test_write_fails_on_missing_chunk(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "u", "abcdef")], "page_id long, url string, html string"
    )
    chunks = warc.build_page_chunks(pages, 2).filter("chunk_no <> 1")
    with pytest.raises(Exception, match="do not add up"):
        warc.write_archives(
            warc.build_page_records(pages, FETCHED_AT), chunks, str(tmp_path / "out")
        )
    assert not list(tmp_path.glob("out/*.warc.gz"))


THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <b>\r\n"
    b"Content-Type: application/http;\r\n\tmsgtype=response\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


def test_read_fails_on_truncated_archive(spark, tmp_path):
    # Deliberately truncate the archive mid-record.
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC[:-6])
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_chunks(spark, str(tmp_path)).collect()
