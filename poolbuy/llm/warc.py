"""Read and write web archives (WARC 1.1) as DataFrames of payload chunks.

Each payload is split into rows that share a ``record_id`` and have a zero-based ``chunk_no``. Tasks stream these
rows to and from files, so they hold at most one batch of chunks in memory regardless of record size. Archives
can be stored on any file system accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    expr,
    format_string,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    map_from_arrays,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolbuy.operators.frames import clear_partitioning
from poolbuy.sources import files
from poolbuy.sources.arrow_files import resolve_filesystem
from poolbuy.sources.scratch import materialize

CHUNK_BYTES = 2**16
COMPRESSION_LEVEL = 4
_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096
_MAX_LINE_BYTES = 2**26

CHUNK_SCHEMA = (
    "path string, record_id string, chunk_no long, data binary, bytes_so_far long, digest_so_far string, "
    "is_last boolean, headers map<string, string>"
)

# Values defined by the WARC and HTTP specifications.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build records for ``write_archives`` from ``pages`` with ``page_id``, ``url`` and ``html`` columns.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls last) becomes
    a response record and the rest become revisit records. Null HTML is treated as empty, and a null URL as
    ``about:blank``. Rows identical in all three columns produce one record. ``fetched_at`` must be in UTC.
    """
    metadata = _with_payload(pages).select(
        "record_id",
        "page_id",
        "url",
        "digest",
        length("payload").cast("long").alias("size"),
    )
    metadata = materialize(metadata.distinct())
    sort_key = struct(isnull("page_id"), "page_id", "record_id")
    originals = metadata.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = originals.agg(
        F.min(sort_key)["record_id"].alias("first"), F.count("*").alias("pages")
    ).where("pages > 1")

    is_revisit = col("first") != col("record_id")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(make_valid_utf8("url"), lit("about:blank")),
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("digest"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first")),
        "Content-Type": lit(HTTP_RESPONSE),
    }
    return metadata.join(
        clear_partitioning(originals, "digest"), "digest", "left"
    ).select(
        "record_id",
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(HTTP_HEAD, "size").cast("binary").alias("http_head"),
        when(is_revisit, 0).otherwise(col("size")).alias("payload_bytes"),
    )


def build_page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each page's UTF-8 HTML into chunks for ``write_archives``. An empty payload yields one empty chunk."""
    starts = sequence(lit(1), greatest(length("payload"), lit(1)), lit(chunk_bytes))
    chunks = transform(
        starts, lambda start: substring("payload", start, lit(chunk_bytes))
    )
    return _with_payload(pages).select(
        "record_id", posexplode(chunks).alias("chunk_no", "data")
    )


def write_archives(records: DataFrame, chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write archives to a new ``output_dir`` and return each file's ``path`` and record count (``records``).

    The ``records`` input has a unique ``record_id``, a ``headers`` map, the ``http_head`` that precedes the
    payload, and ``payload_bytes``. Null headers are omitted, and line breaks in headers are percent-encoded.
    ``chunks`` has ``record_id``, ``chunk_no`` and ``data``. Chunks are deduplicated, and ignored for records with
    no payload. The job fails if a record's total chunk size differs from ``payload_bytes``.

    Each record is a separate gzip member. Files are written to a temporary path and renamed when complete,
    and task retries are idempotent.
    """
    output_fs = files.FileSystem(records.sparkSession, output_dir)
    output_fs.create_folder(output_dir)
    output_dir = output_fs.qualified(output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        if first_row := next(rows, None):
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            record_count = 0
            fs, fs_path = resolve_filesystem(output_dir)
            temp_path = posixpath.join(fs_path, f".{uuid.uuid4().hex}.draft")
            with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
                for _, record_rows in groupby(
                    chain([first_row], rows), itemgetter("record_id")
                ):
                    stream.writelines(_gzip_member(_serialize_record(record_rows)))
                    record_count += 1
            fs.move(temp_path, posixpath.join(fs_path, filename))
            yield pa.record_batch(
                {
                    "path": [posixpath.join(output_dir, filename)],
                    "records": [record_count],
                }
            )

    metadata = records.select(
        "record_id", "headers", "http_head", "payload_bytes"
    ).repartition("record_id")
    payloads = chunks.select(col("record_id").alias("owner"), "chunk_no", "data")
    joined_df = metadata.join(
        payloads.hint("merge"), expr("record_id = owner AND payload_bytes > 0"), "left"
    ).drop("owner")
    sorted_df = joined_df.sortWithinPartitions("record_id", "chunk_no")
    return materialize(
        sorted_df.mapInArrow(write_partition, "path string, records long")
    )


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read payloads from all ``.warc`` and ``.warc.gz`` files in ``input_dir`` as ``CHUNK_SCHEMA`` rows.

    Each chunk carries the payload's cumulative size and base32 SHA-1. The last chunk, which is emitted even for
    an empty payload, also carries the record's headers with lowercase names. A corrupt file fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = resolve_filesystem(path)
            with io.BufferedReader(
                fs.open_input_stream(fs_path), CHUNK_BYTES
            ) as stream:
                for chunk in _parse_chunks(stream, chunk_bytes):
                    rows.append({"path": path, **chunk})
                    if (
                        buffered_bytes := buffered_bytes + len(chunk["data"])
                    ) >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files_df.select("path").mapInArrow(read_files, CHUNK_SCHEMA)


def index_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the payload size and digest computed on read.

    A revisit inherits both from the response it references, and ``refers_to`` is that response's page ID. All
    three are null if the response is missing. ``is_intact`` is true if the computed and declared digests match.
    """
    get_header = col("headers").getItem
    response_id = when(
        get_header("warc-type") == "revisit", get_header("warc-refers-to")
    ).otherwise(col("record_id"))
    records = chunks.where(
        col("is_last") & get_header("warc-type").isin("response", "revisit")
    ).select(
        "record_id",
        get_header("warc-page-id").try_cast("long").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-payload-digest").alias("declared"),
        response_id.alias("holder"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    records = materialize(records)
    responses = records.where("record_type = 'response'").selectExpr(
        "holder", "page_id AS original", "payload_bytes", "payload_digest"
    )
    return (
        records.drop("payload_bytes", "payload_digest")
        .join(responses, "holder", "left")
        .selectExpr(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "IF(record_type = 'revisit', original, NULL) AS refers_to",
            "record_id",
            "url",
            "declared = concat('sha1:', payload_digest) AS is_intact",
        )
    )


def _with_payload(pages: DataFrame) -> DataFrame:
    """Return pages with their ``payload``, its hex ``digest``, and a ``record_id`` hashed from ID, URL and digest."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    payloads = pages.select(col("page_id").cast("long"), "url", payload).withColumn(
        "digest", sha1("payload")
    )
    return payloads.withColumn("record_id", record_id)


def _base32(sha1_hex: Column) -> Column:
    digits = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*digits),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _serialize_record(rows: Iterator[dict[str, Any]]) -> Iterator[bytes]:
    """Yield the bytes of one WARC record from its chunk rows."""
    first_row = next(rows)
    http_head = first_row["http_head"] or b""
    remaining = first_row["payload_bytes"]
    fields = [
        ("WARC-Record-ID", first_row["record_id"]),
        *first_row["headers"],
        ("Content-Length", len(http_head) + remaining),
    ]
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    yield "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
    for _, chunk_rows in groupby(chain([first_row], rows), itemgetter("chunk_no")):
        data = next(chunk_rows)["data"] or b""
        remaining -= len(data)
        yield data
    if remaining:
        raise ValueError(
            f"The chunks of {first_row['record_id']} do not add up to {first_row['payload_bytes']} bytes."
        )
    yield b"\r\n\r\n"


def _gzip_member(parts: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS)
    yield from map(compressor.compress, parts)
    yield compressor.flush()


def _parse_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    while headers := _read_next_headers(stream):
        remaining = int(headers["content-length"])
        bytes_read = 0
        digest = hashlib.sha1()
        in_http_head = headers.get("content-type", "").startswith("application/http")
        while in_http_head:
            line = stream.readline(min(remaining, _MAX_LINE_BYTES))
            remaining = remaining - len(line)
            in_http_head = bool(line.strip(b"\r\n"))
        for chunk_no in count():
            data = stream.read(read_size := min(remaining, chunk_bytes))
            if len(data) < read_size:
                raise ValueError(
                    f"The archive ends inside {headers['warc-record-id']}."
                )
            remaining = remaining - read_size
            bytes_read = bytes_read + read_size
            digest.update(data)
            yield {
                "record_id": headers["warc-record-id"],
                "chunk_no": chunk_no,
                "data": data,
                "bytes_so_far": bytes_read,
                "digest_so_far": base64.b32encode(digest.digest()).decode(),
                "is_last": not remaining,
                "headers": None if remaining else headers,
            }
            if not remaining:
                break


def _read_next_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, or return an empty dict at end of file."""
    raw_lines = iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    lines = (line.decode(errors="replace").rstrip("\r\n") for line in raw_lines)
    version = next(filter(None, lines), None)
    if version is None:
        return {}
    if not version.startswith("WARC/"):
        raise ValueError(f"A record cannot start with {version[:40]!r}.")
    headers, name = {}, None
    for line in lines:
        if not line:
            return headers
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            field, _, value = line.partition(":")
            headers[name := field.lower()] = value.strip(" \t")
    raise ValueError("The archive ends inside the headers of a record.")
