"""File access inside Spark tasks, where only Arrow file systems are available: a shared mount, HDFS, S3 or GCS."""

from __future__ import annotations

import json
import logging
import sys
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from poolbuy.sources import files

log = logging.getLogger(__name__)

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a fully qualified Hadoop path, and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def read_parquet_schemas(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[StructType]:
    """Return the distinct schemas of ``columns`` across the Parquet files at a fully qualified ``path``.

    Executors read all footers. If Arrow cannot access the files, fall back to Spark's merged schema, which
    does not reveal columns that are missing from only some files.
    """
    try:
        resolve_filesystem(path)
    except (pa.ArrowException, OSError):
        log.warning(
            "Arrow cannot open %s, so its files are checked together and not one by one.",
            path,
        )
        return [_read_merged_schema(spark, path)]
    if files.FileSystem(spark, path).is_file(path):
        return [_read_file_schema(path, columns)]

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "schema": [
                        _read_file_schema(file, columns).json()
                        for file in batch["path"].to_pylist()
                    ]
                }
            )

    files_df = files.list_files(spark, path)
    partition_columns = files_df.drop(
        "path", "length", "modificationTime"
    ).schema.fields
    schema_rows = (
        files_df.select("path")
        .mapInArrow(read_footers, "schema string")
        .distinct()
        .collect()
    )
    return [
        StructType([*StructType.fromJson(json.loads(schema)), *partition_columns])
        for (schema,) in schema_rows
    ]


def _read_file_schema(file: str, columns: Sequence[str]) -> StructType:
    filesystem, path = resolve_filesystem(file)
    fields = [
        field
        for field in pq.read_schema(path, filesystem=filesystem)
        if field.name in columns
    ]
    return from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)


def _read_merged_schema(spark: SparkSession, path: str) -> StructType:
    schema = spark.read.parquet(path, mergeSchema=True).schema
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled").lower() == "true":
        return schema
    # With NTZ inference disabled, Spark reports every timestamp as time-zone-aware, regardless of the file's type.
    ntz_overrides = {TimestampType(): TimestampNTZType()}
    return StructType(
        [
            StructField(col.name, ntz_overrides.get(col.dataType, col.dataType))
            for col in schema
        ]
    )
