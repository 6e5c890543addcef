"""Helpers for reading tables as file streams and publishing each micro-batch to a store exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from poolbuy.database import Source, export_path, get_source_paths
from poolbuy.operators.frames import create_literal_df
from poolbuy.schema import Table
from poolbuy.session import is_local
from poolbuy.sources import files
from poolbuy.sources.store import Store, Tables

# State store defaults. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_PARTITIONS = "spark.sql.shuffle.partitions"

# Serializes query startup, because streams in the same session share its configuration.
_STREAM_START_LOCK = threading.Lock()

# Sentinel batch ID for a stream that has not published a batch yet.
NO_BATCH = -1


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and partitioning options for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. With a trigger ``interval``, such as ``"1 minute"``, the
    job runs until it is stopped. Without one, it processes the available files and returns, and the next run
    resumes from the checkpoint.

    The number of state partitions is fixed on the first run. It is ``partitions`` if given, otherwise the
    session's ``spark.sql.shuffle.partitions``. Only a local session that sets neither uses one partition per core.
    """

    files_per_batch: int = 256
    interval: str | None = None
    partitions: int | None = None


def read_stream(
    spark: SparkSession, source: Source, table: Table, pace: Pace
) -> DataFrame:
    """Stream the existing and future files of ``table`` from the first export in ``source`` that contains it."""
    for source_path in get_source_paths(source):
        if files.FileSystem(spark, source_path).exists(export_path(source_path, table)):
            reader = spark.readStream.schema(table.schema).option(
                "maxFilesPerTrigger", pace.files_per_batch
            )
            # Spark can stream from a single file only if the path is a glob pattern.
            return reader.parquet(files.join(source_path, f"{{{table}.parquet}}"))
    raise FileNotFoundError(f"No export of {table} is in {source}")


def deduplicate_within_batches(stream: DataFrame, **flag_keys: list[str]) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch, as a map-side step before ``dropDuplicates``.

    Unlike ``groupBy``, streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so a heavily
    duplicated row would skew a single task. Each entry in ``flag_keys`` adds a boolean column that is true for
    one row per distinct combination of the given key columns in a record batch.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            indexed = rows.append_column("row", pa.array(np.arange(len(rows))))
            for flag, columns in flag_keys.items():
                first_indices = indexed.group_by(columns, use_threads=False).aggregate(
                    [("row", "min")]
                )["row_min"]
                rows = rows.append_column(flag, pc.is_in(indexed["row"], first_indices))
            yield from rows.to_batches()

    return stream.mapInArrow(
        deduplicate, stream.withColumns({flag: lit(True) for flag in flag_keys}).schema
    )


def publish_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    stage_batch: Callable[[DataFrame], Tables],
    pace: Pace,
    **params: int,
) -> None:
    """Run ``stream`` in update mode and publish the tables that ``stage_batch`` returns for each micro-batch.

    The batch ID is committed with the tables, which makes publishing idempotent. If the job stops before Spark
    checkpoints a published batch, the replay updates only Spark's state and is not published again.

    ``params`` are the job parameters that affect its state or output. They must not change across restarts.
    """
    params_key = f"{name}_parameters"
    if store.marks.get(params_key, params) != params:
        raise ValueError(
            f"{name} was started with {store.marks[params_key]}; {params} needs a new target."
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        published_id = store.marks.get(name, NO_BATCH)
        if batch_id == published_id + 1:
            store.publish(stage_batch(batch), {name: batch_id, params_key: params})
        elif batch_id == published_id:
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{name} is at batch {batch_id} by its checkpoint, but has published {published_id}."
            )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", files.join(store.root, "checkpoints", name))
    )
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    with _stream_settings(store.spark, pace):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.marks.get(name, NO_BATCH) == NO_BATCH:
        # No input files have arrived yet. Publish an empty batch so the output tables exist for readers.
        store.publish(stage_batch(create_literal_df(store.spark, [], stream.schema)))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a micro-batch that feeds several tables, so its stateful operators run only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _stream_settings(spark: SparkSession, pace: Pace) -> Iterator[None]:
    """Override the session configuration during query startup, which is when the query copies it."""
    with _STREAM_START_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        default_partitions = (
            str(spark.sparkContext.defaultParallelism)
            if is_local(spark)
            else spark.conf.get(_PARTITIONS)
        )
        settings[_PARTITIONS] = str(
            pace.partitions or spark.conf.get(_PARTITIONS, default_partitions)
        )
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
