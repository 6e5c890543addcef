"""Materialization helpers for steps that scan the full corpus and produce corpus-sized shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from poolbuy.sources.scratch import materialize

# Defaults applied only where the session has no explicit value. They do not affect results.
_SETTINGS = {
    # Delete shuffle files as soon as a step ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The executor and its Python worker each hold several copies of a batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def sparing_resources(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce memory and disk usage."""
    unset_keys = [key for key in _SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize_and_free(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and clean up its shuffle files."""
    with sparing_resources(frame.sparkSession):
        return materialize(frame)
