"""Intermediate results, materialized to shared storage so that they survive executor loss.

Lazily evaluated DataFrames may read them at any later time, so they are kept until the application exits.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Sequence
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from poolbuy.session import run_in_parallel, is_local
from poolbuy.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Path(_get_process_temp_folder().name).as_uri()


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is deleted, with its contents, when this process exits."""
    folder = tempfile.TemporaryDirectory(prefix="poolbuy-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Paths are grouped by application so they can be expired together."""
    app_folder = f"poolbuy-{spark.sparkContext.applicationId}"
    return files.join(
        get_shared_folder(spark), app_folder, f"{label}-{uuid.uuid4().hex}"
    )


def write_measured(
    frame: DataFrame, folder: str, split_by: Sequence[str] = (), **metrics: Column
) -> dict[str, Any]:
    """Write ``frame`` to a new folder and return the aggregate ``metrics``, computed in the same pass.

    The output is partitioned by the ``split_by`` columns, which must have low cardinality.
    """
    observation = Observation()
    if metrics:
        frame = frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    frame.write.parquet(folder, partitionBy=list(split_by) or None)
    return observation.get if metrics else {}


def materialize_with_metrics(
    frame: DataFrame, split_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and return it with its lineage truncated, along with the aggregate ``metrics``."""
    spark = frame.sparkSession
    folder = new_scratch_path(spark, "scratch")
    metric_values = write_measured(frame, folder, split_by=split_by, **metrics)
    # The write fails if the path exists, so this call created the folder and can safely schedule its deletion.
    files.FileSystem(spark, folder).remove_at_exit(folder)
    return spark.read.schema(frame.schema).parquet(folder), metric_values


def materialize(frame: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage. Filters on ``split_by`` then benefit from partition pruning."""
    return materialize_with_metrics(frame, split_by)[0]


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames in parallel."""
    results = run_in_parallel(
        frames[0].sparkSession,
        lambda index: materialize(frames[index]),
        range(len(frames)),
    )
    return list(results.values())
