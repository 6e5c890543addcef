"""Fault injection helpers that simulate a cluster failure at a chosen point or data loss from a failed executor."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from poolbuy.sources.store import Store


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_writing(name: str) -> Iterator[None]:
    """Inject a failure just before the enclosed job writes the table ``name``, and assert that it is raised."""
    original_stage = Store.stage

    def stage_or_fail(store: Store, table_name: str, df):
        if table_name == name:
            raise Stopped(name)
        return original_stage(store, table_name, df)

    with mock.patch.object(Store, "stage", stage_or_fail), pytest.raises(Stopped):
        yield


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """Record the names of the tables that the enclosed job writes."""
    table_names, original_stage = [], Store.stage

    def record_and_stage(store: Store, name: str, df):
        table_names.append(name)
        return original_stage(store, name, df)

    with mock.patch.object(Store, "stage", record_and_stage):
        yield table_names


@contextmanager
def losing_executor_data(spark: SparkSession, losses: int = 8) -> Iterator[None]:
    """Drop all shuffle output and cached blocks during the first ``losses`` Spark jobs that read such data.

    Data is dropped repeatedly until the job retries a stage. Asserts that at least one job was affected.
    """
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    env = spark.sparkContext._jsc.sc().env()

    def has_failures(job) -> bool:
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        return any(stage.currentAttemptId or stage.numFailedTasks for stage in stages)

    def inject_data_loss() -> set[int]:
        affected_job_ids: set[int] = set()
        while len(affected_job_ids) < losses and not stop_event.wait(0.001):
            jobs = [
                job
                for job in map(tracker.getJobInfo, tracker.getActiveJobsIds())
                if job
            ]
            if recovering_job_ids := {
                job.jobId
                for job in jobs
                if job.jobId in affected_job_ids or has_failures(job)
            }:
                affected_job_ids |= recovering_job_ids
                continue
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                env.blockManager().master().removeRdd(rdd_id, False)
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_data_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no stage had to be run again"
