"""Test that jobs return the same results when Spark loses executor data mid-run and recomputes it."""

import pytest

from poolbuy.cli import JOBS
from tests.compare import assert_same_rows, rows
from tests.failures import losing_executor_data


@pytest.mark.parametrize(
    "job",
    [
        "member_flow",
        "member_statement",
        "buying_circles",
        "stream_groupbuy_progress",
        "stream_hourly_payments",
    ],
)
def test_job_recovers_from_lost_shuffle_and_cached_data(spark, messy, job):
    expected = rows(JOBS[job](spark, messy))
    with losing_executor_data(spark):
        actual = rows(JOBS[job](spark, messy))
    assert expected
    assert_same_rows(actual, expected)
