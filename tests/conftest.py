from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from poolbuy.operators.ordered import SLICE_ROWS_SETTING
from poolbuy.session import start_session
from tests import marketplace
from tests.marketplace import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "poolbuy-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # These two settings only reduce overhead for the thousands of tiny queries that the tests run.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            # Fault injection tests drop a stage's input many times in a row.
            "spark.stage.maxConsecutiveAttempts": "100",
            # Use a time zone with DST transitions, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            # Low enough that even the small test tables have groups that are split into slices.
            SLICE_ROWS_SETTING: "16",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """An export with a realistic size and data distribution."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_tables() -> Tables:
    return marketplace.generate_dirty_tables(seed=7)


@pytest.fixture(scope="session")
def messy(messy_tables: Tables, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small export with many nulls, duplicates, ties, orphaned rows and hot keys."""
    return marketplace.write_export(tmp_path_factory.mktemp("messy"), messy_tables)


@pytest.fixture(scope="session")
def handmade(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An export small enough to compute every expected result by hand."""
    return marketplace.write_export(
        tmp_path_factory.mktemp("handmade"), marketplace.make_sample_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An export whose tables have no rows."""
    return marketplace.write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["messy", "sample"])
def export(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    """The output path for the job under test."""
    return str(tmp_path / "store")
