import random
from pathlib import Path
from unittest import mock

import pytest

from poolbuy import Store, cli
from poolbuy.operators.frames import create_literal_df
from poolbuy.run import Run
from poolbuy.sources import scratch
from poolbuy.sources import store as store_module
from poolbuy.sources.store import ConcurrentWriteError
from tests.compare import assert_same_rows


def test_publish_is_atomic_across_tables(spark, target):
    Store(spark, target).publish({"a": spark.range(2), "b": spark.range(3)})
    with pytest.raises(Exception, match="disk on fire"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('disk on fire')) AS id"
        )
        Store(spark, target).publish({"a": spark.range(20), "b": failing_df})
    store = Store(spark, target)
    assert (store.version, store.read("a").count(), store.read("b").count()) == (
        1,
        2,
        3,
    )


def test_earlier_versions_stay_readable(spark, target):
    writer = Store(spark, target)
    writer.publish({"a": spark.range(1), "b": spark.range(5)})
    snapshot_df = Store(spark, target).read("a")
    writer.publish({"a": spark.range(2)})
    assert snapshot_df.count() == Store(spark, target, version=1).read("a").count() == 1
    assert (
        Store(spark, target).read("a").count(),
        Store(spark, target).read("b").count(),
    ) == (2, 5)


def test_store_opens_latest_version(spark, target):
    writer = Store(spark, target)
    for version in range(1, 20):
        writer.publish({}, {"counter": version})
        assert Store(spark, target).marks == {"counter": version}


def test_stale_writer_raises_concurrent_write_error(spark, target):
    first_writer = Store(spark, target)
    stale_writer = Store(spark, target)
    first_writer.publish({"a": spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish({"a": spark.range(2)})
    assert Store(spark, target).read("a").count() == 1


def test_appends_and_upserts_stay_correct_and_within_folder_limit(
    spark, target, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rng, store, log = random.Random(6), Store(spark, target), []
    sequences = iter(rng.sample(range(1000), 1000))
    for batch_size in [40, 3, 0, 5, 2, 4, 3, 30, 25]:
        batch = [
            (key, next(sequences), rng.random() < 0.3)
            for key in rng.sample(range(45), batch_size)
        ]
        batch_df = create_literal_df(
            spark, batch, "id long, sequence long, gone boolean"
        )
        store.publish(
            {
                "log": store.stage_append("log", batch_df),
                "latest": store.stage_upsert(
                    "latest", batch_df, ["id"], sequence="sequence", deleted="gone"
                ),
            }
        )
        log += batch
        assert all(len(table.folders) <= 3 for table in store.tables.values())

    latest = {key: (sequence, is_deleted) for key, sequence, is_deleted in sorted(log)}
    assert_same_rows(Store(spark, target).read("log"), log)
    assert_same_rows(
        Store(spark, target).read("latest"),
        [(key, row[0]) for key, row in latest.items() if not row[1]],
    )


def test_folders_expire_only_when_unused_by_retained_versions_and_unfinished_runs(
    spark, handmade, target, capsys
):
    Run("unfinished", spark, handmade, target, []).step(
        "halfway", lambda: spark.range(1)
    )
    store = Store(spark, target)
    store.publish({"replaced": spark.range(1), "lasting": spark.range(1)})
    superseded_paths = store.paths(store.tables["replaced"])
    store.publish(
        {
            "replaced": spark.range(2),
            "lasting": store.stage_append("lasting", spark.range(1)),
        }
    )
    store.stage("in_progress", spark.range(1))

    assert (
        store.expired_folders(keep_versions=2)
        == store.expired_folders(keep_versions=9)
        == []
    )
    cli.main(["expired", target, "--keep-versions", "1"])
    assert capsys.readouterr().out.splitlines() == superseded_paths
    assert Store(spark, target, version=2).read("replaced").count() == 1
    with pytest.raises(ValueError, match="latest version must be kept"):
        store.expired_folders(keep_versions=0)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING)).as_uri()
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


def test_shared_folder_must_be_configured_on_a_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)
