import os
import subprocess
import sys
from pathlib import Path

import pytest

from poolbuy import Store, cli


def parse_printed_table(capsys):
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return sorted(
        [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
    )


def test_job_accepts_parameters_as_options(spark, handmade, capsys):
    cli.main(
        ["v_m_open_groupbuy_list", "--source", handmade, "--as-of", "2024-01-14 12:00"]
    )
    assert [row[0] for row in parse_printed_table(capsys)] == ["100", "102"]


def test_show_lists_and_prints_published_result(spark, handmade, target, capsys):
    cli.main(
        [
            "v_o_my_groupbuy_orders_by_organizer",
            "--source",
            handmade,
            "--organizer-id",
            "2",
            "--target",
            target,
        ]
    )
    result = parse_printed_table(capsys)
    assert [row[2] for row in result] == ["1004"]
    cli.main(["show", target])
    assert parse_printed_table(capsys) == [["1", "v_o_my_groupbuy_orders_by_organizer"]]
    cli.main(["show", target, "v_o_my_groupbuy_orders_by_organizer"])
    assert parse_printed_table(capsys) == result


def test_sql_gives_store_precedence_over_export(spark, handmade, target, capsys):
    cli.main(["settle_expired_groupbuys", "--source", handmade, "--target", target])
    capsys.readouterr()
    statement = "SELECT groupbuy_id, status FROM v_o_my_groupbuy_summary WHERE organizer_id = 2;"
    cli.main(
        [
            "sql",
            statement,
            "--source",
            target,
            "--source",
            handmade,
            "--role",
            "organizer",
        ]
    )
    assert parse_printed_table(capsys) == [["102", "cancelled"], ["103", "closed"]]


def test_streaming_job_accepts_files_per_batch_option(spark, handmade, target):
    cli.main(
        [
            "stream_latest_fulfillment",
            "--source",
            handmade,
            "--target",
            target,
            "--files-per-batch",
            "1",
        ]
    )
    assert Store(spark, target).read("latest_fulfillment").count() == 2


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_application_keeps_published_tables_and_cleans_up_intermediate_results(
    spark, handmade, tmp_path
):
    checkpoint_dir = tmp_path / "shared"
    submit_args = (
        f"--master local[2] --conf spark.checkpoint.dir={checkpoint_dir} pyspark-shell"
    )
    subprocess.run(
        [sys.executable, "-m", "poolbuy", "member_statement", "--source", handmade],
        cwd=Path(cli.__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        check=True,
        capture_output=True,
        timeout=300,
    )
    (store_dir,) = checkpoint_dir.glob("poolbuy-*/*")
    assert Store(spark, str(store_dir)).read("member_statement").count() == 7


def test_boolean_flag_can_be_negated(spark, handmade, target):
    with pytest.raises(ValueError, match="holds no segment_model"):
        cli.main(
            [
                "segment_members",
                "--source",
                handmade,
                "--target",
                target,
                "--no-retrain",
            ]
        )
