"""CLI with one subcommand per job, ``sql`` to query the views, and ``show`` and ``expired`` to inspect a store."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Database
from poolbuy.defaults import AS_OF
from poolbuy.models import cancellation, delivery, recommendations, segments, success
from poolbuy.operators.frames import create_literal_df
from poolbuy.plans import (
    archive,
    changes,
    erasure,
    flows,
    history,
    integrity,
    loading,
    period,
    progress,
    purge,
    roles,
    settlement,
    setup,
)
from poolbuy.reports import jobs as reports
from poolbuy.session import start_session
from poolbuy.sources.store import Store
from poolbuy.streaming import groupbuys, orders, payments
from poolbuy.streaming.runtime import Pace
from poolbuy.views import catalog
from poolbuy.views import jobs as views
from poolbuy.writes import jobs as writes

Job = Callable[..., DataFrame]

_SOURCE_HELP = (
    "an export or a store; if repeated, each table comes from the first that has it"
)

_MODULES = (
    *(setup, loading, integrity, views, roles),
    *(
        writes,
        flows,
        changes,
        progress,
        history,
        settlement,
        period,
        purge,
        archive,
        erasure,
    ),
    *(reports, groupbuys, orders, payments),
    *(success, cancellation, delivery, recommendations, segments),
)

# A job is any public function whose first two parameters are `spark` and `source`.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("poolbuy").setLevel(logging.INFO)
    spark = start_session(f"poolbuy {options.command}")
    if (result_df := options.action(spark, options)) is not None:
        result_df.show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="poolbuy", description="Spark jobs for a group-buying marketplace."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, description: str, reads_tables: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        if reads_tables:
            subparser.add_argument(
                "--source", action="append", required=True, help=_SOURCE_HELP
            )
        return subparser

    sql_parser = add_command(
        "sql",
        _sql,
        "Run a SQL statement over the views, or over a store's tables.",
        reads_tables=False,
    )
    sql_parser.add_argument("statement")
    input_group = sql_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--source", action="append", help=_SOURCE_HELP)
    input_group.add_argument(
        "--store",
        help="offer this store's tables, as they were published, instead of the views",
    )
    sql_parser.add_argument(
        "--role",
        choices=list(catalog.get_views_by_role()),
        help="with --source: only this role's views",
    )
    _add_option(sql_parser, "as_of", AS_OF)

    show_parser = add_command(
        "show",
        _show,
        "List a store's tables, or print one of them.",
        reads_tables=False,
    )
    show_parser.add_argument("store")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--version", type=int, help="default: the latest")

    expired_parser = add_command(
        "expired",
        _expired,
        "Print the folders that no recent version needs.",
        reads_tables=False,
    )
    expired_parser.add_argument("store")
    _add_option(expired_parser, "keep_versions", 100)

    for name, job in JOBS.items():
        subparser = add_command(name, partial(_run, job), inspect.getdoc(job))
        subparser.add_argument("--target", help="the store to publish to")
        for parameter, default in _get_job_defaults(job).items():
            _add_option(subparser, parameter, default)
    return parser


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return the default value of each job parameter other than ``spark``, ``source`` and ``target``."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.name != "target"
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, Pace):
        _add_option(parser, "files_per_batch", default.files_per_batch)
        parser.add_argument(
            "--interval",
            help='keep running, with a batch at this interval, such as "1 minute"',
        )
        parser.add_argument(
            "--partitions",
            type=int,
            help="of the stream's state; default: the session's",
        )
        return
    arg_type = {datetime: datetime.fromisoformat, type(None): str}.get(
        type(default), type(default)
    )
    arg_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        **arg_kwargs,
        default=default,
        help=f"default: {default}",
    )


def _get_option_value(
    options: argparse.Namespace, name: str, default: object
) -> object:
    if isinstance(default, Pace):
        return Pace(options.files_per_batch, options.interval, options.partitions)
    return getattr(options, name)


def _run(job: Job, spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {
        name: _get_option_value(options, name, default)
        for name, default in _get_job_defaults(job).items()
    }
    if "target" in inspect.signature(job).parameters:
        return job(spark, options.source, options.target, **job_kwargs)
    result_df = job(spark, options.source, **job_kwargs)
    return (
        Store(spark, options.target).save(options.command, result_df)
        if options.target
        else result_df
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.store:
        store = Store(spark, options.store)
        for name in store.tables:
            store.read(name).createOrReplaceTempView(name)
    else:
        catalog.register(
            Database.open(spark, options.source), options.role, options.as_of
        )
    return spark.sql(options.statement)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.store, options.version)
    if options.table:
        return store.read(options.table)
    return create_literal_df(
        spark,
        [(store.version, name) for name in sorted(store.tables)],
        "version long, table string",
    )


def _expired(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Store(spark, options.store).expired_folders(options.keep_versions):
        print(folder)
