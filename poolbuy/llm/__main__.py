"""CLI that runs one job on a directory of tables and writes or prints the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from poolbuy.llm.jobs import JOBS
from poolbuy.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="poolbuy.llm", description="Spark jobs that prepare training data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "folder",
            help="holds documents.parquet, pages.parquet or embeddings.parquet",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, some rows are printed",
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(f"--{option.replace('_', '-')}")

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("output")
    result_df = JOBS[name](start_session(f"poolbuy {name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
