"""Reference SQL that defines each job's expected output. It is not optimized for scale.

Each package keeps these queries in its ``sql`` directory. They are written for DuckDB and use the original table
names and the jobs' default parameters. The tests compare the Spark jobs' output against them.
"""

from importlib import resources


def sql(package: str, name: str) -> str:
    """Load a package's reference query by name, e.g. ``sql("views", "groupbuy_progress")``."""
    return (resources.files(f"poolbuy.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
