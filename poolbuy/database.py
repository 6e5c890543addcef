"""Access to a job's input tables."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from poolbuy.operators.frames import clear_partitioning
from poolbuy.schema import SCRIPT_LINE, Table
from poolbuy.session import run_in_parallel
from poolbuy.sources import arrow_files, files, values_script
from poolbuy.sources.store import Store, StoredTable

# One or more paths, searched in order. Each points to a store, an export, or a script file (*.sql).
Source = str | Sequence[str]


def export_path(folder: str, table: Table) -> str:
    """Return a table's path in an export, which may be a single Parquet file or a directory."""
    return files.join(folder, f"{table.name}.parquet")


def get_source_paths(source: Source) -> list[str]:
    return (
        [str(source)]
        if isinstance(source, (str, os.PathLike))
        else [str(path) for path in source]
    )


@dataclass(frozen=True)
class _TableInput:
    """A table's DataFrame, identified by its ``paths`` in a ``store`` or export, or by ``token`` if it has none."""

    frame: DataFrame
    has_copies: bool
    paths: Sequence[str] = ()
    store: Store | None = None
    token: str = field(default_factory=lambda: uuid.uuid4().hex)

    @cached_property
    def fingerprint(self) -> str:
        """Return a content fingerprint. Store directories are write-once, so their paths alone are sufficient."""
        if self.store is not None:
            return repr(self.paths)
        spark = self.frame.sparkSession
        return repr(
            [files.FileSystem(spark, path).fingerprint(path) for path in self.paths]
            or self.token
        )


def _read_stored_table(
    table: Table, store: Store, stored_table: StoredTable
) -> _TableInput:
    df = store.read(stored_table)
    table.check(df.schema)
    return _TableInput(
        df.select(*table.columns),
        stored_table.has_copies,
        store.paths(stored_table),
        store,
    )


def _make_folder_resolver(
    spark: SparkSession, folder: str
) -> Callable[[Table], _TableInput | None]:
    """Return a table resolver that is pinned to the store's current version and falls back to export files."""
    store = Store(spark, folder)

    def resolve_table(table: Table) -> _TableInput | None:
        if table.name in store:
            return _read_stored_table(table, store, store.tables[table.name])
        path = export_path(store.root, table)
        if files.FileSystem(spark, path).exists(path):
            return _TableInput(
                spark.read.schema(table.schema).parquet(path), table.redelivered, [path]
            )
        return None

    return resolve_table


def _make_script_resolver(
    spark: SparkSession, path: str
) -> Callable[[Table], _TableInput | None]:
    """Return a resolver that reads a text file, or a directory of part files, as the ``SCRIPT_LINE`` table."""

    def resolve_table(table: Table) -> _TableInput | None:
        if table is not SCRIPT_LINE:
            return None
        fingerprint = files.FileSystem(spark, path).fingerprint(path)
        return _TableInput(
            values_script.read_lines(spark, path), has_copies=False, token=fingerprint
        )

    return resolve_table


class Database:
    """The declared tables as DataFrames, each opened lazily on first access.

    ``db[table]`` returns the rows as stored, and ``db.rows(table)`` returns them deduplicated. Deduplication
    requires a shuffle on a raw export and is skipped for tables that a job has already loaded.
    """

    def __init__(self, spark: SparkSession, resolver: Callable[[Table], _TableInput]):
        self.spark = spark
        self._find = cache(resolver)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Database:
        """Read each table with its declared schema from the first path in ``source`` that contains it."""
        resolvers = [
            (
                _make_script_resolver(spark, path)
                if path.endswith(".sql")
                else _make_folder_resolver(spark, path)
            )
            for path in get_source_paths(source)
        ]

        def resolve_table(table: Table) -> _TableInput:
            for resolver in resolvers:
                if table_input := resolver(table):
                    return table_input
            raise FileNotFoundError(f"{table.name} is not in {source}")

        return cls(spark, resolve_table)

    @classmethod
    def of(
        cls, spark: SparkSession, dfs_by_table: Mapping[Table, DataFrame]
    ) -> Database:
        """Build a database from existing DataFrames (e.g. from a catalog or JDBC), treating them as an export."""
        for table, df in dfs_by_table.items():
            table.check(df.schema)
        return cls(
            spark,
            lambda table: _TableInput(
                dfs_by_table[table].select(*table.columns), table.redelivered
            ),
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return self._find(table).frame

    def rows(
        self, table: Table, *columns: str | Column, where: str | Column | None = None
    ) -> DataFrame:
        """Return deduplicated rows with the key and ``columns`` (default: all), filtered and pruned pre-shuffle."""
        df = self[table] if where is None else self[table].filter(where)
        if columns:
            df = df.select(table.key, *columns)
        if not self.has_copies(table):
            return df
        # Deduplicating on the key alone leaves the rows partitioned for a join on that key. Full rows contain
        # string columns, which force a sort-based aggregation unless they are part of the grouping key.
        return df.dropDuplicates([table.key]) if columns else df.distinct()

    def paths(self, table: Table) -> list[str]:
        """Return the files or directories backing ``table``, or an empty list if it is computed."""
        return list(self._find(table).paths)

    def has_copies(self, table: Table) -> bool:
        """Return whether ``self[table]`` may contain duplicate rows."""
        return self._find(table).has_copies

    def store_of(self, table: Table) -> Store | None:
        """Return the store that ``table`` is read from, if any."""
        return self._find(table).store

    def companion(self, table: Table) -> DataFrame | None:
        """Return the companion table, if ``table`` is read from a store that contains one."""
        store = self.store_of(table)
        return (
            store.read(table.companion)
            if store is not None and table.companion in store
            else None
        )

    def replace(
        self, table: Table, df: DataFrame, is_distinct: bool = False
    ) -> Database:
        """Return a database with ``table`` replaced by ``df``, which must not introduce new duplicates."""
        replacement = _TableInput(
            df.select(*table.columns), self.has_copies(table) and not is_distinct
        )
        return Database(
            self.spark,
            lambda requested: (
                replacement if requested is table else self._find(requested)
            ),
        )

    def with_stored(self, store: Store, tables: Mapping[str, StoredTable]) -> Database:
        """Return a database that reads the tables named in ``tables`` from ``store`` and the rest as before."""
        return Database(
            self.spark,
            lambda table: (
                _read_stored_table(table, store, tables[table.name])
                if table.name in tables
                else self._find(table)
            ),
        )

    def without(self, table: Table, excluded_keys_df: DataFrame) -> Database:
        """Return a database without the ``table`` rows, duplicates included, whose keys are in ``excluded_keys_df``."""
        remaining_df = self[table].join(
            clear_partitioning(excluded_keys_df, table.key), table.key, "left_anti"
        )
        return self.replace(table, clear_partitioning(remaining_df, table.key))

    def check(self, *tables: Table) -> Database:
        """Raise ``SchemaError`` if any file backing ``tables`` does not match the declared schema.

        Spark reads a missing column as nulls, so jobs validate a table before publishing its next version.
        """

        def validate_file_schemas(table: Table) -> None:
            export_paths = self.paths(table) if self.store_of(table) is None else []
            for path in export_paths:
                for schema in arrow_files.read_parquet_schemas(
                    self.spark, path, list(table.columns)
                ):
                    table.check(schema)

        run_in_parallel(self.spark, validate_file_schemas, tables)
        return self

    def stamp(self, *tables: Table) -> str:
        """Return a fingerprint of the current content of ``tables``, so a restarted job can recognize its inputs."""
        fingerprints = run_in_parallel(
            self.spark, lambda table: self._find(table).fingerprint, tables
        )
        return hashlib.sha256(repr(fingerprints).encode()).hexdigest()
