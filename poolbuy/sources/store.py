"""Versioned storage for the tables that jobs publish.

Spark cannot replace several Parquet folders atomically, and overwriting one breaks its active readers.
A job therefore stages every table in a new folder under ``data/`` and then commits one numbered manifest under
``versions/`` that lists each table's folders. A job that stops before committing publishes nothing,
and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull
from pyspark.sql.types import StructType

from poolbuy.operators.frames import latest_per_key, create_literal_df
from poolbuy.session import run_in_parallel
from poolbuy.sources import files, scratch

log = logging.getLogger(__name__)

# Internal columns of an upsert table: the sequence number that orders a key's rows, and the tombstone flag.
_SEQUENCE = "_sequence"
_DELETED = "_deleted"

# Matches data folders in a manifest, both for published tables and for staged steps that a run recorded in marks.
_FOLDER_PATTERN = re.compile(r'"(data/[^"/]+/[0-9a-f]{32}(?:/_is_marked=[a-z]+)?)"')

# A table's newest folders are compacted once appends or upserts push its folder count above this limit.
MAX_FOLDERS = 16


class ConcurrentWriteError(RuntimeError):
    """Another job published to the store after this one had opened it."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a staged or published table.

    ``folders`` maps its folders, oldest first, to their row counts. ``key`` is set if the table supports
    upserts. ``has_copies`` is set if its rows were stored without deduplication.
    """

    schema: str
    folders: Mapping[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    has_copies: bool = False

    @classmethod
    def empty(cls, schema: StructType) -> StoredTable:
        return cls(schema.json())

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> StoredTable:
        return cls(**{**fields, "key": tuple(fields["key"])})

    def only(self, folders: Sequence[str]) -> StoredTable:
        return replace(
            self, folders={folder: self.folders[folder] for folder in folders}
        )


# Maps each table name to a DataFrame to write, an already stored table, or a callable that returns either.
Tables = Mapping[str, DataFrame | StoredTable | Callable[[], DataFrame | StoredTable]]


class Store:
    """A snapshot of the tables under ``root``. Opens at the latest version by default and advances as it publishes.

    Without a ``root``, the store uses a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        root = str(root or scratch.new_scratch_path(spark, "store"))
        self._files = files.FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self.version = self._latest_version() if version is None else version
        self.tables: dict[str, StoredTable] = {}
        self.marks: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._manifest_path(self.version))
            )
            self.tables = {
                name: StoredTable.from_json(fields)
                for name, fields in manifest["tables"].items()
            }
            self.marks = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, table: StoredTable) -> list[str]:
        return [files.join(self.root, folder) for folder in table.folders]

    def published(self, *names: str) -> dict[str, StoredTable]:
        """Return the named tables in this version. Raise ``KeyError`` if any is missing."""
        if missing := [name for name in names if name not in self]:
            raise KeyError(
                f"{self.root} has no table {', '.join(missing)} in version {self.version}"
            )
        return {name: self.tables[name] for name in names}

    def read(self, table: str | StoredTable) -> DataFrame:
        """Read the current rows of a published or staged table."""
        stored = self.published(table)[table] if isinstance(table, str) else table
        if not stored.key:
            return self._scan(stored)
        return (
            self._resolve(stored)
            .filter(f"{_DELETED} IS NOT TRUE")
            .drop(_SEQUENCE, _DELETED)
        )

    def stage(self, name: str, rows: DataFrame) -> StoredTable:
        """Stage ``rows`` as a full replacement of a table. Readers do not see it until it is published."""
        folder = files.join("data", name, uuid.uuid4().hex)
        metrics = scratch.write_measured(
            rows, files.join(self.root, folder), rows=expr("count(*)")
        )
        log.info("Wrote %d rows for %s", metrics["rows"], name)
        return StoredTable(rows.schema.json(), {folder: metrics["rows"]})

    def stage_apart(
        self, name: str, rows: DataFrame, marker_col: str, by_value: bool = False
    ) -> tuple[StoredTable, StoredTable]:
        """Stage two tables in one pass: rows where ``marker_col`` is null (dropping that column), and the rest.

        With ``by_value``, also partition by ``marker_col`` so that filters can skip files. It must have low cardinality.
        """
        folder = files.join("data", name, uuid.uuid4().hex)
        is_marked = col("_is_marked")
        partition_columns = {"_is_marked": isnotnull(marker_col)} | (
            {"_mark": col(marker_col)} if by_value else {}
        )
        counts = scratch.write_measured(
            rows.withColumns(partition_columns),
            files.join(self.root, folder),
            split_by=list(partition_columns),
            false=count_if(~is_marked),
            true=count_if(is_marked),
        )

        def get_partition(value: str, schema: StructType) -> StoredTable:
            return StoredTable(
                schema.json(),
                (
                    {f"{folder}/_is_marked={value}": counts[value]}
                    if counts[value]
                    else {}
                ),
            )

        return get_partition("false", rows.drop(marker_col).schema), get_partition(
            "true", rows.schema
        )

    def stage_all(self, tables: Tables) -> dict[str, StoredTable]:
        """Build and stage several tables in parallel."""

        def stage_table(name: str) -> StoredTable:
            table = tables[name]() if callable(tables[name]) else tables[name]
            return table if isinstance(table, StoredTable) else self.stage(name, table)

        return run_in_parallel(self.spark, stage_table, tables)

    def stage_append(self, name: str, rows: DataFrame) -> StoredTable:
        """Stage an append of ``rows`` to a table. Only the new rows are written."""
        return self._extend(name, self.stage(name, rows))

    def stage_upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        sequence: str | None = None,
        deleted: str | None = None,
    ) -> StoredTable:
        """Stage an upsert of ``rows``, whose ``key`` must be unique and non-null. Only these rows are written.

        For each key, the row with the highest ``sequence`` wins; by default, the last one written. A row with
        the ``deleted`` flag set is a tombstone that hides its key from readers. Tombstones stay on disk, so that
        a row with a lower sequence cannot restore the key.
        """
        internal_columns = {
            _SEQUENCE: expr(f"bigint({sequence or self.version})"),
            _DELETED: expr(deleted or "false"),
        }
        changes_df = rows.withColumns(internal_columns)
        staged = self.stage(name, changes_df.drop(deleted) if deleted else changes_df)
        return self._extend(name, replace(staged, key=tuple(key)))

    def publish(self, tables: Tables, marks: Mapping[str, Any] | None = None) -> None:
        """Commit the next version, replacing ``tables`` atomically and leaving other tables unchanged.

        ``marks`` are JSON values saved in the same commit, which jobs use to checkpoint their progress.
        """
        next_tables = self.tables | self.stage_all(tables)
        next_marks = self.marks | dict(marks or {})
        manifest = {
            "tables": {name: asdict(table) for name, table in next_tables.items()},
            "marks": next_marks,
        }
        try:
            self._files.create_text(
                self._manifest_path(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} has moved on from version {self.version}"
            ) from exc
        self.version, self.tables, self.marks = (
            self.version + 1,
            next_tables,
            next_marks,
        )
        if tables:
            log.info(
                "Published version %d of %s: %s",
                self.version,
                self.root,
                ", ".join(tables),
            )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish one table and read it back."""
        self.publish({name: rows})
        return self.read(name)

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List folders referenced only by versions before the last ``keep_versions``, for an operator to delete.

        Folders that a job is still writing are not in any manifest yet, so they are never included.
        """
        if keep_versions < 1:
            raise ValueError("At least the latest version must be kept.")
        versions = range(1, self._latest_version() + 1)
        expired = self._folders_in(versions[:-keep_versions]) - self._folders_in(
            versions[-keep_versions:]
        )
        return [files.join(self.root, folder) for folder in sorted(expired)]

    def _folders_in(self, versions: range) -> set[str]:
        manifests = (
            self._files.read_text(self._manifest_path(version)) for version in versions
        )
        return {
            folder
            for manifest in manifests
            for folder in _FOLDER_PATTERN.findall(manifest)
        }

    def _manifest_path(self, version: int) -> str:
        return files.join(self.root, "versions", f"{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which works because versions are contiguous.

        This avoids listing the thousands of manifests that a streaming job can produce.
        """
        version, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _scan(self, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.schema))
        if not table.folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *self.paths(table), recursiveFileLookup=True
        )

    def _resolve(self, table: StoredTable) -> DataFrame:
        """Return the latest row per key. Rows in the oldest folder that were never updated skip the aggregation."""
        folders = list(table.folders)
        key = list(table.key)
        if len(folders) < 2:
            return self._scan(table)
        base_df = self._scan(table.only(folders[:1]))
        updates_df = self._scan(table.only(folders[1:]))
        updated_keys_df = updates_df.select(*key)
        merged_df = latest_per_key(
            updates_df.unionByName(base_df.join(updated_keys_df, key, "left_semi")),
            key,
            _SEQUENCE,
        )
        return merged_df.unionByName(base_df.join(updated_keys_df, key, "left_anti"))

    def _extend(self, name: str, staged: StoredTable) -> StoredTable:
        existing = self.tables.get(name, staged)
        folders = {
            folder: count
            for folder, count in {**existing.folders, **staged.folders}.items()
            if count
        }
        table = replace(staged, folders=folders, has_copies=existing.has_copies)
        return self._merge_newest(name, table) if len(folders) > MAX_FOLDERS else table

    def _merge_newest(self, name: str, table: StoredTable) -> StoredTable:
        """Compact the newest folders into one, stopping at the first older folder with more rows than their total.

        A large folder is therefore not rewritten until at least as many rows have been added after it.
        """
        folders = list(table.folders)
        row_counts = list(table.folders.values())
        start = len(folders) - 2
        while start and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        newest = table.only(folders[start:])
        compacted = self.stage(
            name,
            (self._resolve(newest) if table.key else self._scan(newest)).hint(
                "rebalance"
            ),
        )
        return replace(
            table, folders={**table.only(folders[:start]).folders, **compacted.folders}
        )
