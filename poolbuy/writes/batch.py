"""Apply a sequence of writes, where each write sees the changes made by the preceding ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from poolbuy.database import Database
from poolbuy.defaults import AS_OF
from poolbuy.run import Run
from poolbuy.schema import CREATE_REQUEST, DELETE_REQUEST, WRITABLE_TABLES, Table
from poolbuy.session import run_in_parallel
from poolbuy.sources.scratch import materialize
from poolbuy.sources.store import Tables, StoredTable
from poolbuy.writes.guards import Create, Write


def get_input_tables(writes: Sequence[Write]) -> list[Table]:
    return [table for write in writes for table in write.inputs]


def partition_requests_by_target(db: Database) -> Database:
    """Partition the requests for writable tables by ``target_table``, so each write scans only its own partition."""

    def partition_requests(request_table: Table) -> DataFrame:
        has_writable_target = col("target_table").isin(
            *(table.name for table in WRITABLE_TABLES)
        )
        return materialize(
            db[request_table].filter(has_writable_target), split_by=["target_table"]
        )

    creates, deletes = run_in_parallel(
        db.spark, partition_requests, [CREATE_REQUEST, DELETE_REQUEST]
    ).values()
    return db.replace(CREATE_REQUEST, creates).replace(DELETE_REQUEST, deletes)


class Batch:
    """Applies ``writes`` to ``db`` in order, as steps of ``run``. ``after`` holds the resulting database.

    Only the ``outcomes`` are checkpointed between writes, and a restart resumes from them. Each table is
    written once, at the end, regardless of how many writes modify it.
    """

    def __init__(
        self, run: Run, db: Database, writes: Sequence[Write], as_of: datetime = AS_OF
    ):
        self._run = run
        self.before = self.after = db
        self.outcomes: dict[Write, DataFrame] = {}
        for write_group in _split_independent_writes(writes):
            run.steps(
                {
                    write.outcome_table: partial(write.decide, self.after, as_of)
                    for write in write_group
                }
            )
            for write in write_group:
                self.outcomes[write] = run.read(write.outcome_table)
                self.after = write.apply(self.after, self.outcomes[write])

    def accepted(self, write: Write) -> DataFrame:
        return self.outcomes[write].filter("outcome = 'ok'")

    def next_tables(self) -> Tables:
        """Return a callable for each target table that builds its next version, keyed by table name."""
        return {
            write.table.name: partial(self._next_version, write.table)
            for write in self.outcomes
        }

    def _next_version(self, table: Table) -> DataFrame | StoredTable:
        first_write, *other_writes = (
            write for write in self.outcomes if write.table is table
        )
        if (
            isinstance(first_write, Create)
            and not other_writes
            and self._run.can_append_to(table)
        ):
            return self._run.store.stage_append(
                table.name, first_write.new_rows(self.outcomes[first_write])
            )
        return self.after.rows(table)


def _split_independent_writes(writes: Sequence[Write]) -> Iterator[list[Write]]:
    """Group consecutive ``writes``, starting a new group when a write reads a table the current group modifies."""
    write_group: list[Write] = []
    for write in writes:
        if any(previous_write.table in write.inputs for previous_write in write_group):
            yield write_group
            write_group = []
        write_group.append(write)
    yield write_group
