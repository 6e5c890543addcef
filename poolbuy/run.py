"""Restartable runs of the jobs that publish tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from poolbuy.database import Database, Source
from poolbuy.schema import Table
from poolbuy.sources.store import Store, Tables, StoredTable

log = logging.getLogger(__name__)


class Run:
    """A job run that reads ``source`` and publishes the next version of ``target``.

    The job stages its tables step by step, and ``finish`` publishes them atomically. A run is identified by
    its input files and ``parameters``. On restart it skips completed steps, and if it has already finished
    it only reads its results.

    When ``target`` is also the ``source``, a finished run has changed its own inputs, so the next start is a
    new run. Request jobs set ``once`` to prevent this, so that requests are not reapplied to their own output.

    The ``inputs`` are validated against their declared schemas before anything is written.
    """

    def __init__(
        self,
        job: str,
        spark: SparkSession,
        source: Source,
        target: str | None,
        inputs: Iterable[Table],
        *parameters: object,
        once: bool = False,
    ):
        self._job = job
        self._inputs = list(dict.fromkeys(inputs))
        self._parameters = parameters
        self._once = once
        # Open the target before the source, so that a concurrent publish in between fails this run.
        self.store = Store(spark, target)
        self.db = Database.open(spark, source).check(*self._inputs)

        fingerprint, state = self._stamp(self.db), self.store.marks.get(job)
        if state and fingerprint in state["stamps"]:
            log.info(
                "%s %s on these inputs",
                job,
                "has already run" if state["is_finished"] else "resumes its run",
            )
        else:
            state = {"stamps": [fingerprint], "written": {}, "is_finished": False}
        self._stamps: list[str] = state["stamps"]
        self._written = {
            name: StoredTable.from_json(fields)
            for name, fields in state["written"].items()
        }
        self.is_finished: bool = state["is_finished"]

    @property
    def next_db(self) -> Database:
        """The source database, overlaid with the tables that this run has written so far."""
        return self.db.with_stored(self.store, self._written)

    @property
    def written(self) -> Mapping[str, StoredTable]:
        """The tables that this run has written so far, in this attempt or an earlier one."""
        return self._written

    def can_append_to(self, table: Table) -> bool:
        """Return whether the source reads ``table`` from the target's files, so an append can reuse them."""
        stored = self.store.tables.get(table.name)
        return (
            stored is not None
            and not stored.key
            and self.store.paths(stored) == self.db.paths(table)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return self.store.read(self._written[name])

    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Stage one table, unless an earlier attempt already did, and read it back."""
        self.steps({name: build})
        return self.read(name)

    def steps(self, tables: Tables) -> None:
        """Stage ``tables`` in parallel, skipping any that an earlier attempt already staged."""
        if pending := {
            name: table for name, table in tables.items() if name not in self._written
        }:
            self._written = self._written | self.store.stage_all(pending)
            self._record(published={})

    def finish(self, tables: Tables | None = None) -> None:
        """Stage ``tables`` and publish them together with the output of all previous steps."""
        self._written = self._written | self.store.stage_all(tables or {})
        if self._once:
            self._stamps.append(self._stamp(self.next_db))
        self.is_finished = True
        self._record(published={**self._companions(), **self._written})

    def _companions(self) -> Tables:
        """Return companions for tables read from outside the target: the source's, or empty to clear a stale one."""
        companions: dict[str, DataFrame | StoredTable] = {}
        for table in self._inputs:
            source_store = self.db.store_of(table)
            if table.name in self._written and (
                source_store is None or source_store.root != self.store.root
            ):
                if (companion_df := self.db.companion(table)) is not None:
                    companions[table.companion] = companion_df
                elif table.companion in self.store:
                    companions[table.companion] = self.store.tables[
                        table.companion
                    ].only([])
        return companions

    def _stamp(self, db: Database) -> str:
        return " ".join([db.stamp(*self._inputs), *map(str, self._parameters)])

    def _record(self, published: Tables) -> None:
        written = {name: asdict(table) for name, table in self._written.items()}
        state = {
            "stamps": self._stamps,
            "written": written,
            "is_finished": self.is_finished,
        }
        self.store.publish(published, {self._job: state})
