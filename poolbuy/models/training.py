"""Train a model, or load one published by an earlier run for scoring."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from poolbuy.sources.store import Store, Tables, StoredTable


@dataclass(frozen=True)
class Model:
    """A named model, persisted as ``tables`` in ``store`` and trained on data from before ``cutoff``."""

    store: Store
    name: str
    tables: dict[str, StoredTable]
    cutoff: datetime

    @classmethod
    def obtain(
        cls,
        store: Store,
        name: str,
        cutoff: datetime,
        retrain: bool,
        train: Callable[[], Tables],
    ) -> Model:
        """Stage the tables returned by ``train``, or load the published ones if ``retrain`` is false.

        A saved model must not have been trained on data after ``cutoff``, as its training examples would leak
        into the evaluation set.
        """
        if retrain:
            return cls(store, name, store.stage_all(train()), cutoff)
        if name not in store.marks:
            raise ValueError(
                f"{store.root} holds no {name} to score with; train one first."
            )
        metadata = store.marks[name]
        training_cutoff = datetime.fromisoformat(metadata["cutoff"])
        if cutoff < training_cutoff:
            raise ValueError(
                f"The saved {name} has learned until {training_cutoff}, which is after {cutoff}."
            )
        return cls(store, name, store.published(*metadata["tables"]), training_cutoff)

    def publish_with(self, results: Tables) -> None:
        """Publish the model and its ``results`` in a single commit."""
        metadata = {"tables": list(self.tables), "cutoff": self.cutoff.isoformat()}
        self.store.publish({**self.tables, **results}, {self.name: metadata})
