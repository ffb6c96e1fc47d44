"""Crash-safe overwrite of a Parquet table with rows derived from the same table.

The new rows are written to a staging table, a state file records the step that produced them, and they are then
copied to the target. A retried step finds its state and repeats only the copy, so it neither reads a partially
overwritten table nor applies its change twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from skyledger.files import read_metadata, write_metadata
from skyledger.session import create_small_dataframe
from skyledger.warehouse.catalog import Days, TableSpec, Warehouse


@dataclass(frozen=True)
class TableRewrite:
    """A resumable rewrite of a table or some of its date partitions, identified by ``step``."""

    warehouse: Warehouse
    spec: TableSpec
    step: int | str

    def run(self, build: Callable[[], DataFrame], days: Days | None = None) -> None:
        """Overwrite the table, or only ``days``, with ``build()``. Reuses any rows staged by an earlier attempt."""
        if self.resume():
            return
        write_metadata(self.warehouse.spark, self._note)
        self.warehouse.table(self._side_spec).replace(build())
        write_metadata(
            self.warehouse.spark,
            self._note,
            step=self.step,
            days=None if days is None else list(days),
        )
        self._copy(days)

    def resume(self) -> bool:
        """Copy this step's staged rows into the table. Does nothing and returns False if the step is not staged."""
        state = read_metadata(self.warehouse.spark, self._note)
        if state.get("step") != self.step:
            return False
        self._copy(
            None
            if state["days"] is None
            else [day and date.fromisoformat(day) for day in state["days"]]
        )
        return True

    def forget(self) -> None:
        """Clear the state and staging table after the rewrite is applied, so that the step id can be reused."""
        write_metadata(self.warehouse.spark, self._note)
        self.warehouse.table(self._side_spec).replace(
            create_small_dataframe(self.warehouse.spark, [], self.spec.schema)
        )

    @property
    def _side_spec(self) -> TableSpec:
        return TableSpec("staging", f"{self.spec.name}_next", self.spec.schema)

    @property
    def _note(self) -> str:
        return f"{self.warehouse.path(self._side_spec)}.json"

    def _copy(self, days: Days | None) -> None:
        table = self.warehouse.table(self.spec)
        staged = self.warehouse.table(self._side_spec).read()
        table.replace(staged, days=days, gather=table.would_scatter(staged))
