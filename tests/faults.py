"""Fault injection for failing a job at a specific table write."""

from __future__ import annotations

from dataclasses import dataclass, field

from spokehouse.plans.warehouse import Warehouse
from spokehouse.sources.table import Table


class SimulatedFailure(RuntimeError):
    """Injected error that simulates a job failing mid-run."""


class _CommitFailingTable(Table):
    def _commit(self, *args) -> None:
        raise SimulatedFailure(f"outage at {self.path}")


@dataclass(frozen=True)
class FailingWarehouse(Warehouse):
    """A warehouse whose ``fails_at`` table writes its data files but fails on commit."""

    fails_at: str = field(kw_only=True)

    def __getitem__(self, name: str) -> Table:
        table = super().__getitem__(name)
        table_cls = _CommitFailingTable if name == self.fails_at else Table
        return table_cls(self.spark, table.path, table.layout)
