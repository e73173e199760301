"""A data lake: a root directory containing tables and job state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from gaugelake.storage.location import Location
from gaugelake.storage.table import Table


@dataclass(frozen=True)
class TableNames:
    """Names of the four standard tables."""

    good: str = "good"
    bad: str = "bad"
    metrics: str = "missing_metrics"
    state: str = "job_state"


class Lake:
    """Table namespace rooted at ``path``. Instantiating it performs no I/O."""

    def __init__(self, spark: SparkSession, path: str, names: TableNames | None = None):
        self.spark = spark
        self.location = Location(spark, path)
        self.names = names or TableNames()
        self._tables: dict[str, Table] = {}
        self.good = self.table(self.names.good)
        self.bad = self.table(self.names.bad)
        self.metrics = self.table(self.names.metrics)
        self.state = self.table(self.names.state)

    def table(self, name: str) -> Table:
        """Return the cached handle for the table ``name``, which need not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(self.location / name)
        return self._tables[name]

    def stored_tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by name."""
        tables = {name: self.table(name) for name in self.location.names()}
        return {name: table for name, table in tables.items() if table.exists()}

    def reopened(self) -> Lake:
        """Return a new instance of this lake that sees only persisted state, as a new job would."""
        return Lake(self.spark, self.location.path, self.names)

    def refresh(self) -> None:
        """Refresh the cached table handles to pick up commits from other jobs."""
        for table in self._tables.values():
            table.refresh()

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)
