"""Entry point for accessing the tables under a warehouse root folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.operators.constraints import conform_to_schema
from ladlehouse.session import apply_required_settings
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.state import Backlog, CursorLog, DateBacklog
from ladlehouse.warehouse.table import Table


class Warehouse:
    """The tables under `root`. A table that has never been written reads as empty.

    `on_write` is called after each write is committed, for progress reporting and failure recovery tests.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_write: Callable[[TableSpec], None] | None = None,
    ) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.root = root
        self._on_write = on_write
        self._tables: dict[TableSpec, Table] = {}
        self._opening = threading.Lock()
        self.staging_cursors = CursorLog(self[catalog.STAGING_CURSORS])
        self.core_cursors = CursorLog(self[catalog.CORE_CURSORS])

    def __getitem__(self, spec: TableSpec) -> Table:
        with self._opening:
            if spec not in self._tables:
                self._tables[spec] = Table(self.spark, self.root, spec, self._on_write)
            return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self[spec].read()

    def backlog(self, spec: TableSpec) -> Backlog:
        """Return the backlog stored in the table `spec`."""
        return Backlog(self[spec])

    def due_days(self, mart: TableSpec) -> DateBacklog:
        """Return the backlog of order dates that a mart must recompute."""
        return DateBacklog(self[mart])

    def stream_progress(self, target: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes to `target`. A recreated table gets a new one."""
        table = self[target]
        if "stream" not in table.marks:
            table.mark(stream=uuid.uuid4().hex)
        return f"{self.root}/streams/{target.name}-{table.marks['stream']}"

    def quarantine(self, target: TableSpec, rejected_df: DataFrame) -> None:
        """Quarantine rows rejected from `target` with their `reason`, skipping any that are already quarantined."""
        table = self[catalog.REJECTED_ROWS[target]]
        conformed_df = conform_to_schema(
            rejected_df,
            catalog.REJECTED_ROW_SCHEMA,
            dict.fromkeys(catalog.REJECTED_ROW_SCHEMA, "NULL"),
        )
        fingerprinted_df = conformed_df.selectExpr(
            "*", "sha2(to_json(struct(*)), 256) AS fingerprint"
        )
        if target in catalog.FEEDS:
            # Source rows have no staging id yet to distinguish duplicates.
            fingerprinted_df = fingerprinted_df.distinct()
        if not table.is_empty:
            fingerprinted_df = fingerprinted_df.join(
                table.read_near(fingerprinted_df.selectExpr("fingerprint")),
                "fingerprint",
                "left_anti",
            )
        table.append(fingerprinted_df)

    def store_report(
        self, name: str, df: DataFrame, layer: str = "reports"
    ) -> DataFrame:
        """Overwrite an ad hoc table with `df` and read it back. No catalog entry is required."""
        table = Table(self.spark, self.root, TableSpec(layer, name, dict(df.dtypes)))
        table.overwrite(df)
        return table.read()

    def register_views(self) -> None:
        """Register every table as a temp view named <layer>_<name>, such as dds_dm_orders."""
        for spec in catalog.ALL_TABLES:
            self.read(spec).createOrReplaceTempView(f"{spec.layer}_{spec.name}")
