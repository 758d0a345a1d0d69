"""Declarative table specifications."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from ladlehouse.operators.constraints import not_null_rules

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    Attributes:
        columns: The SQL type of each column, in order. Only columns listed in `optional` are nullable.
        key: The unique key. A keyed table is loaded by merge, and the warehouse assigns its surrogate `id`.
        checks: SQL check constraints, by column.
        defaults: Default values by column, applied only when the column is missing from a batch.
        parents: Maps each foreign key to the table whose `id` it references.
        dated_by: The event time columns, for tables where later runs mostly touch recent rows.
        date_of: Maps each lookup timestamp column to its date column. Data skipping works only on the date column.
        replaced_by: The surrogate key used to replace rows in a table that has no unique key and is not append-only.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    dated_by: tuple[str, ...] = ()
    date_of: Mapping[str, str] = field(default_factory=dict)
    replaced_by: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def quoted_columns(self) -> list[str]:
        """The column names, backtick-quoted for use in SQL."""
        return [f"`{name}`" for name in self.columns]

    @property
    def values(self) -> dict[str, str]:
        """The columns supplied by a load: all except the surrogate `id`."""
        return {
            name: data_type for name, data_type in self.columns.items() if name != "id"
        }

    @property
    def row_rules(self) -> dict[str, str]:
        """The not-null and check constraints for each source row, by rule name."""
        return {
            **not_null_rules(name for name in self.values if name not in self.optional),
            **self.checks,
        }

    @property
    def block_by(self) -> str | None:
        """The surrogate key that range-partitions rows into blocks, so updates rewrite only the affected blocks."""
        return "id" if self.key else self.replaced_by

    @property
    def id_column(self) -> str | None:
        """The column that tracks the table's high-water mark."""
        return next(
            (name for name in ("id", "staging_id") if name in self.columns), None
        )
