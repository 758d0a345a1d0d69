"""Incremental load state persisted between runs: cursor positions and reprocessing backlogs.

A load records the reprocessing it triggers *before* committing its own write. A failure can therefore cause extra
work but never a missed change. Until its first successful run, a load processes everything and needs no backlog.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from ladlehouse.operators.increments import scan_increment
from ladlehouse.warehouse.catalog import (
    BONUS_LINES,
    CORE_CURSOR_FEEDS,
    FEEDS,
    PENDING_ORDERS,
)
from ladlehouse.warehouse.table import Table

CURSOR_NAMES = (
    *(feed.name for feed in FEEDS),
    *CORE_CURSOR_FEEDS,
    BONUS_LINES.name,
    PENDING_ORDERS.name,
)


def get_cursor_positions(log_df: DataFrame) -> dict[str, int]:
    """Return the maximum logged position for each known cursor, which is not always the latest entry."""
    known_cursors_df = log_df.filter(f"table_name IN {CURSOR_NAMES}")
    return dict(known_cursors_df.groupBy("table_name").max("cut_param").collect())


class CursorLog:
    """An append-only log of cursor positions, shared by the loads of one layer."""

    def __init__(self, table: Table) -> None:
        self._table = table
        self._lock = threading.RLock()
        self._positions: dict[str, int] = {}
        self._version_read = 0

    def position(self, name: str, default: int | None = 0) -> int | None:
        """Return a cursor's current position, or `default` if it was never logged."""
        if name not in CURSOR_NAMES:
            raise KeyError(f"Unknown cursor: {name}")
        with self._lock:
            if self._version_read != self._table.manifest.version:
                entries_df = scan_increment(
                    self._table.read(), after=self._table.marks.get("retired_up_to")
                )
                self._positions = (
                    {} if self._table.is_empty else get_cursor_positions(entries_df)
                )
                self._version_read = self._table.manifest.version
            return self._positions.get(name, default)

    def is_behind(self, name: str, position: int | None) -> bool:
        """Return whether a cursor has not yet reached `position`."""
        current_position = self.position(name, default=None)
        return position is not None and (
            current_position is None or position > current_position
        )

    def advance(self, positions: Mapping[str, int | None]) -> None:
        """Log the cursors that advance, with a UTC timestamp. Cursors never move backward."""
        with self._lock:
            advanced_positions = {
                name: position
                for name, position in positions.items()
                if self.is_behind(name, position)
            }
            if not advanced_positions:
                return
            now = datetime.now(UTC).replace(tzinfo=None)
            first_id = (self._table.last_id or 0) + 1
            entries = [
                {
                    "id": entry_id,
                    "table_name": name,
                    "cut_param": position,
                    "update_ts": now,
                }
                for entry_id, (name, position) in enumerate(
                    advanced_positions.items(), first_id
                )
            ]
            self._table.append_log_entries(pa.Table.from_pylist(entries))
            self._positions.update(advanced_positions)
            self._version_read = self._table.manifest.version

    def start_over(self) -> None:
        """Reset all cursors when the rows they refer to are not in this warehouse. Old entries remain as history."""
        self._table.mark(retired_up_to=self._table.last_id)


class Backlog:
    """The keys that a load must reprocess."""

    def __init__(self, table: Table) -> None:
        self._table = table

    @property
    def everything_due(self) -> bool:
        """Whether a full load is required because the first run has not completed."""
        return "caught_up" not in self._table.marks

    @property
    def nothing_due(self) -> bool:
        """Whether no keys have been queued since the last successful run."""
        return not self.everything_due and self._table.is_empty

    def keys(self) -> DataFrame:
        """Return the queued keys, which may contain duplicates."""
        return self._table.read()

    def note(self, df: DataFrame) -> None:
        """Queue the non-null keys in `df` for reprocessing, unless a full load is pending."""
        if not self.everything_due:
            self._table.append(df.dropna(subset=list(self._table.spec.columns)))

    def clear(self) -> None:
        """Clear the backlog and record that the load has caught up."""
        if not self.nothing_due:
            self._table.reset(caught_up=True)


class DateBacklog:
    """The order dates that a mart must recompute. Dates have low cardinality, so they fit in its metadata."""

    def __init__(self, mart: Table) -> None:
        self._mart = mart

    def note(self, order_dates: Iterable[date]) -> None:
        """Queue `order_dates` for recomputation before their sales change."""
        if self._mart.marks.get("rules"):
            self._mart.mark(
                due_days=sorted({*self._mart.marks["due_days"], *map(str, order_dates)})
            )

    def begin(self, rules: str) -> list[date] | None:
        """Return the dates to recompute, or None for a full refresh if the mart is new or `rules` have changed."""
        if self._mart.marks.get("rules") == rules:
            return [date.fromisoformat(day) for day in self._mart.marks["due_days"]]
        if self._mart.marks.get("rules"):
            self._mart.mark(rules=None)
        return None

    def clear(self, rules: str) -> None:
        """Clear the backlog and record that the mart is up to date under `rules`."""
        self._mart.mark(rules=rules, due_days=[])
