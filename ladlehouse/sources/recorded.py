"""The source interface used by a refresh, and an implementation backed by recorded data."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.scratch import new_scratch_path
from ladlehouse.sources.documents import read_export_envelopes, typed_rows_to_envelopes
from ladlehouse.sources.tables import (
    EXPORT_LINES,
    ORDER_DOCUMENTS,
    RESPONSES,
    InputTables,
)
from ladlehouse.warehouse.catalog import STAGED_ORDERS
from ladlehouse.warehouse.spec import TableSpec


class Sources(Protocol):
    """Interface to the source systems. Filtering by cursor is optional, since the load always applies it."""

    def rows(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Read a bonus database table with the feed's columns."""

    def documents(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Read an order store collection as envelopes."""

    def responses(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Return the courier service's responses for one endpoint."""


def get_source_entity_name(feed: TableSpec) -> str:
    """Return the feed's name without its source system prefix, e.g. `users` for ordersystem_users."""
    return feed.name.partition("_")[2]


@dataclass(frozen=True)
class RecordedSources:
    """Sources backed by dumps in a folder of input tables."""

    tables: InputTables

    def rows(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Read the dump of a bonus table."""
        return self.tables.read(feed)

    def documents(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Build envelopes from typed orders, or from a collection's export rewritten as JSON Lines files."""
        if feed is STAGED_ORDERS:
            return typed_rows_to_envelopes(self.tables.read(ORDER_DOCUMENTS))
        export_path = new_scratch_path(self.tables.spark, "export")
        lines = self.tables.read(EXPORT_LINES).filter(
            F.col("collection_name") == get_source_entity_name(feed)
        )
        # Replace embedded LF with CR: JSON treats them the same, but CR does not split the record.
        lines.select(F.translate("line_text", "\n", "\r")).write.text(
            export_path, lineSep="\n"
        )
        return read_export_envelopes(self.tables.spark, export_path)

    def responses(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Read the recorded responses for the feed's endpoint."""
        return self.tables.read(RESPONSES).filter(
            F.col("endpoint") == get_source_entity_name(feed)
        )
