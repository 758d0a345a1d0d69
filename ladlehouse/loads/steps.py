"""Incremental read and validation steps shared by the loads."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from ladlehouse.operators.increments import scan_increment
from ladlehouse.plans.dimensions import accepted, rejected
from ladlehouse.scratch import materialize_with_metrics
from ladlehouse.session import in_background
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

# Aggregates for `sifted` that compute the id range `append_new_rows` needs.
ID_RANGE_AGGREGATES = {"first_id": "min(staging_id)", "last_id": "max(staging_id)"}


@dataclass(frozen=True)
class Increment:
    """The staged rows after a cursor and their high-water mark, which is None if there are no new rows."""

    rows: DataFrame
    mark: int | None


@dataclass(frozen=True)
class ValidationResult:
    """The valid rows, their count, and aggregates over all rows, including rejected ones."""

    rows: DataFrame
    size: int
    totals: dict[str, Any]


def read_increment(
    warehouse: Warehouse, cursor_name: str, feed: TableSpec, until: int | None = None
) -> Increment:
    """Read the rows of a staging table after a core cursor, optionally up to the id `until`."""
    table = warehouse[feed]
    cursors = warehouse.core_cursors
    high_water_mark = (
        table.last_id
        if until is None or table.last_id is None
        else min(table.last_id, until)
    )
    if not cursors.is_behind(cursor_name, high_water_mark):
        return Increment(table.no_rows(), None)
    return Increment(
        scan_increment(
            table.read(), cursors.position(cursor_name, default=None), until
        ),
        high_water_mark,
    )


@contextmanager
def sifted(
    warehouse: Warehouse,
    target: TableSpec,
    screened: DataFrame,
    key: str = "object_id",
    /,
    **totals: Column | str,
) -> Iterator[ValidationResult]:
    """Materialize `screened`, yield the rows with no rejection `reason`, and quarantine the rest in the background."""
    df, metrics = materialize_with_metrics(
        screened, failed="count(reason)", passed="count_if(reason IS NULL)", **totals
    )
    rejected_count = metrics.pop("failed")
    valid_count = metrics.pop("passed")

    def quarantine_rejected_rows() -> None:
        if rejected_count:
            warehouse.quarantine(
                target, rejected(df).withColumnRenamed(key, "object_id")
            )
            logger.info("%s: %d rows rejected", target, rejected_count)

    with in_background(warehouse.spark, quarantine_rejected_rows):
        yield ValidationResult(accepted(df), valid_count, metrics)
