"""Load the eight source feeds into staging incrementally, each from its own stored cursor.

Rows and their cursor are committed in a single write to the staging table, then the cursor log is updated. If a run
fails between the two, the next run recovers the cursor from the table and logs it, so no rows are staged twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlehouse.functions.payloads import text, timestamp
from ladlehouse.functions.times import (
    MICROS_PER_SECOND,
    from_epoch_micros,
    epoch_micros,
    epoch_seconds,
)
from ladlehouse.loads.steps import sifted
from ladlehouse.operators.constraints import (
    ConstraintViolation,
    conform_to_schema,
    first_violated_rule,
    not_null_rules,
)
from ladlehouse.operators.increments import scan_increment, union_all
from ladlehouse.operators.lookups import anti_join
from ladlehouse.operators.numbering import assign_ids
from ladlehouse.operators.versions import get_latest_rows
from ladlehouse.scratch import materialize_with_metrics
from ladlehouse.session import run_concurrently
from ladlehouse.sources.pages import read_records
from ladlehouse.sources.recorded import Sources
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse
from ladlehouse.warehouse.table import Table

logger = logging.getLogger(__name__)

_VERSION_KEY = ("object_id", "update_ts")


@dataclass(frozen=True)
class StagingResult:
    """The rows appended by a run and the feed's resulting cursor."""

    rows: DataFrame
    cursor: int


def stage_rows(
    warehouse: Warehouse, sources: Sources, feed: TableSpec
) -> StagingResult:
    """Copy bonus table rows with an id greater than the cursor into staging, unchanged."""
    cursor = _recover_cursor(warehouse, feed)
    batch_df, metrics = materialize_with_metrics(
        conform_to_schema(
            scan_increment(sources.rows(feed, cursor), cursor),
            feed.columns,
            feed.defaults,
        ),
        cursor=f"coalesce(max(id), {cursor})",
        violation=F.min(first_violated_rule(feed.row_rules)),
    )
    if metrics["violation"]:
        raise ConstraintViolation(f"{feed}: {metrics['violation']}")
    if metrics["cursor"] > cursor:
        _commit(warehouse, feed, batch_df, metrics["cursor"])
    return StagingResult(
        scan_increment(warehouse.read(feed), cursor, metrics["cursor"]),
        metrics["cursor"],
    )


def stage_documents(
    warehouse: Warehouse, sources: Sources, feed: TableSpec
) -> StagingResult:
    """Stage the documents updated strictly after the cursor, which is in epoch microseconds.

    Documents with the same id and timestamp are deduplicated by keeping the lexicographically greatest payload, so
    the result does not depend on read order.
    """
    cursor = _recover_cursor(warehouse, feed)
    is_changed = F.col("update_ts") > from_epoch_micros(cursor)
    envelopes = sources.documents(feed, cursor).filter(
        is_changed | F.expr("update_ts IS NULL OR object_id IS NULL")
    )
    with sifted(
        warehouse, feed, envelopes.withColumn("as_read", F.col("payload"))
    ) as valid:
        versions = get_latest_rows(valid.rows, _VERSION_KEY, ["as_read"])
    return _append_envelopes(
        warehouse,
        feed,
        versions,
        ["update_ts", "object_id"],
        F.max(epoch_micros("update_ts")),
    )


def stage_couriers(warehouse: Warehouse, sources: Sources) -> StagingResult:
    """Stage the courier list from the cursor onwards. The cursor counts positions read, including rejected ones."""
    feed = catalog.STAGED_COURIERS
    cursor = _recover_cursor(warehouse, feed)
    # A short page in the middle of the list makes the cursor lag, so some later positions have already been read.
    read_ahead = warehouse[feed].marks.get("read_ahead", [])
    unread_filters = [
        f"list_position >= {cursor}",
        *(
            f"list_position NOT BETWEEN {start} AND {end - 1}"
            for start, end in read_ahead
        ),
    ]
    records, incomplete = read_records(
        sources.responses(feed, cursor), object_id=text("_id")
    )
    latest_df = get_latest_rows(
        records.filter(" AND ".join(unread_filters)), ["list_position"], ["response_id"]
    )
    validated_df = union_all([_validate_records(latest_df, "object_id"), incomplete])
    with sifted(
        warehouse,
        feed,
        validated_df,
        read="count(list_position)",
        last="max(list_position)",
    ) as valid:
        read_count = valid.totals["read"]
        last_position = valid.totals["last"]
    if read_count and last_position >= cursor + read_count:
        read_ahead = sorted([*read_ahead, *_find_contiguous_ranges(latest_df)])
    remaining_ranges = [
        [start, end] for start, end in read_ahead if end > cursor + read_count
    ]
    new_cursor = F.lit(cursor + read_count if read_count else None)
    return _append_envelopes(
        warehouse,
        feed,
        valid.rows,
        ["list_position"],
        new_cursor,
        read_ahead=remaining_ranges,
    )


def stage_deliveries(warehouse: Warehouse, sources: Sources) -> StagingResult:
    """Stage deliveries at or after the cursor. It is in whole epoch seconds, so overlapping reads are deduplicated."""
    feed = catalog.STAGED_DELIVERIES
    cursor = _recover_cursor(warehouse, feed)
    is_recent = F.col("update_ts") >= from_epoch_micros(cursor * MICROS_PER_SECOND)
    records, incomplete = read_records(
        sources.responses(feed, cursor),
        object_id=text("delivery_id"),
        update_ts=timestamp(text("delivery_ts")),
    )
    with sifted(
        warehouse,
        feed,
        union_all([_validate_records(records, *_VERSION_KEY), incomplete]),
    ) as valid:
        versions = get_latest_rows(
            valid.rows.filter(is_recent), _VERSION_KEY, ["response_id", "entry_index"]
        )
        overlap, older_up_to = _get_recent_versions(warehouse[feed], is_recent)
    new_versions = anti_join(versions, overlap, *_VERSION_KEY)
    new_cursor = F.max(epoch_seconds("update_ts"))
    return _append_envelopes(
        warehouse,
        feed,
        new_versions,
        ["update_ts", "object_id"],
        new_cursor,
        older_up_to=older_up_to,
    )


def stage(warehouse: Warehouse, sources: Sources, feed: TableSpec) -> StagingResult:
    """Stage one feed using the loader for its source type."""
    if feed is catalog.STAGED_COURIERS:
        return stage_couriers(warehouse, sources)
    if feed is catalog.STAGED_DELIVERIES:
        return stage_deliveries(warehouse, sources)
    if feed in catalog.DOCUMENT_FEEDS:
        return stage_documents(warehouse, sources, feed)
    return stage_rows(warehouse, sources, feed)


def stage_all(warehouse: Warehouse, sources: Sources) -> dict[TableSpec, StagingResult]:
    """Stage all eight feeds concurrently."""
    results = run_concurrently(
        warehouse.spark,
        *(partial(stage, warehouse, sources, feed) for feed in catalog.FEEDS),
    )
    return dict(zip(catalog.FEEDS, results, strict=True))


def _validate_records(records: DataFrame, *required_columns: str) -> DataFrame:
    validated_df = records.withColumn(
        "reason", first_violated_rule(not_null_rules(required_columns))
    )
    return validated_df.selectExpr(
        "*", "if(reason IS NULL, NULL, object_value) AS payload"
    )


def _find_contiguous_ranges(records: DataFrame) -> list[list[int]]:
    """Return the [start, end) ranges of consecutive list positions. Only short pages cause gaps."""
    boundaries = (
        records.selectExpr("explode(array(list_position, list_position + 1)) AS border")
        .groupBy("border")
        .count()
    )
    return [
        list(pair)
        for pair in batched(
            sorted(row.border for row in boundaries.filter("count = 1").collect()), 2
        )
    ]


def _get_recent_versions(
    table: Table, is_recent: Column
) -> tuple[DataFrame, int | None]:
    """Return the staged versions matching `is_recent` and the id up to which none match, for the next run to skip."""
    candidates = scan_increment(table.read(), after=table.marks.get("older_up_to"))
    recent_df, metrics = materialize_with_metrics(
        candidates.filter(is_recent).select("id", *_VERSION_KEY),
        older_up_to="min(id) - 1",
    )
    return recent_df, (
        table.last_id if metrics["older_up_to"] is None else metrics["older_up_to"]
    )


def _recover_cursor(warehouse: Warehouse, feed: TableSpec) -> int:
    """Sync the cursor log with the committed rows and return the feed's cursor."""
    table = warehouse[feed]
    committed_cursor = (
        table.last_id if feed in catalog.BONUS_FEEDS else table.marks.get("cursor")
    )
    warehouse.staging_cursors.advance({feed.name: committed_cursor})
    return warehouse.staging_cursors.position(feed.name)


def _append_envelopes(
    warehouse: Warehouse,
    feed: TableSpec,
    df: DataFrame,
    order_by: Sequence[str],
    new_cursor: Column,
    **marks: Any,
) -> StagingResult:
    last_id = max(warehouse[feed].last_id or 0, 0)
    numbered_df, metrics = assign_ids(
        df, after=last_id, order=order_by, cursor=new_cursor
    )
    if metrics["cursor"] is not None:
        _commit(warehouse, feed, numbered_df, metrics["cursor"], **marks)
    return StagingResult(numbered_df, warehouse.staging_cursors.position(feed.name))


def _commit(
    warehouse: Warehouse, feed: TableSpec, df: DataFrame, cursor: int, **marks: Any
) -> None:
    warehouse[feed].append(df, cursor=cursor, **marks)
    warehouse.staging_cursors.advance({feed.name: cursor})
    logger.info("%s: staged up to cursor %d", feed, cursor)
