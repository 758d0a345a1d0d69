"""Streaming queries that keep a warehouse up to date.

Each function takes streaming DataFrames with the schema of a staging table, from any source, and returns a writer
that the caller starts with a trigger and a checkpoint location.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ladlehouse.functions.money import TOTAL_TYPE, sum_array_amounts, sum_amounts
from ladlehouse.loads import dimensions
from ladlehouse.loads.refresh import load_master_data, merge_activity
from ladlehouse.operators.increments import union_tagged
from ladlehouse.operators.numbering import assign_ids
from ladlehouse.plans import documents
from ladlehouse.scratch import materialize_with_metrics, temporary_copy
from ladlehouse.session import run_concurrently
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import append_new_rows, merge
from ladlehouse.warehouse.spec import ID, TIME, TableSpec
from ladlehouse.warehouse.store import Warehouse

BONUS_WINDOWS = TableSpec(
    "reports",
    "bonus_windows",
    {
        "id": ID,
        "window_start": TIME,
        "event_count": "bigint",
        "unreadable_count": "bigint",
        "transaction_count": "bigint",
        "bonus_payment_sum": TOTAL_TYPE,
        "bonus_grant_sum": TOTAL_TYPE,
    },
    key=("window_start",),
)


def _for_each_batch(
    warehouse: Warehouse, stream: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # A merge scans its batch several times. A Parquet copy allows column pruning on each scan.
        with temporary_copy(warehouse.spark, batch) as batch_copy:
            handler(batch_copy)

    return stream.writeStream.foreachBatch(process_batch)


def land_events(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Append outbox events to staging, each id exactly once."""

    def append_batch(batch: DataFrame, _batch_id: int) -> None:
        materialized, id_range = materialize_with_metrics(
            batch, first_id="min(id)", last_id="max(id)"
        )
        append_new_rows(warehouse[catalog.STAGED_EVENTS], materialized, **id_range)

    return events.writeStream.foreachBatch(append_batch)


def land_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataStreamWriter:
    """Append delivery records to staging with new ids, dropping exact duplicates within and across batches."""
    table = warehouse[catalog.STAGED_DELIVERIES]

    def append_batch(batch: DataFrame, _batch_id: int) -> None:
        records = batch.select(*table.spec.values).distinct()
        if not table.is_empty:
            existing = table.read_near(batch.select("object_id", "update_ts"))
            records = records.join(existing, records.columns, "left_anti")
        table.append(assign_ids(records, after=table.last_id or 0)[0])

    return deliveries.writeStream.foreachBatch(append_batch)


def maintain_users(warehouse: Warehouse, users: DataFrame) -> DataStreamWriter:
    """Merge user versions into the SCD Type 2 user dimension."""
    return _for_each_batch(warehouse, users, partial(dimensions.merge_users, warehouse))


def maintain_orders(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Upsert each order's latest state, validated against the user and restaurant dimensions."""

    def upsert_batch(batch: DataFrame) -> None:
        dimensions.merge_timestamps(
            warehouse, batch, warehouse[catalog.STAGED_DELIVERIES].no_rows()
        )
        dimensions.merge_orders(warehouse, batch)

    return _for_each_batch(warehouse, orders, upsert_batch)


def maintain_sales(
    warehouse: Warehouse,
    streams: Mapping[TableSpec, DataFrame],
    then: Callable[[Warehouse], object] | None = None,
) -> DataStreamWriter:
    """Update staging, core and fact tables from any feed streams. `then` can refresh a mart after each batch.

    The streams run as one query so that the warehouse has a single writer. Each batch is staged first, once per id.
    Its couriers, users and restaurants are loaded next, which unblocks the orders and deliveries that depend on them.
    """

    def stage_feed(feed: TableSpec, batch: DataFrame, min_id: int | None) -> DataFrame:
        table = warehouse[feed]
        return (
            table.no_rows()
            if min_id is None
            else table.land(batch.filter(f"feed = '{feed.name}'"), min_id)
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        min_ids = dict(batch.groupBy("feed").min("id").collect())
        staging_tasks = (
            partial(stage_feed, feed, batch, min_ids.get(feed.name)) for feed in streams
        )
        staged_by_feed = dict(
            zip(streams, run_concurrently(warehouse.spark, *staging_tasks), strict=True)
        )
        load_master_data(warehouse)
        merge_activity(warehouse, staged_by_feed)
        if then:
            then(warehouse)

    tagged_stream = union_tagged(
        {feed.name: stream for feed, stream in streams.items()}, "feed"
    )
    return tagged_stream.writeStream.foreachBatch(process_batch)


def aggregate_bonus_windows(
    events: DataFrame, window_duration: str = "6 hours"
) -> DataFrame:
    """Compute event counts, unreadable event counts and bonus totals per event-time window, for a batch or a stream."""
    is_transaction = f"readable AND event_type = '{documents.BONUS_TRANSACTION}'"

    def sum_bonus(amount_field: str) -> Column:
        event_total = F.when(
            F.expr(is_transaction),
            sum_array_amounts("payments", f"entry.{amount_field}"),
        )
        return sum_amounts(event_total).alias(f"{amount_field}_sum")

    totals = (
        documents.events(events)
        .groupBy(F.window("event_ts", window_duration))
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(NOT readable) AS unreadable_count"),
            F.expr(f"count_if({is_transaction}) AS transaction_count"),
            sum_bonus("bonus_payment"),
            sum_bonus("bonus_grant"),
        )
    )
    return totals.selectExpr("window.start AS window_start", "* EXCEPT (window)")


def monitor_events(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Upsert the totals of every window updated by a batch. Streaming state grows by only four rows a day."""
    writer = aggregate_bonus_windows(events).writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch, _batch_id: merge(warehouse, BONUS_WINDOWS, batch)
    )
