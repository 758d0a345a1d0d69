"""Jobs that run each streaming query over a folder's staging tables in three batches, restarting before each batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ladlehouse.functions.times import timestamp_text
from ladlehouse.jobs.setup import empty_warehouse, build_staged_warehouse
from ladlehouse.loads import dimensions
from ladlehouse.loads.marts import load_courier_ledger, load_settlement_report
from ladlehouse.loads.refresh import load_sales_inputs
from ladlehouse.session import run_concurrently
from ladlehouse.sources.tables import InputTables
from ladlehouse.streaming import queries
from ladlehouse.streaming.replay import replay
from ladlehouse.warehouse import catalog, views
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse


def _replay_feed(
    warehouse: Warehouse,
    folder: str,
    feed: TableSpec,
    build_query: Callable[[Warehouse, DataFrame], DataStreamWriter],
) -> Warehouse:
    replay(
        {feed: InputTables(warehouse.spark, folder).read(feed)},
        lambda streams: build_query(warehouse, streams[feed]),
    )
    return warehouse


def _replay_sales(
    spark: SparkSession,
    folder: str,
    *streamed_feeds: TableSpec,
    then: Callable[[Warehouse], object] | None = None,
) -> Warehouse:
    warehouse = build_staged_warehouse(
        spark,
        folder,
        *(feed for feed in catalog.PAYLOAD_FEEDS if feed not in streamed_feeds),
    )
    load_sales_inputs(warehouse)
    tables = InputTables(spark, folder)
    replay(
        {feed: tables.read(feed) for feed in streamed_feeds},
        partial(queries.maintain_sales, warehouse, then=then),
    )
    return warehouse


def stream_stage_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest bonus outbox events into staging, exactly once across restarts."""
    feed = catalog.STAGED_EVENTS
    return _replay_feed(empty_warehouse(spark), folder, feed, queries.land_events).read(
        feed
    )


def stream_stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivery feed into staging, deduplicating records from overlapping polls."""
    feed = catalog.STAGED_DELIVERIES
    warehouse = _replay_feed(
        empty_warehouse(spark), folder, feed, queries.land_deliveries
    )
    return warehouse.read(feed).select("object_id", "update_ts", "object_value")


def stream_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the SCD Type 2 user dimension, merging late-arriving versions into its history."""
    warehouse = _replay_feed(
        empty_warehouse(spark), folder, catalog.STAGED_USERS, queries.maintain_users
    )
    return (
        warehouse.read(catalog.USERS)
        .drop("id", "staging_id")
        .withColumn("active_to", timestamp_text("active_to"))
    )


def stream_upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each order's latest state. A late-arriving older version never overwrites a newer one."""
    warehouse = build_staged_warehouse(
        spark, folder, catalog.STAGED_USERS, catalog.STAGED_RESTAURANTS
    )
    run_concurrently(
        spark,
        partial(dimensions.load_users, warehouse),
        partial(dimensions.load_restaurants, warehouse),
    )
    _replay_feed(warehouse, folder, catalog.STAGED_ORDERS, queries.maintain_orders)
    return warehouse.read(catalog.ORDERS).selectExpr(
        "order_key",
        "order_status",
        "update_ts AS order_ts",
        "user_key AS user_id",
        "restaurant_key AS restaurant_id",
        "staging_id",
    )


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the fact table from the order, delivery and bonus streams, regardless of arrival order."""
    return views.sales(_replay_sales(spark, folder, *catalog.ACTIVITY_FEEDS)).drop("id")


def stream_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily settlements as order versions arrive, retracting amounts that no longer apply."""
    load_report = partial(load_settlement_report, current_menu_only=False)
    return (
        _replay_sales(spark, folder, catalog.STAGED_ORDERS, then=load_report)
        .read(catalog.SETTLEMENTS)
        .drop("id")
    )


def stream_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Update monthly courier pay as deliveries and corrected ratings arrive."""
    warehouse = _replay_sales(
        spark, folder, catalog.STAGED_DELIVERIES, then=load_courier_ledger
    )
    return warehouse.read(catalog.LEDGER).drop("id", "courier_ref")


def stream_bonus_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate outbox event counts, unreadable event counts and bonus totals in six-hour event-time windows."""
    # Each shuffle partition has its own state store files, and four aggregate rows a day need very few partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    root = empty_warehouse(spark).root
    _replay_feed(
        Warehouse(session, root), folder, catalog.STAGED_EVENTS, queries.monitor_events
    )
    return Warehouse(spark, root).read(queries.BONUS_WINDOWS).drop("id")
