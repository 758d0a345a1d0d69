"""Helpers that set up warehouses for jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from ladlehouse.loads.refresh import filter_cursor_log, load_core, load_marts
from ladlehouse.operators.increments import scan_increment
from ladlehouse.scratch import new_scratch_path
from ladlehouse.session import run_concurrently, in_background
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new scratch path."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def open_or_build_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open `folder` if it is a warehouse; otherwise build one from its tables and load core and marts."""
    if InputTables(spark, folder).is_warehouse:
        return Warehouse(spark, folder)
    warehouse = build_loaded_warehouse(spark, folder)
    load_marts(warehouse)
    return warehouse


def build_staged_warehouse(
    spark: SparkSession, folder: str, *feeds: TableSpec
) -> Warehouse:
    """Build a warehouse with staging seeded from the folder's `feeds`, by default all feeds the core reads."""
    warehouse = empty_warehouse(spark)
    tables = InputTables(spark, folder)
    selected_feeds = feeds or catalog.PAYLOAD_FEEDS
    run_concurrently(
        spark,
        *(
            partial(warehouse[feed].adopt, *tables.paths(feed))
            for feed in selected_feeds
        ),
    )
    return warehouse


def build_loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Build a warehouse with the core loaded from the folder's staging tables."""
    warehouse = build_staged_warehouse(spark, folder)
    load_core(warehouse)
    return warehouse


def build_warehouse_at_staging_cursors(
    tables: InputTables, *feeds: TableSpec
) -> Warehouse:
    """Build a warehouse as of the last staging run.

    The bonus tables are source tables, so they are copied only up to their cursors.
    """
    warehouse = empty_warehouse(tables.spark)

    def copy_up_to_cursor(feed: TableSpec) -> None:
        cursor = warehouse.staging_cursors.position(feed.name)
        warehouse[feed].append(scan_increment(tables.read(feed), until=cursor))

    staged_feeds = [feed for feed in feeds if feed not in catalog.BONUS_FEEDS]
    with in_background(
        tables.spark,
        *(partial(warehouse[feed].adopt, *tables.paths(feed)) for feed in staged_feeds),
    ):
        warehouse[catalog.STAGING_CURSORS].append(
            filter_cursor_log(tables, catalog.STAGING_CURSORS)
        )
        run_concurrently(
            tables.spark,
            *(
                partial(copy_up_to_cursor, feed)
                for feed in feeds
                if feed not in staged_feeds
            ),
        )
    return warehouse
