"""Jobs that create the layers and stage each feed. A staging job returns the appended rows and the new cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.jobs.setup import empty_warehouse, build_warehouse_at_staging_cursors
from ladlehouse.loads import refresh, staging
from ladlehouse.operators.numbering import with_page_offsets
from ladlehouse.sources.pages import PAGE_SIZE
from ladlehouse.sources.recorded import RecordedSources
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.summary import summarize


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create the 20 tables, import the existing staging data and cursor logs, and count each table's rows."""
    warehouse = empty_warehouse(spark)
    refresh.create_layers(warehouse, InputTables(spark, folder))
    return summarize(warehouse).select("layer", "table_name", "row_count")


def stage_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the bonus accounts above the id cursor to staging."""
    return _stage_feed(spark, folder, catalog.STAGED_ACCOUNTS)


def stage_bonus_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the loyalty ranks above the id cursor to staging, or all ranks if there is no cursor."""
    return _stage_feed(spark, folder, catalog.STAGED_RANKS)


def stage_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the outbox events above the id cursor to staging, regardless of type or payload."""
    return _stage_feed(spark, folder, catalog.STAGED_EVENTS)


def stage_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the users in a JSON export that changed after the cursor."""
    return _stage_feed(spark, folder, catalog.STAGED_USERS)


def stage_restaurant_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the restaurants in a JSON export that changed after the cursor, including their menus."""
    return _stage_feed(spark, folder, catalog.STAGED_RESTAURANTS)


def stage_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the typed orders that changed after the cursor, and stage them."""
    return _stage_feed(spark, folder, catalog.STAGED_ORDERS)


def stage_courier_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage couriers from complete polls, starting at the offset cursor."""
    return _stage_feed(spark, folder, catalog.STAGED_COURIERS, "list_position")


def stage_delivery_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage deliveries from complete polls, starting at the cursor's second and skipping those already staged."""
    return _stage_feed(spark, folder, catalog.STAGED_DELIVERIES)


def _stage_feed(
    spark: SparkSession, folder: str, feed: TableSpec, *extra_columns: str
) -> DataFrame:
    tables = InputTables(spark, folder)
    staged = staging.stage(
        build_warehouse_at_staging_cursors(tables, feed), RecordedSources(tables), feed
    )
    return staged.rows.selectExpr(
        "id", *extra_columns, *feed.values, f"{staged.cursor}L AS new_cursor"
    )


def page_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Index the delivery feed by page, in extraction order, so that any slice of it can be replayed."""
    deliveries_df = (
        InputTables(spark, folder)
        .read(catalog.STAGED_DELIVERIES)
        .select("id", "update_ts")
    )
    return (
        with_page_offsets(deliveries_df, ["update_ts", "id"], PAGE_SIZE)
        .groupBy("page_offset")
        .agg(
            F.count("*").cast("int").alias("row_count"),
            F.min_by("id", "position").alias("first_id"),
            F.min("update_ts").alias("first_ts"),
            F.max_by("id", "position").alias("last_id"),
            F.max("update_ts").alias("last_ts"),
        )
    )
