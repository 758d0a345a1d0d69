"""Incremental load jobs. Each rebuilds the state as of the logged cursors and reports the effect of newer rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.times import timestamp_text
from ladlehouse.jobs.setup import empty_warehouse, build_staged_warehouse
from ladlehouse.loads import dimensions
from ladlehouse.loads.pending import get_order_references, retry_pending
from ladlehouse.loads.refresh import filter_cursor_log, load_menus
from ladlehouse.operators.increments import (
    get_changed_key_history,
    get_high_water_mark,
    scan_increment,
    union_all,
)
from ladlehouse.operators.sequences import count_before, with_window_measures
from ladlehouse.scratch import materialize
from ladlehouse.session import run_concurrently
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog, views
from ladlehouse.warehouse.merge import ChangeSet, insert_missing
from ladlehouse.warehouse.spec import ID, TEXT, TIME, TableSpec

_ORDER_NUMBERS = TableSpec(
    "work",
    "order_numbers",
    {"id": ID, "order_key": TEXT, "first_ts": TIME, "assigned_run": "int"},
    key=("order_key",),
)


def merge_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge user rows after the cursor into the SCD Type 2 history and return the changed versions."""
    warehouse = build_staged_warehouse(spark, folder, catalog.STAGED_USERS)
    dimensions.load_users(
        warehouse, until=InputTables(spark, folder).cursors()["dm_users"]
    )
    changes = dimensions.load_users(warehouse).affecting(
        "user_name", "user_login", "active_to"
    )
    return _select_version_changes(changes, "user_id", "user_name", "user_login")


def merge_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge menus after the cursor into the SCD Type 2 product history and return the changed versions."""
    warehouse = build_staged_warehouse(spark, folder, catalog.STAGED_RESTAURANTS)
    load_menus(warehouse, until=InputTables(spark, folder).cursors()["dm_products"])
    dimensions.load_restaurants(warehouse)
    attributes = ("restaurant_id", "product_name", "product_price")
    changes = dimensions.load_products(warehouse).affecting(*attributes, "active_to")
    resolved = views.join_parent(
        warehouse,
        changes,
        catalog.PRODUCTS,
        "restaurant_id",
        "restaurant_id",
        how="left",
    )
    return _select_version_changes(resolved, "product_id", *attributes)


def _select_version_changes(
    changes: DataFrame, key: str, *attributes: str
) -> DataFrame:
    end_cols = timestamp_text("active_to").alias("active_to"), timestamp_text(
        "old.active_to"
    ).alias("old_active_to")
    return changes.select(key, "active_from", "change_kind", *attributes, *end_cols)


def upsert_orders_two_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders in two runs split at the cursors, and report which runs inserted and last wrote each order."""
    warehouse = build_staged_warehouse(spark, folder, *catalog.DOCUMENT_FEEDS)

    def load_increment(upper_bounds: dict[str, int]) -> ChangeSet:
        run_concurrently(
            spark,
            partial(dimensions.load_users, warehouse, upper_bounds.get("dm_users")),
            partial(
                dimensions.load_restaurants,
                warehouse,
                upper_bounds.get("dm_restaurants"),
            ),
            partial(
                dimensions.load_timestamps, warehouse, upper_bounds.get("dm_orders")
            ),
        )
        return dimensions.load_orders(
            warehouse, upper_bounds.get("dm_orders"), retry_all=True
        )

    load_increment(InputTables(spark, folder).cursors())
    second_run_changes = load_increment({}).rows.select("id", "change_kind")
    return (
        views.orders(warehouse)
        .join(second_run_changes, "id", "left")
        .selectExpr(
            "* EXCEPT (id, change_kind)",
            "if(change_kind = 'inserted', 2, 1) AS first_run",
            "if(change_kind IS NULL, 1, 2) AS last_run",
        )
    )


def retry_unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Retry orders missing a delivery or bonus event as of the cursors, and report what is still missing.

    `lost_by_cursor` flags orders that a load without a pending list would skip permanently, because it advances its
    cursor to the last matched row.
    """
    tables = InputTables(spark, folder)
    warehouse = empty_warehouse(spark)
    cursors = tables.cursors()
    orders = tables.read(catalog.STAGED_ORDERS)
    order_refs = materialize(
        get_order_references(
            tables.read(catalog.STAGED_DELIVERIES), tables.read(catalog.STAGED_EVENTS)
        )
    )
    initial_matches = order_refs.selectExpr(
        "order_key",
        f"delivery_row <= {cursors['dm_deliveries']} AS has_delivery",
        f"event_row <= {cursors['bonussystem_events']} AS has_bonus",
    )
    current_matches = order_refs.selectExpr(
        "order_key",
        "delivery_row IS NOT NULL AS has_delivery",
        "event_row IS NOT NULL AS has_bonus",
    )
    first_run = retry_pending(
        warehouse,
        scan_increment(orders, until=cursors["fct_product_sales"]),
        initial_matches,
    )
    second_run = retry_pending(warehouse, orders, current_matches).toDF(
        "order_key", "later_id", "still_lacks"
    )
    last_matched_id = (
        get_high_water_mark(
            first_run.filter("lacks IS NULL").selectExpr("last_id AS id")
        )
        or 0
    )
    retried = first_run.filter("lacks IS NOT NULL").join(second_run, "order_key")
    return retried.selectExpr(
        "order_key",
        "lacks AS lacked",
        "still_lacks",
        f"greatest(last_id, later_id) <= {last_matched_id} AS lost_by_cursor",
    )


def advance_core_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the backlog after each core cursor, and log its high-water mark in a copy of the cursor log."""
    tables = InputTables(spark, folder)
    warehouse = empty_warehouse(spark)
    warehouse[catalog.CORE_CURSORS].append(
        filter_cursor_log(tables, catalog.CORE_CURSORS)
    )

    def get_backlog(cursor_name: str, feed: TableSpec) -> DataFrame:
        cursor = warehouse.core_cursors.position(cursor_name)
        labels = f"'{cursor_name}' AS cursor_name", f"{cursor}L AS old_cursor"
        # Add a placeholder row with no id so the cursor appears in the report even when there are no new rows.
        placeholder = spark.sql(f"SELECT {', '.join(labels)}")
        return union_all(
            [
                scan_increment(tables.read(feed), cursor).selectExpr(
                    *labels, "id", "object_id"
                ),
                placeholder,
            ]
        )

    backlogs = union_all(
        get_backlog(cursor_name, feed)
        for cursor_name, feed in catalog.CORE_CURSOR_FEEDS.items()
    )
    report = materialize(
        backlogs.groupBy("cursor_name", "old_cursor").agg(
            F.expr("count(id) AS new_rows"),
            F.expr("count(DISTINCT object_id) AS changed_keys"),
            F.expr("coalesce(max(id), old_cursor) AS new_cursor"),
            F.expr("count(id) > 0 AS logged"),
        )
    )
    warehouse.core_cursors.advance(
        dict(report.filter("logged").select("cursor_name", "new_cursor").collect())
    )
    return report


def changed_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full staged history of orders changed since the cursor, with version numbers per order."""
    tables = InputTables(spark, folder)
    cursor = tables.cursors()["dm_orders"]
    staged = tables.read(catalog.STAGED_ORDERS)
    changed_orders = get_changed_key_history(staged, cursor)
    history = with_window_measures(
        changed_orders, ["object_id"], ["update_ts", "id"], older=count_before()
    )
    return history.selectExpr(
        *staged.columns,
        f"id > {cursor} AS is_new",
        "CAST(older + 1 AS int) AS version_number",
    )


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to orders in two runs split at the cursor, preserving existing keys."""
    tables = InputTables(spark, folder)
    warehouse = empty_warehouse(spark)
    cursor = tables.cursors()["dm_orders"]
    staged = tables.read(catalog.STAGED_ORDERS)
    for run_id, batch in enumerate(
        (scan_increment(staged, until=cursor), scan_increment(staged, cursor)), start=1
    ):
        orders = batch.groupBy(F.col("object_id").alias("order_key")).agg(
            F.min("update_ts").alias("first_ts")
        )
        insert_missing(
            warehouse,
            _ORDER_NUMBERS,
            orders.withColumn("assigned_run", F.lit(run_id)),
            order=["first_ts", "order_key"],
        )
    return warehouse.read(_ORDER_NUMBERS).selectExpr(
        "order_key", "id AS surrogate_id", "assigned_run"
    )
