"""Initial load jobs for the core tables. Results resolve foreign keys to the referenced natural keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.functions.times import timestamp_text
from ladlehouse.jobs.setup import build_loaded_warehouse, build_staged_warehouse
from ladlehouse.loads import dimensions
from ladlehouse.loads.refresh import load_menus
from ladlehouse.session import run_concurrently
from ladlehouse.warehouse import catalog, views


def _format_active_to(history: DataFrame, *columns: str) -> DataFrame:
    return history.select(
        "id", *columns, "active_from", timestamp_text("active_to").alias("active_to")
    )


def load_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the insert-only courier dimension."""
    warehouse = build_staged_warehouse(spark, folder, catalog.STAGED_COURIERS)
    dimensions.load_couriers(warehouse)
    return warehouse.read(catalog.COURIERS).drop("staging_id")


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load every user version with its validity interval (SCD Type 2)."""
    warehouse = build_staged_warehouse(spark, folder, catalog.STAGED_USERS)
    dimensions.load_users(warehouse)
    return _format_active_to(
        warehouse.read(catalog.USERS), "user_id", "user_name", "user_login"
    )


def load_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Load every restaurant version with its validity interval (SCD Type 2)."""
    warehouse = build_staged_warehouse(spark, folder, catalog.STAGED_RESTAURANTS)
    dimensions.load_restaurants(warehouse)
    return _format_active_to(
        warehouse.read(catalog.RESTAURANTS), "restaurant_id", "restaurant_name"
    )


def load_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Load the time dimension with one row per distinct order or delivery timestamp."""
    warehouse = build_staged_warehouse(
        spark, folder, catalog.STAGED_ORDERS, catalog.STAGED_DELIVERIES
    )
    dimensions.load_timestamps(warehouse)
    return warehouse.read(catalog.TIMESTAMPS)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the menus into product versions, each referencing the restaurant version that listed it."""
    warehouse = build_staged_warehouse(spark, folder, catalog.STAGED_RESTAURANTS)
    load_menus(warehouse)
    return _format_active_to(
        views.products(warehouse),
        "product_id",
        "restaurant_id",
        "product_name",
        "product_price",
    )


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest state of each delivery that has a matching courier."""
    warehouse = build_staged_warehouse(
        spark, folder, catalog.STAGED_DELIVERIES, catalog.STAGED_COURIERS
    )
    run_concurrently(
        spark,
        partial(dimensions.load_couriers, warehouse),
        partial(dimensions.load_timestamps, warehouse),
    )
    dimensions.load_deliveries(warehouse)
    return views.deliveries(warehouse).select(
        "id",
        "delivery_id",
        "courier_id",
        "address",
        "courier_rate",
        "tip_sum",
        "delivery_ts",
    )


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest state of each order, referencing the user and restaurant versions current at load time."""
    warehouse = build_staged_warehouse(spark, folder, *catalog.DOCUMENT_FEEDS)
    parent_loaders = (
        dimensions.load_users,
        dimensions.load_restaurants,
        dimensions.load_timestamps,
    )
    run_concurrently(spark, *(partial(loader, warehouse) for loader in parent_loaders))
    dimensions.load_orders(warehouse)
    return views.orders(warehouse)


def load_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load all core tables and return the sales facts: order items with exactly one delivery and one bonus line."""
    return views.sales(build_loaded_warehouse(spark, folder))
