"""Denormalized views of the core layer, with surrogate keys resolved to natural keys and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladlehouse.operators.lookups import lookup_join
from ladlehouse.operators.versions import get_current_versions
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse


def join_parent(
    warehouse: Warehouse,
    df: DataFrame,
    child_spec: TableSpec,
    foreign_key: str,
    *attributes: str,
    how: str = "inner",
) -> DataFrame:
    """Join the parent table and replace `foreign_key` with the parent's `attributes`, given as SQL expressions."""
    parent_df = warehouse.read(child_spec.parents[foreign_key]).selectExpr(
        "id AS _parent", *attributes
    )
    return (
        df.withColumnRenamed(foreign_key, "_parent")
        .join(parent_df, "_parent", how)
        .drop("_parent")
    )


def products(warehouse: Warehouse) -> DataFrame:
    """Return product versions with the natural key and name of the restaurant version each references."""
    products_df = warehouse.read(catalog.PRODUCTS)
    return join_parent(
        warehouse,
        products_df,
        catalog.PRODUCTS,
        "restaurant_id",
        "restaurant_id",
        "restaurant_name",
    )


def deliveries(warehouse: Warehouse) -> DataFrame:
    """Return deliveries with `delivery_ts` and the courier's natural key and name."""
    spec = catalog.DELIVERIES
    with_courier_df = join_parent(
        warehouse,
        warehouse.read(spec),
        spec,
        "courier_id",
        "courier_id",
        "courier_name",
    )
    return join_parent(
        warehouse, with_courier_df, spec, "timestamp_id", "ts AS delivery_ts"
    )


def orders(warehouse: Warehouse) -> DataFrame:
    """Return orders with `order_ts` and the natural key and `active_from` of their user and restaurant versions."""
    spec = catalog.ORDERS
    df = join_parent(
        warehouse, warehouse.read(spec), spec, "timestamp_id", "ts AS order_ts"
    )
    df = join_parent(
        warehouse, df, spec, "user_id", "user_id", "active_from AS user_active_from"
    )
    df = join_parent(
        warehouse,
        df,
        spec,
        "restaurant_id",
        "restaurant_id",
        "active_from AS restaurant_active_from",
    )
    version_columns = (
        "user_id",
        "user_active_from",
        "restaurant_id",
        "restaurant_active_from",
    )
    return df.select("id", "order_key", "order_status", "order_ts", *version_columns)


def sales(warehouse: Warehouse) -> DataFrame:
    """Return the sales fact table with the natural keys of order, product and delivery."""
    spec = catalog.SALES
    df = join_parent(warehouse, warehouse.read(spec), spec, "order_id", "order_key")
    df = join_parent(warehouse, df, spec, "product_id", "product_id")
    df = join_parent(warehouse, df, spec, "delivery_id", "delivery_id")
    measures = (
        "count AS quantity",
        "price",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )
    return df.selectExpr("id", "order_key", "product_id", "delivery_id", *measures)


def key_by_version_id(
    warehouse: Warehouse, spec: TableSpec, attributes_df: DataFrame
) -> DataFrame:
    """Re-key `attributes_df` from the natural key to each version's surrogate id, for joining on a foreign key."""
    natural_key = spec.key[0]
    versions_df = lookup_join(
        warehouse.read(spec).select("id", natural_key), attributes_df, natural_key
    )
    return versions_df.drop(natural_key).withColumnRenamed("id", natural_key)


def wide_sales(warehouse: Warehouse) -> DataFrame:
    """Return one row per sale with attributes from all dimensions, using the current user and product versions."""
    logins_df = get_current_versions(warehouse.read(catalog.USERS)).select(
        "user_id", "user_login"
    )
    current_products_df = get_current_versions(products(warehouse)).select(
        "product_id", "product_name", "restaurant_id", "restaurant_name"
    )
    spec = catalog.SALES
    df = join_parent(
        warehouse, warehouse.read(spec), spec, "order_id", "order_key", "user_id"
    )
    df = join_parent(
        warehouse, df, spec, "delivery_id", "courier_id", "update_ts AS delivery_ts"
    )
    df = join_parent(warehouse, df, catalog.DELIVERIES, "courier_id", "courier_name")
    df = lookup_join(
        df, key_by_version_id(warehouse, catalog.USERS, logins_df), "user_id"
    )
    product_lookup_df = key_by_version_id(
        warehouse,
        catalog.PRODUCTS,
        current_products_df.selectExpr("*", "product_id AS product_key"),
    )
    return lookup_join(df, product_lookup_df, "product_id").selectExpr(
        "order_key",
        "product_key AS product_id",
        "order_date",
        "order_status",
        "user_login",
        "product_name",
        "restaurant_id",
        "restaurant_name",
        "courier_name",
        "delivery_ts",
        "count AS quantity",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )
