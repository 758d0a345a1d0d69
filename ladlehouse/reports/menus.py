"""Menu and price reports derived from the product history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.functions.money import TOTAL_TYPE
from ladlehouse.functions.times import OPEN_END
from ladlehouse.operators.versions import as_of_join
from ladlehouse.plans import documents
from ladlehouse.plans.core import StagedCore
from ladlehouse.sources.staged import read_staged_orders
from ladlehouse.sources.tables import InputTables


def compare_charged_and_menu_prices(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each item's charged price with the menu price of the latest product version as of the order timestamp."""
    items = documents.get_latest_parsed_rows(orders, "order_key", "items").selectExpr(
        "order_key", "update_ts", "posexplode(items) AS (item_index, item)"
    )
    charged_prices = items.selectExpr(
        "* EXCEPT (item)",
        "item.product_id",
        f"CAST(item.price AS {TOTAL_TYPE}) AS charged_price",
    ).dropna()
    menu_prices = products.select("product_id", "active_from", "product_price")
    return as_of_join(
        charged_prices, menu_prices, ["product_id"], at="update_ts", start="active_from"
    ).selectExpr(
        "order_key",
        "item_index",
        "product_id",
        "charged_price",
        "in_force.active_from AS version_from",
        "in_force.product_price AS menu_price",
        f"CAST(charged_price - in_force.product_price AS {TOTAL_TYPE}) AS price_gap",
    )


def diff_menu_versions(restaurants: DataFrame, products: DataFrame) -> DataFrame:
    """Diff each restaurant version's menu against the previous one, or against an empty menu for the first version."""
    superseded_versions = restaurants.filter(f"active_to != {OPEN_END}").selectExpr(
        "restaurant_id", "active_from", "active_to + INTERVAL 1 SECOND AS changed_at"
    )
    join_keys = ["restaurant_id", "changed_at", "product_id"]
    old_menus = products.join(
        superseded_versions, ["restaurant_id", "active_from"]
    ).selectExpr(*join_keys, "product_name AS old_name", "product_price AS old_price")
    new_menus = products.withColumnRenamed("active_from", "changed_at").selectExpr(
        *join_keys, "product_name AS new_name", "product_price AS new_price"
    )
    change_kind_sql = """CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
                   WHEN old_price != new_price THEN 'repriced' WHEN old_name != new_name THEN 'renamed' END"""
    menu_diff = old_menus.join(new_menus, join_keys, "full").selectExpr(
        *join_keys,
        f"{change_kind_sql} AS change_kind",
        "old_name",
        "new_name",
        "old_price",
        "new_price",
    )
    return menu_diff.filter("change_kind IS NOT NULL")


def price_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each charged price with the menu price effective at order time, rather than at load time."""
    return compare_charged_and_menu_prices(
        read_staged_orders(spark, folder),
        StagedCore(InputTables(spark, folder).read).products,
    )


def menu_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change feed of added, removed, repriced and renamed products from consecutive menu versions."""
    core = StagedCore(InputTables(spark, folder).read)
    return diff_menu_versions(core.restaurants, core.products)
