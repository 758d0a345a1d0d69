"""Validation of staged dimension rows and construction of their SCD2 history.

Each `validate_` function keeps every row and adds a rejection `reason`, which is null for valid rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ladlehouse.functions.money import PRECISE_MONEY_TYPE, MONEY_TYPE, RATING_TYPE
from ladlehouse.functions.times import calendar_parts, in_supported_range
from ladlehouse.operators.constraints import first_violated_rule, not_null_rules
from ladlehouse.operators.increments import union_tagged
from ladlehouse.operators.versions import with_validity_intervals
from ladlehouse.plans import documents

_TIME_RULE = {"time_out_of_range": in_supported_range("update_ts")}


def with_rejection_reason(parsed_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each row's first violated rule as `reason`, and keep the payload only for rejected rows."""
    validated_df = parsed_df.withColumn(
        "reason", first_violated_rule({"unreadable": "readable", **rules})
    )
    return validated_df.selectExpr(
        "* EXCEPT (readable, payload)", "if(reason IS NULL, NULL, payload) AS payload"
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter("reason IS NULL").drop("reason", "payload")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter("reason IS NOT NULL")


def validate_couriers(staged_df: DataFrame) -> DataFrame:
    """Validate that each courier has a name."""
    return with_rejection_reason(
        documents.couriers(staged_df), not_null_rules(["courier_name"])
    )


def validate_users(staged_df: DataFrame) -> DataFrame:
    """Validate that each user version has a name and a login."""
    versions_df = documents.users(staged_df).withColumnRenamed(
        "update_ts", "active_from"
    )
    return with_rejection_reason(
        versions_df, not_null_rules(["user_name", "user_login"])
    )


def validate_restaurants(staged_df: DataFrame) -> DataFrame:
    """Validate that each restaurant version has a name. The menu is not checked here."""
    versions_df = documents.restaurants(staged_df).withColumnRenamed(
        "update_ts", "active_from"
    )
    return with_rejection_reason(versions_df, not_null_rules(["restaurant_name"]))


def validate_menu_entries(restaurants_df: DataFrame) -> DataFrame:
    """Explode menus and validate that each entry has an id, a name and a price that, rounded to cents, is in range and >= 0."""
    entries_df = restaurants_df.selectExpr(
        "staging_id",
        "restaurant_id",
        "active_from",
        "posexplode(menu) AS (entry_index, entry)",
    )
    priced_df = entries_df.selectExpr(
        "* EXCEPT (entry)",
        "entry.*",
        f"try_cast(entry.price AS {MONEY_TYPE}) AS product_price",
    )
    rules = not_null_rules(["product_id", "product_name", "price"])
    rules |= {
        "price_overflows": "product_price IS NOT NULL",
        "negative_price": "product_price >= 0",
    }
    return priced_df.withColumn("reason", first_violated_rule(rules)).drop("price")


def validate_timestamps(orders_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Validate that each staged order and delivery timestamp is in the supported range, regardless of the payload."""
    return union_tagged(
        {"order": orders_df, "delivery": deliveries_df}, "feed"
    ).selectExpr(
        "id AS staging_id",
        "object_id",
        "update_ts AS ts",
        f"if({in_supported_range('update_ts')}, NULL, feed || '_time_out_of_range') AS reason",
    )


def validate_deliveries(staged_df: DataFrame) -> DataFrame:
    """Validate that each delivery has a courier, an address, and a rating and tip that do not overflow. Nothing defaults to 0."""
    rounded_df = documents.deliveries(staged_df).selectExpr(
        "*",
        f"try_cast(rate AS {RATING_TYPE}) AS courier_rate",
        f"try_cast(tip AS {PRECISE_MONEY_TYPE}) AS tip_sum",
    )
    rules = _TIME_RULE | not_null_rules(["courier_id", "address", "rate", "tip"])
    rules |= {
        "rate_overflows": "courier_rate IS NOT NULL",
        "tip_overflows": "tip_sum IS NOT NULL",
    }
    return with_rejection_reason(rounded_df, rules).drop("rate", "tip")


def validate_orders(staged_df: DataFrame) -> DataFrame:
    """Validate that each order has a user, a restaurant and a status. Items are validated by the fact load."""
    return with_rejection_reason(
        documents.orders(staged_df),
        _TIME_RULE | not_null_rules(["user_id", "restaurant_id", "order_status"]),
    )


def build_scd2_history(
    versions_df: DataFrame, key: str, size: int | None = None
) -> DataFrame:
    """Build SCD2 history with one version per key and start time. Ties are resolved by keeping the last staged row."""
    return with_validity_intervals(versions_df, key, ["staging_id"], size)


def build_product_history(menu_entries_df: DataFrame) -> DataFrame:
    """Build each product's SCD2 history across all restaurants. Removal from a menu does not close a version."""
    return with_validity_intervals(
        menu_entries_df, "product_id", ["staging_id", "entry_index"]
    )


def build_time_dimension(timestamps_df: DataFrame) -> DataFrame:
    """Build the time dimension with one row per distinct `ts`."""
    return timestamps_df.select("ts").distinct().withColumns(calendar_parts("ts"))
