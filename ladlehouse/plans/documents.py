"""Parsers that turn staged payloads into typed columns.

Each parser returns one row per staged row: `staging_id`, the object's natural key, its timestamp, the raw `payload`,
the `readable` flag and the payload's fields, which are null when missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladlehouse.functions.payloads import (
    Field,
    entries,
    integer,
    number,
    parse_payloads,
    text,
)
from ladlehouse.operators.versions import get_latest_rows
from ladlehouse.session import repartition_for_parallelism

# An object's latest row is the one with the highest timestamp, with the staging id as the tie-breaker.
VERSION_ORDER = ("update_ts", "staging_id")

BONUS_TRANSACTION = "bonus_transaction"
CLOSED = "CLOSED"
CANCELLED = "CANCELLED"


def _parse(staged: DataFrame, key: str, /, **fields: Field) -> DataFrame:
    column_mapping = {"id": "staging_id", "object_id": key, "object_value": "payload"}
    return parse_payloads(
        repartition_for_parallelism(staged).withColumnsRenamed(column_mapping),
        "payload",
        **fields,
    )


def users(staged: DataFrame) -> DataFrame:
    """Parse staged user documents."""
    return _parse(staged, "user_id", user_name=text("name"), user_login=text("login"))


def restaurants(staged: DataFrame) -> DataFrame:
    """Parse staged restaurant documents, including their menus."""
    menu = entries(
        "menu", product_id=text("_id"), product_name=text("name"), price=number("price")
    )
    return _parse(staged, "restaurant_id", restaurant_name=text("name"), menu=menu)


def orders(staged: DataFrame) -> DataFrame:
    """Parse staged order documents, including their items."""
    return _parse(
        staged,
        "order_key",
        user_id=text("user.id"),
        restaurant_id=text("restaurant.id"),
        order_status=text("final_status"),
        items=entries(
            "order_items",
            product_id=text("id"),
            quantity=integer("quantity"),
            price=number("price"),
        ),
    )


def couriers(staged: DataFrame) -> DataFrame:
    """Parse staged courier records, which have no timestamp."""
    return _parse(staged, "courier_id", courier_name=text("name"))


def deliveries(staged: DataFrame) -> DataFrame:
    """Parse staged delivery records."""
    return _parse(
        staged,
        "delivery_id",
        order_key=text("order_id"),
        courier_id=text("courier_id"),
        address=text("address"),
        rate=number("rate"),
        tip=number("tip_sum"),
    )


def events(staged: DataFrame) -> DataFrame:
    """Parse outbox events of all types. Only bonus transactions are expected to have an order and payments."""
    payments = entries(
        "product_payments",
        product_id=text("product_id"),
        bonus_payment=number("bonus_payment"),
        bonus_grant=number("bonus_grant"),
    )
    renamed_df = repartition_for_parallelism(staged).withColumnsRenamed(
        {"id": "staging_id", "event_value": "payload"}
    )
    return parse_payloads(
        renamed_df, "payload", order_key=text("order_id"), payments=payments
    )


def bonus_transactions(staged: DataFrame) -> DataFrame:
    """Parse the outbox's bonus transactions, filtering by event type before any payload is parsed."""
    return events(staged.filter(f"event_type = '{BONUS_TRANSACTION}'"))


def get_latest_parsed_rows(parsed_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest readable row per key, pruned to the ordering columns and `columns` before the shuffle."""
    return get_latest_rows(
        parsed_df.filter("readable").select(key, *VERSION_ORDER, *columns),
        [key],
        VERSION_ORDER,
    )


def get_closed_orders(parsed_orders_df: DataFrame, *columns: str) -> DataFrame:
    """Return the orders whose latest readable row has status CLOSED."""
    return get_latest_parsed_rows(
        parsed_orders_df, "order_key", "order_status", *columns
    ).filter(f"order_status = '{CLOSED}'")
