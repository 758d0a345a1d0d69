"""Flatten payload arrays into typed rows. Missing or overflowing values become null, never 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.money import round_to_cents
from ladlehouse.sources.staged import read_staged_orders, read_staged_transactions


def order_items(orders: DataFrame) -> DataFrame:
    """Return one row per item of each order version. Line totals are computed from the unrounded price."""
    items = orders.selectExpr("*", "posexplode(items) AS (item_index, item)")
    return items.select(
        "staging_id",
        "item_index",
        "order_key",
        "user_id",
        "restaurant_id",
        "item.product_id",
        "item.quantity",
        round_to_cents(F.col("item.price")).alias("price"),
        round_to_cents(F.expr("item.quantity * item.price")).alias("total_sum"),
    )


def explode_payment_lines(transactions: DataFrame) -> DataFrame:
    """Return one row per payment of each bonus transaction, without deduplicating resent payments."""
    lines = transactions.selectExpr(
        "staging_id AS event_id", "*", "posexplode(payments) AS (line_index, line)"
    )
    return lines.select(
        "event_id",
        "line_index",
        "event_ts",
        "order_key",
        "line.product_id",
        round_to_cents(F.col("line.bonus_payment")).alias("bonus_payment"),
        round_to_cents(F.col("line.bonus_grant")).alias("bonus_grant"),
    )


def flatten_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every staged order version into typed item rows with exact line totals."""
    return order_items(read_staged_orders(spark, folder))


def flatten_bonus_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read bonus transactions from the outbox and flatten them into typed payment lines."""
    return explode_payment_lines(read_staged_transactions(spark, folder))
