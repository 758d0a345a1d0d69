"""Join order items to their deliveries and bonus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.functions.money import MONEY_TYPE
from ladlehouse.operators.constraints import first_violated_rule
from ladlehouse.operators.lookups import lookup_join

_AMOUNTS = ("price", "quantity * price", "bonus_payment", "bonus_grant")
_VALID_AMOUNTS_CONDITION = " AND ".join(
    f"{amount} >= 0 AND try_cast({amount} AS {MONEY_TYPE}) IS NOT NULL"
    for amount in _AMOUNTS
)

# Validation rules an item must pass to load as a sale. Ambiguous matches are rejected, not resolved arbitrarily.
_SALE_RULES = {
    "unknown_product": "product_ref IS NOT NULL",
    "repeated_product": "NOT repeated",
    "no_delivery": "deliveries IS NOT NULL",
    "several_deliveries": "deliveries = 1",
    "no_bonus_line": "bonus_lines IS NOT NULL",
    "several_bonus_lines": "bonus_lines = 1",
    "bad_amount": f"coalesce(quantity >= 0 AND {_VALID_AMOUNTS_CONDITION}, false)",
}

# Failures that late-arriving data may resolve. Items that fail for any other reason are rejected.
RETRYABLE_REASONS = ("unknown_product", "no_delivery", "no_bonus_line")


def bonus_lines(transactions: DataFrame) -> DataFrame:
    """Explode transactions into payment lines with non-null join keys. Resent lines are not deduplicated."""
    payment_lines = transactions.selectExpr(
        "staging_id", "order_key", "inline(payments)"
    )
    return payment_lines.filter("order_key IS NOT NULL AND product_id IS NOT NULL")


def match_items(
    orders: DataFrame,
    deliveries: DataFrame,
    payment_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row per order item, with `reason` set to the first violated sale rule, or null if it is valid.

    `orders` has order_id, order_key, order_date, order_status and items; `deliveries` has order_key and
    delivery_id; `products` maps each product_id to the product_ref stored in the fact table. Deliveries and payment
    lines are aggregated by join key first, so duplicates cannot cause join fan-out. Both scale with order volume and
    are never broadcast, however small their compressed files are.
    """
    return match_delivered_items(
        with_deliveries(orders, deliveries), payment_lines, products
    )


def with_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each order's `deliveries` count and minimum `delivery_id`. This is the first step of `match_items`."""
    deliveries_by_order = deliveries.groupBy("order_key").agg(
        F.expr("count(*) AS deliveries"), F.expr("min(delivery_id) AS delivery_id")
    )
    return orders.join(deliveries_by_order.hint("merge"), "order_key", "left")


def match_delivered_items(
    orders: DataFrame, payment_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Run the remaining steps of `match_items` on the output of `with_deliveries`."""
    payments_by_item = payment_lines.groupBy("order_key", "product_id").agg(
        F.expr("count(*) AS bonus_lines"),
        F.expr("min(bonus_payment) AS bonus_payment"),
        F.expr("min(bonus_grant) AS bonus_grant"),
    )
    items_with_payments = _explode_items(orders).join(
        payments_by_item.hint("merge"), ["order_key", "product_id"], "left"
    )
    matched_items = lookup_join(items_with_payments, products, "product_id", how="left")
    return matched_items.withColumn("reason", first_violated_rule(_SALE_RULES)).drop(
        "repeated", "deliveries", "bonus_lines"
    )


def _explode_items(orders: DataFrame) -> DataFrame:
    """Return one row per item. Flag duplicate products by comparing adjacent sorted IDs, which avoids a shuffle."""
    with_sorted_ids = orders.selectExpr("*", "sort_array(items.product_id) AS listed")
    with_duplicate_ids = with_sorted_ids.selectExpr(
        "* EXCEPT (listed)",
        "array_distinct(filter(listed, (id, place) -> id = get(listed, place - 1))) AS repeats",
    )
    items = with_duplicate_ids.selectExpr(
        "* EXCEPT (items)", "posexplode(items) AS (item_index, item)"
    )
    return items.selectExpr(
        "* EXCEPT (item, repeats)",
        "item.*",
        "array_contains(repeats, item.product_id) AS repeated",
    )


def to_sales_facts(matched_items: DataFrame) -> DataFrame:
    """Project valid items to the fact table schema. Prices come from the order, and amounts are rounded last."""
    return matched_items.filter("reason IS NULL").selectExpr(
        "order_id",
        "product_ref AS product_id",
        "delivery_id",
        "quantity AS count",
        f"CAST(price AS {MONEY_TYPE}) AS price",
        f"CAST(quantity * price AS {MONEY_TYPE}) AS total_sum",
        f"CAST(bonus_payment AS {MONEY_TYPE}) AS bonus_payment",
        f"CAST(bonus_grant AS {MONEY_TYPE}) AS bonus_grant",
        "order_date",
        "order_status",
    )
