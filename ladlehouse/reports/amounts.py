"""Order value calculations for reports. Only items with a non-null product, quantity and price are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.functions.money import sum_array_amounts
from ladlehouse.plans import documents

# Amount of the item `entry`, rounded to two decimal places. Null if its product, quantity or price is missing.
ITEM_AMOUNT = (
    "if(entry.product_id IS NULL, NULL, round(entry.quantity * entry.price, 2))"
)


def get_closed_order_values(orders: DataFrame, owner_column: str) -> DataFrame:
    """Return closed orders with a non-null `owner_column`, adding `order_value`. Items are summed before the shuffle."""
    orders_with_value = orders.withColumn(
        "order_value", F.round(sum_array_amounts("items", ITEM_AMOUNT), 2)
    )
    return documents.get_closed_orders(
        orders_with_value, owner_column, "order_value"
    ).filter(F.col(owner_column).isNotNull())
