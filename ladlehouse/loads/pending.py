"""Track orders that are still missing a delivery or a bonus event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.operators.increments import scan_increment, union_all
from ladlehouse.plans import documents
from ladlehouse.scratch import materialize_with_metrics
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.store import Warehouse


def get_order_references(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Return the minimum staging ids of the parseable deliveries and bonus transactions referencing each order."""
    references = union_all(
        [
            documents.deliveries(deliveries).selectExpr(
                "order_key", "staging_id AS delivery_row"
            ),
            documents.bonus_transactions(events).selectExpr(
                "order_key", "staging_id AS event_row"
            ),
        ]
    )
    return references.groupBy("order_key").agg(
        F.expr("min(delivery_row) AS delivery_row"),
        F.expr("min(event_row) AS event_row"),
    )


def retry_pending(
    warehouse: Warehouse, orders: DataFrame, matches: DataFrame
) -> DataFrame:
    """Check the pending orders and those staged since the last run, and keep the unmatched ones pending.

    `matches` has one row per order_key, with `has_delivery` and `has_bonus`. Returns every order checked, with what
    is missing in `lacks` (delivery, bonus, both or null) and the `last_id` of its newly staged rows.
    """
    pending_table = warehouse[catalog.PENDING_ORDERS]
    cursor_name = catalog.PENDING_ORDERS.name
    new_orders = scan_increment(
        orders, warehouse.core_cursors.position(cursor_name, default=None)
    )
    candidates = union_all(
        [
            new_orders.selectExpr("object_id AS order_key", "id"),
            pending_table.read().select("order_key"),
        ]
    )
    joined = (
        candidates.groupBy("order_key")
        .agg(F.expr("max(id) AS last_id"))
        .join(matches, "order_key", "left")
    )
    missing_expr = """CASE WHEN has_delivery AND has_bonus THEN NULL
                    WHEN has_delivery THEN 'bonus' WHEN has_bonus THEN 'delivery' ELSE 'both' END AS lacks"""
    result, metrics = materialize_with_metrics(
        joined.selectExpr("order_key", "last_id", missing_expr), mark="max(last_id)"
    )
    pending_table.overwrite(result.filter("lacks IS NOT NULL"))
    warehouse.core_cursors.advance({cursor_name: metrics["mark"]})
    return result
