"""Load the sales fact table.

An order is reloaded whenever it, one of its deliveries or one of its bonus lines changes, or a missing product it
references arrives. Items can therefore be held indefinitely for late-arriving data without being retried in every run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ladlehouse.loads.steps import ID_RANGE_AGGREGATES, read_increment, sifted
from ladlehouse.operators.lookups import semi_join
from ladlehouse.operators.versions import get_current_versions
from ladlehouse.plans import documents, sales
from ladlehouse.plans.dimensions import with_rejection_reason
from ladlehouse.scratch import materialize, materialize_with_metrics
from ladlehouse.session import run_concurrently, in_background
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import (
    ChangeSet,
    append_new_rows,
    empty_change_set,
    plan_merge,
)
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse
from ladlehouse.warehouse.table import StaleRows

_ORDER_COLUMNS = (
    "id AS order_id",
    "order_key",
    "CAST(update_ts AS date) AS order_date",
    "order_status",
    "items",
)

# Target table and filter for items that do not become sales facts.
_UNMATCHED_ITEM_FILTERS = {
    catalog.HELD_ITEMS: f"reason IN {sales.RETRYABLE_REASONS}",
    catalog.REJECTED_ITEMS: f"reason NOT IN {sales.RETRYABLE_REASONS}",
}


def merge_bonus_lines(warehouse: Warehouse, events: DataFrame) -> None:
    """Store the payment lines from a batch of outbox events and add their orders to the backlog."""
    validated_df = with_rejection_reason(documents.bonus_transactions(events), {})
    with sifted(
        warehouse, catalog.BONUS_LINES, validated_df, "order_key", **ID_RANGE_AGGREGATES
    ) as valid:
        if valid.size:
            warehouse.backlog(catalog.ORDERS_BACKLOG).note(valid.rows)
            # Sort by order key so that looking up a few orders reads only a few row groups.
            bonus_lines = sales.bonus_lines(valid.rows)
            append_new_rows(
                warehouse[catalog.BONUS_LINES],
                bonus_lines,
                **valid.totals,
                order=["order_key"],
            )


def load_bonus_lines(warehouse: Warehouse, until: int | None = None) -> None:
    """Merge the staged events after the cursor, optionally up to the id `until`."""
    increment = read_increment(
        warehouse, catalog.BONUS_LINES.name, catalog.STAGED_EVENTS, until
    )
    if increment.mark is not None:
        merge_bonus_lines(warehouse, increment.rows)
        warehouse.core_cursors.advance({catalog.BONUS_LINES.name: increment.mark})


def load_product_sales(warehouse: Warehouse) -> ChangeSet:
    """Replace the sales, held items and rejected items of every order in the backlog."""
    backlog = warehouse.backlog(catalog.ORDERS_BACKLOG)
    if backlog.nothing_due or warehouse[catalog.ORDERS].is_empty:
        changes = empty_change_set(warehouse[catalog.SALES])
    else:
        changes = (
            _load_all_orders(warehouse)
            if backlog.everything_due
            else _reload_orders(warehouse, backlog.keys())
        )
        backlog.clear()
    orders_cursor = warehouse.core_cursors.position(catalog.ORDERS.name, default=None)
    warehouse.core_cursors.advance({catalog.SALES.name: orders_cursor})
    return changes


def _load_all_orders(warehouse: Warehouse) -> ChangeSet:
    orders = _with_deliveries(
        warehouse.read(catalog.ORDERS), warehouse.read(catalog.DELIVERIES)
    )
    items = _match_items(
        orders, warehouse.read(catalog.BONUS_LINES), warehouse.read(catalog.PRODUCTS)
    )
    unmatched_writes = (
        partial(warehouse[spec].overwrite, items.filter(predicate))
        for spec, predicate in _UNMATCHED_ITEM_FILTERS.items()
    )
    with in_background(warehouse.spark, *unmatched_writes):
        return _store_sales(warehouse, items, replacing=warehouse.read(catalog.SALES))


def _reload_orders(warehouse: Warehouse, pending_keys: DataFrame) -> ChangeSet:
    read_tasks = (
        partial(warehouse[spec].read_candidates, pending_keys)
        for spec in (catalog.ORDERS, catalog.DELIVERIES)
    )
    candidate_orders, deliveries = run_concurrently(warehouse.spark, *read_tasks)
    # The semi join on pending keys and the join to deliveries share one shuffle of the orders.
    orders, metrics = materialize_with_metrics(
        _with_deliveries(
            candidate_orders.join(pending_keys.distinct(), "order_key", "left_semi"),
            deliveries,
        ),
        size="count(*)",
        **{
            f"{spec.name}_blocks": f"collect_set({warehouse[spec].block_sql})"
            for spec in _UNMATCHED_ITEM_FILTERS
        },
    )
    if not metrics["size"]:
        return empty_change_set(warehouse[catalog.SALES])

    # These reads need no exact filter: matching aggregates them by key before joining them to the orders.
    order_keys = orders.selectExpr("order_key")
    order_ids = orders.selectExpr("order_id")
    bonus_lines, products, existing_sales = run_concurrently(
        warehouse.spark,
        partial(warehouse[catalog.BONUS_LINES].read_candidates, order_keys),
        partial(
            warehouse[catalog.PRODUCTS].read_near,
            orders.selectExpr("explode(items.product_id) AS product_id"),
        ),
        partial(warehouse[catalog.SALES].read_candidates, order_ids),
    )
    items = _match_items(orders, bonus_lines, products)

    def replace_unmatched_items(spec: TableSpec) -> None:
        stale = StaleRows(order_ids, metrics["size"], metrics[f"{spec.name}_blocks"])
        warehouse[spec].replace(stale, items.filter(_UNMATCHED_ITEM_FILTERS[spec]))

    with in_background(
        warehouse.spark,
        *(partial(replace_unmatched_items, spec) for spec in _UNMATCHED_ITEM_FILTERS),
    ):
        return _store_sales(
            warehouse,
            items,
            replacing=existing_sales.join(order_ids, "order_id", "left_semi"),
        )


def _with_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    delivery_keys = deliveries.selectExpr("id AS delivery_id", "order_key")
    return sales.with_deliveries(orders.selectExpr(*_ORDER_COLUMNS), delivery_keys)


def _match_items(
    orders: DataFrame, bonus_lines: DataFrame, products: DataFrame
) -> DataFrame:
    current_products = get_current_versions(products).selectExpr(
        "product_id", "id AS product_ref"
    )
    return materialize(
        sales.match_delivered_items(orders, bonus_lines, current_products)
    )


def _store_sales(
    warehouse: Warehouse, items: DataFrame, replacing: DataFrame
) -> ChangeSet:
    changes = plan_merge(
        warehouse,
        catalog.SALES,
        sales.to_sales_facts(items),
        replacing=replacing,
        # Keys are unique because matching has already rejected products duplicated within an order.
        one_per_key=True,
        new_days="collect_set(order_date)",
        old_days="collect_set(old.order_date)",
        added_amount="sum(coalesce(total_sum, 0) - coalesce(old.total_sum, 0))",
    )
    # Add unchanged sales to the mart backlogs too, since a delivery's rating or tip may have changed.
    for mart, backlog_spec in catalog.SALES_BACKLOGS.items():
        warehouse.due_days(mart).note(
            changes.totals["new_days"] + changes.totals["old_days"]
        )
        new_keys, old_keys = (
            changes.rows.select(*(prefix + name for name in backlog_spec.columns))
            for prefix in ("", "old.")
        )
        warehouse.backlog(backlog_spec).note(new_keys.union(old_keys).distinct())
    return changes.write()
