"""Warehouse setup and the periodic refresh from sources to marts.

Independent loads run concurrently. A load does not start if an upstream load has failed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ladlehouse.loads import dimensions
from ladlehouse.loads.marts import load_courier_ledger, load_settlement_report
from ladlehouse.loads.sales import (
    load_bonus_lines,
    load_product_sales,
    merge_bonus_lines,
)
from ladlehouse.loads.staging import stage_all
from ladlehouse.plans.marts import STANDARD_TERMS, PayTerms
from ladlehouse.session import run_concurrently, in_background
from ladlehouse.sources.recorded import Sources
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import ChangeSet
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

_IS_CORE_CURSOR = "startswith(table_name, 'dm_') OR startswith(table_name, 'fct_')"
_CURSOR_LOG_FILTERS = {
    catalog.CORE_CURSORS: _IS_CORE_CURSOR,
    catalog.STAGING_CURSORS: f"NOT ({_IS_CORE_CURSOR})",
}


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    *,
    current_menu_only: bool = True,
    terms: PayTerms = STANDARD_TERMS,
    strict: bool = False,
) -> list[ChangeSet]:
    """Refresh staging, core and marts, and return the changes to each core table and mart.

    Safe to rerun after a failure.
    """
    stage_all(warehouse, sources)
    return load_core(warehouse) + load_marts(
        warehouse, current_menu_only=current_menu_only, terms=terms, strict=strict
    )


def create_layers(warehouse: Warehouse, existing: InputTables | None = None) -> None:
    """Create or replace all tables as empty, then import the `existing` staging tables and cursor logs.

    Input schemas are validated before anything is replaced. The core is empty afterwards, so its next load starts from
    the first staged row, regardless of the imported cursor log.
    """
    spark, imports = warehouse.spark, {}
    if existing:
        input_specs = (*catalog.FEEDS, catalog.STAGING_CURSORS)
        run_concurrently(
            spark, *(partial(existing.check_schema, spec) for spec in input_specs)
        )
        imports = {feed: existing.read(feed) for feed in catalog.FEEDS}
        imports |= {
            log: filter_cursor_log(existing, log) for log in _CURSOR_LOG_FILTERS
        }
    specs_to_reset = [
        spec for spec in catalog.SUPPORT_TABLES if warehouse[spec].manifest.version
    ]
    run_concurrently(spark, *(warehouse[spec].create for spec in catalog.LAYER_TABLES))
    run_concurrently(spark, *(warehouse[spec].reset for spec in specs_to_reset))
    run_concurrently(
        spark, *(partial(warehouse[spec].append, df) for spec, df in imports.items())
    )
    warehouse.core_cursors.start_over()


def load_table(
    warehouse: Warehouse,
    name: str,
    *,
    current_menu_only: bool = True,
    strict: bool = False,
) -> ChangeSet:
    """Load one core table or mart from the stored data, leaving the others unchanged.

    Loads can run in any order: rows with unresolved dependencies are held for that load's next run.
    """
    loaders = {
        catalog.COURIERS.name: dimensions.load_couriers,
        catalog.USERS.name: dimensions.load_users,
        catalog.RESTAURANTS.name: dimensions.load_restaurants,
        catalog.TIMESTAMPS.name: dimensions.load_timestamps,
        catalog.PRODUCTS.name: dimensions.load_products,
        catalog.DELIVERIES.name: dimensions.load_deliveries,
        catalog.ORDERS.name: dimensions.load_orders,
        catalog.SALES.name: load_product_sales,
        catalog.SETTLEMENTS.name: partial(
            load_settlement_report, current_menu_only=current_menu_only, strict=strict
        ),
        catalog.LEDGER.name: partial(load_courier_ledger, strict=strict),
    }
    if name == catalog.SALES.name:
        load_bonus_lines(warehouse)
    return loaders[name](warehouse)


def filter_cursor_log(existing: InputTables, log: TableSpec) -> DataFrame:
    """Filter a combined cursor log to its staging or core entries, depending on `log`."""
    return existing.read(log).filter(_CURSOR_LOG_FILTERS[log])


def load_core(
    warehouse: Warehouse, until: Mapping[TableSpec, int] | None = None
) -> list[ChangeSet]:
    """Load the dimensions and then the fact table. `until` optionally caps the ids read from each feed."""
    return [*load_sales_inputs(warehouse, until), load_product_sales(warehouse)]


def core_is_current(warehouse: Warehouse) -> bool:
    """Return whether `load_core` would be a no-op."""
    feeds = {
        **catalog.CORE_CURSOR_FEEDS,
        catalog.BONUS_LINES.name: catalog.STAGED_EVENTS,
    }
    return (
        warehouse.backlog(catalog.ORDERS_BACKLOG).nothing_due
        and not any(
            dimensions.should_retry(warehouse, spec) for spec in catalog.HELD_ROWS
        )
        and not any(
            warehouse.core_cursors.is_behind(name, warehouse[feed].last_id)
            for name, feed in feeds.items()
        )
    )


def load_sales_inputs(
    warehouse: Warehouse, until: Mapping[TableSpec, int] | None = None
) -> list[ChangeSet]:
    """Incrementally load all dimensions and the bonus lines."""
    spark = warehouse.spark
    get_max_id = (until or {}).get
    orders_until = get_max_id(catalog.STAGED_ORDERS)
    deliveries_until = get_max_id(catalog.STAGED_DELIVERIES)
    with in_background(
        spark, partial(load_bonus_lines, warehouse, get_max_id(catalog.STAGED_EVENTS))
    ):
        parent_changes = run_concurrently(
            spark,
            partial(
                dimensions.load_couriers, warehouse, get_max_id(catalog.STAGED_COURIERS)
            ),
            partial(dimensions.load_users, warehouse, get_max_id(catalog.STAGED_USERS)),
            partial(
                dimensions.load_restaurants,
                warehouse,
                get_max_id(catalog.STAGED_RESTAURANTS),
            ),
            partial(
                dimensions.load_timestamps, warehouse, orders_until, deliveries_until
            ),
        )
        return parent_changes + run_concurrently(
            spark,
            partial(dimensions.load_products, warehouse),
            partial(dimensions.load_deliveries, warehouse, deliveries_until),
            partial(dimensions.load_orders, warehouse, orders_until),
        )


def load_menus(warehouse: Warehouse, until: int | None = None) -> None:
    """Load the restaurants and then their products."""
    dimensions.load_restaurants(warehouse, until)
    dimensions.load_products(warehouse)


def load_master_data(warehouse: Warehouse) -> None:
    """Load the dimensions that orders and deliveries reference: couriers, users, restaurants and products."""
    loaders = (dimensions.load_couriers, dimensions.load_users, load_menus)
    run_concurrently(
        warehouse.spark, *(partial(loader, warehouse) for loader in loaders)
    )


def merge_activity(
    warehouse: Warehouse, batches: Mapping[TableSpec, DataFrame]
) -> list[ChangeSet]:
    """Merge batches of staged orders, deliveries or events, in any order, and update the affected sales."""
    spark = warehouse.spark
    merge_fns = {
        catalog.STAGED_ORDERS: dimensions.merge_orders,
        catalog.STAGED_DELIVERIES: dimensions.merge_deliveries,
    }
    merge_tasks = [
        partial(merge_fn, warehouse, batches[feed])
        for feed, merge_fn in merge_fns.items()
        if feed in batches
    ]
    events = batches.get(catalog.STAGED_EVENTS)
    with in_background(
        spark,
        *([] if events is None else [partial(merge_bonus_lines, warehouse, events)]),
    ):
        if merge_tasks:
            dimensions.merge_timestamps(
                warehouse,
                *(batches.get(feed, warehouse[feed].no_rows()) for feed in merge_fns),
            )
        changes = run_concurrently(spark, *merge_tasks)
    return [*changes, load_product_sales(warehouse)]


def load_marts(
    warehouse: Warehouse,
    *,
    current_menu_only: bool = True,
    terms: PayTerms = STANDARD_TERMS,
    strict: bool = False,
) -> list[ChangeSet]:
    """Refresh both marts."""
    return run_concurrently(
        warehouse.spark,
        partial(
            load_settlement_report,
            warehouse,
            current_menu_only=current_menu_only,
            terms=terms,
            strict=strict,
        ),
        partial(load_courier_ledger, warehouse, terms=terms, strict=strict),
    )
