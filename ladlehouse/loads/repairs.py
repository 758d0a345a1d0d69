"""Repair quarantined payloads and replay them into an already loaded warehouse.

The quarantine acts as the work queue: only quarantined payloads are parsed, and a row is removed only after it has been
written to staging and the dimensions. An interrupted replay is therefore safe to rerun, and no cursor has to move.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ladlehouse.loads import dimensions
from ladlehouse.loads.marts import update_courier_names
from ladlehouse.loads.sales import load_product_sales
from ladlehouse.plans.repairs import repair
from ladlehouse.scratch import materialize, materialize_with_metrics
from ladlehouse.session import run_concurrently
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

# The dimensions that quarantine unparseable rows from the five envelope feeds.
_REPLAY_TARGETS = (
    catalog.COURIERS,
    catalog.USERS,
    catalog.RESTAURANTS,
    catalog.DELIVERIES,
    catalog.ORDERS,
)


def replay_repairs(warehouse: Warehouse) -> None:
    """Rewrite quarantined legacy literals as JSON in staging, and merge those rows into the core.

    Each row is merged as if it had always been parseable: it may be superseded by another version, unblock held rows,
    or replace or delete sales. A row that now fails another validation rule stays quarantined with only that reason.
    The affected groups are recomputed by the next mart load.
    """
    spark = warehouse.spark
    results = run_concurrently(
        spark,
        *(partial(_repair_staging, warehouse, reader) for reader in _REPLAY_TARGETS),
    )
    repaired = {
        reader: df
        for reader, df in zip(_REPLAY_TARGETS, results, strict=True)
        if df is not None
    }
    if repaired:
        parent_merge_fns = {
            catalog.COURIERS: _merge_couriers,
            catalog.USERS: dimensions.merge_users,
            catalog.RESTAURANTS: _merge_menus,
        }
        run_concurrently(
            spark,
            *(
                partial(parent_merge_fns[spec], warehouse, repaired[spec])
                for spec in parent_merge_fns.keys() & repaired
            ),
        )
        # Merge child tables even if they have no repaired rows, since a repaired parent may unblock held rows.
        child_merge_fns = {
            catalog.DELIVERIES: dimensions.merge_deliveries,
            catalog.ORDERS: dimensions.merge_orders,
        }
        batches = {
            spec: warehouse[catalog.CORE_CURSOR_FEEDS[spec.name]].no_rows()
            for spec in child_merge_fns
        } | repaired
        run_concurrently(
            spark,
            *(
                partial(merge_fn, warehouse, batches[spec])
                for spec, merge_fn in child_merge_fns.items()
            ),
        )
        run_concurrently(
            spark,
            *(
                partial(_release_from_quarantine, warehouse, reader, df)
                for reader, df in repaired.items()
            ),
        )
    load_product_sales(warehouse)


def _repair_staging(warehouse: Warehouse, reader: TableSpec) -> DataFrame | None:
    """Repair the staged payloads that `reader` could not parse. Return the updated rows, or None if there are none."""
    unparseable = warehouse.read(catalog.REJECTED_ROWS[reader]).filter(
        "reason = 'unreadable'"
    )
    repair_attempts = repair(
        unparseable.selectExpr("staging_id AS id", "payload AS object_value")
    )
    results, metrics = materialize_with_metrics(
        repair_attempts.drop("object_value"), size="count_if(text_form = 'literal')"
    )
    if not metrics["size"]:
        return None
    staging = warehouse[catalog.CORE_CURSOR_FEEDS[reader.name]]
    payloads = results.filter("text_form = 'literal'")
    envelopes = staging.read_candidates(payloads.select("id")).drop("object_value")
    repaired = materialize(
        envelopes.join(payloads.selectExpr("id", "json_text AS object_value"), "id")
    )
    staging.correct(repaired)
    return repaired.select(*staging.spec.columns)


def _merge_couriers(warehouse: Warehouse, staged: DataFrame) -> None:
    dimensions.merge_late_couriers(warehouse, staged)
    update_courier_names(warehouse, staged.selectExpr("object_id AS courier_id"))


def _merge_menus(warehouse: Warehouse, staged: DataFrame) -> None:
    dimensions.merge_restaurants(warehouse, staged)
    dimensions.merge_products(warehouse, staged)


def _release_from_quarantine(
    warehouse: Warehouse, reader: TableSpec, staged: DataFrame
) -> None:
    quarantine = warehouse[catalog.REJECTED_ROWS[reader]]
    repaired_keys = staged.selectExpr("id AS staging_id", "'unreadable' AS reason")
    quarantine.overwrite(
        quarantine.read().join(repaired_keys, repaired_keys.columns, "left_anti")
    )
