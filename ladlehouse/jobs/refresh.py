"""Warehouse-wide jobs: regular refresh, failure recovery drill, single-table loads, replay and backfill."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.functions.money import TOTAL_TYPE
from ladlehouse.jobs.setup import (
    build_loaded_warehouse,
    build_staged_warehouse,
    build_warehouse_at_staging_cursors,
)
from ladlehouse.loads.backfill import backfill
from ladlehouse.loads.marts import load_courier_ledger, load_settlement_report
from ladlehouse.loads.refresh import load_core, load_marts, load_table, refresh
from ladlehouse.loads.repairs import replay_repairs
from ladlehouse.sources.recorded import RecordedSources
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse
from ladlehouse.warehouse.summary import summarize, summarize_changes


class SimulatedFailure(Exception):
    """Raised to abort a load attempt during the recovery drill."""


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run an end-to-end refresh, from the eight feeds to both marts, and summarize the stored tables."""
    tables = InputTables(spark, folder)
    warehouse = build_warehouse_at_staging_cursors(tables, *catalog.FEEDS)
    refresh(warehouse, RecordedSources(tables))
    return summarize(warehouse, (*catalog.FEEDS, *catalog.CORE, *catalog.MARTS)).drop(
        "distinct_ids"
    )


def refresh_next_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Load core and marts from staging, then refresh from the sources and count the resulting changes."""
    tables = InputTables(spark, folder)
    warehouse = build_warehouse_at_staging_cursors(tables, *catalog.FEEDS)
    load_core(warehouse)
    load_marts(warehouse)
    return summarize_changes(spark, refresh(warehouse, RecordedSources(tables)))


def refresh_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Inject three failures into a refresh, restarting each time from persisted state only.

    The failures occur between writing the users and logging their cursor, likewise for the facts, and between marts.
    """
    root = build_staged_warehouse(spark, folder).root
    for failure_point in (
        {"after_writing": catalog.USERS},
        {"after_writing": catalog.SALES},
        {"between_marts": True},
    ):
        with suppress(SimulatedFailure):
            _run_load_attempt(spark, root, **failure_point)
    _run_load_attempt(spark, root)
    return summarize(Warehouse(spark, root), (*catalog.CORE, *catalog.MARTS)).drop(
        "layer"
    )


def _run_load_attempt(
    spark: SparkSession,
    root: str,
    after_writing: TableSpec | None = None,
    between_marts: bool = False,
) -> None:
    def on_write(spec: TableSpec) -> None:
        if spec is after_writing:
            raise SimulatedFailure(f"after writing {spec}")

    warehouse = Warehouse(spark, root, on_write)
    load_core(warehouse)
    load_settlement_report(warehouse)
    if between_marts:
        raise SimulatedFailure("between the marts")
    load_courier_ledger(warehouse)


def run_single_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each table separately from persisted state and report row counts after each load.

    Orders are also loaded once before their dependencies, and the facts are loaded twice.
    """
    root = build_staged_warehouse(spark, folder).root
    row_counts, value_rows = {}, []
    for call_number, spec in enumerate(
        (catalog.ORDERS, *catalog.CORE, *catalog.MARTS, catalog.SALES), start=1
    ):
        load_table(Warehouse(spark, root), spec.name)
        summary = (
            summarize(Warehouse(spark, root), [spec])
            .select("row_count", "amount")
            .first()
        )
        row_counts[spec] = summary.row_count
        amount_expr = f"CAST({'NULL' if summary.amount is None else summary.amount} AS {TOTAL_TYPE})"
        value_rows.append(
            f"({call_number}, '{spec.name}', {summary.row_count}L, {sum(row_counts.values())}L, {amount_expr})"
        )
    columns = "call_number, table_name, row_count, warehouse_rows, amount"
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(value_rows)} AS calls({columns})"
    )


def replay_repaired_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load core and marts, replay repairable quarantined rows, and return row counts and amounts before and after."""
    warehouse = build_loaded_warehouse(spark, folder)

    def load_marts_and_summarize(prefix: str) -> DataFrame:
        load_marts(warehouse)
        summary_df = summarize(warehouse, (*catalog.CORE, *catalog.MARTS))
        return summary_df.selectExpr(
            "table_name",
            f"row_count AS {prefix}_row_count",
            f"amount AS {prefix}_amount",
        )

    before_df = load_marts_and_summarize("old")
    replay_repairs(warehouse)
    comparison_df = before_df.join(load_marts_and_summarize("new"), "table_name")
    return comparison_df.select(
        "table_name", "old_row_count", "new_row_count", "old_amount", "new_amount"
    )


def backfill_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the core in one incremental run per month, and report its size after each."""
    return backfill(build_staged_warehouse(spark, folder))
