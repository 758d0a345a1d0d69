"""Jobs that build the two marts, restate them after late-arriving data, and export them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.functions.money import MONEY_TYPE
from ladlehouse.jobs.setup import build_loaded_warehouse, build_staged_warehouse
from ladlehouse.loads.export import export_marts, export_sales
from ladlehouse.loads.marts import load_courier_ledger, load_settlement_report
from ladlehouse.loads.refresh import load_core, load_marts
from ladlehouse.operators.increments import union_tagged
from ladlehouse.scratch import new_scratch_path
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import ChangeSet
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily payout per restaurant, counting only products on its current menu."""
    warehouse = build_loaded_warehouse(spark, folder)
    load_settlement_report(warehouse)
    return warehouse.read(catalog.SETTLEMENTS).drop("id")


def settlement_report_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily payout per restaurant, including sales of products since removed from the menu."""
    warehouse = build_loaded_warehouse(spark, folder)
    load_settlement_report(warehouse, current_menu_only=False)
    return warehouse.read(catalog.SETTLEMENTS).drop("id")


def courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly payout per courier, based on order totals, the month's rating tier and tips."""
    warehouse = build_loaded_warehouse(spark, folder)
    load_courier_ledger(warehouse)
    return warehouse.read(catalog.LEDGER).drop("id")


def settlement_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily restaurant settlements changed by loading the orders and deliveries past the cursors."""
    changes = _recompute_mart(
        spark, folder, partial(load_settlement_report, current_menu_only=False)
    )
    metric_columns = {
        "orders_count": "orders_count",
        "reward_sum": "restaurant_reward_sum",
    }
    return _compute_mart_deltas(changes, catalog.SETTLEMENT_AMOUNTS, metric_columns)


def ledger_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly courier payouts changed by loading the orders and deliveries past the cursors."""
    changes = _recompute_mart(spark, folder, load_courier_ledger)
    return _compute_mart_deltas(
        changes,
        catalog.LEDGER_AMOUNTS,
        {"rate_avg": "rate_avg", "reward_sum": "courier_reward_sum"},
    )


def _get_loaded_cursors(spark: SparkSession, folder: str) -> dict[TableSpec, int]:
    cursors = InputTables(spark, folder).cursors()
    return {
        catalog.STAGED_ORDERS: cursors["fct_product_sales"],
        catalog.STAGED_DELIVERIES: cursors["dm_deliveries"],
    }


def _recompute_mart(
    spark: SparkSession, folder: str, load_mart: Callable[[Warehouse], ChangeSet]
) -> ChangeSet:
    warehouse = build_staged_warehouse(spark, folder)
    load_core(warehouse, until=_get_loaded_cursors(spark, folder))
    load_mart(warehouse)
    load_core(warehouse)
    return load_mart(warehouse)


def _compute_mart_deltas(
    changes: ChangeSet, amount_columns: Iterable[str], metric_columns: Mapping[str, str]
) -> DataFrame:
    reward_column = metric_columns["reward_sum"]
    old_new_exprs = []
    for name, column in metric_columns.items():
        old_new_exprs += [f"old.{column} AS old_{name}", f"{column} AS new_{name}"]
    return changes.affecting(*amount_columns).selectExpr(
        *changes.table.spec.key,
        "change_kind",
        *old_new_exprs,
        f"CAST(coalesce({reward_column}, 0) - coalesce(old.{reward_column}, 0) AS {MONEY_TYPE}) AS reward_change",
    )


def export_wide_sales(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Write a denormalized sales table for analysts, partitioned by order month, and read it back."""
    return export_sales(build_loaded_warehouse(spark, folder), save_to).drop(
        "order_month"
    )


def publish_marts(
    spark: SparkSession, folder: str, *, save_to: str | None = None
) -> DataFrame:
    """Publish both marts before and after the next increment, then read the output back as plain Parquet."""
    warehouse = build_staged_warehouse(spark, folder)
    output_path = save_to or new_scratch_path(spark, "published")
    for until in (_get_loaded_cursors(spark, folder), None):
        load_core(warehouse, until)
        load_marts(warehouse)
        export_marts(warehouse, output_path)

    def read_published_mart(
        mart: TableSpec, party: str, period_start_expr: str
    ) -> DataFrame:
        mart_df = spark.read.parquet(f"{output_path}/{mart.name}").selectExpr(
            "*", f"{period_start_expr} AS period_start"
        )
        aliases = {"id": "party_id", "name": "party_name", "reward_sum": "reward_sum"}
        return mart_df.withColumnsRenamed(
            {f"{party}_{suffix}": alias for suffix, alias in aliases.items()}
        )

    mart_dfs = {
        "settlement": read_published_mart(
            catalog.SETTLEMENTS, "restaurant", "settlement_date"
        ),
        "ledger": read_published_mart(
            catalog.LEDGER, "courier", "make_date(settlement_year, settlement_month, 1)"
        ),
    }
    amount_columns = (
        name
        for name in catalog.SETTLEMENT_AMOUNTS | catalog.LEDGER_AMOUNTS
        if not name.endswith("reward_sum")
    )
    combined_df = union_tagged(mart_dfs, "mart_name")
    return combined_df.select(
        "mart_name",
        "party_id",
        "party_name",
        "period_start",
        *amount_columns,
        "reward_sum",
    )
