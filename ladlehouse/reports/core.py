"""Select the data source for sales reports: the stored core layer if it is up to date, otherwise staging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.loads.marts import read_product_owners
from ladlehouse.loads.refresh import core_is_current
from ladlehouse.plans import marts
from ladlehouse.plans.core import StagedCore
from ladlehouse.scratch import materialize
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog, views
from ladlehouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class StoredCore:
    """Provides the same sales data as `StagedCore`, read from the fact table to avoid parsing payloads."""

    warehouse: Warehouse

    @property
    def settlements(self) -> DataFrame:
        """Daily settlements that satisfy the mart's constraints, including sales of products no longer on the menu."""
        settled_sales = marts.get_settled_sales(
            self.warehouse.read(catalog.SALES), read_product_owners(self.warehouse)
        )
        return marts.filter_valid_rows(
            marts.conform_to_mart(
                marts.compute_daily_settlements(settled_sales), catalog.SETTLEMENTS
            )
        )

    @property
    def courier_orders(self) -> DataFrame:
        """One row per order that has sales, with the order total and the delivery's courier, rating and tip."""
        delivery_columns = (
            "id AS delivery_id",
            "courier_key AS courier_id",
            "courier_rate",
            "tip_sum",
        )
        deliveries = self.warehouse.read(catalog.DELIVERIES).selectExpr(
            *delivery_columns
        )
        orders = marts.courier_orders(self.warehouse.read(catalog.SALES), deliveries)
        return materialize(
            views.join_parent(
                self.warehouse,
                orders,
                catalog.SALES,
                "order_id",
                "order_key AS order_id",
            )
        )


def open_core(spark: SparkSession, folder: str) -> StoredCore | StagedCore:
    """Return the core layer for a warehouse or a folder of input tables. Both implementations cover all staged rows."""
    tables = InputTables(spark, folder)
    if tables.is_warehouse and core_is_current(warehouse := Warehouse(spark, folder)):
        return StoredCore(warehouse)
    return StagedCore(tables.read)
