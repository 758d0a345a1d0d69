"""The core layer as a full load would produce it, computed directly from staging for read-only reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from ladlehouse.operators.lookups import semi_join, materialize_for_join
from ladlehouse.operators.versions import get_latest_rows
from ladlehouse.plans import dimensions, documents, marts, sales
from ladlehouse.plans.dimensions import accepted
from ladlehouse.plans.documents import VERSION_ORDER
from ladlehouse.scratch import materialize
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec


class StagedCore:
    """Dimensions and sales derived from the staging tables that `read` returns. Natural keys replace surrogate keys."""

    def __init__(self, read: Callable[[TableSpec], DataFrame]) -> None:
        self._read = read

    @cached_property
    def user_rows(self) -> DataFrame:
        """The staged user rows that pass validation."""
        return accepted(dimensions.validate_users(self._read(catalog.STAGED_USERS)))

    @cached_property
    def users(self) -> DataFrame:
        """The SCD2 history of users."""
        return dimensions.build_scd2_history(self.user_rows, "user_id")

    @cached_property
    def restaurants(self) -> DataFrame:
        """The SCD2 history of restaurants, including each version's menu."""
        valid_df = accepted(
            dimensions.validate_restaurants(self._read(catalog.STAGED_RESTAURANTS))
        )
        return dimensions.build_scd2_history(valid_df, "restaurant_id")

    @cached_property
    def menu_entries(self) -> DataFrame:
        """The valid menu entries of all restaurant versions."""
        return accepted(dimensions.validate_menu_entries(self.restaurants))

    @cached_property
    def products(self) -> DataFrame:
        """The SCD2 history of products."""
        return dimensions.build_product_history(self.menu_entries)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The latest valid row with a known courier for each delivery."""
        couriers_df = accepted(
            dimensions.validate_couriers(self._read(catalog.STAGED_COURIERS))
        )
        valid_df = accepted(
            dimensions.validate_deliveries(self._read(catalog.STAGED_DELIVERIES))
        ).drop("address")
        return get_latest_rows(
            _semi_join_dimension(valid_df, couriers_df, "courier_id"),
            ["delivery_id"],
            VERSION_ORDER,
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The latest valid row with a known user and restaurant for each order."""
        valid_df = accepted(
            dimensions.validate_orders(self._read(catalog.STAGED_ORDERS))
        )
        matched_df = _semi_join_dimension(
            _semi_join_dimension(valid_df, self.user_rows, "user_id"),
            self.restaurants,
            "restaurant_id",
        )
        return get_latest_rows(
            matched_df.drop("user_id", "restaurant_id"), ["order_key"], VERSION_ORDER
        )

    @cached_property
    def items(self) -> DataFrame:
        """All items of `orders`, with a rejection reason for those that do not qualify as sales."""
        return self._match_items(self.deliveries)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact rows."""
        return sales.to_sales_facts(self.items)

    @cached_property
    def settlements(self) -> DataFrame:
        """The daily settlements that satisfy the mart's constraints, including products no longer on the menu."""
        owners_df = materialize_for_join(
            marts.get_product_owners(self.products, self.restaurants.hint("merge"))
        )
        settled_sales_df = marts.get_settled_sales(self.sales, owners_df)
        return marts.filter_valid_rows(
            marts.conform_to_mart(
                marts.compute_daily_settlements(settled_sales_df), catalog.SETTLEMENTS
            )
        )

    @cached_property
    def courier_orders(self) -> DataFrame:
        """One row per order with sales, including its total and its delivery's courier, rating and tip."""
        deliveries_df = materialize(self.deliveries)
        return materialize(
            marts.courier_orders(
                sales.to_sales_facts(self._match_items(deliveries_df)), deliveries_df
            )
        )

    def _match_items(self, deliveries_df: DataFrame) -> DataFrame:
        product_ids_df = self.menu_entries.select("product_id").distinct()
        return sales.match_items(
            self.orders.selectExpr(
                "order_key AS order_id",
                "order_key",
                "CAST(update_ts AS date) AS order_date",
                "order_status",
                "items",
            ),
            deliveries_df,
            sales.bonus_lines(
                documents.bonus_transactions(self._read(catalog.STAGED_EVENTS))
            ),
            materialize_for_join(
                product_ids_df.selectExpr("product_id", "product_id AS product_ref")
            ),
        )


def _semi_join_dimension(df: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    return semi_join(df, materialize_for_join(dimension_df.select(key).distinct()), key)
