"""Reconcile each warehouse layer against its upstream layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.money import sum_amounts
from ladlehouse.functions.times import from_epoch_micros, month_start
from ladlehouse.jobs.setup import open_or_build_warehouse
from ladlehouse.loads.marts import read_product_owners
from ladlehouse.operators.increments import union_all
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.plans.core import StagedCore
from ladlehouse.plans.documents import CLOSED
from ladlehouse.sources.tables import ORDER_DOCUMENTS, InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.store import Warehouse


def classify_sync_states(
    source: DataFrame, staged: DataFrame, cursor_micros: int
) -> DataFrame:
    """Classify each source document's sync state. `missed` means an unstaged update at or before the cursor."""
    latest_staged = staged.groupBy(F.col("object_id").alias("order_key")).agg(
        F.max("update_ts").alias("staged_ts")
    )
    source_ts = F.col("source_ts")
    staged_ts = F.col("staged_ts")
    sync_state = (
        F.when(source_ts.isNull(), "no_time")
        .when(source_ts == staged_ts, "in_sync")
        .when(source_ts < staged_ts, "source_older")
        .when(source_ts > from_epoch_micros(cursor_micros), "pending")
        .otherwise("missed")
    )
    joined = source.selectExpr("_id AS order_key", "update_ts AS source_ts").join(
        latest_staged, "order_key", "left"
    )
    return joined.withColumn("sync_state", sync_state)


def summarize_item_outcomes(items: DataFrame) -> DataFrame:
    """Aggregate counts and amounts of matched order items by month and load outcome."""
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    return items.groupBy(month_start("order_date").alias("order_month"), outcome).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("order_id").alias("orders_count"),
        sum_amounts(F.expr("round(quantity * price, 2)")).alias("item_total"),
    )


def compute_mart_differences(warehouse: Warehouse) -> DataFrame:
    """Return monthly fact table totals with the amounts that each mart loaded, rejected or excluded."""
    is_closed = f"order_status = '{CLOSED}'"
    facts = lookup_join(
        warehouse.read(catalog.SALES), read_product_owners(warehouse), "product_id"
    ).selectExpr(
        "order_date AS day",
        "total_sum AS fact_total",
        f"if({is_closed}, NULL, total_sum) AS not_closed_total",
        f"if({is_closed} AND NOT on_menu, total_sum, NULL) AS off_menu_total",
    )
    marts = (
        (catalog.SETTLEMENTS, "settlement", "settlement_date"),
        (catalog.LEDGER, "ledger", "make_date(settlement_year, settlement_month, 1)"),
    )
    mart_amounts = [
        warehouse.read(spec).selectExpr(
            f"{date_expr} AS day", f"orders_total_sum AS {prefix}_{suffix}"
        )
        for mart, prefix, date_expr in marts
        for spec, suffix in (
            (catalog.REJECTED_MART_ROWS[mart], "rejected_total"),
            (mart, "total"),
        )
    ]
    amounts = union_all([facts, *mart_amounts])
    return amounts.groupBy(month_start("day").alias("order_month")).agg(
        *(sum_amounts(column).alias(column) for column in amounts.drop("day").columns)
    )


def reconcile_source_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source orders with staging to find changes that the exclusive timestamp cursor will never fetch."""
    tables = InputTables(spark, folder)
    cursor_micros = tables.cursors()[catalog.STAGED_ORDERS.name]
    return classify_sync_states(
        tables.read(ORDER_DOCUMENTS), tables.read(catalog.STAGED_ORDERS), cursor_micros
    )


def reconcile_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and amounts of order items that reach the fact table or are excluded, by reason."""
    return summarize_item_outcomes(StagedCore(InputTables(spark, folder).read).items)


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile both stored marts against the fact table by month, with a breakdown of the differences."""
    return compute_mart_differences(open_or_build_warehouse(spark, folder))
