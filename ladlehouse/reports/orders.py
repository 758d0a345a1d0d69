"""Order reports: status transitions and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.times import seconds_between
from ladlehouse.operators.pairs import find_frequent_pairs
from ladlehouse.operators.sequences import previous_non_null, with_window_measures
from ladlehouse.operators.versions import get_latest_rows
from ladlehouse.plans import documents
from ladlehouse.sources.staged import read_staged_orders


def summarize_status_transitions(orders: DataFrame) -> DataFrame:
    """Aggregate counts and durations of transitions between consecutive order versions, by exact status value."""
    statuses = orders.select(
        "order_key", "update_ts", "staging_id", "order_status"
    ).dropna()
    versions = get_latest_rows(
        statuses, ["order_key", "update_ts"], ["staging_id"]
    ).drop("staging_id")
    transitions = with_window_measures(
        versions,
        ["order_key"],
        ["update_ts"],
        from_status=previous_non_null("order_status"),
        from_ts=previous_non_null("update_ts"),
    )
    duration_seconds = seconds_between("from_ts", "update_ts")
    return (
        transitions.filter("from_status IS NOT NULL")
        .groupBy("from_status", F.col("order_status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_key").alias("orders_count"),
            (F.sum(duration_seconds).cast("double") / F.count("*")).alias(
                "mean_seconds"
            ),
            F.max(duration_seconds).cast("double").alias("max_seconds"),
        )
    )


def find_product_pairs(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` closed orders, with their lift."""
    baskets = orders.withColumn(
        "items", F.expr("array_distinct(array_compact(items.product_id))")
    )
    return find_frequent_pairs(
        documents.get_closed_orders(baskets, "items"), min_orders
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "pair_count AS pair_orders",
        "a_count AS a_orders",
        "b_count AS b_orders",
        "CAST(pair_count AS double) * baskets / (CAST(a_count AS double) * b_count) AS lift",
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the frequency and duration of order status transitions."""
    return summarize_status_transitions(read_staged_orders(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find products bought together in at least three closed orders, as candidates for menu bundles."""
    return find_product_pairs(read_staged_orders(spark, folder))
