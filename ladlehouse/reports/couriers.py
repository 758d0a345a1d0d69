"""Courier reports: per-order payouts, delivery times and shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlehouse.functions.money import sum_amounts
from ladlehouse.functions.times import epoch_seconds, month_start, seconds_between
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.operators.sequences import (
    with_window_measures,
    sum_before,
    sum_over_key,
)
from ladlehouse.plans import documents, marts
from ladlehouse.reports.core import open_core
from ladlehouse.sources.staged import read_staged_deliveries, read_staged_orders
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog

_SECONDS_PER_HOUR = 3600


def compute_delivery_time_percentiles(
    deliveries: DataFrame,
    staged_orders: DataFrame,
    slow_threshold_seconds: int = _SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute exact delivery time percentiles per courier and month, in seconds since the order's earliest version.

    Percentiles are derived from cumulative counts of distinct durations to avoid collecting a courier's durations.
    """
    order_times = staged_orders.groupBy(F.col("object_id").alias("order_key")).agg(
        F.min("update_ts").alias("placed_ts")
    )
    latest_deliveries = documents.get_latest_parsed_rows(
        deliveries, "delivery_id", "courier_id", "order_key"
    ).dropna()
    durations = lookup_join(latest_deliveries, order_times, "order_key").select(
        "courier_id",
        month_start("update_ts").alias("delivery_month"),
        F.floor(seconds_between("placed_ts", "update_ts"))
        .cast("bigint")
        .alias("seconds"),
    )
    group_keys = ["courier_id", "delivery_month"]
    duration_counts = (
        durations.filter("seconds >= 0")
        .groupBy(*group_keys, "seconds")
        .agg(F.count("*").alias("times"))
    )
    cumulative_counts = with_window_measures(
        duration_counts,
        group_keys,
        ["seconds"],
        faster=sum_before("times"),
        total=sum_over_key("times"),
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.expr("sum(times) AS deliveries"),
        F.expr(
            "min(seconds) FILTER (WHERE 2 * (faster + times) >= total) AS median_seconds"
        ),
        F.expr(
            "min(seconds) FILTER (WHERE 10 * (faster + times) >= 9 * total) AS p90_seconds"
        ),
        F.expr("max(seconds) AS max_seconds"),
        F.expr(
            f"sum(if(seconds > {slow_threshold_seconds}, times, 0)) AS slow_deliveries"
        ),
    )


def sessionize_shifts(
    deliveries: DataFrame, max_gap_seconds: int = 4 * _SECONDS_PER_HOUR
) -> DataFrame:
    """Return one row per courier shift. A gap of more than `max_gap_seconds` between deliveries starts a new shift.

    A time bucket of that length cannot contain such a gap, so deliveries are pre-aggregated per bucket and the window
    functions process only a few rows per courier and day.
    """
    latest_deliveries = documents.get_latest_parsed_rows(
        deliveries, "delivery_id", "courier_id", "tip"
    ).filter("courier_id IS NOT NULL")
    time_buckets = latest_deliveries.groupBy(
        "courier_id",
        F.floor(epoch_seconds("update_ts") / max_gap_seconds).alias("slot"),
    ).agg(
        F.min("update_ts").alias("first_ts"),
        F.max("update_ts").alias("last_ts"),
        F.count("*").alias("deliveries"),
        F.sum("tip").alias("tips"),
    )
    courier_window = Window.partitionBy("courier_id").orderBy("slot")
    with_previous_ts = time_buckets.withColumn(
        "previous_ts", F.lag("last_ts").over(courier_window)
    )
    shift_index = F.count_if(
        seconds_between("previous_ts", "first_ts") > max_gap_seconds
    ).over(courier_window)
    return (
        with_previous_ts.withColumn("shift", shift_index)
        .groupBy("courier_id", "shift")
        .agg(
            F.min("first_ts").alias("shift_start"),
            F.max("last_ts").alias("shift_end"),
            F.sum("deliveries").alias("deliveries"),
            sum_amounts("tips").alias("tips"),
        )
        .drop("shift")
    )


def courier_order_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Report courier payouts per order, with the monthly rating, its tier and whether the minimum payout applied."""
    payouts = marts.compute_order_payouts(open_core(spark, folder).courier_orders)
    return payouts.withColumnRenamed("order_id", "order_key")


def courier_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report each courier's monthly delivery times and how many deliveries took over an hour."""
    return compute_delivery_time_percentiles(
        read_staged_deliveries(spark, folder),
        InputTables(spark, folder).read(catalog.STAGED_ORDERS),
    )


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts with tip totals, splitting on gaps of over four hours."""
    return sessionize_shifts(read_staged_deliveries(spark, folder))
