"""Approximate aggregations based on mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.money import TOTAL_TYPE
from ladlehouse.functions.times import month_start
from ladlehouse.jobs.setup import empty_warehouse
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.plans import documents
from ladlehouse.reports.amounts import get_closed_order_values
from ladlehouse.reports.restaurants import roll_up
from ladlehouse.scratch import materialize
from ladlehouse.sources.staged import read_staged_orders

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000

# With this many counters, the error in a product's count is below 1/4000 of all entries.
_TRACKED_PRODUCTS = 10_000
_SKETCHES_PER_MERGE = 256


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of user IDs per restaurant and month."""
    valid_orders = orders.select("restaurant_id", "user_id", "update_ts").dropna()
    # Hash the IDs first because the sketch ignores empty strings.
    return valid_orders.groupBy(
        "restaurant_id",
        F.date_format(month_start("update_ts"), "yyyy-MM").alias("month"),
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly and all-time distinct customer estimates, per restaurant and company-wide."""
    return roll_up(
        sketches,
        ["month"],
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 per restaurant. Each is an actual order value with a rank error of at most 0.1%."""
    order_values = materialize(
        get_closed_order_values(orders, "restaurant_id").select(
            "restaurant_id", "order_value"
        )
    )
    as_double = F.col("order_value").cast("double")
    estimates = F.percentile_approx(
        as_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    ).alias("estimates")
    # percentile_approx uses doubles, so map each estimate back to its exact decimal amount.
    exact_amounts = (
        F.min(F.when(as_double == F.col("estimates")[index], F.col("order_value")))
        .try_cast(TOTAL_TYPE)
        .alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    with_estimates = lookup_join(
        order_values,
        order_values.groupBy("restaurant_id").agg(estimates),
        "restaurant_id",
    )
    return with_estimates.groupBy("restaurant_id").agg(
        F.count("*").alias("orders_count"), *exact_amounts
    )


def estimate_frequent_products(orders: DataFrame) -> DataFrame:
    """Return all products above 1/1000 of order entries and none below 1/2000, with counts within 1/2000 of all entries.

    Each task builds one frequent-items sketch, and the sketches are merged in two stages.
    """
    with_products = orders.withColumn("products", F.col("items.product_id"))
    latest_orders = documents.get_latest_parsed_rows(
        with_products, "order_key", "products"
    )
    entries = latest_orders.selectExpr("explode(array_compact(products)) AS product_id")
    with_merge_group = entries.withColumn(
        "merge_group", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    )
    partial_sketches = with_merge_group.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(product_id, {_TRACKED_PRODUCTS}) AS sketch"),
        F.expr("count(*) AS entries"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_PRODUCTS}) AS sketch"),
        F.expr("sum(entries) AS total_entries"),
    )
    product_counts = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {_TRACKED_PRODUCTS})) AS (product_id, estimated_count)",
        "total_entries",
    )
    # The cutoff is midway between the two thresholds, so the margin to each exceeds the maximum count error.
    return product_counts.filter("estimated_count * 4000 >= total_entries * 3")


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a customer sketch per restaurant and month, and derive all longer periods and company totals from them."""
    sketches = customer_sketches(read_staged_orders(spark, folder))
    return estimate_distinct_customers(
        empty_warehouse(spark).store_report("customer_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of closed order values for each restaurant."""
    return estimate_order_value_quantiles(read_staged_orders(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the company's most ordered products and estimate their counts with bounded error."""
    return estimate_frequent_products(read_staged_orders(spark, folder))
