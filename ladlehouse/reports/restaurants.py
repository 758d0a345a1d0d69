"""Restaurant reports: settlement statements, best sellers and revenue over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlehouse.functions.money import TOTAL_TYPE, round_to_cents, sum_amounts
from ladlehouse.functions.times import in_supported_range, month_start
from ladlehouse.plans import documents
from ladlehouse.reports.amounts import ITEM_AMOUNT, get_closed_order_values
from ladlehouse.reports.core import open_core
from ladlehouse.sources.staged import read_staged_orders


def roll_up(df: DataFrame, period_cols: list[str], *aggregates: Column) -> DataFrame:
    """Aggregate per restaurant and company-wide, by each column in `period_cols` and for all time."""
    grouping_sets = [
        [*scope, *period]
        for scope in (["restaurant_id"], [])
        for period in (*([name] for name in period_cols), [])
    ]
    aggregated = df.groupingSets(grouping_sets, "restaurant_id", *period_cols).agg(
        *aggregates
    )
    return aggregated.selectExpr(
        "if(restaurant_id IS NULL, 'company', 'restaurant') AS scope",
        "coalesce(restaurant_id, '') AS restaurant_id",
        f"coalesce({', '.join(period_cols)}, 'all') AS period",
        f"* EXCEPT (restaurant_id, {', '.join(period_cols)})",
    )


def build_settlement_statements(settlements: DataFrame) -> DataFrame:
    """Roll up the already rounded daily settlements, so that all aggregation levels reconcile to the cent."""
    count_cols = ("settlement_rows", "orders_count")
    amount_cols = ("orders_total_sum", "order_processing_fee", "restaurant_reward_sum")
    aggregates = [F.sum(name).alias(name) for name in count_cols] + [
        sum_amounts(name).alias(name) for name in amount_cols
    ]
    daily_totals = settlements.selectExpr(
        "*", "1 AS settlement_rows", "date_format(settlement_date, 'yyyy-MM') AS month"
    )
    monthly_totals = daily_totals.groupBy("restaurant_id", "month").agg(*aggregates)
    return roll_up(
        monthly_totals.selectExpr("*", "substring_index(month, '-', 1) AS year"),
        ["month", "year"],
        *aggregates,
    )


def rank_best_sellers(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` products per restaurant and month by closed-order revenue, breaking ties by lowest ID."""
    closed_orders = documents.get_closed_orders(
        orders, "restaurant_id", "items"
    ).filter("restaurant_id IS NOT NULL")
    items = closed_orders.select(
        "restaurant_id",
        month_start("update_ts").alias("sales_month"),
        F.explode("items").alias("entry"),
    )
    product_sales = (
        items.withColumn("amount", F.expr(ITEM_AMOUNT))
        .filter("amount IS NOT NULL")
        .groupBy("restaurant_id", "sales_month", "entry.product_id")
        .agg(
            F.sum("entry.quantity").alias("units"),
            sum_amounts("amount").alias("revenue"),
        )
    )
    # Filtering on the rank lets each task keep only its local top N rows before the window shuffle.
    revenue_window = Window.partitionBy("restaurant_id", "sales_month").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = product_sales.withColumn(
        "product_rank", F.row_number().over(revenue_window)
    ).filter(F.col("product_rank") <= top_n)
    return ranked.select(
        "restaurant_id", "sales_month", "product_rank", "product_id", "units", "revenue"
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute orders, revenue and rolling 7-day revenue for every day from a restaurant's first closed order to its last.

    Orders are pre-aggregated, so the windows process one row per restaurant and day regardless of order volume.
    """
    closed_orders = get_closed_order_values(orders, "restaurant_id").filter(
        in_supported_range("update_ts")
    )
    daily_totals = closed_orders.groupBy(
        "restaurant_id", F.col("update_ts").cast("date").alias("day")
    ).agg(
        F.count("*").alias("orders_count"), sum_amounts("order_value").alias("revenue")
    )
    next_sales_day = F.lead("day").over(
        Window.partitionBy("restaurant_id").orderBy("day")
    )
    date_ranges = daily_totals.withColumn(
        "until", F.coalesce(next_sales_day - 1, "day")
    )
    gap_filled = date_ranges.withColumn(
        "sales_date", F.explode(F.sequence("day", "until"))
    ).selectExpr(
        "restaurant_id",
        "sales_date",
        "if(sales_date = day, orders_count, 0) AS orders_count",
        "if(sales_date = day, revenue, 0) AS revenue",
    )
    rolling_window = (
        Window.partitionBy("restaurant_id").orderBy("sales_date").rowsBetween(-6, 0)
    )
    return gap_filled.withColumn(
        "revenue_7d", round_to_cents(F.sum("revenue").over(rolling_window), TOTAL_TYPE)
    )


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll daily settlements up to monthly, yearly and all-time statements, per restaurant and company-wide."""
    return build_settlement_statements(open_core(spark, folder).settlements)


def top_products_per_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each restaurant's three best-selling products per month."""
    return rank_best_sellers(read_staged_orders(spark, folder))


def restaurant_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily revenue series per restaurant, with a rolling 7-day total."""
    return compute_rolling_revenue(read_staged_orders(spark, folder))
