"""Customer reports: history, bonus balances, loyalty ranks, retention and households.

Plain window functions are only used on daily or monthly aggregates, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlehouse.functions.money import (
    PRECISE_MONEY_TYPE,
    TOTAL_TYPE,
    round_to_cents,
    sum_amounts,
)
from ladlehouse.functions.times import in_supported_range, month_start, timestamp_text
from ladlehouse.operators.components import connected_components
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.operators.sequences import (
    next_non_null,
    previous_non_null,
    count_before,
    with_window_measures,
)
from ladlehouse.operators.versions import as_of_join, active_to_sql, get_latest_rows
from ladlehouse.plans import documents
from ladlehouse.plans.core import StagedCore
from ladlehouse.reports.amounts import get_closed_order_values
from ladlehouse.scratch import materialize
from ladlehouse.sources.staged import (
    read_staged_deliveries,
    read_staged_orders,
    read_staged_transactions,
)
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog

# Rank tables with up to this many rows are inlined as an array literal to avoid a join.
_MAX_INLINED_RANKS = 200


def compact_user_versions(user_rows: DataFrame) -> DataFrame:
    """Merge consecutive versions of a user that have the same name and login into one row."""
    tracked_fields = "struct(user_name, user_login)"
    by_user = (["user_id"], ["active_from"])
    versions = get_latest_rows(user_rows, ["user_id", "active_from"], ["staging_id"])
    with_neighbors = with_window_measures(
        versions,
        *by_user,
        before=previous_non_null(tracked_fields),
        after=next_non_null(tracked_fields),
        next_from=next_non_null("active_from"),
        place=count_before(),
    )
    run_boundaries = with_neighbors.selectExpr(
        "* EXCEPT (before, after)",
        f"NOT before <=> {tracked_fields} AS starts_run",
        f"if(after <=> {tracked_fields}, NULL, struct(place, next_from)) AS own_end",
    ).filter("starts_run OR own_end IS NOT NULL")
    runs = with_window_measures(
        run_boundaries, *by_user, later_end=next_non_null("own_end")
    ).filter("starts_run")
    run_end = "coalesce(own_end, later_end)"
    return runs.select(
        "user_id",
        "user_name",
        "user_login",
        "active_from",
        timestamp_text(active_to_sql(f"{run_end}.next_from")).alias("active_to"),
        F.expr(f"{run_end}.place - place + 1 AS version_count"),
    )


def _get_order_users(orders: DataFrame) -> DataFrame:
    return (
        documents.get_latest_parsed_rows(orders, "order_key", "user_id")
        .select("order_key", "user_id")
        .dropna()
    )


def build_bonus_statements(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum points granted and spent per user and day, with a running balance. Resent lines are deduplicated."""
    exploded = transactions.selectExpr(
        "staging_id",
        "event_ts",
        "order_key",
        "posexplode(payments) AS (line_index, line)",
    )
    payment_lines = get_latest_rows(
        exploded.selectExpr("* EXCEPT (line)", "line.*").dropna(),
        ["order_key", "product_id"],
        ["staging_id", "line_index"],
    )
    daily_totals = (
        lookup_join(payment_lines, _get_order_users(orders), "order_key")
        .groupBy("user_id", F.col("event_ts").cast("date").alias("balance_date"))
        .agg(
            sum_amounts(F.round("bonus_grant", 2)).alias("granted"),
            sum_amounts(F.round("bonus_payment", 2)).alias("spent"),
        )
    )
    balance_window = Window.partitionBy("user_id").orderBy("balance_date")
    return daily_totals.withColumn(
        "balance",
        round_to_cents(
            F.sum(F.col("granted") - F.col("spent")).over(balance_window), TOTAL_TYPE
        ),
    )


def _with_current_and_next_rank(accounts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add each account's current (`in_force`) and next (`upcoming`) rank by `spend`. Small rank tables are inlined."""
    threshold_col = "min_payment_threshold"
    latest_ranks = get_latest_rows(ranks, [threshold_col], ["id"])
    rank_rows = latest_ranks.orderBy(threshold_col).take(_MAX_INLINED_RANKS + 1)
    if not 0 < len(rank_rows) <= _MAX_INLINED_RANKS:
        return as_of_join(accounts, latest_ranks, [], at="spend", start=threshold_col)
    rank_structs = (
        F.struct(
            *(
                F.lit(rank[name]).cast(dtype).alias(name)
                for name, dtype in latest_ranks.dtypes
            )
        )
        for rank in rank_rows
    )
    rank_array = F.array(*rank_structs)
    num_reached = F.size(
        F.filter(rank_array, lambda rank: rank[threshold_col] <= F.col("spend"))
    )
    return accounts.withColumns(
        {
            "in_force": F.get(rank_array, num_reached - 1),
            "upcoming": F.get(rank_array, num_reached),
        }
    )


def assign_loyalty_ranks(
    accounts: DataFrame, ranks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each bonus account with its user's spend, loyalty rank and the amount needed to reach the next rank."""
    user_spend = (
        get_closed_order_values(orders, "user_id")
        .groupBy("user_id")
        .agg(sum_amounts("order_value").alias("spend"))
    )
    account_spend = lookup_join(
        accounts.selectExpr("id AS account_id", "order_user_id AS user_id"),
        user_spend,
        "user_id",
        how="left",
    )
    ranked_accounts = _with_current_and_next_rank(
        account_spend.withColumn("spend", F.coalesce("spend", F.lit(0))), ranks
    )
    return ranked_accounts.selectExpr(
        "account_id",
        "user_id",
        "spend",
        "in_force.name AS rank_name",
        "in_force.bonus_percent",
        f"try_cast(upcoming.min_payment_threshold - spend AS {PRECISE_MONEY_TYPE}) AS to_next_rank",
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active users, order counts and retention rate by cohort (first-order month) and months elapsed."""
    closed_orders = documents.get_closed_orders(orders, "user_id").filter(
        f"user_id IS NOT NULL AND {in_supported_range('update_ts')}"
    )
    monthly_activity = closed_orders.groupBy(
        "user_id", month_start("update_ts").alias("month")
    ).agg(F.count("*").alias("orders"))
    with_cohort = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_users"), F.sum("orders").alias("orders_count")
    )
    # Every user in a cohort is active in its first month, so the maximum equals the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def group_users_by_address(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared delivery addresses.

    Users are linked only to the minimum user ID at each address, which keeps the edge count linear, not quadratic.
    """
    order_addresses = documents.get_latest_parsed_rows(
        deliveries, "delivery_id", "order_key", "address"
    ).filter("address != ''")
    user_addresses = materialize(
        lookup_join(order_addresses, _get_order_users(orders), "order_key")
        .select("user_id", "address")
        .distinct()
    )
    shared_addresses = (
        user_addresses.groupBy("address")
        .agg(F.min("user_id").alias("b"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    components = connected_components(
        lookup_join(user_addresses, shared_addresses, "address").selectExpr(
            "user_id AS a", "b"
        )
    )
    users = user_addresses.groupBy("user_id").agg(F.count("*").alias("address_count"))
    members = materialize(
        users.join(
            components.toDF("user_id", "component"), "user_id", "left"
        ).selectExpr(
            "user_id", "address_count", "coalesce(component, user_id) AS component"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component").select(
        "user_id", "group_id", "group_size", "address_count"
    )


def compact_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the user history by merging consecutive unchanged versions."""
    return compact_user_versions(StagedCore(InputTables(spark, folder).read).user_rows)


def bonus_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build each customer's daily statement of bonus points, with a running balance."""
    return build_bonus_statements(
        read_staged_transactions(spark, folder), read_staged_orders(spark, folder)
    )


def loyalty_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each bonus account a loyalty rank based on its customer's spend on closed orders."""
    read = InputTables(spark, folder).read
    return assign_loyalty_ranks(
        read(catalog.STAGED_ACCOUNTS),
        read(catalog.STAGED_RANKS),
        read_staged_orders(spark, folder),
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly retention for customer cohorts defined by first-order month."""
    return compute_cohort_retention(read_staged_orders(spark, folder))


def link_accounts_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that share delivery addresses to identify households and bonus abuse rings."""
    return group_users_by_address(
        read_staged_orders(spark, folder), read_staged_deliveries(spark, folder)
    )
