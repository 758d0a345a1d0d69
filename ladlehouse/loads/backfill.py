"""Backfill the core layer one calendar month at a time, so no single run has to process the full history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.files import Folder
from ladlehouse.functions.money import TOTAL_TYPE, sum_amounts
from ladlehouse.functions.times import month_start
from ladlehouse.loads.refresh import load_master_data, merge_activity
from ladlehouse.operators.increments import scan_increment, union_tagged
from ladlehouse.scratch import PAYLOAD_WRITE_OPTIONS, get_scratch_dir
from ladlehouse.session import run_concurrently
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

_TIME_COLUMNS = {
    catalog.STAGED_ORDERS: "update_ts",
    catalog.STAGED_DELIVERIES: "update_ts",
    catalog.STAGED_EVENTS: "event_ts",
}
_CURSOR_FEEDS = {
    name: feed
    for name, feed in {
        **catalog.CORE_CURSOR_FEEDS,
        catalog.BONUS_LINES.name: catalog.STAGED_EVENTS,
    }.items()
    if feed in _TIME_COLUMNS
}
_COUNTS = {
    catalog.ORDERS: "orders_count",
    catalog.DELIVERIES: "deliveries_count",
    catalog.SALES: "sales_count",
}


def backfill(warehouse: Warehouse) -> DataFrame:
    """Load all master data, then merge orders, deliveries and events month by month, oldest first.

    Returns the progress table, which records each completed month with the cumulative core totals. An interrupted
    backfill resumes with its original high-water marks, so it sees the same staged rows. On completion the cursors
    advance to those marks, and the regular refresh continues from there.

    Each feed is scanned once and partitioned by month. Core totals are computed once, then updated incrementally.
    """
    spark = warehouse.spark
    progress = warehouse[catalog.BACKFILLED_MONTHS]
    load_master_data(warehouse)
    last_ids = dict(progress.marks) or {
        feed.name: warehouse[feed].last_id for feed in _TIME_COLUMNS
    }
    feeds = [feed for feed in _TIME_COLUMNS if last_ids.get(feed.name) is not None]
    last_completed_month = progress.read().selectExpr("max(run_month)").first()[0]
    totals = _compute_core_totals(warehouse).first().asDict()
    with Folder(spark, get_scratch_dir(spark)).temporary_subfolder() as path:

        def partition_by_month(feed: TableSpec) -> set[int]:
            staged_df = scan_increment(warehouse.read(feed), until=last_ids[feed.name])
            month = month_start(_TIME_COLUMNS[feed])
            pending_df = (
                staged_df.filter(month > last_completed_month)
                if last_completed_month
                else staged_df
            ).withColumn("month", F.unix_date(month))
            pending_df.write.options(**PAYLOAD_WRITE_OPTIONS).partitionBy(
                "month"
            ).parquet(f"{path}/{feed.name}")
            return {
                int(name.removeprefix("month="))
                for name in Folder(spark, path).names(feed.name)
            }

        months_by_feed = dict(
            zip(
                feeds,
                run_concurrently(
                    spark, *(partial(partition_by_month, feed) for feed in feeds)
                ),
                strict=True,
            )
        )
        for month in sorted(set().union(*months_by_feed.values())):
            batches = {
                feed: spark.read.schema(feed.ddl).parquet(
                    f"{path}/{feed.name}/month={month}"
                )
                for feed in feeds
                if month in months_by_feed[feed]
            }
            for changes in merge_activity(warehouse, batches):
                totals[_COUNTS[changes.table.spec]] += (
                    changes.inserted - changes.deleted
                )
                totals["sales_total"] += changes.totals.get("added_amount") or 0
            select_exprs = [f"{totals[name]}L AS {name}" for name in _COUNTS.values()]
            select_exprs += [
                f"CAST({totals['sales_total']} AS {TOTAL_TYPE}) AS sales_total"
            ]
            progress_df = spark.sql(
                f"SELECT date_from_unix_date({month}) AS run_month, {', '.join(select_exprs)}"
            )
            progress.append(progress_df, **last_ids)
    warehouse.core_cursors.advance(
        {name: last_ids.get(feed.name) for name, feed in _CURSOR_FEEDS.items()}
    )
    return progress.read()


def _compute_core_totals(warehouse: Warehouse) -> DataFrame:
    dfs_by_metric = {
        "orders_count": warehouse.read(catalog.ORDERS).select(),
        "deliveries_count": warehouse.read(catalog.DELIVERIES).select(),
        "sales_count": warehouse.read(catalog.SALES).select("total_sum"),
    }
    count_exprs = [
        F.expr(f"count_if(counted = '{name}') AS {name}") for name in dfs_by_metric
    ]
    return union_tagged(dfs_by_metric, "counted").agg(
        *count_exprs, sum_amounts("total_sum").alias("sales_total")
    )
