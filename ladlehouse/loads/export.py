"""Publish tables as plain Parquet at fixed paths for external consumers.

Each table is written to a hidden path and renamed into place only once the write completes. The previous version is
moved to a hidden folder, where it stays until a retention job removes it.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.files import Folder
from ladlehouse.functions.times import month_start
from ladlehouse.scratch import new_scratch_path
from ladlehouse.session import run_concurrently
from ladlehouse.warehouse import catalog, views
from ladlehouse.warehouse.store import Warehouse

WIDE_SALES = "wide_sales"

_SUPERSEDED = "_superseded"


def publish(
    rows: DataFrame, folder: str | None, name: str, *partition_by: str
) -> DataFrame:
    """Replace `<folder>/<name>` with `rows` and read the result back. Uses a new scratch folder if none is given."""
    spark = rows.sparkSession
    version_name = f"{name}-{uuid.uuid4().hex}"
    export_dir = Folder(spark, folder or new_scratch_path(spark, "published"))
    rows.write.partitionBy(*partition_by).parquet(
        export_dir.resolve(f"_{version_name}")
    )
    if export_dir.holds(name):
        export_dir.make(_SUPERSEDED)
        export_dir.move(name, f"{_SUPERSEDED}/{version_name}")
    export_dir.move(f"_{version_name}", name)
    return spark.read.schema(rows.schema).parquet(export_dir.resolve(name))


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of previous versions of the tables published in `folder`."""
    export_dir = Folder(spark, folder)
    return [
        export_dir.resolve(f"{_SUPERSEDED}/{name}")
        for name in export_dir.names(_SUPERSEDED)
    ]


def export_marts(warehouse: Warehouse, folder: str) -> None:
    """Publish each mart under its own name."""
    tasks = (
        partial(publish, warehouse.read(mart), folder, mart.name)
        for mart in catalog.MARTS
    )
    run_concurrently(warehouse.spark, *tasks)


def export_sales(warehouse: Warehouse, folder: str | None = None) -> DataFrame:
    """Publish the wide sales table, partitioned by `order_month`, and return its rows."""
    sales = views.wide_sales(warehouse).withColumn(
        "order_month", month_start("order_date")
    )
    # Rebalancing coalesces a small month into one file and splits a large one across multiple tasks.
    return publish(
        sales.hint("rebalance", F.col("order_month")), folder, WIDE_SALES, "order_month"
    )
