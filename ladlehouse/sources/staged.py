"""Typed readers for the staged feeds used by most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladlehouse.plans import documents
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog


def read_staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the staged orders in `folder`."""
    return documents.orders(InputTables(spark, folder).read(catalog.STAGED_ORDERS))


def read_staged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the staged deliveries in `folder`."""
    return documents.deliveries(
        InputTables(spark, folder).read(catalog.STAGED_DELIVERIES)
    )


def read_staged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the staged bonus transactions in `folder`."""
    return documents.bonus_transactions(
        InputTables(spark, folder).read(catalog.STAGED_EVENTS)
    )
