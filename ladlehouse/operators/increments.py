"""Operators for cursor-based incremental reads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.operators.lookups import semi_join


def scan_increment(
    df: DataFrame, after: int | None = None, until: int | None = None
) -> DataFrame:
    """Return the rows with `after` < id <= `until`. The bounds are literals, which allows predicate pushdown."""
    if after is not None:
        df = df.filter(f"id > {after}")
    if until is not None:
        df = df.filter(f"id <= {until}")
    return df


def get_high_water_mark(df: DataFrame) -> int | None:
    """Return the maximum id, or None if there are no rows."""
    return df.selectExpr("max(id)").collect()[0][0]


def get_changed_key_history(staged_df: DataFrame, cursor: int) -> DataFrame:
    """Return the full history of every object that has a row after the cursor."""
    return semi_join(staged_df, scan_increment(staged_df, cursor), "object_id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, recording each one's name in `tag_column`."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*")
        for name, df in dfs_by_name.items()
    )
