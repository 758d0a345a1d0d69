"""Consecutive id assignment and pagination without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlehouse.scratch import materialize_with_metrics

# `monotonically_increasing_id` stores the partition id in its upper bits and the row index in the lower 33.
_PARTITION_ID = "shiftright(_place, 33)"
_ROW_INDEX_IN_PARTITION = f"(_place & {2**33 - 1})"

# A frequent-items sketch is exact as long as it has a counter for every value, so it can count the rows per
# partition during materialization, without a second pass over the data.
_MAX_PARTITIONS = 1_000_000


def assign_ids(
    df: DataFrame,
    /,
    *,
    after: int = 0,
    order: Sequence[str] = (),
    column: str = "id",
    **totals: Column | str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Assign consecutive ids from `after` + 1 to the rows without one, in ascending `order` if given.

    Row positions are materialized as the rows are counted, so losing an executor cannot change an id. The `totals`
    aggregates are computed in the same pass, before the new ids are assigned.
    """
    null_ids_first = [F.col(column).isNotNull()] if column in df.columns else []
    if not null_ids_first:
        df = df.withColumn(column, F.expr("CAST(NULL AS bigint)"))
    if order:
        df = df.repartitionByRange(*order)
    if order or null_ids_first:
        df = df.sortWithinPartitions(*null_ids_first, *order)
    indexed_df, metrics = materialize_with_metrics(
        df.withColumn("_place", F.monotonically_increasing_id()),
        _sizes=f"approx_top_k(if({column} IS NULL, {_PARTITION_ID}, -1), {_MAX_PARTITIONS}, {_MAX_PARTITIONS})",
        _last_partition=f"coalesce(max({_PARTITION_ID}), 0)",
        **totals,
    )
    row_counts = dict(metrics.pop("_sizes"))
    last_partition = metrics.pop("_last_partition")
    if last_partition >= _MAX_PARTITIONS - 1:
        raise ValueError(
            f"Rows can be numbered in fewer than {_MAX_PARTITIONS} partitions only"
        )
    start_ids = accumulate(
        (row_counts.get(partition, 0) for partition in range(last_partition)),
        initial=after + 1,
    )
    start_id_sql = f"get(array({', '.join(f'{start_id}L' for start_id in start_ids)}), CAST({_PARTITION_ID} AS int))"
    numbered_df = indexed_df.withColumn(
        column,
        F.expr(f"coalesce({column}, {start_id_sql} + {_ROW_INDEX_IN_PARTITION})"),
    )
    return numbered_df.drop("_place"), metrics


def with_page_offsets(df: DataFrame, order: Sequence[str], page_size: int) -> DataFrame:
    """Add each row's zero-based `position` in `order` and the `page_offset` of its page."""
    indexed_df, _ = assign_ids(df, after=-1, order=order, column="position")
    return indexed_df.withColumn(
        "page_offset", F.expr(f"position DIV {page_size} * {page_size}")
    )


def get_page(df: DataFrame, order: Sequence[str], offset: int, limit: int) -> DataFrame:
    """Return one page of rows by `order`. Unlike OFFSET, this does not send the skipped rows through a single task."""
    indexed_df, _ = assign_ids(df, after=-1, order=order, column="position")
    return indexed_df.filter(F.col("position").between(offset, offset + limit - 1))
