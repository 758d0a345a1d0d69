"""Ordered window functions that stay parallel on skewed keys.

A regular window sorts each key in a single task. Here a hot key is range-partitioned into consecutive slices, the
window is evaluated per slice, and one summary row per slice propagates the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.scratch import materialize_with_count, materialize_with_metrics
from ladlehouse.session import rows_per_task

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the rows of a key, defined by SQL templates.

    `scan` is the window expression, `summary` aggregates a slice to the single value that `scan` needs from it, and
    `combine` merges the result within the row's slice (`inside`) with the result across slices (`outside`).
    """

    value: str
    scan: str
    summary: str
    combine: str = "coalesce({inside}, {outside})"


def previous_non_null(value: str) -> WindowMeasure:
    """Build a measure for the previous non-null value."""
    return WindowMeasure(
        value,
        f"last({{value}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
    )


def next_non_null(value: str) -> WindowMeasure:
    """Build a measure for the next non-null value."""
    return WindowMeasure(
        value,
        "lead({value}) IGNORE NULLS OVER ({window})",
        "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
    )


def max_before(value: str) -> WindowMeasure:
    """Build a measure for the maximum over all preceding rows."""
    return WindowMeasure(
        value,
        f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        "max({value})",
        "greatest({inside}, {outside})",
    )


def sum_before(value: str) -> WindowMeasure:
    """Build a measure for the sum over all preceding rows, which is 0 for the first row."""
    return WindowMeasure(
        value,
        f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME}), 0)",
        "sum({value})",
        "{inside} + {outside}",
    )


def sum_over_key(value: str) -> WindowMeasure:
    """Build a measure for the sum over all rows of the key."""
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return WindowMeasure(
        value,
        f"sum({{value}}) OVER ({{window}} {unbounded_frame})",
        "sum({value})",
        "{outside}",
    )


def count_before() -> WindowMeasure:
    """Build a measure for the number of preceding rows."""
    return sum_before("1")


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add `measures` computed over a window partitioned by `keys` and sorted by `order`, ascending.

    Keys must not be null, and only identical rows may tie in `order`. Without keys, all rows form one window. `df` is
    materialized first, unless it is already materialized and its `row_count` is given.
    """
    spark = df.sparkSession
    if row_count is None:
        df, row_count = materialize_with_count(df)
    if not keys:
        return _apply_sliced_window(df, keys, order, measures)
    skew_threshold = rows_per_task(spark, row_count)
    if row_count > skew_threshold:
        hot_key_counts_df = (
            df.groupBy(*keys)
            .agg(F.expr("count(*) AS _rows"))
            .filter(f"_rows > {skew_threshold}")
        )
        hot_keys_df, num_hot_keys = materialize_with_count(hot_key_counts_df)
        if num_hot_keys:
            # Safe to broadcast: each hot key exceeds one partition's share, so there are fewer of them than partitions.
            unskewed_df = df.join(F.broadcast(hot_keys_df), list(keys), "left_anti")
            skewed_df = df.join(F.broadcast(hot_keys_df), list(keys), "left_semi")
            windowed_df = _apply_window(unskewed_df, keys, order, measures).unionByName(
                _apply_sliced_window(skewed_df, keys, order, measures)
            )
            return windowed_df.selectExpr(*df.columns, *measures)
    return _apply_window(df, keys, order, measures)


def _build_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(keys)} " if keys else ""
    ) + f"ORDER BY {', '.join(order)}"


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = _build_window_spec(keys, order)
    return df.selectExpr(
        "*",
        *(
            f"{m.scan.format(value=m.value, window=window)} AS {name}"
            for name, m in measures.items()
        ),
    )


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent for both downstream plans.
    sliced_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        slices="coalesce(max(_slice), 0) + 1",
    )
    slice_keys = [*keys, "_slice"]
    sort_key = f"struct({', '.join(order)})"
    summaries_df = sliced_df.groupBy(*slice_keys).agg(
        *(
            F.expr(m.summary.format(value=m.value, position=sort_key)).alias(name)
            for name, m in measures.items()
        )
    )
    cross_slice_window = _build_window_spec(keys, ["_slice"])
    cross_slice_df = summaries_df.selectExpr(
        *slice_keys,
        *(
            f"{m.scan.format(value=name, window=cross_slice_window)} AS _outside_{name}"
            for name, m in measures.items()
        ),
    )
    # Hash partitioning on the slice id would send several slices to one task and none to others.
    repartitioned_df = sliced_df.repartitionById(metrics["slices"], "_slice")
    # Safe to broadcast: `cross_slice_df` has one row per slice, plus one for each key boundary within a slice.
    joined_df = _apply_window(repartitioned_df, slice_keys, order, measures).join(
        F.broadcast(cross_slice_df), slice_keys
    )
    return joined_df.selectExpr(
        *df.columns,
        *(
            f"{m.combine.format(inside=name, outside=f'_outside_{name}')} AS {name}"
            for name, m in measures.items()
        ),
    )
