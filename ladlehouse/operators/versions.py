"""Deduplication, validity intervals and as-of joins for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.functions.times import OPEN_END
from ladlehouse.operators.sequences import (
    next_non_null,
    previous_non_null,
    with_window_measures,
)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Each task partially aggregates its rows before the shuffle."""
    return _select_row_per_key("max_by", df, keys, order)


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by `order`."""
    return _select_row_per_key("min_by", df, keys, order)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order)})) AS _picked"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "_picked.*")


def active_to_sql(next_start: str) -> str:
    """Return SQL for a version's `active_to`: one second before the next version, or open-ended if there is none."""
    return f"coalesce({next_start} - INTERVAL 1 SECOND, {OPEN_END})"


def with_validity_intervals(
    versions_df: DataFrame,
    key: str,
    tie_breakers: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Deduplicate on `key` and `active_from`, keeping the last row by `tie_breakers`, and add `active_to`.

    One window does both: a row is superseded if the next has the same start. See `with_window_measures` for `row_count`.
    """
    windowed_df = with_window_measures(
        versions_df,
        [key],
        ["active_from", *tie_breakers],
        row_count,
        _next_from=next_non_null("active_from"),
    )
    deduplicated_df = windowed_df.filter("_next_from IS DISTINCT FROM active_from")
    return deduplicated_df.selectExpr(
        "* EXCEPT (_next_from)", f"{active_to_sql('_next_from')} AS active_to"
    )


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current (open-ended) version of each object."""
    return history_df.filter(f"active_to = {OPEN_END}")


def as_of_join(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], *, at: str, start: str
) -> DataFrame:
    """Join each row to the effective and next versions of its key, for example in a price history.

    Adds two structs with the columns of `versions_df`: `in_force`, the version with the latest `start` at or before
    the row's `at`, and `upcoming`, the first one after it. Both sides are unioned into one ordered window, which
    avoids pairing a row with every version of its key. Versions must be unique on `keys` and `start`.
    """
    boundaries_df = versions_df.selectExpr(
        *keys, f"{start} AS _at", "-1L AS _tie", "struct(*) AS _step"
    )
    probe_df = df.selectExpr(
        "*", f"{at} AS _at", "monotonically_increasing_id() AS _tie"
    )
    unioned_df = probe_df.unionByName(boundaries_df, allowMissingColumns=True)
    windowed_df = with_window_measures(
        unioned_df,
        keys,
        ["_at", "_tie"],
        in_force=previous_non_null("_step"),
        upcoming=next_non_null("_step"),
    )
    return windowed_df.filter("_tie >= 0").drop("_at", "_tie", "_step")
