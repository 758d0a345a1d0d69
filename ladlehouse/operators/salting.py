"""Salted lookup join for skewed data, where a few hot keys are known to account for most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.operators.lookups import broadcast_if_small
from ladlehouse.scratch import materialize_with_size, materialize_with_metrics
from ladlehouse.session import rows_per_task


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, spread_by: str
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key. Unmatched rows, including null keys, are dropped.

    A key with more than one task's share of the rows is salted with a hash of the `spread_by` column, and its row in
    `lookup_df` is replicated for each salt value. There can be no more hot keys than tasks.
    """
    key_counts_df, metrics = materialize_with_metrics(
        df.groupBy(*keys).agg(F.count("*").alias("_rows")), size="sum(_rows)"
    )
    skew_threshold = rows_per_task(df.sparkSession, metrics["size"] or 0)
    salt_counts_df = key_counts_df.filter(f"_rows > {skew_threshold}").selectExpr(
        *keys, f"ceil(_rows / {skew_threshold}) AS _lanes"
    )
    hot_keys_df = broadcast_if_small(*materialize_with_size(salt_counts_df))

    def with_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        return side_df.join(hot_keys_df, list(keys), "left").selectExpr(
            "* EXCEPT (_lanes)", f"{salt_sql} AS _lane"
        )

    salted_df = with_salt(df, f"pmod(xxhash64({spread_by}), coalesce(_lanes, 1))")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0L, coalesce(_lanes, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "_lane"]).drop("_lane")
