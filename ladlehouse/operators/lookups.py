"""Many-to-one joins structured so that Spark can apply its skew join optimization.

A broadcast is forced only when a side's size is known; otherwise Spark chooses between a broadcast and a shuffle.
Adaptive query execution (AQE) can split a skewed partition across tasks, but only if both sides read directly from
a shuffle. A side that was just aggregated by the join key does not, so these joins force an extra shuffle on that
side.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.scratch import FIELD_BYTES, materialize_with_size
from ladlehouse.session import get_broadcast_threshold

# A plan holds all its broadcasts in memory at once, so cap each measured table regardless of the session threshold.
_MAX_BROADCAST_BYTES = 8 * 2**20

# Maximum number of key ranges pushed down to a scan.
_MAX_RANGES = 64

# Key bucket granularities, from coarse to fine: prefix lengths for strings, ignored low-order bits for numbers.
_PREFIX_LENGTHS = (1, 2, 3, 4, 5, 6, 8, 12, 64)
_LOW_BITS = (36, 30, 24, 20, 16, 12, 8, 4, 0)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key."""
    # The planner treats a generated key as a new column, so it cannot reuse the partitioning of `lookup_df`.
    rekeyed_df = lookup_df.selectExpr(
        f"* EXCEPT ({keys[0]})", f"explode(array({keys[0]})) AS {keys[0]}"
    )
    return df.join(rekeyed_df, list(keys), how)


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in `other_df`, which may contain duplicate keys."""
    return lookup_join(
        df, other_df.selectExpr(*keys).distinct(), *keys, how="left_semi"
    )


def anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, which may contain duplicate keys."""
    return lookup_join(
        df, other_df.selectExpr(*keys).distinct(), *keys, how="left_anti"
    )


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the measured `size` in bytes is within the session's broadcast threshold."""
    return F.broadcast(df) if size <= get_broadcast_threshold(df.sparkSession) else df


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a table of strings and scalars, hinting a broadcast join if it is small and sort-merge otherwise.

    The planner's own size estimate is based on the compressed files and does not account for exploded arrays.
    """
    materialized_df, size_bytes = materialize_with_size(df)
    can_broadcast = size_bytes <= min(
        get_broadcast_threshold(df.sparkSession), _MAX_BROADCAST_BYTES
    )
    return materialized_df.hint("broadcast" if can_broadcast else "merge")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `df` without shuffling it, using a Bloom filter built from the first column of `keys_df`.

    Each key sets three bits in one word of the filter, whose size is capped by the broadcast threshold. Too many
    keys therefore increase the false positive rate, but never cause false negatives.
    """
    key = keys_df.columns[0]
    num_words = get_broadcast_threshold(df.sparkSession) // FIELD_BYTES
    if num_words < 1:
        return df
    key_hash = f"xxhash64(CAST({key} AS {dict(df.dtypes)[key]}))"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND ({bitmask} | _bits) = _bits"),
        "left_semi",
    )


def with_ids(df: DataFrame, ids_df: DataFrame, num_words: int) -> DataFrame:
    """Return the rows whose integer id is in the single column of `ids_df`, which spans at most `num_words` 64-bit words.

    A bitmap uses one bit per id, so millions of densely packed ids can be broadcast to avoid shuffling `df`.
    """
    return _join_ids(df, ids_df, num_words, "left_semi")


def without_ids(df: DataFrame, ids_df: DataFrame, num_words: int) -> DataFrame:
    """Return the rows whose id is not in `ids_df`: the complement of `with_ids`."""
    return _join_ids(df, ids_df, num_words, "left_anti")


def _join_ids(df: DataFrame, ids_df: DataFrame, num_words: int, how: str) -> DataFrame:
    (id_column,) = ids_df.columns
    if num_words * FIELD_BYTES > get_broadcast_threshold(df.sparkSession):
        return df.join(ids_df, id_column, how)
    word_index = f"shiftright({id_column}, 6)"
    bitmask = f"shiftleft(1L, int({id_column} & 63))"
    bitmap_df = ids_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_index} = _word AND ({bitmask} & _bits) != 0"),
        how,
    )


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to a few ranges covering the first column of `keys_df`, which must be a string, integer or date.

    Data skipping on these ranges makes it cheap to join an increment to a much larger table. The ranges use the
    finest bucketing that stays within the range limit, so one old key does not force a scan of everything after it.
    """
    key, key_type = keys_df.dtypes[0]
    if key_type == "string":
        bucket_exprs = [f"left({key}, {length})" for length in _PREFIX_LENGTHS]
    else:
        numeric_key = f"unix_date({key})" if key_type == "date" else key
        bucket_exprs = [
            f"string(shiftright(bigint({numeric_key}), {bits}))" for bits in _LOW_BITS
        ]
    explode_levels_sql = (
        f"posexplode(array('', {', '.join(bucket_exprs)})) AS (level, bucket)"
    )
    bucketed_df = keys_df.dropna(subset=key).selectExpr(key, explode_levels_sql)
    bounds_df = bucketed_df.groupBy("level", "bucket").agg(
        *(F.expr(f"hex(string({agg}({key})))") for agg in ("min", "max"))
    )
    ranges_by_level = defaultdict(list)
    # The limit can only truncate a level that already has too many buckets.
    for level, _, *bounds in bounds_df.orderBy("level").take(
        (len(bucket_exprs) + 1) * (_MAX_RANGES + 1)
    ):
        low, high = (f"CAST(string(X'{bound}') AS {key_type})" for bound in bounds)
        ranges_by_level[level].append(f"{key} >= {low} AND {key} <= {high}")
    candidate_ranges = takewhile(
        lambda ranges: len(ranges) <= _MAX_RANGES, ranges_by_level.values()
    )
    return df.filter(" OR ".join(max(candidate_ranges, key=len, default=["false"])))
