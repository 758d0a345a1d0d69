"""Exact counts of frequent item pairs, without generating every pair in every basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.operators.lookups import lookup_join
from ladlehouse.scratch import materialize, materialize_with_metrics


def find_frequent_pairs(
    baskets_df: DataFrame, min_support: int, tile_size: int = 64
) -> DataFrame:
    """Find the pairs `item_a` < `item_b` that co-occur in at least `min_support` baskets (arrays of distinct `items`).

    Returns the number of baskets with both items (`pair_count`), with each (`a_count`, `b_count`) and overall (`baskets`).
    Four optimizations reduce the work without changing the result:

    * Items below the minimum support are pruned.
    * Identical baskets are deduplicated into one weighted basket.
    * Each item skips its largest oversized baskets, as long as their total weight is below `min_support`. A frequent
      pair is still generated from the smallest basket that contains it, and the skipped baskets are looked up
      afterwards for candidate pairs only. An outlier basket, however large, therefore generates no pairs.
    * The rest of a large basket is split into tiles of bounded size, which are distributed across all tasks.
    """
    weighted_df, metrics = materialize_with_metrics(
        baskets_df.filter("size(items) > 0")
        .groupBy(F.expr("sort_array(items) AS items"))
        .agg(F.expr("count(*) AS weight"))
        .withColumn("basket", F.monotonically_increasing_id()),
        baskets="coalesce(sum(weight), 0)",
    )
    basket_items_df = weighted_df.selectExpr(
        "basket", "weight", "size(items) AS size", "explode(items) AS item"
    )
    item_counts_df = (
        basket_items_df.groupBy("item")
        .agg(F.expr("sum(weight) AS count"))
        .filter(f"count >= {min_support}")
    )
    large_basket_items_df = basket_items_df.filter(
        f"size > {tile_size} AND weight < {min_support}"
    )
    items_df = materialize(
        item_counts_df.join(
            _collect_skipped_baskets(large_basket_items_df, min_support), "item", "left"
        )
    )

    pruned_df = lookup_join(basket_items_df, items_df.drop("count"), "item").filter(
        "NOT coalesce(array_contains(sat_out, basket), false)"
    )
    candidates_df = _count_pairs(pruned_df, tile_size)
    for side in "ab":
        candidates_df = lookup_join(
            candidates_df,
            items_df.toDF(f"item_{side}", f"{side}_count", f"{side}_sat_out"),
            f"item_{side}",
        )
    pairs_df = _add_skipped_basket_counts(candidates_df, large_basket_items_df)
    return pairs_df.filter(f"pair_count >= {min_support}").withColumn(
        "baskets", F.lit(metrics["baskets"]).cast("bigint")
    )


def _collect_skipped_baskets(
    large_basket_items_df: DataFrame, min_support: int
) -> DataFrame:
    window_sql = "OVER (PARTITION BY item ORDER BY size DESC, basket)"
    largest_df = large_basket_items_df.selectExpr(
        "*", f"row_number() {window_sql} AS place"
    ).filter(f"place < {min_support}")
    skipped_df = largest_df.selectExpr(
        "*", f"sum(weight) {window_sql} AS so_far"
    ).filter(f"so_far < {min_support}")
    return skipped_df.groupBy("item").agg(F.expr("collect_list(basket) AS sat_out"))


def _count_pairs(basket_items_df: DataFrame, tile_size: int) -> DataFrame:
    # `collect_list` is bounded: a rebuilt basket has no more items than its original input row.
    baskets_df = basket_items_df.groupBy("basket", "weight").agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )
    chunks_sql = f"transform(sequence(1, size(items), {tile_size}), start -> slice(items, start, {tile_size}))"
    chunked_df = baskets_df.filter("size(items) > 1").selectExpr(
        "weight", f"{chunks_sql} AS parts"
    )
    tiles_df = chunked_df.selectExpr(
        "*", "posexplode(parts) AS (place, lower)"
    ).selectExpr(
        "weight", "lower", "explode(slice(parts, place + 1, size(parts))) AS upper"
    )
    exploded_df = tiles_df.hint("rebalance").selectExpr(
        "weight", "upper", "explode(lower) AS item_a"
    )
    pairs_df = exploded_df.selectExpr(
        "weight", "item_a", "explode(upper) AS item_b"
    ).filter("item_a < item_b")
    return pairs_df.groupBy("item_a", "item_b").agg(F.expr("sum(weight) AS met"))


def _add_skipped_basket_counts(
    candidates_df: DataFrame, large_basket_items_df: DataFrame
) -> DataFrame:
    pair_columns = ("item_a", "item_b", "a_count", "b_count")
    skipped_baskets_sql = (
        "array_union(coalesce(a_sat_out, array()), coalesce(b_sat_out, array()))"
    )
    pair_baskets_df = candidates_df.selectExpr(
        *pair_columns, "met", f"explode_outer({skipped_baskets_sql}) AS basket"
    )
    for side in "ab":
        weights_df = large_basket_items_df.selectExpr(
            f"item AS item_{side}", "basket", f"weight AS {side}_weight"
        )
        pair_baskets_df = lookup_join(
            pair_baskets_df, weights_df, f"item_{side}", "basket", how="left"
        )
    return pair_baskets_df.groupBy(*pair_columns).agg(
        F.expr("max(met) + sum(if(a_weight = b_weight, a_weight, 0)) AS pair_count")
    )
