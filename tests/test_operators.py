"""Test generic operators against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from ladlehouse.operators import sequences
from ladlehouse.operators.components import connected_components
from ladlehouse.operators.constraints import (
    ConstraintViolation,
    conform_to_schema,
    find_key_violations,
)
from ladlehouse.operators.lookups import filter_by_key_ranges, lookup_join
from ladlehouse.operators.numbering import assign_ids, get_page
from ladlehouse.operators.pairs import find_frequent_pairs
from ladlehouse.operators.salting import salted_lookup_join
from ladlehouse.operators.versions import as_of_join
from tests.support import make_dataframe, values


def make_skewed_rows(count):
    rng = random.Random(count)
    keys = ["hot"] * 5 + ["warm"] * 3 + [None] * 4
    return [
        (
            rng.choice(keys) or f"k{rng.randrange(40)}",
            position,
            rng.choice([None, rng.randrange(100)]),
        )
        for position in rng.sample(range(10 * count), count)
    ]


def max_rows_per_partition(df, condition="true"):
    counts_df = df.groupBy(F.spark_partition_id()).agg(F.expr(f"count_if({condition})"))
    return max(count for _, count in counts_df.collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_carry_state_across_partitions(strained_spark, keys):
    rows = make_skewed_rows(1500)
    result_df = sequences.with_window_measures(
        make_dataframe(strained_spark, "key string, place int, value int", rows),
        keys,
        ["place"],
        previous=sequences.previous_non_null("value"),
        following=sequences.next_non_null("value"),
        greatest=sequences.max_before("value"),
        so_far=sequences.sum_before("value"),
        total=sequences.sum_over_key("value"),
        rank=sequences.count_before(),
    )
    actual = {row.place: tuple(row)[3:] for row in result_df.collect()}
    assert len(actual) == len(rows)
    for key, position, _ in rows:
        window_rows = sorted(
            (pos, value) for row_key, pos, value in rows if row_key == key or not keys
        )
        preceding = [
            value for pos, value in window_rows if pos < position and value is not None
        ]
        following = [
            value for pos, value in window_rows if pos > position and value is not None
        ]
        non_null_values = [value for _, value in window_rows if value is not None]
        assert actual[position] == (
            preceding[-1] if preceding else None,
            following[0] if following else None,
            max(preceding, default=None),
            sum(preceding),
            sum(non_null_values) if non_null_values else None,
            sum(pos < position for pos, _ in window_rows),
        )


def test_window_measures_distribute_hot_key_across_partitions(strained_spark):
    df = strained_spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    result_df = sequences.with_window_measures(
        df, ["key"], ["id"], rank=sequences.count_before()
    )
    assert max_rows_per_partition(result_df, "key = -1 AND rank >= 0") < 10_000 / 4


def test_lookup_join_allows_aqe_skew_join_optimization(strained_spark):
    session = strained_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").count().toDF("key", "size"), "key"
    ).filter("text != string(size)")
    assert max_rows_per_partition(joined_df, "key = -1") < 10_000 / 4


def test_as_of_join_returns_current_and_next_versions(strained_spark):
    events = [(key, position // 20) for key, position, _ in make_skewed_rows(300)]
    versions = sorted(
        {(key, position // 7) for key, position, _ in make_skewed_rows(100)}
    )
    joined_df = as_of_join(
        make_dataframe(strained_spark, "key string, moment int", events),
        make_dataframe(strained_spark, "key string, start int", versions),
        ["key"],
        at="moment",
        start="start",
    )
    expected = [
        (
            key,
            event_time,
            max(
                (
                    start
                    for version_key, start in versions
                    if version_key == key and start <= event_time
                ),
                default=None,
            ),
            min(
                (
                    start
                    for version_key, start in versions
                    if version_key == key and start > event_time
                ),
                default=None,
            ),
        )
        for key, event_time in sorted(events)
    ]
    assert (
        values(joined_df, "key", "moment", "in_force.start", "upcoming.start")
        == expected
    )


def test_assign_ids_adds_consecutive_ids_and_preserves_existing_ids(strained_spark):
    df = strained_spark.range(9000).selectExpr(
        "xxhash64(id) AS key", "if(id % 3 = 0, id DIV 3 + 1, NULL) AS id"
    )
    numbered_df, totals = assign_ids(
        df, after=3000, order=["key"], new="count_if(id IS NULL)"
    )
    assert totals == {"new": 6000}
    assert values(numbered_df.filter("id <= 3000")) == values(df.dropna())
    assert [row_id for _, row_id in values(numbered_df.filter("id > 3000"))] == list(
        range(3001, 9001)
    )
    assert max_rows_per_partition(numbered_df) < 9000 / 4


def test_get_page_returns_slice_of_sorted_feed(strained_spark):
    feed_df = strained_spark.range(101).selectExpr("100 - id AS key")
    assert values(get_page(feed_df, ["key"], 50, 50), "key") == [
        (key,) for key in range(50, 100)
    ]
    assert values(get_page(feed_df, ["key"], 100, 50), "key") == [(100,)]


@pytest.mark.parametrize(
    "key", ["id - 70", "lpad(hex(id), 4, '0') || 'я'", "date_from_unix_date(int(id))"]
)
def test_key_range_filter_keeps_all_matches_and_stays_selective_with_outliers(
    spark, key
):
    df = spark.range(50_000).selectExpr(f"{key} AS key", "id % 7 AS part", "id")
    keys_df = df.filter("id IN (3, 20000) OR id >= 49500").select("key", "part")
    matched_ids = {
        row.id
        for row in filter_by_key_ranges(
            df, keys_df.union(spark.sql("SELECT NULL, NULL"))
        ).collect()
    }
    assert matched_ids == {3, 20_000, *range(49_500, 50_000)}
    assert (
        filter_by_key_ranges(df, df.filter("id % 9 = 0")).filter("id % 9 = 0").count()
        == 5556
    )
    assert filter_by_key_ranges(df, keys_df.filter("false")).isEmpty()


@pytest.mark.parametrize("min_support", [1, 3])
def test_frequent_pairs_are_exact_with_large_and_duplicate_baskets(
    strained_spark, min_support
):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(60), size)
        for size in [0, 1, 60, 45, 30, 30, 12] + [2, 3, 4] * 60
    ]
    baskets += baskets[3:4] + baskets[-1:] * 90
    baskets_df = make_dataframe(
        strained_spark, "items array<int>", [(basket,) for basket in baskets]
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets) - 1)
        for (a, b), n in pair_counts.items()
        if n >= min_support
    ]
    pairs_df = find_frequent_pairs(baskets_df, min_support, tile_size=8)
    assert values(
        pairs_df, "item_a", "item_b", "pair_count", "a_count", "b_count", "baskets"
    ) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_stars(strained_spark):
    chain = list(range(300))
    star = list(range(1000, 1200))
    pairs = [[2000, 2001], [2002, 2003]]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *map(tuple, pairs * 2),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in values(
        connected_components(make_dataframe(strained_spark, "a int, b int", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [chain, star, *pairs]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_key_violations_report_duplicate_and_orphaned_keys(spark):
    df = make_dataframe(
        spark,
        "key string, parent bigint",
        [("a", 1), ("a", 2), ("b", 2), ("c", None), ("d", 1)],
    )
    violations_df = find_key_violations(
        df, {"repeated_key": ["key"]}, {"parent": spark.range(2)}
    )
    assert values(violations_df) == [
        ("orphaned_parent", "2", 2),
        ("repeated_key", '{"key":"a"}', 2),
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    columns = {"rate": "decimal(4,3)", "tip": "int"}
    defaults = {"rate": 0, "tip": 0}
    batch_df = make_dataframe(
        spark,
        "rate decimal(10,4)",
        [(Decimal("4.4995"),), (Decimal("9.9995"),), (None,)],
    )
    assert values(conform_to_schema(batch_df, columns, defaults)) == [
        (None, 0),
        (None, 0),
        (Decimal("4.5"), 0),
    ]
    with pytest.raises(ConstraintViolation, match="tip"):
        conform_to_schema(batch_df, columns)


@pytest.mark.parametrize("count", [0, 3000])
def test_salted_lookup_join_splits_hot_key_without_aqe(spark, count):
    session = spark.newSession()
    for name, value in (
        ("sql.adaptive.enabled", "false"),
        ("sql.autoBroadcastJoinThreshold", "-1"),
    ):
        session.conf.set(f"spark.{name}", value)
    session.conf.set("spark.ladlehouse.hotKeyRows", "5")
    rows = [
        ("hot" if number % 5 else f"k{number % 7}" if number % 2 else None, number)
        for number in range(count)
    ]
    labels = {"hot": 1, "k1": 2, "k2": 3, "unused": 4}
    lookup_df = make_dataframe(
        session, "key string, label int", [*labels.items(), (None, 5)]
    )

    joined_df = salted_lookup_join(
        make_dataframe(session, "key string, number long", rows),
        lookup_df,
        "key",
        spread_by="number",
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (key, n, labels[key]) for key, n in rows if key in labels
    )
    assert (
        max(Counter(row.task for row in actual if row.key == "hot").values(), default=0)
        <= count / 2
    )
