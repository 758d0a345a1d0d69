"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ladlehouse.reports import estimates
from ladlehouse.statements import prepend_ctes
from tests.support import run_sql, run_named_sql


@pytest.fixture(params=["awkward_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_at_every_rollup_level(spark, folder):
    users_by_group = defaultdict(list)
    for row in run_named_sql("order_rows", folder):
        if row["user_id"] is not None and row["restaurant_id"] is not None:
            for scope in (("restaurant", row["restaurant_id"]), ("company", "")):
                for period in (f"{row['update_ts']:%Y-%m}", "all"):
                    users_by_group[*scope, period].append(row["user_id"])

    actual = estimates.approx_distinct_customers(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(users_by_group)
    for row in actual:
        exact_count = len(set(users_by_group[row[:3]]))
        assert row.row_count == len(users_by_group[row[:3]])
        assert abs(row.customers - exact_count) <= max(2, 0.1 * exact_count)


def test_quantiles_are_observed_order_values_within_rank_error(spark, folder):
    amounts = defaultdict(list)
    for row in run_named_sql("closed_order_values", folder):
        amounts[row["restaurant_id"]].append(row["order_value"])

    actual = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert sorted(row.restaurant_id for row in actual) == sorted(
        amounts.keys() - {None}
    )
    for row in actual:
        sorted_amounts = sorted(amounts[row.restaurant_id])
        assert row.orders_count == len(sorted_amounts)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(sorted_amounts))
                <= len(sorted_amounts) / 100 + 1
                for rank in ranks
            )


def test_frequent_products_match_exact_counts(spark, folder):
    query = "-- uses: latest_orders, item_rows\nSELECT product_id FROM latest_orders JOIN item_rows USING (staging_id)"
    exact_counts = Counter(
        row["product_id"] for row in run_sql(prepend_ctes(query), folder)
    )
    del exact_counts[None]
    assert_frequent_item_estimates(
        estimates.approx_frequent_products(spark, folder).collect(), exact_counts
    )


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN 'liked ' || id % 900 ELSE 'rare ' || id END"
    orders_df = spark.range(90_000).selectExpr(
        *("id AS order_key", "id AS staging_id", "0 AS update_ts", "true AS readable"),
        f"array(struct({product_expr} AS product_id)) AS items",
    )
    exact_counts = Counter(
        product_id
        for (product_id,) in orders_df.selectExpr("items[0].product_id").collect()
    )
    assert_frequent_item_estimates(
        estimates.estimate_frequent_products(orders_df).collect(), exact_counts
    )


def assert_frequent_item_estimates(actual, exact_counts):
    total = exact_counts.total()
    assert {row.product_id for row in actual} >= {
        product_id for product_id, count in exact_counts.items() if count > total / 1000
    }
    for row in actual:
        assert row.total_entries == total
        assert (
            abs(row.estimated_count - exact_counts[row.product_id])
            <= total / 2000
            <= exact_counts[row.product_id]
        )
