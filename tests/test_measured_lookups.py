"""Tests that reports built from staging broadcast only tables measured to be small. All rows are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from ladlehouse.operators import lookups
from ladlehouse.reports.restaurants import settlement_rollup
from ladlehouse.warehouse import catalog
from tests.scenario import INITIAL_TS, make_bonus_event, delivery, order, restaurant
from tests.support import values, write_tables
from tests.test_data_movement import (
    get_operator_input_columns,
    make_session_with_broadcast_threshold,
)


@pytest.fixture(scope="module")
def steps(spark, tmp_path_factory):
    """Return each materialized DataFrame, then the result. The menu fits the broadcast limit only when compressed."""
    feeds = {
        catalog.STAGED_USERS: ("u1", {"name": "Ann", "login": "ann"}, INITIAL_TS),
        catalog.STAGED_COURIERS: ("c1", {"name": "Kim"}),
        catalog.STAGED_RESTAURANTS: restaurant(
            "r1", "Alpha", {f"p{i}": 1 for i in range(3000)}
        ),
        catalog.STAGED_ORDERS: order("o1", "10:00", "r1", {"p1": 2}),
        catalog.STAGED_DELIVERIES: delivery("o1", "10:00", "c1", 5, 0),
        catalog.STAGED_EVENTS: make_bonus_event("o1", p1=(0, 0)),
    }
    staged = {
        feed: [(1, *(json.dumps(v) if isinstance(v, dict) else v for v in row))]
        for feed, row in feeds.items()
    }
    folder = write_tables(tmp_path_factory.mktemp("long_menu"), staged)
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_parquet)
        result_df = settlement_rollup(
            make_session_with_broadcast_threshold(spark, "64k"), folder
        )
    return [*written_dfs, result_df]


def test_broadcasts_small_key_lookups_but_not_large_menu(steps):
    broadcast_columns = {
        name
        for df in steps
        for columns in get_operator_input_columns("BroadcastExchange", df)
        for name in columns
    }
    assert broadcast_columns == {"user_id", "restaurant_id", "courier_id"}
    assert (
        values(steps[-1], "orders_count", "orders_total_sum")
        == [(1, Decimal("500.20"))] * 6
    )


def test_final_plan_has_no_window_and_all_steps_are_parallel(steps):
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in steps]
    assert "Window" not in plans[-1]
    for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert not any(operator in plan for plan in plans)


@pytest.mark.parametrize(
    ("limit", "size", "broadcast"),
    [("1g", 100, True), ("1g", 400_000, False), ("1k", 100, False), ("-1", 100, False)],
)
def test_materialized_lookup_is_broadcast_only_if_small_and_within_session_threshold(
    spark, limit, size, broadcast
):
    session = make_session_with_broadcast_threshold(spark, limit)
    count_df = (
        lookups.lookup_join(
            session.range(-5, 5),
            lookups.materialize_for_join(session.range(size)),
            "id",
        )
        .groupBy()
        .count()
    )
    assert values(count_df) == [(5,)]
    assert bool(get_operator_input_columns("BroadcastExchange", count_df)) == broadcast
