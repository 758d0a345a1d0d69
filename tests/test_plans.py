"""Test physical plan properties that cannot be verified from query results."""

import pytest

from ladlehouse.loads.steps import read_increment
from ladlehouse.operators.lookups import broadcast_if_small, filter_by_key_ranges
from ladlehouse.plans import documents, marts
from ladlehouse.plans.core import StagedCore
from ladlehouse.plans.dimensions import build_time_dimension
from ladlehouse.reports.customers import loyalty_ranks
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.merge import insert_missing


@pytest.fixture
def tables(spark, awkward_folder):
    return InputTables(spark, awkward_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cursor_and_event_type_filters_are_pushed_down(warehouse, tables, plan_of):
    warehouse[catalog.STAGED_EVENTS].adopt(*tables.paths(catalog.STAGED_EVENTS))
    warehouse.core_cursors.advance({catalog.BONUS_LINES.name: 500})
    increment = read_increment(
        warehouse, catalog.BONUS_LINES.name, catalog.STAGED_EVENTS
    )
    plan = plan_of(documents.bonus_transactions(increment.rows))
    assert "GreaterThan(id,500)" in plan
    assert "EqualTo(event_type,bonus_transaction)" in plan


def test_payload_is_parsed_once_for_multiple_fields(tables, plan_of):
    orders_df = documents.orders(tables.read(catalog.STAGED_ORDERS))
    assert (
        plan_of(orders_df.filter("user_id != restaurant_id AND size(items) > 1")).count(
            "from_json"
        )
        == 1
    )


def test_key_range_filters_are_pushed_down_without_shuffle(spark, tables, plan_of):
    plan = plan_of(
        filter_by_key_ranges(
            tables.read(catalog.STAGED_ORDERS),
            spark.range(40, 140).union(spark.range(1)),
        )
    )
    assert "GreaterThanOrEqual(id,40),LessThanOrEqual(id,47)" in plan
    assert "GreaterThanOrEqual(id,0),LessThanOrEqual(id,0)" in plan
    assert "hashpartitioning(id" not in plan


def test_timestamp_lookup_pushes_down_date_filter(strained_warehouse, plan_of):
    hours_df = strained_warehouse.spark.range(200).selectExpr(
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, id) AS ts"
    )
    insert_missing(
        strained_warehouse, catalog.TIMESTAMPS, build_time_dimension(hours_df)
    )
    pruned_df = strained_warehouse[catalog.TIMESTAMPS].read_near(
        hours_df.filter("day(ts) = 3")
    )
    assert (
        "GreaterThanOrEqual(date,2023-01-03), LessThanOrEqual(date,2023-01-03)"
        in plan_of(pruned_df)
    )
    assert pruned_df.count() == 24


def test_loyalty_ranks_scans_accounts_directly_without_global_sort(
    spark, awkward_folder, plan_of
):
    plan = plan_of(loyalty_ranks(spark, awkward_folder))
    assert "order_user_id" in plan
    assert not any(
        operator in plan
        for operator in ("rangepartitioning", "Window", "ExistingRDD", "NestedLoop")
    )


def test_ledger_and_settlement_plans_avoid_expensive_operators(tables, plan_of):
    core = StagedCore(tables.read)
    assert "Window" not in plan_of(marts.compute_monthly_ledger(core.courier_orders))
    for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan_of(core.settlements)


@pytest.mark.parametrize(
    ("limit", "allowed"), [("10MB", True), ("1k", True), ("999", False), ("-1", False)]
)
def test_broadcast_if_small_respects_threshold(spark, plan_of, limit, allowed):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    large_df = session.range(10**9)
    assert (
        "Broadcast"
        in plan_of(large_df.join(broadcast_if_small(large_df, size=1000), "id"))
    ) == allowed
    assert "Broadcast" not in plan_of(
        large_df.join(broadcast_if_small(large_df, size=10**9), "id")
    )
