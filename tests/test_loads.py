"""Tests for core and mart loads across successive runs, checked against hand-calculated amounts."""

import random
import shutil
from contextlib import suppress
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from ladlehouse.functions.times import timestamp_text
from ladlehouse.loads import backfill
from ladlehouse.loads.export import export_marts, export_sales, list_superseded_versions
from ladlehouse.loads.marts import load_courier_ledger, load_settlement_report
from ladlehouse.loads.refresh import load_core, load_marts, load_table
from ladlehouse.operators.constraints import ConstraintViolation
from ladlehouse.plans import marts
from ladlehouse.quality.checks import find_mart_range_violations
from ladlehouse.quality.stored import (
    build_constraint_report,
    count_rejected_and_held_rows,
)
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog, views
from ladlehouse.warehouse.store import Warehouse
from tests.scenario import (
    INITIAL_TS,
    make_bonus_event,
    delivery,
    order,
    restaurant,
    stage_initial_batch,
    stage_late_batch,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_dataframe,
    stage_rows,
    run_named_sql,
    values,
    get_table_versions,
)

LATE_SETTLEMENTS = [
    "r1 Alpha Two 2022-03-31 3 4050.30 50.00 200.00 1012.58 2987.73",
    "r2 Beta 2022-03-31 2 299.97 0.00 15.00 74.99 224.98",
]
LATE_LEDGER = [
    "c1 1 Kim 2022 3 3 4050.30 4.667 1012.58 610.01 110.50 714.98",
    "c2 2 Lee 2022 3 3 3299.67 4.000 824.92 509.98 20.00 528.98",
]


def load(warehouse):
    load_core(warehouse)
    load_marts(warehouse, current_menu_only=False)


def lines(warehouse, mart):
    return [" ".join(map(str, row)) for row in values(warehouse.read(mart).drop("id"))]


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("day")))
    stage_initial_batch(warehouse)
    load(warehouse)
    return warehouse.root


@pytest.fixture
def loaded(spark, first_run, tmp_path):
    return Warehouse(spark, str(shutil.copytree(first_run, tmp_path / "copy")))


def test_initial_load_matches_expected_amounts(loaded):
    assert lines(loaded, catalog.SETTLEMENTS) == [
        "r1 Alpha 2022-03-31 2 3750.30 50.00 185.00 937.58 2762.73",
        "r2 Beta 2022-03-31 1 99.99 0.00 5.00 25.00 74.99",
    ]
    assert lines(loaded, catalog.LEDGER) == [
        "c1 1 Kim 2022 3 2 3750.30 4.500 937.58 435.01 110.50 539.98",
        "c2 2 Lee 2022 3 2 3099.69 3.500 774.92 249.99 20.00 268.99",
    ]
    held_items = values(loaded.read(catalog.HELD_ITEMS), "order_key", "reason")
    assert held_items == [("o5", "no_bonus_line"), ("o6", "no_delivery")]


def test_rerun_writes_nothing(loaded):
    versions_before = get_table_versions(loaded)
    load(loaded)
    assert get_table_versions(loaded) == versions_before


def test_late_arriving_data_and_rule_changes_update_marts(loaded):
    original_ids = values(loaded.read(catalog.SETTLEMENTS), "restaurant_id", "id")
    stage_late_batch(loaded)
    load(loaded)
    assert (lines(loaded, catalog.SETTLEMENTS), lines(loaded, catalog.LEDGER)) == (
        LATE_SETTLEMENTS,
        LATE_LEDGER,
    )

    load_settlement_report(loaded, current_menu_only=True)
    assert (
        lines(loaded, catalog.SETTLEMENTS)[0]
        == "r1 Alpha Two 2022-03-31 3 1050.30 50.00 50.00 262.58 737.73"
    )
    load_settlement_report(
        loaded, terms=replace(marts.STANDARD_TERMS, fee_share=Decimal("0.1"))
    )
    assert (
        lines(loaded, catalog.SETTLEMENTS)[1]
        == "r2 Beta 2022-03-31 2 299.97 0.00 15.00 30.00 269.97"
    )
    assert (
        values(loaded.read(catalog.SETTLEMENTS), "restaurant_id", "id") == original_ids
    )


def test_load_recovers_from_crash_after_any_table_write(loaded):
    stage_late_batch(loaded)
    # Stage a deliberately truncated payload and an order with an unknown user.
    stage_rows(
        loaded,
        catalog.STAGED_ORDERS,
        ("o8", '{"user', INITIAL_TS),
        order("o9", "12:00", "r1", {}, user="u9"),
    )
    crashed_specs = set()

    def crash_once_per_table(spec):
        if spec not in crashed_specs:
            crashed_specs.add(spec)
            raise SimulatedCrash

    while True:
        with suppress(SimulatedCrash):
            load(
                warehouse := Warehouse(loaded.spark, loaded.root, crash_once_per_table)
            )
            break

    assert {
        catalog.PRODUCTS,
        catalog.ORDERS,
        catalog.ORDERS_BACKLOG,
        catalog.SALES,
        *catalog.MARTS,
    } <= crashed_specs
    assert (
        lines(warehouse, catalog.SETTLEMENTS),
        lines(warehouse, catalog.LEDGER),
    ) == (LATE_SETTLEMENTS, LATE_LEDGER)
    assert values(count_rejected_and_held_rows(warehouse)) == [
        ("dm_orders", "held", "unknown_parent", 1),
        ("dm_orders", "rejected", "unreadable", 1),
        ("fct_product_sales", "held", "no_bonus_line", 1),
    ]
    assert values(build_constraint_report(warehouse), "max(violating_rows)") == [(0,)]


def test_moving_product_reassigns_historical_sales_to_new_restaurant(loaded):
    stage_rows(
        loaded,
        catalog.STAGED_RESTAURANTS,
        restaurant("r3", "Gamma", {"p3": 120}, at("2022-05-01")),
    )
    load(loaded)
    assert values(
        loaded.read(catalog.SETTLEMENTS), "restaurant_name", "orders_count"
    ) == [("Alpha", 2), ("Gamma", 1)]


def test_delivery_correction_recomputes_only_affected_courier_months(loaded):
    stage_rows(
        loaded, catalog.STAGED_DELIVERIES, delivery("o2", "11:30", "c1", 5, 10.5)
    )
    load_core(loaded)
    assert values(load_courier_ledger(loaded).rows, "courier_id", "rate_avg") == [
        ("c1", 5)
    ]
    assert values(
        load_settlement_report(loaded, current_menu_only=False).rows, "restaurant_id"
    ) == [("r1",)]

    stage_rows(
        loaded, catalog.STAGED_DELIVERIES, delivery("o2", "11:40", "c2", 5, 10.5)
    )
    for spec in (
        catalog.DELIVERIES,
        catalog.TIMESTAMPS,
        catalog.DELIVERIES,
        catalog.LEDGER,
        catalog.SALES,
    ):
        load_table(loaded, spec.name)
    assert values(load_courier_ledger(loaded).rows, "courier_id", "orders_count") == [
        ("c1", 1),
        ("c2", 3),
    ]


def test_restaurant_rename_updates_mart_without_scanning_sales(loaded):
    renamed = restaurant("r1", "Omega", {"p1": 250.10, "p2": 1000}, at("2022-05-01"))
    stage_rows(loaded, catalog.STAGED_RESTAURANTS, renamed)
    for file in Path(loaded.root).glob("dds/fct_product_sales/data/**/*.parquet"):
        file.write_bytes(b"corrupted on purpose, so that any read fails")
    load(loaded)
    assert (
        lines(loaded, catalog.SETTLEMENTS)[0]
        == "r1 Omega 2022-03-31 2 3750.30 50.00 185.00 937.58 2762.73"
    )


def test_rejected_rows_are_stored_with_their_reason(loaded):
    # These payloads are deliberately truncated or incomplete.
    stage_rows(loaded, catalog.STAGED_USERS, ("u7", {"name": "Bo"}, INITIAL_TS))
    stage_rows(loaded, catalog.STAGED_COURIERS, ("c7", '{"na'))
    stage_rows(
        loaded,
        catalog.STAGED_RESTAURANTS,
        ("r7", {}, INITIAL_TS),
        restaurant("r8", "Cheap", {"p8": -1}),
    )
    stage_rows(loaded, catalog.STAGED_DELIVERIES, delivery("o7", "12:00", "c1", 45, 0))
    stage_rows(
        loaded, catalog.STAGED_ORDERS, order("o8", "12:00", "r1", {}, day="2021-12-31")
    )
    load_core(loaded)
    rejected = [
        values(loaded.read(catalog.REJECTED_ROWS[spec]), "object_id", "reason")
        for spec in catalog.DIMENSIONS
    ]
    assert rejected == [
        [("c7", "unreadable")],
        [("u7", "missing_user_login")],
        [("r7", "missing_restaurant_name")],
        [("o8", "order_time_out_of_range")],
        [("r8", "negative_price")],
        [("d-o7", "rate_overflows")],
        [("o8", "time_out_of_range")],
    ]


def test_backfill_resumes_after_crash_and_reads_one_month_per_batch(
    warehouse, monkeypatch
):
    stage_initial_batch(warehouse)
    original_merge_activity = backfill.merge_activity
    input_row_counts = []

    def spy_merge_activity(warehouse, batches):
        input_files = [df.inputFiles() for df in batches.values()]
        input_row_counts.append(
            [warehouse.spark.read.parquet(*paths).count() for paths in input_files]
        )
        if len(input_row_counts) == 2:
            raise SimulatedCrash
        return original_merge_activity(warehouse, batches)

    monkeypatch.setattr(backfill, "merge_activity", spy_merge_activity)
    with pytest.raises(SimulatedCrash):
        backfill.backfill(warehouse)
    months = [
        " ".join(map(str, row))
        for row in values(backfill.backfill(Warehouse(warehouse.spark, warehouse.root)))
    ]
    assert months == ["2022-03-01 6 4 4 6750.00", "2022-04-01 6 5 5 6849.99"]
    assert input_row_counts == [[6, 4, 5], [1], [1]]


def test_menu_correction_retracts_sales_of_removed_product(loaded):
    stage_rows(
        loaded, catalog.STAGED_RESTAURANTS, restaurant("r1", "Alpha", {"p1": 250.10})
    )
    load(loaded)
    assert (
        lines(loaded, catalog.SETTLEMENTS)[0]
        == "r1 Alpha 2022-03-31 2 750.30 50.00 35.00 187.58 512.73"
    )
    assert ("o1", "unknown_product") in values(
        loaded.read(catalog.HELD_ITEMS), "order_key", "reason"
    )
    assert values(
        build_constraint_report(loaded, [catalog.SALES]), "max(violating_rows)"
    ) == [(0,)]


def test_rows_are_held_until_late_arriving_dimensions_load(loaded):
    stage_rows(
        loaded,
        catalog.STAGED_ORDERS,
        order("o8", "12:00", "r2", {"p4": 1}, prices={"p4": 40}, user="u2"),
    )
    stage_rows(loaded, catalog.STAGED_DELIVERIES, delivery("o8", "12:00", "c3", 5, 0))
    stage_rows(loaded, catalog.STAGED_EVENTS, make_bonus_event("o8", p4=(0, 0)))
    load_core(loaded)
    versions_before = get_table_versions(loaded)
    load_core(loaded)
    assert get_table_versions(loaded) == versions_before

    stage_rows(
        loaded, catalog.STAGED_USERS, ("u2", {"name": "Bo", "login": "bo"}, INITIAL_TS)
    )
    stage_rows(loaded, catalog.STAGED_COURIERS, ("c3", {"name": "Max"}))
    load_core(loaded)
    assert all(loaded[spec].is_empty for spec in catalog.HELD_ROWS.values())
    assert loaded.read(catalog.SALES).count() == 5

    stage_rows(
        loaded,
        catalog.STAGED_RESTAURANTS,
        restaurant("r2", "Beta", {"p3": 99.99, "p4": 40}, at("2022-04-01")),
    )
    load_core(loaded)
    assert values(loaded.read(catalog.SALES).filter("id > 5"), "total_sum") == [(40,)]


def test_moving_order_to_another_month_leaves_no_stale_rows(loaded, tmp_path):
    export_dir = str(tmp_path / "published")
    export_sales(loaded, export_dir)
    export_marts(loaded, export_dir)
    moved_orders = [
        order(key, "09:00", "r1", {"p1": 1}, day="2022-04-02")
        for key in ("o1", "o2", "o3", "o4")
    ]
    stage_rows(loaded, catalog.STAGED_ORDERS, *moved_orders)
    load(loaded)
    assert lines(loaded, catalog.SETTLEMENTS) == [
        "r1 Alpha 2022-04-02 2 500.20 50.00 35.00 125.05 325.15"
    ]
    assert values(loaded.read(catalog.LEDGER), "courier_id", "settlement_month") == [
        ("c1", 4)
    ]
    export_sales(loaded, export_dir)
    export_marts(loaded, export_dir)
    for mart in catalog.MARTS:
        assert values(loaded.spark.read.parquet(f"{export_dir}/{mart.name}")) == values(
            loaded.read(mart)
        )
    assert len(list_superseded_versions(loaded.spark, export_dir)) == 3
    exported_df = loaded.spark.read.parquet(f"{export_dir}/wide_sales")
    assert values(exported_df, "string(order_month)", "order_key") == [
        ("2022-04-01", "o1"),
        ("2022-04-01", "o2"),
    ]


def test_negative_reward_fails_strict_load_and_is_otherwise_quarantined(loaded):
    settlements_before = lines(loaded, catalog.SETTLEMENTS)
    stage_rows(loaded, catalog.STAGED_EVENTS, make_bonus_event("o5", p1=(9000, 0)))
    load_core(loaded)
    with pytest.raises(ConstraintViolation, match="restaurant_reward_sum"):
        load_settlement_report(loaded, current_menu_only=False, strict=True)
    assert lines(loaded, catalog.SETTLEMENTS) == settlements_before

    quarantine = catalog.REJECTED_MART_ROWS[catalog.SETTLEMENTS]
    load(loaded)
    assert lines(loaded, catalog.SETTLEMENTS) == settlements_before[1:]
    assert values(loaded.read(quarantine), "restaurant_id", "reasons") == [
        ("r1", ["restaurant_reward_sum"])
    ]

    stage_rows(
        loaded,
        catalog.STAGED_DELIVERIES,
        delivery("o5", "08:00", "c2", 5, 0, key="a second one"),
    )
    load(loaded)
    assert lines(loaded, catalog.SETTLEMENTS) == settlements_before
    assert loaded[quarantine].is_empty


def test_randomly_split_incremental_loads_match_full_load(
    strained_warehouse, awkward_folder
):
    warehouse = strained_warehouse
    rng = random.Random(3)
    for feed in catalog.PAYLOAD_FEEDS:
        warehouse[feed].adopt(*InputTables(warehouse.spark, awkward_folder).paths(feed))
    cutoffs = {
        feed: sorted(rng.sample(range(warehouse[feed].last_id), 2))
        for feed in catalog.PAYLOAD_FEEDS
    }
    for until in (
        {feed: cutoffs[feed][0] for feed in cutoffs},
        {feed: cutoffs[feed][1] for feed in cutoffs},
        None,
    ):
        load_core(warehouse, until)
        load_marts(warehouse)

    outputs = {
        "load_products": views.products(warehouse).withColumn(
            "active_to", timestamp_text("active_to")
        ),
        "export_wide_sales": views.wide_sales(warehouse),
        "settlement_report": warehouse.read(catalog.SETTLEMENTS),
        "courier_ledger": warehouse.read(catalog.LEDGER),
        "check_mart_constraints": find_mart_range_violations(warehouse),
    }
    for name, df in outputs.items():
        assert_same_rows(df.collect(), run_named_sql(name, awkward_folder))
    assert values(build_constraint_report(warehouse), "max(violating_rows)") == [(0,)]


def test_amount_overflow_records_rejection_reason_instead_of_raising(spark):
    ledger_df = spark.sql(
        """SELECT 'c1' AS courier_id, 1 AS courier_ref, 'Kim' AS courier_name, 2022 AS settlement_year,
                  3 AS settlement_month, 5 AS rate_avg, 1000000000000 AS courier_tips_sum"""
    )
    assert values(marts.conform_to_mart(ledger_df, catalog.LEDGER), "reasons") == [
        (["missing_courier_tips_sum"],)
    ]


def test_payout_tier_uses_unrounded_mean_rating(spark):
    cases = {
        ("3.999",): ("3.999", 5),
        ("4",): ("4.000", 7),
        ("4.499",): ("4.499", 7),
        ("4", "5"): ("4.500", 8),
        ("4.9", "4.9", "4.899"): ("4.900", 8),
        ("4.9",): ("4.900", 10),
    }
    ddl = "order_id int, courier_id int, settlement_year int, settlement_month int, courier_rate decimal(4,3)"
    rows = [
        (0, courier, 2022, 3, Decimal(rating))
        for courier, ratings in enumerate(cases)
        for rating in ratings
    ]
    payouts_df = marts.compute_order_payouts(
        make_dataframe(spark, ddl, rows).selectExpr("*", "10000.00 AS order_total")
    ).distinct()
    actual = values(payouts_df, "courier_id", "string(rate_avg)", "payout")
    assert actual == [
        (courier, rate_avg, 100 * percent)
        for courier, (rate_avg, percent) in enumerate(cases.values())
    ]
