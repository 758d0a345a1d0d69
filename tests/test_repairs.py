"""Test replaying repaired payloads into a loaded warehouse against hand-calculated amounts."""

import json

import pytest

from ladlehouse.cli import main
from ladlehouse.loads.refresh import load_core, load_marts
from ladlehouse.loads.repairs import replay_repairs
from ladlehouse.quality.payloads import repair_into
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.state import get_cursor_positions
from ladlehouse.warehouse.store import Warehouse
from tests.scenario import INITIAL_TS, make_bonus_event, delivery, order, restaurant
from tests.support import (
    SimulatedCrash,
    make_dataframe,
    stage_rows,
    values,
    get_table_versions,
)

NATURAL_KEYS = {
    catalog.COURIERS: "courier_id",
    catalog.ORDERS: "order_key",
    catalog.LEDGER: "courier_id",
}


def make_legacy_row(key, payload, *timestamps):
    """Build a synthetic row whose payload fails JSON parsing because it contains a Python None literal."""
    return key, repr({**payload, "note": None}), *timestamps


def stage_legacy_rows(warehouse):
    """Stage test data: o1 is a valid sale, o2 needs three repairs, a repair cancels o3, and o4 is unparseable."""
    stage_rows(
        warehouse,
        catalog.STAGED_USERS,
        ("u1", {"name": "Ann", "login": "ann"}, INITIAL_TS),
        make_legacy_row("u2", {"name": "Bo", "login": "bo"}, INITIAL_TS),
        make_legacy_row("u3", {"name": "Cy"}, INITIAL_TS),
        ("u4", "{'name': 'cut", INITIAL_TS),
    )
    couriers = (
        make_legacy_row("c1", {"name": "Kim"}),
        ("c1", {"name": "Kimberly"}),
        make_legacy_row("c2", {"name": "Lee"}),
    )
    stage_rows(warehouse, catalog.STAGED_COURIERS, *couriers)
    restaurants = restaurant(
        "r1", "Alpha", {"p1": 250.10, "p2": 1000}
    ), make_legacy_row(*restaurant("r2", "Beta", {"p3": 99.99}))
    stage_rows(warehouse, catalog.STAGED_RESTAURANTS, *restaurants)
    stage_rows(
        warehouse,
        catalog.STAGED_ORDERS,
        order("o1", "10:00", "r1", {"p2": 1}),
        order("o2", "11:00", "r2", {"p3": 1}, user="u2"),
        order("o3", "12:00", "r1", {"p1": 1}, day="2022-02-01"),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_ORDERS,
        make_legacy_row(*order("o1", "09:00", "r1", {"p2": 9})),
        make_legacy_row(
            *order("o3", "13:00", "r1", {}, status="CANCELLED", day="2022-02-01")
        ),
        make_legacy_row(*order("o4", "14:00", "r1", {"p2": 2})),
    )
    deliveries = (
        delivery(key, "10:00", courier, 5, 0)
        for key, courier in (("o1", "c1"), ("o2", "c2"), ("o3", "c1"))
    )
    stage_rows(
        warehouse,
        catalog.STAGED_DELIVERIES,
        *deliveries,
        make_legacy_row(*delivery("o4", "14:00", "c2", 5, 0)),
    )
    events = (
        make_bonus_event("o1", p2=(0, 0)),
        make_bonus_event("o2", p3=(0, 0)),
        make_bonus_event("o3", p1=(0, 0)),
        make_bonus_event("o4", p2=(0, 0)),
    )
    stage_rows(warehouse, catalog.STAGED_EVENTS, *events)


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    """Return a warehouse whose repair replay crashed and was retried, along with its pre-replay state."""
    root = str(tmp_path_factory.mktemp("repairs") / "a b+c")
    warehouse = Warehouse(spark, root)
    stage_legacy_rows(warehouse)
    load_core(warehouse)
    load_marts(warehouse)
    before = {
        spec: dict(values(warehouse.read(spec), "id", key))
        for spec, key in NATURAL_KEYS.items()
    }
    before["cursors"] = get_cursor_positions(warehouse.read(catalog.CORE_CURSORS))
    before["order_folders"] = warehouse[catalog.STAGED_ORDERS].paths()

    def crash_on_write(spec):
        if spec is catalog.RESTAURANTS:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        replay_repairs(Warehouse(spark, root, crash_on_write))
    main(["repair", root])
    return Warehouse(spark, root), before


def test_repaired_rows_have_same_precedence_as_originally_valid_rows(spark, replayed):
    warehouse, _ = replayed
    settlements_df, ledger_df = (
        spark.read.parquet(f"{warehouse.root}/published/{mart.name}")
        for mart in catalog.MARTS
    )
    assert values(
        settlements_df,
        "restaurant_name",
        "orders_count",
        "string(restaurant_reward_sum)",
    ) == [
        ("Alpha", 2, "2250.00"),
        ("Beta", 1, "74.99"),
    ]
    assert values(
        ledger_df, "courier_name", "settlement_month", "string(courier_reward_sum)"
    ) == [
        ("Kim", 3, "200.00"),
        ("Lee", 3, "400.00"),
    ]


def test_replay_preserves_surrogate_keys_and_cursors(replayed):
    warehouse, before = replayed
    assert (
        get_cursor_positions(warehouse.read(catalog.CORE_CURSORS)) == before["cursors"]
    )
    preserved = [
        before[spec].items() & set(values(warehouse.read(spec), "id", key))
        for spec, key in NATURAL_KEYS.items()
    ]
    assert [sorted(key for _, key in rows) for rows in preserved] == [
        ["c1"],
        ["o1", "o3"],
        ["c1"],
    ]


def test_replay_rewrites_only_staging_folders_with_repaired_rows(replayed):
    warehouse, before = replayed
    staged_rows = values(warehouse.read(catalog.STAGED_ORDERS), "id", "object_value")
    assert [
        (row_id, "note" in json.loads(payload)) for row_id, payload in staged_rows
    ] == [(n, n > 3) for n in range(1, 7)]
    assert [
        path in warehouse[catalog.STAGED_ORDERS].paths()
        for path in before["order_folders"]
    ] == [True, False]


def test_invalid_rows_remain_quarantined_without_duplicates(replayed):
    warehouse, _ = replayed
    rejected_rows = values(
        warehouse.read(catalog.REJECTED_ROWS[catalog.USERS]), "object_id", "reason"
    )
    assert rejected_rows == [("u3", "missing_user_login"), ("u4", "unreadable")]
    assert all(
        warehouse[catalog.REJECTED_ROWS[spec]].is_empty
        for spec in {*catalog.DIMENSIONS} - {catalog.USERS}
    )


def test_replay_is_idempotent(replayed):
    warehouse, _ = replayed
    versions_before = get_table_versions(warehouse)
    replay_repairs(warehouse)
    load_marts(warehouse)
    assert get_table_versions(warehouse) == versions_before


def test_repair_preserves_staging_ids_and_quarantines_malformed_rows(spark, warehouse):
    feed = catalog.STAGED_COURIERS
    rows = [
        (3, "c1", '{"name": "None"}'),
        (5, "c2", "{'name': \"O'Hara\", 'new': True}"),
        (8, "c3", "{'name': 'cut"),
    ]
    repair_into(warehouse, feed, make_dataframe(spark, feed.ddl, rows))
    reopened = Warehouse(spark, warehouse.root)
    assert [
        (row_id, key, json.loads(payload))
        for row_id, key, payload in values(reopened.read(feed))
    ] == [
        (3, "c1", {"name": "None"}),
        (5, "c2", {"name": "O'Hara", "new": True}),
    ]
    rejected_df = reopened.read(catalog.REJECTED_ROWS[feed])
    assert values(rejected_df, "staging_id", "reason", "payload") == [
        (8, "broken", "{'name': 'cut")
    ]
