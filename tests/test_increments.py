"""Tests that incremental loads read only affected rows and that numbers parse without precision loss."""

from decimal import Decimal

from ladlehouse.loads.refresh import load_core
from ladlehouse.plans import documents
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.table import Table
from tests.scenario import INITIAL_TS, make_bonus_event, delivery, order, restaurant
from tests.support import make_dataframe, stage_rows


def test_incremental_load_reads_only_recent_rows_despite_older_held_rows(
    strained_warehouse, monkeypatch
):
    warehouse = strained_warehouse
    times = {f"o{n:04}": f"{n // 60:02}:{n % 60:02}" for n in range(450)}
    stage_rows(
        warehouse,
        catalog.STAGED_USERS,
        ("u1", {"name": "Ann", "login": "ann"}, INITIAL_TS),
    )
    stage_rows(warehouse, catalog.STAGED_COURIERS, ("c1", {"name": "Kim"}))
    stage_rows(
        warehouse, catalog.STAGED_RESTAURANTS, restaurant("r1", "Alpha", {"p1": 1})
    )
    orders = [
        order(key, time, "r1", {"p1": 1}, user="u1" if key[-2:] != "07" else "u9")
        for key, time in times.items()
    ]
    deliveries = [
        delivery(key, time, "c1" if key[-2:] != "08" else "c9", 5, 0)
        for key, time in times.items()
    ]
    stage_rows(warehouse, catalog.STAGED_ORDERS, *orders)
    stage_rows(warehouse, catalog.STAGED_DELIVERIES, *deliveries)
    stage_rows(
        warehouse,
        catalog.STAGED_EVENTS,
        *(make_bonus_event(key, p1=(0, 0)) for key in times),
    )
    load_core(warehouse)

    original_read = Table.read
    original_read_near = Table.read_near
    read_specs = []
    pruned_reads = []

    def spy_read(table, blocks=None):
        read_specs.extend([table.spec] if blocks is None else [])
        return original_read(table, blocks)

    def spy_read_near(table, keys):
        df = original_read_near(table, keys)
        pruned_reads.append((table.spec, df.count()))
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    monkeypatch.setattr(Table, "read_near", spy_read_near)
    recent_orders = [
        order(f"o{n:04}", "09:00", "r1", {"p1": 2}, day="2022-04-01")
        for n in range(420, 470)
    ]
    stage_rows(warehouse, catalog.STAGED_ORDERS, *recent_orders)
    assert load_core(warehouse)[-1].updated == 30

    # The order load reads the 30 orders that already exist; the fact load then reads all 50.
    expected = {
        catalog.ORDERS: [30, 50],
        catalog.DELIVERIES: [30],
        catalog.BONUS_LINES: [30],
        catalog.SALES: [30],
    }
    for spec, counts in expected.items():
        assert [
            count for table, count in pruned_reads if table is spec
        ] == counts and read_specs.count(spec) == len(counts)
    assert not set(read_specs) & set(catalog.HELD_ROWS.values())


def test_high_precision_scientific_notation_parses_identically_quoted_and_unquoted(
    spark,
):
    literal = "1.234567890049999999e8"
    items = f"""[{{"id": 1e3, "quantity": 1e0, "price": {literal}}}, {{'id': 'a: 1e3', 'price': '{literal}'}}]"""
    payload = f'{{"order_items": {items}, "rate": {literal}}}'
    staged_df = make_dataframe(
        spark, catalog.STAGED_ORDERS.ddl, [(1, "o1", payload, INITIAL_TS)]
    )
    expected = Decimal("123456789.0049999999")
    assert documents.orders(staged_df).first()["items"] == [
        (None, None, expected),
        ("a: 1e3", None, expected),
    ]
    assert documents.deliveries(staged_df).first().rate == expected
