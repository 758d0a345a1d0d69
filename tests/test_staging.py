"""Test staging from recorded sources and the end-to-end warehouse refresh."""

import ast
import json
from contextlib import suppress

import pytest

from ladlehouse.jobs.refresh import refresh_next_increment, refresh_warehouse
from ladlehouse.jobs.setup import build_warehouse_at_staging_cursors
from ladlehouse.loads.refresh import create_layers, refresh
from ladlehouse.loads.staging import stage_all, stage_couriers
from ladlehouse.operators.constraints import ConstraintViolation
from ladlehouse.plans.repairs import repair
from ladlehouse.sources.recorded import RecordedSources
from ladlehouse.sources.tables import (
    EXPORT_LINES,
    ORDER_DOCUMENTS,
    RESPONSES,
    InputTables,
)
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.store import Warehouse
from ladlehouse.warehouse.summary import summarize
from tests.awkward import generate_edge_case_tables
from tests.expected import build_cursor_filters
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    run_named_sql,
    values,
    get_table_versions,
    write_tables,
)

INPUT_ROWS = generate_edge_case_tables()
STATEMENTS = {
    catalog.STAGED_USERS: "stage_user_documents",
    catalog.STAGED_RESTAURANTS: "stage_restaurant_documents",
    catalog.STAGED_ORDERS: "stage_order_documents",
    catalog.STAGED_COURIERS: "stage_courier_pages",
    catalog.STAGED_DELIVERIES: "stage_delivery_pages",
}


@pytest.fixture(scope="module")
def sources(spark, awkward_folder):
    return RecordedSources(InputTables(spark, awkward_folder))


@pytest.fixture(scope="module")
def refreshed(spark, sources):
    """Return a warehouse refreshed again after every feed crashed between writing rows and logging its cursor."""

    def crash_on_write(spec):
        if spec in catalog.FEEDS:
            raise SimulatedCrash

    root = build_warehouse_at_staging_cursors(sources.tables, *catalog.FEEDS).root
    with pytest.raises(SimulatedCrash):
        refresh(crashed_warehouse := Warehouse(spark, root, crash_on_write), sources)
    assert all(crashed_warehouse[spec].is_empty for spec in catalog.CORE)
    refresh(warehouse := Warehouse(spark, root), sources)
    return warehouse


def get_appended_rows(warehouse, feed):
    return (
        warehouse.read(feed)
        .filter(f"id > {max(row[0] for row in INPUT_ROWS[feed])}")
        .collect()
    )


def parse_leniently(text):
    with suppress(ValueError):
        return json.loads(text)
    with suppress(ValueError, SyntaxError):
        return ast.literal_eval(text)
    return None


def unwrap_extended_json(value):
    if isinstance(value, list):
        return [unwrap_extended_json(entry) for entry in value]
    if not isinstance(value, dict):
        return value
    if value.keys() == {"$oid"}:
        return value["$oid"]
    return (
        value["$date"].removesuffix("Z")
        if "$date" in value
        else {key: unwrap_extended_json(value[key]) for key in value}
    )


@pytest.mark.parametrize(
    "feed", [catalog.STAGED_USERS, catalog.STAGED_RESTAURANTS], ids=str
)
def test_exported_documents_are_staged_intact_and_deduplicated_by_max_line(
    refreshed, feed
):
    expected = {}
    for collection, line in sorted(INPUT_ROWS[EXPORT_LINES]):
        document = unwrap_extended_json(parse_leniently(line))
        is_parseable = isinstance(document, dict) and (
            line.startswith('{"') or not _has_json_keywords(document)
        )
        if (
            feed.name.endswith(collection)
            and is_parseable
            and isinstance(document.get("update_ts"), str)
        ):
            expected[str(document.get("_id")), document["update_ts"]] = document
    for row in get_appended_rows(refreshed, feed):
        assert (
            json.loads(row.object_value)
            == expected[row.object_id, row.update_ts.isoformat(timespec="milliseconds")]
        )


def _has_json_keywords(document):
    return any(keyword in json.dumps(document) for keyword in ("null", "true", "false"))


def test_typed_orders_are_staged_intact(refreshed):
    source_by_id = {row[0]: row for row in INPUT_ROWS[ORDER_DOCUMENTS]}
    for row in get_appended_rows(refreshed, catalog.STAGED_ORDERS):
        key, user, restaurant, status, (item, blank_item), update_ts = source_by_id[
            row.object_id
        ]
        price_field = {"price": item["price"]} if item["price"] in (250.1, 1e7) else {}
        assert json.loads(row.object_value) == {
            "_id": key,
            **({"user": user} if user else {}),
            "restaurant": restaurant,
            "final_status": status,
            "order_items": [
                {"id": item["id"], "quantity": 1, **price_field},
                blank_item,
            ],
            "update_ts": update_ts.isoformat(timespec="microseconds"),
        }


@pytest.mark.parametrize(
    "feed", [catalog.STAGED_COURIERS, catalog.STAGED_DELIVERIES], ids=str
)
def test_polled_records_are_staged_intact_and_incomplete_polls_are_reported(
    refreshed, feed
):
    pages = [
        parse_leniently(body)
        for _, _, _, _, status, body, _ in INPUT_ROWS[RESPONSES]
        if status == 200
    ]
    records = [record for page in pages if isinstance(page, list) for record in page]
    assert all(
        json.loads(row.object_value) in records
        for row in get_appended_rows(refreshed, feed)
    )
    incomplete_polls_df = refreshed.read(catalog.REJECTED_ROWS[feed]).filter(
        "reason = 'incomplete_poll'"
    )
    assert values(incomplete_polls_df, "get_json_object(payload, '$.poll_id')") == [
        ("2",),
        ("3",),
        ("4",),
    ]


def test_core_and_marts_include_newly_staged_rows(refreshed, tmp_path):
    folder = write_tables(
        tmp_path, {feed: values(refreshed.read(feed)) for feed in catalog.FEEDS}
    )
    summary = summarize(refreshed, (*catalog.CORE, *catalog.MARTS)).collect()
    assert_same_rows(summary, run_named_sql("refresh_restart_after_stop", folder))


def test_incremental_refresh_applies_only_the_delta(spark, refreshed, awkward_folder):
    cursor_filters = build_cursor_filters(
        awkward_folder, bonussystem_events=catalog.STAGED_EVENTS
    )
    before = {
        row["table_name"]: row
        for row in run_named_sql(
            "refresh_restart_after_stop", awkward_folder, cursor_filters
        )
    }
    after_df = summarize(refreshed, (*catalog.CORE, *catalog.MARTS))
    expected = [
        (
            name,
            row_count - before[name]["row_count"],
            None if amount is None else amount - before[name]["amount"],
        )
        for name, row_count, amount in values(
            after_df, "table_name", "row_count", "amount"
        )
    ]
    changes_df = refresh_next_increment(spark, awkward_folder)
    assert (
        values(changes_df, "table_name", "inserted - deleted", "amount_change")
        == expected
    )


def test_refresh_is_idempotent(refreshed, sources):
    versions_before = get_table_versions(refreshed)
    refresh(refreshed, sources)
    assert get_table_versions(refreshed) == versions_before


def test_refresh_job_summary_matches_refreshed_warehouse(
    spark, refreshed, awkward_folder
):
    expected_df = summarize(
        refreshed, (*catalog.FEEDS, *catalog.CORE, *catalog.MARTS)
    ).drop("distinct_ids")
    assert values(refresh_warehouse(spark, awkward_folder)) == values(expected_df)


def make_poll_responses(spark, folder, bodies_by_offset):
    """Build sources with one complete synthetic courier poll from the response body at each offset."""
    pages = enumerate({**bodies_by_offset, max(bodies_by_offset) + 50: "[]"}.items())
    rows = [
        (response_id, 1, "couriers", offset, 200, body, at("2023-03-14"))
        for response_id, (offset, body) in pages
    ]
    folder.mkdir()
    return RecordedSources(InputTables(spark, write_tables(folder, {RESPONSES: rows})))


def test_records_missing_from_short_page_are_staged_later_exactly_once(
    warehouse, tmp_path
):
    def make_page(offset, size):
        return json.dumps(
            [{"_id": str(position)} for position in range(offset, offset + size)]
        )

    first_poll = make_poll_responses(
        warehouse.spark,
        tmp_path / "first",
        {0: make_page(0, 10), 50: make_page(50, 10)},
    )
    assert stage_couriers(warehouse, first_poll).cursor == 20
    second_poll = make_poll_responses(
        warehouse.spark, tmp_path / "second", {20: make_page(20, 50)}
    )
    staged = stage_couriers(warehouse, second_poll)
    assert values(staged.rows, "int(object_id)") == [
        (position,) for position in (*range(20, 50), *range(60, 70))
    ]
    assert stage_couriers(warehouse, second_poll).rows.isEmpty()


def test_polled_records_preserve_numeric_literals_not_representable_as_double(
    warehouse, tmp_path
):
    record = (
        '{"_id":"c1","big":1e400,"long":[1.234567890049999999e8],"note":"size: 1e5"}'
    )
    staged = stage_couriers(
        warehouse,
        make_poll_responses(warehouse.spark, tmp_path / "poll", {0: f"[{record}]"}),
    )
    assert values(staged.rows, "object_value") == [(record,)]


def test_empty_sources_stage_nothing(warehouse, empty_folder):
    staged = stage_all(
        warehouse, RecordedSources(InputTables(warehouse.spark, empty_folder))
    )
    assert {result.cursor for result in staged.values()} == {0}
    assert not any(get_table_versions(warehouse).values())


def test_repair_preserves_payload_content(spark, sources):
    repaired = (
        repair(sources.tables.read(catalog.STAGED_ORDERS))
        .filter("text_form != 'broken'")
        .collect()
    )
    assert {row.text_form for row in repaired} == {"json", "quoted", "literal"}
    assert all(
        json.loads(row.json_text) == parse_leniently(row.object_value)
        for row in repaired
    )


def test_create_layers_rejects_schema_mismatch_and_preserves_existing_data(
    warehouse, tmp_path
):
    input_tables = InputTables(
        warehouse.spark, write_tables(tmp_path, {catalog.STAGED_ACCOUNTS: [(1, "u1")]})
    )
    create_layers(warehouse, input_tables)
    create_layers(warehouse, input_tables)
    (tmp_path / "bonussystem_ranks.parquet").write_bytes(
        (tmp_path / "cut_param.parquet").read_bytes()
    )
    with pytest.raises(ConstraintViolation, match="bonussystem_ranks"):
        create_layers(warehouse, input_tables)
    assert values(warehouse.read(catalog.STAGED_ACCOUNTS)) == [(1, "u1")]
