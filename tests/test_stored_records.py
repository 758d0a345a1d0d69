"""Test the cursor log entries and quarantined source lines that jobs persist alongside their results."""

from ladlehouse.jobs import increments
from ladlehouse.loads.refresh import filter_cursor_log
from ladlehouse.loads.staging import stage_documents
from ladlehouse.sources.recorded import RecordedSources
from ladlehouse.sources.tables import EXPORT_LINES, InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.store import Warehouse
from tests.support import run_named_sql, values, write_tables


def test_each_advanced_cursor_appends_one_log_entry(
    spark, warehouse, sample_folder, monkeypatch
):
    monkeypatch.setattr(increments, "empty_warehouse", lambda _: warehouse)
    increments.advance_core_cursors(spark, sample_folder)

    old_log = values(
        filter_cursor_log(InputTables(spark, sample_folder), catalog.CORE_CURSORS)
    )
    new_log = values(Warehouse(spark, warehouse.root).read(catalog.CORE_CURSORS))
    advanced = [
        row
        for row in run_named_sql("advance_core_cursors", sample_folder)
        if row["logged"]
    ]
    assert (
        advanced
        and new_log[: len(old_log)] == old_log
        and len({entry[0] for entry in new_log}) == len(new_log)
    )
    appended = sorted(
        (name, position) for _, name, position, _ in new_log[len(old_log) :]
    )
    assert appended == sorted(
        (row["cursor_name"], row["new_cursor"]) for row in advanced
    )


def test_rejected_export_lines_are_quarantined_intact_exactly_once(
    spark, warehouse, tmp_path
):
    id_field = '"_id": {"$oid": "u1"}'
    ts_field = '"update_ts": {"$date": "2023-03-14T10:00:00.123Z"}'
    # Synthetic invalid lines, keyed by expected rejection reason.
    rejected = {
        "missing_object_id": f"{{{ts_field}}}",
        "missing_update_ts": f"{{{id_field}}}",
        "unreadable": f"{{{id_field}, ",
    }
    lines = [
        ("users", line) for line in (f"{{{id_field}, {ts_field}}}", *rejected.values())
    ] * 2
    sources = RecordedSources(
        InputTables(spark, write_tables(tmp_path, {EXPORT_LINES: lines}))
    )
    for _ in range(2):
        stage_documents(warehouse, sources, catalog.STAGED_USERS)

    assert values(warehouse.read(catalog.STAGED_USERS), "object_id") == [("u1",)]
    quarantined_df = warehouse.read(catalog.REJECTED_ROWS[catalog.STAGED_USERS])
    assert values(quarantined_df, "reason", "payload") == list(rejected.items())
