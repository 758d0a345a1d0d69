"""Test that replaying an applied but uncommitted micro-batch after a restart is idempotent."""

import pytest
from pyspark.errors import StreamingQueryException

from ladlehouse.functions.times import timestamp_text
from ladlehouse.loads.refresh import load_marts
from ladlehouse.sources.tables import InputTables
from ladlehouse.streaming import queries
from ladlehouse.streaming.replay import run_available_now, read_landing_stream
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.store import Warehouse
from tests.scenario import INITIAL_TS, order, stage_initial_batch
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_dataframe,
    stage_rows,
    run_named_sql,
    values,
)

STREAMS = {
    "stream_stage_bonus_events": (
        queries.land_events,
        catalog.STAGED_EVENTS,
        catalog.STAGED_EVENTS,
    ),
    "stream_stage_deliveries": (
        queries.land_deliveries,
        catalog.STAGED_DELIVERIES,
        catalog.STAGED_DELIVERIES,
    ),
    "stream_user_history": (
        queries.maintain_users,
        catalog.STAGED_USERS,
        catalog.USERS,
    ),
    "stream_bonus_windows": (
        queries.monitor_events,
        catalog.STAGED_EVENTS,
        queries.BONUS_WINDOWS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_micro_batch_replay_is_idempotent(spark, awkward_folder, tmp_path, name):
    query, feed, target = STREAMS[name]
    feed_df = InputTables(spark, awkward_folder).read(feed)
    landing_dir = f"{tmp_path}/landing"
    root = f"{tmp_path}/warehouse"

    def run_stream(on_write=None):
        warehouse = Warehouse(spark, root, on_write)
        run_available_now(
            query(warehouse, read_landing_stream(spark, feed, landing_dir)),
            f"{tmp_path}/progress",
        )
        return warehouse[target]

    def crash_on_write(spec):
        if spec is target:
            raise SimulatedCrash

    feed_df.filter("id > 150").write.parquet(f"{landing_dir}/early")
    run_stream()
    feed_df.filter("id <= 150").write.parquet(f"{landing_dir}/late")
    with pytest.raises(StreamingQueryException):
        run_stream(crash_on_write)
    before_replay = Warehouse(spark, root)[target].manifest
    table = run_stream()

    assert table.manifest == before_replay
    formatted_cols = (
        {"active_to": timestamp_text("active_to")} if target is catalog.USERS else {}
    )
    assert_same_rows(
        table.read().withColumns(formatted_cols).collect(),
        run_named_sql(name, awkward_folder),
    )


def test_sales_replay_is_idempotent_and_late_arriving_user_resolves_pending_order(
    spark, warehouse, tmp_path
):
    root = f"{tmp_path}/streamed"
    landing_dir = f"{tmp_path}/landing"
    stage_initial_batch(warehouse)
    stage_rows(
        warehouse,
        catalog.STAGED_ORDERS,
        order("o3", "23:50", "r2", {"p3": 2}, user="u2"),
    )
    for feed in catalog.PAYLOAD_FEEDS:
        warehouse.read(feed).write.parquet(f"{landing_dir}/{feed.name}/day")

    def run_stream(crash=False):
        def after_batch(stream_warehouse):
            load_marts(stream_warehouse)
            if crash:
                raise SimulatedCrash

        streams = {
            feed: read_landing_stream(spark, feed, f"{landing_dir}/{feed.name}")
            for feed in catalog.PAYLOAD_FEEDS
        }
        run_available_now(
            queries.maintain_sales(Warehouse(spark, root), streams, then=after_batch),
            f"{tmp_path}/progress",
        )

    def snapshot_tables():
        reopened = Warehouse(spark, root)
        return {
            spec: values(reopened.read(spec))
            for spec in (*catalog.LAYER_TABLES, catalog.BONUS_LINES)
        }

    with pytest.raises(StreamingQueryException):
        run_stream(crash=True)
    before_replay = snapshot_tables()
    run_stream()
    assert snapshot_tables() == before_replay
    assert before_replay[catalog.STAGED_ORDERS] == values(
        warehouse.read(catalog.STAGED_ORDERS)
    )

    late_user_df = make_dataframe(
        spark,
        catalog.STAGED_USERS.ddl,
        [(2, "u2", '{"name": "Bo", "login": "bo"}', INITIAL_TS)],
    )
    late_user_df.write.parquet(f"{landing_dir}/{catalog.STAGED_USERS.name}/night")
    run_stream()
    settlements = values(
        Warehouse(spark, root).read(catalog.SETTLEMENTS),
        "restaurant_id",
        "string(orders_total_sum)",
    )
    assert settlements == [("r1", "3750.30"), ("r2", "199.98")]
