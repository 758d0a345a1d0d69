"""Test the broadcast, shuffle and write behavior of jobs. All test data is synthetic."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ladlehouse.loads import dimensions
from ladlehouse.loads.marts import load_courier_ledger
from ladlehouse.loads.refresh import load_core, load_sales_inputs
from ladlehouse.loads.sales import load_product_sales
from ladlehouse.operators.lookups import bloom_prefilter, with_ids, without_ids
from ladlehouse.plans import documents
from ladlehouse.quality.reconcile import reconcile_order_items
from ladlehouse.reports.restaurants import settlement_rollup
from ladlehouse.session import apply_required_settings, repartition_for_parallelism
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import ID, TableSpec
from ladlehouse.warehouse.store import Warehouse
from ladlehouse.warehouse.summary import summarize
from ladlehouse.warehouse.table import StaleRows, Table
from tests.scenario import INITIAL_TS, make_bonus_event, delivery, order, restaurant
from tests.support import stage_rows, values


def make_session_with_broadcast_threshold(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    apply_required_settings(session)
    return session


def get_operator_input_columns(operator, df):
    """Return the input column names of each `operator` node in the physical plan of `df`."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(rf"\d\) {operator}\nInput (.*)", plan)
    ]


def make_staging_rows(session, *id_range, payload="sha2(string(id), 256)"):
    columns = (
        "string(id) AS object_id",
        f"{payload} AS object_value",
        "TIMESTAMP_NTZ '2023-01-01' AS update_ts",
    )
    return session.range(*id_range, numPartitions=1).selectExpr("id", *columns)


@pytest.fixture(scope="module")
def feed_file(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed") / "rows"
    make_staging_rows(spark, 2000).write.parquet(str(folder))
    return next(folder.glob("*.parquet"))


def record_shuffles(session, monkeypatch):
    """Patch Parquet writes and checkpoints, and return a list that records the columns of each planned shuffle."""
    dataframe_class = type(session.range(0))
    shuffles = []
    original_checkpoint = dataframe_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        shuffles.extend(get_operator_input_columns("Exchange", df))
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        shuffles.extend(get_operator_input_columns("Exchange", writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffles


def test_parsing_does_not_shrink_size_estimate_below_broadcast_threshold(
    spark, feed_file
):
    session = make_session_with_broadcast_threshold(
        spark, feed_file.stat().st_size // 2
    )
    parsed_df = documents.deliveries(session.read.parquet(str(feed_file))).select(
        "order_key", "courier_id", "rate"
    )
    orders_df = session.range(10**9).selectExpr("string(id) AS order_key")
    assert (
        get_operator_input_columns(
            "BroadcastExchange", orders_df.join(parsed_df, "order_key", "left")
        )
        == []
    )


@pytest.mark.parametrize(("room", "broadcasts"), [(1.5, 0), (3, 1)])
def test_table_is_not_broadcast_when_only_compressed_size_fits_threshold(
    spark, feed_file, room, broadcasts
):
    session = make_session_with_broadcast_threshold(
        spark, int(feed_file.stat().st_size * room)
    )
    joined_df = session.range(10**9).join(session.read.parquet(str(feed_file)), "id")
    assert len(get_operator_input_columns("BroadcastExchange", joined_df)) == broadcasts


def test_item_reconciliation_does_not_broadcast_order_level_data(spark, awkward_folder):
    broadcasts = get_operator_input_columns(
        "BroadcastExchange", reconcile_order_items(spark, awkward_folder)
    )
    assert broadcasts and not any("order_key" in columns for columns in broadcasts)


def test_settlement_rollup_does_not_broadcast_order_level_data(spark, awkward_folder):
    broadcasts = get_operator_input_columns(
        "BroadcastExchange", settlement_rollup(spark, awkward_folder)
    )
    assert broadcasts and not any("order_key" in columns for columns in broadcasts)


def test_stored_payloads_are_compressed(warehouse):
    warehouse[catalog.STAGED_ORDERS].append(make_staging_rows(warehouse.spark, 2000))
    (data_file,) = warehouse.read(catalog.STAGED_ORDERS).inputFiles()
    payload_metadata = pq.ParquetFile(data_file).metadata.row_group(0).column(2)
    assert (
        payload_metadata.total_compressed_size
        < 0.6 * payload_metadata.total_uncompressed_size
    )


def test_interleaved_batches_are_written_once_without_shuffling_payloads(
    strained_warehouse, monkeypatch
):
    session = strained_warehouse.spark
    table = strained_warehouse[catalog.STAGED_ORDERS]
    shuffles = record_shuffles(session, monkeypatch)
    for first_id in (0, 1):
        table.land(make_staging_rows(session, first_id, 10, 2), first_id)
    assert shuffles == [{"id"}, {"id"}] and table.unused_paths() == []

    assert table.land(make_staging_rows(session, 8, 12), 8).count() == 4
    assert values(table.read(), "id") == [(row_id,) for row_id in range(12)]


def test_bloom_filter_is_selective_for_sparse_keys_and_has_no_false_negatives_when_saturated(
    spark, tmp_path
):
    session = make_session_with_broadcast_threshold(spark, "2k")
    table = Table(session, str(tmp_path), catalog.STAGED_ORDERS)
    table.append(make_staging_rows(session, 5000))
    candidate_ids = {
        row.id
        for row in table.read_candidates(
            make_staging_rows(session, 0, 5000, 50).select("object_id")
        ).collect()
    }
    assert set(range(0, 5000, 50)) <= candidate_ids and len(candidate_ids) < 150

    int_keys_df = session.range(5000).selectExpr("int(id) AS id")
    assert bloom_prefilter(table.read(), int_keys_df).count() == 5000


@pytest.mark.parametrize("limit", ["1k", "-1"])
def test_id_filters_are_exact_with_and_without_broadcast(spark, limit):
    session = make_session_with_broadcast_threshold(spark, limit)
    df, ids_df = (
        session.range(-129, 130, step).selectExpr("nullif(id, 3) AS id")
        for step in (1, 3)
    )
    assert values(with_ids(df, ids_df, 7)) == [
        (n,) for n in range(-129, 130, 3) if n != 3
    ]
    assert values(without_ids(df, ids_df, 7)) == [
        (None,),
        *((n,) for n in range(-129, 130) if n % 3),
    ]


def test_bulk_replace_does_not_shuffle_retained_rows(spark, tmp_path, monkeypatch):
    session = make_session_with_broadcast_threshold(spark, "1k")
    session.conf.set("spark.ladlehouse.blockRows", 1000)
    table = Table(
        session,
        str(tmp_path),
        TableSpec("test", "codes", dict(id=ID, code=ID), key=("code",)),
    )
    table.append(session.range(1000).selectExpr("id", "id AS code"))
    shuffles = record_shuffles(session, monkeypatch)
    table.replace(StaleRows(session.range(0, 1000, 2), 500, [0]), table.no_rows())
    assert values(table.read(), "code") == [(code,) for code in range(1, 1000, 2)]
    assert not any("code" in columns for columns in shuffles)


def stage_orders(warehouse, keys):
    stage_rows(
        warehouse,
        catalog.STAGED_USERS,
        ("u1", {"name": "Ann", "login": "ann"}, INITIAL_TS),
    )
    stage_rows(
        warehouse, catalog.STAGED_RESTAURANTS, restaurant("r1", "Alpha", {"p1": 1})
    )
    unknown_user_order = order("stranger", "10:00", "r1", {"p1": 1}, user="u9")
    stage_rows(
        warehouse,
        catalog.STAGED_ORDERS,
        unknown_user_order,
        *(order(key, "10:00", "r1", {"p1": 1}) for key in keys),
    )


def count_order_load_item_shuffles(warehouse, monkeypatch):
    for load in (
        dimensions.load_users,
        dimensions.load_restaurants,
        dimensions.load_timestamps,
    ):
        load(warehouse)
    shuffles = record_shuffles(warehouse.spark, monkeypatch)
    dimensions.load_orders(warehouse)
    assert values(
        warehouse.read(catalog.ORDERS), "order_key", "user_id", "size(items)"
    ) == [("o1", 1, 1)]
    assert values(warehouse.read(catalog.HELD_ROWS[catalog.ORDERS]), "order_key") == [
        ("stranger",)
    ]
    return sum("items" in columns for columns in shuffles)


def test_dimension_lookups_do_not_shuffle_order_items(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(
        make_session_with_broadcast_threshold(spark, 100), str(tmp_path)
    )
    stage_orders(warehouse, ["o1"])
    assert count_order_load_item_shuffles(warehouse, monkeypatch) == 1


def test_releasing_held_orders_adds_no_item_shuffle(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(
        make_session_with_broadcast_threshold(spark, 100), str(tmp_path)
    )
    stage_orders(warehouse, ["o1"])
    assert dimensions.load_orders(warehouse).inserted == 0
    assert count_order_load_item_shuffles(warehouse, monkeypatch) == 1


def test_correction_does_not_shuffle_stored_payloads(spark, tmp_path, monkeypatch):
    session = make_session_with_broadcast_threshold(spark, "1k")
    table = Table(session, str(tmp_path), catalog.STAGED_ORDERS)
    table.append(make_staging_rows(session, 2000))
    shuffles = record_shuffles(session, monkeypatch)
    table.correct(
        make_staging_rows(session, 2000, payload="'{}'").filter("id % 100 = 0")
    )
    assert values(table.read(), "count(*)", "count_if(object_value = '{}')") == [
        (2000, 20)
    ]
    assert not any("object_value" in columns for columns in shuffles)


def test_scan_with_sufficient_parallelism_is_not_repartitioned(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism // 2 + 1
    spark.range(1000, numPartitions=num_partitions).write.parquet(
        str(tmp_path / "rows")
    )
    assert (
        get_operator_input_columns(
            "Exchange",
            repartition_for_parallelism(spark.read.parquet(str(tmp_path / "rows"))),
        )
        == []
    )


def test_distinct_id_count_is_exact_without_shuffling_ids(warehouse):
    spec = TableSpec("test", "log", dict(id=ID))
    for start, end in ((-70, 70), (60, 200)):
        warehouse[spec].append(
            warehouse.spark.range(start, end).selectExpr("nullif(id, 5) AS id")
        )
    summary_df = summarize(warehouse, [spec])
    assert values(summary_df, "row_count", "distinct_ids", "amount") == [
        (279, 269, None)
    ]
    assert not any(
        "id" in columns
        for columns in get_operator_input_columns("Exchange", summary_df)
    )


@pytest.fixture(scope="module")
def rerated(spark, tmp_path_factory):
    """Record the reads and shuffles of the fact and ledger loads after 2 of 60 deliveries get a new rating."""
    warehouse = Warehouse(
        make_session_with_broadcast_threshold(spark, 500),
        str(tmp_path_factory.mktemp("rerated")),
    )
    keys = [f"o{number}" for number in range(60)]
    stage_orders(warehouse, keys)
    stage_rows(warehouse, catalog.STAGED_COURIERS, ("c1", {"name": "Kim"}))
    stage_rows(
        warehouse,
        catalog.STAGED_DELIVERIES,
        *(delivery(key, "11:00", "c1", 5, 0) for key in keys),
    )
    stage_rows(
        warehouse,
        catalog.STAGED_EVENTS,
        *(make_bonus_event(key, p1=(0, 0)) for key in keys),
    )
    load_core(warehouse)
    load_courier_ledger(warehouse)
    stage_rows(
        warehouse,
        catalog.STAGED_DELIVERIES,
        *(delivery(key, "12:00", "c1", 2, 0) for key in keys[::30]),
    )
    load_sales_inputs(warehouse)
    original_read_candidates = Table.read_candidates

    def profile_load(load):
        candidate_counts = {}

        def read_candidates_spy(table, keys_df):
            candidates_df = original_read_candidates(table, keys_df)
            candidate_counts[table.spec] = candidates_df.count()
            return candidates_df

        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(Table, "read_candidates", read_candidates_spy)
            shuffles = record_shuffles(warehouse.spark, monkeypatch)
            return SimpleNamespace(
                changes=load(warehouse), candidates=candidate_counts, shuffles=shuffles
            )

    return SimpleNamespace(
        facts=profile_load(load_product_sales), ledger=profile_load(load_courier_ledger)
    )


def test_reload_reads_only_rows_of_affected_orders(rerated):
    tables = (catalog.ORDERS, catalog.DELIVERIES, catalog.BONUS_LINES, catalog.SALES)
    assert rerated.facts.candidates == dict.fromkeys(tables, 2)
    assert values(rerated.ledger.changes.rows, "orders_count", "string(rate_avg)") == [
        (60, "4.900")
    ]


def test_reload_shuffles_order_items_once(rerated):
    assert sum("items" in columns for columns in rerated.facts.shuffles) == 1


def test_ledger_reads_only_changed_deliveries_to_find_affected_couriers(rerated):
    assert rerated.ledger.candidates == {catalog.DELIVERIES: 2}
