"""Offline tests for the live source connectors. All URLs, credentials and responses are fake."""

import json
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

import pytest

from ladlehouse.loads.staging import stage
from ladlehouse.sources.http import PagedService, PollFailed, poll
from ladlehouse.sources.live import Database, DocumentExport, DocumentStore, LiveSources
from ladlehouse.warehouse import catalog
from tests.support import at, values

HEADERS = {"X-API-KEY": "made-up"}


@dataclass
class FakeService:
    """Fake HTTP transport that paginates `records`. Each URL first fails once per entry in `mishaps`."""

    records: list
    mishaps: tuple = ()
    attempts: dict = field(default_factory=dict)

    def __call__(self, url, headers, timeout):
        if headers != HEADERS:
            return 401, "[]"
        attempt = self.attempts[url] = self.attempts.get(url, -1) + 1
        if attempt < len(self.mishaps):
            if self.mishaps[attempt] is None:
                raise TimeoutError
            return self.mishaps[attempt]
        query = dict(parse_qsl(urlsplit(url).query))
        matching_records = [
            record
            for record in self.records
            if record.get("delivery_ts", "") >= query.get("from", "")
        ]
        return 200, json.dumps(
            matching_records[int(query["offset"]) :][: int(query["limit"])]
        )


def make_paged_service(records, failures=(), headers=HEADERS, **limits):
    transport = FakeService(records, failures)
    return PagedService(
        "https://couriers.invalid",
        headers,
        2,
        pause_seconds=0,
        transport=transport,
        **limits,
    )


def couriers(count):
    return [{"_id": f"c{i:03}", "name": "Kim"} for i in range(count)]


def test_polling_resumes_from_offset_cursor_and_retries_transient_failures(warehouse):
    failures = (None, (503, "[]"), (200, '[{"_id": "cut o'))
    for count in (0, 50, 451):
        sources = LiveSources(
            warehouse.spark, None, None, make_paged_service(couriers(count), failures)
        )
        assert stage(warehouse, sources, catalog.STAGED_COURIERS).cursor == count
    staged_rows = values(warehouse.read(catalog.STAGED_COURIERS), "id", "object_id")
    assert staged_rows == [(i + 1, f"c{i:03}") for i in range(451)]


def test_delivery_in_same_second_as_cursor_is_staged_exactly_once(warehouse):
    records = [
        {"delivery_id": f"d{tenth}", "delivery_ts": f"2023-03-14 10:00:00.{tenth}"}
        for tenth in (7, 2)
    ]
    records += [
        {"delivery_id": f"e{tenth}", "delivery_ts": f"2023-03-14 10:00:01.{tenth}"}
        for tenth in (5, 1)
    ]
    for count, cursor in enumerate(
        [1678788000, 1678788000, 1678788001, 1678788001], start=1
    ):
        source_records = records[:count]
        run = stage(
            warehouse,
            LiveSources(
                warehouse.spark, None, None, make_paged_service(source_records)
            ),
            catalog.STAGED_DELIVERIES,
        )
        assert (values(run.rows, "object_id"), run.cursor) == (
            [(source_records[-1]["delivery_id"],)],
            cursor,
        )
    assert warehouse.read(catalog.STAGED_DELIVERIES).count() == 4


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (make_paged_service(couriers(5), headers={}), "status 401"),
        (
            make_paged_service(couriers(5), [(200, '{"error": "busy"}')] * 4),
            "no page at offset 0",
        ),
        (make_paged_service(couriers(500), max_pages=3), "has not ended"),
    ],
)
def test_poll_raises_on_error_instead_of_ending_pagination(spark, faulty, complaint):
    with pytest.raises(PollFailed, match=complaint):
        poll(spark, faulty, "couriers", {})


def test_database_read_is_partitioned_by_id_with_fixed_upper_bound(spark):
    load_calls = []

    class GrowingDatabase(Database):
        def load(self, spark, **options):
            load_calls.append(options)
            return (
                spark.sql("SELECT 11, 20") if len(load_calls) == 1 else spark.range(25)
            )

    df = GrowingDatabase({}, connections=4).read(spark, catalog.STAGED_EVENTS, after=10)
    assert values(df) == [(i,) for i in range(11, 21)]
    assert "FROM outbox WHERE id > 10" in load_calls[0]["dbtable"]
    assert load_calls[1] == dict(
        dbtable="outbox",
        partitionColumn="id",
        lowerBound=11,
        upperBound=21,
        numPartitions=4,
    )


def test_documents_are_read_strictly_after_cursor_in_utc(strained_warehouse, tmp_path):
    store = DocumentStore(
        {},
        format="json",
        collection_options={"path": f"{tmp_path}/{{collection}}.json"},
    )
    sources = LiveSources(strained_warehouse.spark, None, store, None)
    for times in (
        {"u1": "02:30:00.000001"},
        {"u1": "02:30:00.000001", "u2": "02:30:00.000002"},
    ):
        documents = [
            {"_id": key, "name": "O'Hara", "update_ts": f"2023-03-12T{time}Z"}
            for key, time in times.items()
        ]
        (tmp_path / "users.json").write_text("\n".join(map(json.dumps, documents)))
        stage(strained_warehouse, sources, catalog.STAGED_USERS)
    staged_df = strained_warehouse.read(catalog.STAGED_USERS)
    assert values(
        staged_df, "object_id", "update_ts", "get_json_object(object_value, '$.name')"
    ) == [
        ("u1", at("2023-03-12 02:30:00.000001"), "O'Hara"),
        ("u2", at("2023-03-12 02:30:00.000002"), "O'Hara"),
    ]


def test_document_store_preserves_all_fields_and_quoted_prices(warehouse, tmp_path):
    menu = [{"_id": "p", "name": "P", "price": "12.50", "category": "soup"}]
    document = {
        "_id": "r1",
        "name": "Alpha",
        "city": "Oslo",
        "menu": menu,
        "update_ts": "2023-03-14T10:00:00Z",
    }
    (tmp_path / "restaurants").write_text(json.dumps(document))
    store = DocumentStore(
        {}, format="json", collection_options={"path": f"{tmp_path}/{{collection}}"}
    )
    run = stage(
        warehouse,
        LiveSources(warehouse.spark, None, store, None),
        catalog.STAGED_RESTAURANTS,
    )
    assert [json.loads(row.object_value) for row in run.rows.collect()] == [document]


def test_document_export_preserves_fields_not_in_schema(warehouse, tmp_path):
    document = {
        "_id": {"$oid": "o1"},
        "update_ts": {"$date": "2023-03-14T10:00:00Z"},
        "coupon": {"code": 7},
    }
    (tmp_path / "orders").write_text(json.dumps(document))
    stage(
        warehouse,
        LiveSources(warehouse.spark, None, DocumentExport(str(tmp_path)), None),
        catalog.STAGED_ORDERS,
    )
    ((payload,),) = values(warehouse.read(catalog.STAGED_ORDERS), "object_value")
    assert json.loads(payload) == {
        "_id": "o1",
        "update_ts": "2023-03-14T10:00:00",
        "coupon": {"code": 7},
    }


def test_repr_omits_credentials():
    sources_repr = repr(
        (
            make_paged_service([]),
            Database({"password": "made-up"}),
            DocumentStore({"connection.uri": "made-up"}),
        )
    )
    assert "made-up" not in sources_repr


def test_settings_resolve_secrets_from_environment(spark, monkeypatch):
    monkeypatch.setenv("COURIER_API_KEY", "made-up")
    settings = """
        database = { options = { url = "jdbc:postgresql://db.invalid/bonus" }, connections = 2 }
        document_store = { options = { database = "orders" } }
        courier_service = { base_url = "https://couriers.invalid", headers.X-API-KEY = { env = "COURIER_API_KEY" } }
    """
    sources = LiveSources.from_toml(spark, settings)
    assert (sources.database.connections, sources.courier_service.headers) == (
        2,
        HEADERS,
    )
