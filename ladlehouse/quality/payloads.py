"""Detect malformed raw payloads, repair the recoverable ones, and profile payload keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.functions.payloads import parse_payloads, with_parsed_json
from ladlehouse.jobs.setup import empty_warehouse
from ladlehouse.operators.increments import union_all, union_tagged
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.plans.repairs import repair
from ladlehouse.scratch import materialize, materialize_with_metrics
from ladlehouse.session import run_concurrently, repartition_for_parallelism
from ladlehouse.sources.tables import InputTables
from ladlehouse.warehouse import catalog
from ladlehouse.warehouse.spec import TableSpec
from ladlehouse.warehouse.store import Warehouse

_JSON_TYPE = """CASE substring_index(schema_of_variant(member.value), '<', 1)
    WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def read_staged_payloads(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Union all staging tables that have payloads into table_name, id, object_id (null for events) and payload."""
    column_mapping = {"object_value": "payload", "event_value": "payload"}
    feed_dfs = {
        feed.name: repartition_for_parallelism(read_table(feed)).withColumnsRenamed(
            column_mapping
        )
        for feed in catalog.PAYLOAD_FEEDS
    }
    return union_tagged(feed_dfs, "table_name").select(
        "table_name", "id", "object_id", "payload"
    )


def find_malformed_rows(payloads: DataFrame) -> DataFrame:
    """Return rows that fail to parse. `object_lost` is true if every row for the same object is malformed."""
    parsed = parse_payloads(payloads, "payload")
    parse_results = materialize(
        parsed.selectExpr(
            "* EXCEPT (payload)", "if(readable, NULL, payload) AS payload"
        )
    )
    object_status = parse_results.groupBy("object_id", "table_name").agg(
        F.expr("NOT bool_or(readable) AS object_lost")
    )
    return lookup_join(
        parse_results.filter("NOT readable"),
        object_status,
        "object_id",
        "table_name",
        how="left",
    ).selectExpr(
        "table_name",
        "id",
        "object_id",
        "length(payload) AS payload_length",
        "object_lost",
        "payload",
    )


def repair_into(warehouse: Warehouse, feed: TableSpec, staged: DataFrame) -> DataFrame:
    """Overwrite the staging table with the repaired rows, preserving IDs, and quarantine unrecoverable rows."""
    repair_results, metrics = materialize_with_metrics(
        repair(staged).selectExpr(
            "* EXCEPT (object_value)",
            "if(json_text IS NULL, object_value, NULL) AS payload",
        ),
        broken="count(payload)",
    )
    if metrics["broken"]:
        unrecoverable_rows = repair_results.filter(
            "json_text IS NULL"
        ).withColumnsRenamed({"id": "staging_id", "text_form": "reason"})
        warehouse.quarantine(feed, unrecoverable_rows)
    warehouse[feed].overwrite(
        repair_results.filter("json_text IS NOT NULL").withColumnRenamed(
            "json_text", "object_value"
        )
    )
    return repair_results.selectExpr(
        f"'{feed.name}' AS table_name", "id", "text_form", "json_text", "key_count"
    )


def profile_payload_keys(payloads: DataFrame) -> DataFrame:
    """Compute the frequency of each top-level key and JSON type as a share of its table's parseable payloads."""
    parsed = with_parsed_json(payloads, "payload", "document")
    # Append a null sentinel entry to count each payload, so the same pass also yields the denominator for `share`.
    entries_expr = (
        "array_append(map_entries(try_cast(document AS map<string,variant>)), NULL)"
    )
    entries = parsed.selectExpr(
        "table_name", "id", f"explode({entries_expr}) AS member"
    )
    key_counts = materialize(
        entries.groupBy(
            "table_name",
            F.expr("member.key AS key_name"),
            F.expr(f"{_JSON_TYPE} AS value_type"),
        ).agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
        )
    )
    payload_counts = key_counts.filter("key_name IS NULL").selectExpr(
        "table_name", "row_count AS payloads"
    )
    profile = key_counts.filter("key_name IS NOT NULL").join(
        payload_counts, "table_name"
    )
    return profile.selectExpr("* EXCEPT (payloads)", "row_count / payloads AS share")


def quarantine_unreadable_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed staged rows and flag those whose object has no parseable row."""
    malformed_rows = find_malformed_rows(
        read_staged_payloads(InputTables(spark, folder).read)
    )
    return (
        empty_warehouse(spark)
        .store_report("unreadable_payloads", malformed_rows, layer="quarantine")
        .drop("payload")
    )


def repair_legacy_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the five envelope tables as standard JSON, recovering payloads that naive quote replacement corrupts."""
    tables = InputTables(spark, folder)
    warehouse = empty_warehouse(spark)
    repair_tasks = (
        partial(repair_into, warehouse, feed, tables.read(feed))
        for feed in catalog.ENVELOPE_FEEDS
    )
    return union_all(run_concurrently(spark, *repair_tasks))


def audit_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and value types of all payloads to detect schema drift before it breaks a load."""
    return profile_payload_keys(read_staged_payloads(InputTables(spark, folder).read))
