"""Readers for the live source systems: a JDBC database, a document store or its exports, and a paginated API."""

from __future__ import annotations

import json
import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.sources.documents import read_export_envelopes, json_to_envelopes
from ladlehouse.sources.http import PagedService, poll
from ladlehouse.sources.recorded import get_source_entity_name
from ladlehouse.warehouse.catalog import STAGED_COURIERS
from ladlehouse.warehouse.spec import TableSpec


@dataclass(frozen=True)
class Database:
    """The bonus database. `options` are Spark JDBC reader options, and `tables` maps entity names to source tables."""

    options: Mapping[str, str] = field(repr=False)
    tables: Mapping[str, str] = field(
        default_factory=lambda: {"users": "users", "ranks": "ranks", "events": "outbox"}
    )
    connections: int = 16

    def read(self, spark: SparkSession, feed: TableSpec, after: int) -> DataFrame:
        """Read rows with id > `after`, partitioned by id. The upper bound is pinned first to keep re-reads consistent."""
        table = self.tables[get_source_entity_name(feed)]
        bounds_query = f"(SELECT min(id) AS first_id, max(id) AS last_id FROM {table} WHERE id > {after}) bounds"
        min_id, max_id = self.load(spark, dbtable=bounds_query).collect()[0]
        if max_id is None:
            min_id = max_id = after
        partitioning = dict(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=self.connections,
        )
        return self.load(spark, dbtable=table, **partitioning).filter(
            F.col("id").between(after + 1, max_id)
        )

    def load(self, spark: SparkSession, **options: object) -> DataFrame:
        """Read over JDBC. By default, zoneless timestamps map to TIMESTAMP_NTZ and rows are fetched in batches."""
        defaults = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
        return (
            spark.read.format("jdbc")
            .options(**{**defaults, **self.options, **options})
            .load()
        )


@dataclass(frozen=True)
class DocumentStore:
    """The order store, read via its Spark connector or, if `format` is json, from one JSON Lines file per collection.

    Documents are fetched as raw JSON without a schema, so every field is staged regardless of its type.
    """

    options: Mapping[str, str] = field(repr=False)
    format: str = "mongodb"
    collection_options: Mapping[str, str] = field(
        default_factory=lambda: {"collection": "{collection}"}
    )

    def read(
        self, spark: SparkSession, collection: str, after_micros: int
    ) -> DataFrame:
        """Return envelopes for at least the documents updated after `after_micros` or missing a timestamp."""
        resolved_options = {
            name: value.format(collection=collection)
            for name, value in self.collection_options.items()
        }
        reader = spark.read.options(**self.options, **resolved_options)
        if self.format == "json":
            return json_to_envelopes(
                reader.load(format="text", lineSep="\n"), allow_plain=True
            )
        unchanged_filter = {
            "$lte": {"$date": {"$numberLong": str(after_micros // 1000)}}
        }
        pipeline = [
            {"$match": {"update_ts": {"$not": unchanged_filter}}},
            {"$project": {"document": "$$ROOT"}},
        ]
        # The connector serializes a nested document as Extended JSON when the schema declares it as a string.
        document_reader = reader.option(
            "aggregation.pipeline", json.dumps(pipeline)
        ).schema("document string")
        return json_to_envelopes(
            document_reader.load(format=self.format), allow_plain=True
        )


@dataclass(frozen=True)
class DocumentExport:
    """The order store as JSON Lines exports in <folder>/<collection>. Documents are staged in full."""

    folder: str

    def read(
        self, spark: SparkSession, collection: str, after_micros: int
    ) -> DataFrame:
        """Return envelopes for the full export, since a timestamp filter cannot be pushed down to text files."""
        return read_export_envelopes(spark, f"{self.folder}/{collection}")


@dataclass(frozen=True)
class LiveSources:
    """Live sources for all eight feeds, each read incrementally from its cursor."""

    spark: SparkSession
    database: Database
    document_store: DocumentStore | DocumentExport
    courier_service: PagedService

    @classmethod
    def from_toml(cls, spark: SparkSession, text: str) -> LiveSources:
        """Build each source from its TOML table. Values written as {env = "NAME"} are read from the environment."""
        settings = _resolve_secrets(tomllib.loads(text))
        store_settings = settings["document_store"]
        return cls(
            spark,
            Database(**settings["database"]),
            (
                DocumentExport(**store_settings)
                if "folder" in store_settings
                else DocumentStore(**store_settings)
            ),
            PagedService(**settings["courier_service"]),
        )

    def rows(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Read new rows from a bonus table."""
        return self.database.read(self.spark, feed, cursor)

    def documents(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Read changed documents from a collection."""
        return self.document_store.read(
            self.spark, get_source_entity_name(feed), cursor
        )

    def responses(self, feed: TableSpec, cursor: int) -> DataFrame:
        """Poll once for couriers (sorted by id, from an offset) or deliveries (sorted by date, from a timestamp)."""
        if feed is STAGED_COURIERS:
            params, offset = {"sort_field": "_id"}, cursor
        else:
            since = f"{datetime.fromtimestamp(cursor, UTC):%Y-%m-%d %H:%M:%S}"
            params = {"sort_field": "date", "from": since}
            offset = 0
        return poll(
            self.spark,
            self.courier_service,
            get_source_entity_name(feed),
            {**params, "sort_direction": "asc"},
            offset,
        )


def _resolve_secrets(value: Any) -> Any:
    if not isinstance(value, dict):
        return value
    if value.keys() == {"env"}:
        return os.environ[value["env"]]
    return {key: _resolve_secrets(child) for key, child in value.items()}
