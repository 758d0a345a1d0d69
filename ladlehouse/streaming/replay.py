"""Replay stored tables through a streaming query to rebuild its output or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ladlehouse.files import Folder
from ladlehouse.scratch import PAYLOAD_WRITE_OPTIONS, new_scratch_path
from ladlehouse.session import run_concurrently
from ladlehouse.warehouse.spec import TableSpec


def read_landing_stream(spark: SparkSession, feed: TableSpec, folder: str) -> DataFrame:
    """Stream Parquet files from `folder` recursively, using the feed's declared schema."""
    return (
        spark.readStream.schema(feed.ddl)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume a query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint
    ).start().awaitTermination()


def replay(
    tables: Mapping[TableSpec, DataFrame],
    build_query: Callable[[Mapping[TableSpec, DataFrame]], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay `tables` as files in arbitrary order, hashed by id into `num_batches`, restarting the query per batch."""
    spark = next(iter(tables.values())).sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))

    def write_batches(feed: TableSpec) -> None:
        batched = tables[feed].withColumn(
            "wave", F.pmod(F.xxhash64("id"), F.lit(num_batches))
        )
        batched.write.options(**PAYLOAD_WRITE_OPTIONS).partitionBy("wave").parquet(
            f"{folder.path}/waiting/{feed.name}"
        )
        folder.make(f"landed/{feed.name}")

    run_concurrently(spark, *(partial(write_batches, feed) for feed in tables))
    writer = build_query(
        {
            feed: read_landing_stream(spark, feed, f"{folder.path}/landed/{feed.name}")
            for feed in tables
        }
    )
    for batch_index in range(num_batches):
        for feed in tables:
            if folder.holds(pending_path := f"waiting/{feed.name}/wave={batch_index}"):
                folder.move(pending_path, f"landed/{feed.name}/{batch_index}")
        run_available_now(writer, f"{folder.path}/progress")
