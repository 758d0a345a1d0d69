"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Runtime settings that the jobs require, including in externally created sessions.
REQUIRED_SETTINGS = {
    # Accept payloads with duplicate keys and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are at least twice as large in memory as in Parquet, which the planner must account for when broadcasting.
    "spark.sql.sources.fileCompressionFactor": "2",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed write metrics arrive as listener events, which must not be dropped when many tasks finish at once.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # One refresh compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With a class loader per session, every stream start would recompile those stages.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tasks are short and share their cores with the garbage collector.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "4m",
}

# Keys with at most this many rows are never split.
HOT_KEY_ROWS_SETTING = "spark.ladlehouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "100000"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings` overriding the defaults. If `master` is omitted, spark-submit sets it."""
    defaults = {
        "spark.app.name": "ladlehouse",
        **RECOMMENDED_SETTINGS,
        **REQUIRED_SETTINGS,
    }
    if master:
        defaults |= {
            "spark.master": master,
            **(LOCAL_SETTINGS if master.startswith("local") else {}),
        }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the required settings to an externally created session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return the hot key threshold: the average rows per shuffle partition, or the configured minimum if larger."""
    return max(
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, _DEFAULT_HOT_KEY_ROWS)),
        row_count // get_shuffle_partitions(spark),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch("(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance a file scan if its partition count would leave at least half of the cores idle during parsing."""
    if df.isStreaming or not df.inputFiles():
        return df
    num_partitions = df._jdf.queryExecution().toRdd().getNumPartitions()
    return (
        df.hint("rebalance")
        if 2 * num_partitions <= df.sparkSession.sparkContext.defaultParallelism
        else df
    )


@contextmanager
def in_background(
    spark: SparkSession, *steps: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run independent steps in background threads while the `with` block executes.

    All steps finish before any exception propagates, so a retry never races an earlier attempt.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order."""
    with in_background(spark, *steps) as futures:
        return [future.result() for future in futures]
