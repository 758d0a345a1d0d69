"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ladlehouse.files import Folder

# Upper bound on the in-memory size of one field, excluding string contents.
FIELD_BYTES = 24

# zstd compresses JSON text and hexadecimal keys much better than the default codec.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

# Keep row groups small: they cannot be split across tasks, and 128 MB of compressed payloads takes minutes to parse.
PAYLOAD_WRITE_OPTIONS = {**PARQUET_WRITE_OPTIONS, "parquet.block.size": 2 * 2**20}

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="ladlehouse-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to durable storage so that all downstream reads see the same data."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **totals: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the `totals` aggregates (Columns or SQL expressions) in the same pass."""
    rows, observation = observe_metrics(rows, **totals)
    return materialize(rows), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    rows, metrics = materialize_with_metrics(rows, size="count(*)")
    return rows, metrics["size"]


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows of strings and scalars, and estimate their in-memory size in bytes in the same pass.

    Writes to Parquet because a checkpoint would retain the planner's size estimate, which grows without bound in
    iterative joins.
    """
    string_bytes_sql = "".join(
        f" + coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    observed_df, observation = observe_metrics(
        rows,
        size=f"coalesce(sum({FIELD_BYTES * len(rows.columns)}{string_bytes_sql}), 0)",
    )
    path = new_scratch_path(rows.sparkSession, "rows")
    observed_df.write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["size"],
    )


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of `rows`, read through `spark`. The files are deleted on exit."""
    with Folder(spark, get_scratch_dir(spark)).temporary_subfolder() as temp_dir:
        rows.write.options(**PAYLOAD_WRITE_OPTIONS).parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def observe_metrics(
    rows: DataFrame, /, **totals: Column | str
) -> tuple[DataFrame, Observation]:
    """Observe `totals` during the next action on `rows`. Retried tasks count once, provided no shuffle follows."""
    observation = Observation()
    metric_cols = [
        F.expr(f"{metric} AS {name}") if isinstance(metric, str) else metric.alias(name)
        for name, metric in totals.items()
    ]
    return rows.observe(observation, *metric_cols), observation
