"""Runtime support for the corpus operators: session settings, code distribution to workers and shared storage."""

from __future__ import annotations

import io
import math
import re
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlehouse.files import Folder
from ladlehouse.scratch import observe_metrics, new_scratch_path
from ladlehouse.session import apply_required_settings

SETTINGS = {
    # By default a batch of long texts would take 64 MB, and many times that once split into words.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step materializes its result, so shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_ARCHIVE = "ladlehouse-sources.zip"
_ship_lock = threading.Lock()


def configure_session(spark: SparkSession) -> None:
    """Apply the settings the operators require and make this library importable on the Python workers."""
    apply_required_settings(spark)
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    with _ship_lock:
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    # If the library runs from an archive, it was already distributed when the application was submitted.
    if not package.is_dir() or any(
        path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
    ):
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.create_file(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.resolve(_ARCHIVE))


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory so downstream reads can prune columns."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, /, **totals: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute the aggregates in `totals` in the same pass."""
    df, observation = observe_metrics(df, **totals)
    return checkpoint_to_parquet(df), observation.get


def estimate_num_partitions(documents: DataFrame, max_partition_bytes: int) -> int:
    """Return the number of evenly sized partitions needed to hold at most `max_partition_bytes` of text each."""
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / max_partition_bytes))


class TaskFolder:
    """Gives Python tasks access to a shared folder on a mounted disk, HDFS, S3 or Google Cloud Storage."""

    def __init__(self, qualified_path: str) -> None:
        if qualified_path.startswith("file:"):
            self._system = fs.LocalFileSystem()
            self._path = re.sub("^file:/+", "/", qualified_path)
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", qualified_path)
            )

    @property
    def mounted_path(self) -> str | None:
        """The folder's local filesystem path, or None if it is not locally mounted."""
        return self._path if isinstance(self._system, fs.LocalFileSystem) else None

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically so that task retries are safe."""
        self._system.create_dir(self._path)
        temp_path = f"{self._path}/.{uuid.uuid4().hex}"
        with self._system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        self._system.move(temp_path, f"{self._path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(f"{self._path}/{name}")

    @contextmanager
    def temporary_name(self) -> Iterator[str]:
        """Yield a unique file name and delete the file on exit if it was created."""
        name = f"temporary-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            if self._system.get_file_info(f"{self._path}/{name}").is_file:
                self._system.delete_file(f"{self._path}/{name}")
