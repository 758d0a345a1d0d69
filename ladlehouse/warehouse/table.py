"""A Parquet table with atomic writes.

Overwriting Parquet in place loses data if a job fails partway through. Each write therefore goes to a new folder
and is committed by creating a small manifest that lists the table's folders. Mutable rows are partitioned into
blocks of consecutive ids, and a change rewrites only the affected blocks. Files are never deleted, and only one
application may write at a time.
"""

from __future__ import annotations

import io
import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ladlehouse.files import Folder
from ladlehouse.operators.constraints import ConstraintViolation
from ladlehouse.operators.lookups import (
    filter_by_key_ranges,
    anti_join,
    bloom_prefilter,
    without_ids,
)
from ladlehouse.scratch import (
    FIELD_BYTES,
    PARQUET_WRITE_OPTIONS,
    PAYLOAD_WRITE_OPTIONS,
    materialize_with_count,
    observe_metrics,
)
from ladlehouse.session import get_broadcast_threshold
from ladlehouse.warehouse.spec import TableSpec

# The number of rows per block. The value is fixed for a table at its first write.
BLOCK_ROWS_SETTING = "spark.ladlehouse.blockRows"
_DEFAULT_BLOCK_ROWS = "10000000"

# A block is compacted into one folder once it accumulates this many small appends.
_MAX_FOLDERS_PER_BLOCK = 16

# Unpartitioned tables put small appends in the first block. Large ones and adopted files are sealed (never compacted).
_FIRST_BLOCK = 0
_SEALED = -1


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: the block of each data folder, and the metadata (`marks`) committed with the data."""

    version: int
    schema: str
    block_rows: int
    folders: Mapping[str, int] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    last_id: int | None = None


@dataclass(frozen=True)
class StaleRows:
    """Existing rows to remove: a DataFrame of their `block_by` values, the count of those values, and their blocks."""

    ids: DataFrame
    count: int
    blocks: Collection[int]


class Table:
    """Storage for one `TableSpec`. Writes accept `marks`: metadata, such as a cursor, committed with the data."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        on_write: Callable[[TableSpec], None] | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{root}/{spec.layer}/{spec.name}")
        self._on_write = on_write
        self._publishing = threading.RLock()
        self.manifest = self._latest_manifest()

    @property
    def marks(self) -> Mapping[str, Any]:
        """The table's current key-value metadata."""
        return self.manifest.marks

    @property
    def last_id(self) -> int | None:
        """The high-water mark: the maximum value ever written to the table's `id_column`."""
        return self.manifest.last_id

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self.manifest.folders

    @property
    def is_large(self) -> bool:
        """Whether the table has data outside its first block."""
        return any(block != _FIRST_BLOCK for block in self.manifest.folders.values())

    @property
    def block_sql(self) -> str:
        """The SQL expression for a row's block number."""
        return f"{self.spec.block_by} DIV {self.manifest.block_rows}"

    def paths(self, blocks: Collection[int] | None = None) -> list[str]:
        """Return the Parquet folder paths for `blocks` (all by default)."""
        return [self._folder.resolve(name) for name in sorted(self._folders_of(blocks))]

    def read(self, blocks: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of `blocks` (all by default). Later writes do not change the result."""
        paths = self.paths(blocks)
        if paths:
            return self.spark.read.schema(self.spec.ddl).parquet(*paths)
        empty_file = self.marks.get("empty_file")
        return (
            self.spark.read.parquet(self._folder.resolve(empty_file))
            if empty_file
            else self.no_rows()
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows that match `keys_df` on its columns, pruning large tables by key range."""
        if not self.is_large:
            return self.read()
        date_exprs = [
            f"CAST({ts_column} AS date) AS {date_column}"
            for ts_column, date_column in self.spec.date_of.items()
            if ts_column in keys_df.columns
        ]
        return filter_by_key_ranges(self.read(), keys_df.selectExpr(*date_exprs, "*"))

    def read_candidates(self, keys_df: DataFrame) -> DataFrame:
        """Like `read_near`, but Bloom-filter tables too big to broadcast, limiting shuffle even for scattered keys."""
        pruned_df = self.read_near(keys_df)
        broadcast_threshold = get_broadcast_threshold(self.spark)
        cumulative_sizes = accumulate(map(self._folder.size, self.manifest.folders))
        return (
            bloom_prefilter(pruned_df, keys_df)
            if any(size > broadcast_threshold for size in cumulative_sizes)
            else pruned_df
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns_sql = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.columns.items()
        )
        return self.spark.sql(f"SELECT {null_columns_sql} WHERE false")

    def append(self, df: DataFrame, **marks: Any) -> None:
        """Append rows without modifying existing ones. Safe to call from multiple threads."""
        self._publish(*self._write(df), marks=marks)

    def unseen(self, df: DataFrame, first_id: int, last_id: int) -> DataFrame:
        """Return the rows whose id is not yet in the table, or the same `df` object if all rows are new.

        `first_id` and `last_id` bound the ids in `df`. Only ids are shuffled for the check.
        """
        if self.is_empty or first_id > self.last_id:
            return df
        id_column = self.spec.id_column
        existing_ids_df = (
            self.read()
            .select(id_column)
            .filter(f"{id_column} BETWEEN {first_id} AND {last_id}")
        )
        matched_ids_df, matched_count = materialize_with_count(
            existing_ids_df.join(df.select(id_column), id_column, "left_semi")
        )
        return anti_join(df, matched_ids_df, id_column) if matched_count else df

    def land(self, batch_df: DataFrame, first_id: int) -> DataFrame:
        """Append the `unseen` rows of a non-empty batch, and return the whole batch read back from Parquet.

        If all rows are new, the files already written are committed directly, avoiding a second write.
        """
        folders, last_id = self._write(batch_df)
        written_df = self.spark.read.schema(self.spec.ddl).parquet(
            *map(self._folder.resolve, folders)
        )
        new_rows_df = self.unseen(written_df, first_id, last_id)
        if new_rows_df is written_df:
            self._publish(folders, last_id)
        else:
            self.append(new_rows_df)
        return written_df

    def append_log_entries(self, entries: pa.Table) -> None:
        """Append a few rows with an `id` to an unpartitioned table, using PyArrow to avoid a Spark job."""
        folder, buffer = self._new_folder(), io.BytesIO()
        pq.write_table(entries, buffer)
        self._folder.create_file(f"{folder}/entries.parquet", buffer.getvalue())
        self._publish({folder: _FIRST_BLOCK}, max(entries["id"].to_pylist()))

    def replace(
        self, stale_rows: StaleRows, new_rows_df: DataFrame, **marks: Any
    ) -> None:
        """Delete `stale_rows` and insert `new_rows_df`, rewriting only the blocks that contain stale rows."""
        superseded = self._folders_of(stale_rows.blocks)
        output_df = new_rows_df.selectExpr(*self.spec.quoted_columns)
        if len(stale_rows.blocks) > 1:
            output_df = self._gathered_by_block(output_df)
        if superseded:
            max_bitmap_words = min(
                stale_rows.count,
                len(stale_rows.blocks) * (self.manifest.block_rows // 64 + 2),
            )
            retained_df = without_ids(
                self.read(stale_rows.blocks), stale_rows.ids, max_bitmap_words
            )
            if max_bitmap_words * FIELD_BYTES > get_broadcast_threshold(self.spark):
                retained_df = self._gathered_by_block(retained_df)
            output_df = retained_df.unionByName(output_df)
        self._publish(*self._write(output_df), superseded=superseded, marks=marks)

    def correct(self, updates_df: DataFrame) -> None:
        """Replace rows by `id` in an append-only table, rewriting only the folders that contain them."""
        ids_df = updates_df.select("id")
        matched_df = (
            self.read_candidates(ids_df)
            .select("id", "_metadata.file_path")
            .join(ids_df, "id", "left_semi")
        )
        file_paths = {
            Folder(self.spark, unquote(path)).path
            for (path,) in matched_df.select("file_path").distinct().collect()
        }
        path_prefixes = {
            prefix
            for path in file_paths
            for prefix in accumulate(path.split("/"), "{}/{}".format)
        }
        superseded = [
            name
            for name in self.manifest.folders
            if self._folder.resolve(name) in path_prefixes
        ]
        existing_df = self.spark.read.schema(self.spec.ddl).parquet(
            *map(self._folder.resolve, superseded)
        )
        self._publish(
            *self._write(
                without_ids(existing_df, ids_df, ids_df.count()).unionByName(updates_df)
            ),
            superseded=superseded,
        )

    def overwrite(self, df: DataFrame, **marks: Any) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(*self._write(df), superseded=self.manifest.folders, marks=marks)

    def adopt(self, *paths: str) -> None:
        """Register existing Parquet files in an append-only table. The files are never copied or modified."""
        df = self.spark.read.schema(self.spec.ddl).parquet(*paths)
        last_id = df.selectExpr(f"max({self.spec.id_column})").collect()[0][0]
        if last_id is not None:
            self._publish(
                {Folder(self.spark, path).path: _SEALED for path in paths}, last_id
            )

    def mark(self, **marks: Any) -> None:
        """Commit a metadata-only update."""
        self._publish({}, None, marks=marks)

    def reset(self, **marks: Any) -> None:
        """Truncate the table, reset its high-water mark and replace its metadata with `marks`."""
        self._save(
            Manifest(
                self.manifest.version + 1,
                self.spec.ddl,
                self.manifest.block_rows,
                marks=marks,
            )
        )

    def create(self) -> None:
        """Create or replace the table, writing an empty Parquet file to persist its schema."""
        empty_file = f"empty/{uuid.uuid4().hex}"
        self._writer(self.no_rows()).parquet(self._folder.resolve(empty_file))
        self.reset(empty_file=empty_file)

    def unused_paths(self) -> list[str]:
        """Return folders not in the current manifest, for a retention job to delete while no load is running."""
        data_folders = [f"data/{name}" for name in self._folder.names("data")]
        if self.spec.block_by:
            data_folders = [
                f"{folder}/{block}"
                for folder in data_folders
                for block in self._folder.names(folder)
            ]
        return [
            self._folder.resolve(name)
            for name in data_folders
            if name not in self.manifest.folders
        ]

    def _latest_manifest(self) -> Manifest:
        manifest_files = self._folder.names("manifests")
        if manifest_files:
            return Manifest(
                **json.loads(self._folder.read_file(f"manifests/{manifest_files[-1]}"))
            )
        return Manifest(
            0,
            self.spec.ddl,
            int(self.spark.conf.get(BLOCK_ROWS_SETTING, _DEFAULT_BLOCK_ROWS)),
        )

    def _folders_of(self, blocks: Collection[int] | None) -> set[str]:
        return {
            name
            for name, block in self.manifest.folders.items()
            if blocks is None or block in blocks
        }

    def _gathered_by_block(self, df: DataFrame) -> DataFrame:
        """Rebalance by block so that tasks do not each write a small file to every block."""
        return (
            df.selectExpr("*", f"{self.block_sql} AS block")
            .hint("rebalance", F.col("block"))
            .drop("block")
        )

    def _new_folder(self) -> str:
        return f"data/{self.manifest.version + 1:010d}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame) -> tuple[dict[str, int], int | None]:
        """Write uncommitted data files; return the block of each new folder, and the maximum id."""
        output_folder = self._new_folder()
        path = self._folder.resolve(output_folder)
        df, observation = observe_metrics(
            df.selectExpr(*self.spec.quoted_columns),
            size="count(*)",
            last_id=f"max({self.spec.id_column or '0L'})",
        )
        if self.spec.block_by:
            self._writer(df.selectExpr("*", f"{self.block_sql} AS block")).partitionBy(
                "block"
            ).parquet(path)
            folders = {
                f"{output_folder}/{name}": int(name.removeprefix("block="))
                for name in self._folder.names(output_folder)
            }
        else:
            self._writer(df).parquet(path)
            row_count = observation.get["size"]
            folders = (
                {
                    output_folder: (
                        _FIRST_BLOCK
                        if row_count < self.manifest.block_rows
                        else _SEALED
                    )
                }
                if row_count
                else {}
            )
        return folders, observation.get["last_id"]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # The manifest signals that a write is complete, so no _SUCCESS file is needed.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        return writer.options(
            **(
                PAYLOAD_WRITE_OPTIONS
                if self.spec.layer == "stg"
                else PARQUET_WRITE_OPTIONS
            )
        )

    def _publish(
        self,
        folders: Mapping[str, int],
        last_id: int | None,
        *,
        superseded: Collection[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        with self._publishing:
            old_manifest = self.manifest
            if (
                old_manifest.schema != self.spec.ddl
                and old_manifest.folders.keys() - superseded
            ):
                raise ConstraintViolation(
                    f"{self.spec} is stored with other columns: {old_manifest.schema}"
                )
            new_manifest = Manifest(
                version=old_manifest.version + 1,
                schema=self.spec.ddl,
                block_rows=old_manifest.block_rows,
                folders={
                    name: block
                    for name, block in old_manifest.folders.items()
                    if name not in superseded
                }
                | folders,
                marks={**old_manifest.marks, **(marks or {})},
                last_id=max({old_manifest.last_id, last_id} - {None}, default=None),
            )
            if (new_manifest.folders, new_manifest.marks) != (
                old_manifest.folders,
                old_manifest.marks,
            ):
                self._save(new_manifest)
            if new_manifest.folders != old_manifest.folders:
                if self._on_write:
                    self._on_write(self.spec)
                self._compact()

    def _compact(self) -> None:
        folder_counts = Counter(
            block for block in self.manifest.folders.values() if block != _SEALED
        )
        for block, count in folder_counts.most_common(1):
            if count >= _MAX_FOLDERS_PER_BLOCK:
                self._publish(
                    *self._write(self.read([block]).hint("rebalance")),
                    superseded=self._folders_of([block]),
                )

    def _save(self, manifest: Manifest) -> None:
        # Optimistic concurrency: creating the file fails if another writer has already committed this version.
        self._folder.create_file(
            f"manifests/{manifest.version:010d}.json",
            json.dumps(asdict(manifest)).encode(),
        )
        self.manifest = manifest
