"""Exact deduplication of full texts using Patricia tries, whose terminal nodes store the smallest document id.

Each scan task first aggregates its own duplicates in a trie, so even a text that makes up a third of the corpus is
shuffled only about once per task. The partial results are partitioned by length and content hash, and each partition's
trie compares texts byte by byte to determine the id to keep.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladlehouse.llm.corpus import WHITE_SPACE, filter_by_keys, text_or_empty
from ladlehouse.llm.radix_trie import Entry, RadixTrie, min_ignoring_none
from ladlehouse.llm.runtime import TaskFolder, configure_session
from ladlehouse.operators.lookups import lookup_join
from ladlehouse.scratch import new_scratch_path

TRIE_BYTES = 2**26

# DuckDB reference query, equivalent to `find_exact_duplicates` for documents with unique ids.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW equal AS (PARTITION BY normalized)
"""

_ENTRY_SCHEMA = pa.schema(
    {"key": pa.binary(), "owner": pa.int64(), "copies": pa.int64()}
)
_BATCH_BYTES = 2**18


def normalized_text() -> Column:
    """Return `text` as UTF-8 bytes, collapsing ASCII whitespace runs to one space and treating null as empty."""
    # Nearly all runs are single spaces, so the pattern skips them to avoid replacing each one.
    return F.regexp_replace(
        text_or_empty(), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
    ).cast("binary")


def aggregate_by_text(
    documents_df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return one row per distinct normalized text: SHA-256 `digest`, smallest id as `keep_id`, and `group_size`.

    A trie that exceeds `trie_bytes` evicts its largest subtrees. They are flushed to the shuffle during partial
    aggregation, and spilled to files in the shared folder during final aggregation.
    """
    spark = documents_df.sparkSession
    configure_session(spark)
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    entries_df = documents_df.select(
        normalized_text(), F.col("doc_id").cast("long"), F.lit(1)
    ).toDF(*_ENTRY_SCHEMA.names)
    partial_df = entries_df.mapInArrow(
        partial(_aggregate_partial, trie_bytes=trie_bytes), schema
    )
    aggregate_partition = partial(
        _aggregate_final,
        trie_bytes=trie_bytes,
        spill_folder=new_scratch_path(spark, "subtrees"),
    )
    aggregated_df = partial_df.repartition(
        F.length("key"), F.xxhash64("key")
    ).mapInArrow(aggregate_partition, schema)
    return aggregated_df.toDF("digest", "keep_id", "group_size")


def find_exact_duplicates(
    documents_df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, and the normalized text's `text_sha256` for each row.

    Texts are duplicates if they match after collapsing ASCII whitespace; null equals empty. Exactly one row per group
    is kept, even if that row is duplicated: one with the smallest id, which is null only if all ids in the group are.
    Empty input returns no rows, and other columns are ignored.
    """
    counts_df = documents_df.groupBy(
        _text_digest().alias("digest"), F.col("doc_id").cast("long").alias("doc_id")
    ).count()
    joined_df = lookup_join(
        counts_df, aggregate_by_text(documents_df, trie_bytes), "digest"
    )
    # Explode the duplicate counts back into rows, in two steps to keep the arrays small.
    blocks_df = joined_df.withColumn(
        "first", F.explode(F.expr("sequence(1L, count, 65536L)"))
    )
    exploded_df = blocks_df.withColumn(
        "repeat", F.explode(F.expr("sequence(first, least(first + 65535, count))"))
    )
    kept_expr = "doc_id <=> keep_id AND repeat = 1 AS kept"
    return exploded_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        kept_expr,
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    documents_df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the row that `find_exact_duplicates` keeps for each group, with all columns unchanged."""
    keep_keys_df = aggregate_by_text(documents_df, trie_bytes).select(
        F.struct("digest", "keep_id")
    )
    key = F.struct(
        _text_digest().alias("digest"), F.col("doc_id").cast("long").alias("keep_id")
    )
    return filter_by_keys(documents_df, key, keep_keys_df, once=True)


def _text_digest() -> Column:
    return F.unhex(F.sha2(normalized_text(), 256))


def _aggregate_partial(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for evicted in _insert_with_eviction(trie, batches, trie_bytes):
        yield from _entries_to_batches(evicted)
    yield from _entries_to_batches(trie.entries())


def _aggregate_final(
    batches: Iterator[pa.RecordBatch], trie_bytes: int, spill_folder: str
) -> Iterator[pa.RecordBatch]:
    trie, spilled_runs = RadixTrie(), []
    with ExitStack() as stack:
        for evicted in _insert_with_eviction(trie, batches, trie_bytes):
            folder = TaskFolder(spill_folder)
            name = stack.enter_context(folder.temporary_name())
            with folder.create(name) as stream, pa.ipc.new_stream(
                stream, _ENTRY_SCHEMA
            ) as writer:
                for batch in _entries_to_batches(evicted):
                    writer.write_batch(batch)
            spilled_runs.append(
                _batches_to_entries(
                    pa.ipc.open_stream(stack.enter_context(folder.open(name)))
                )
            )
        # A text can reappear after its subtree is spilled. All runs are sorted, so merging makes its entries adjacent.
        groups = groupby(
            heapq.merge(trie.entries(), *spilled_runs, key=attrgetter("key")),
            attrgetter("key"),
        )
        yield from _entries_to_batches(
            reduce(_merge_entries, group)._replace(key=sha256(key).digest())
            for key, group in groups
        )


def _insert_with_eviction(
    trie: RadixTrie, batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[Iterator[Entry]]:
    """Insert all entries, yielding the evicted subtrees whenever the trie exceeds `trie_bytes`."""
    for entry in _batches_to_entries(batches):
        trie.insert(*entry)
        if trie.size_in_bytes > trie_bytes:
            yield trie.evict(trie_bytes // 2)


def _merge_entries(first: Entry, second: Entry) -> Entry:
    return Entry(
        first.key,
        min_ignoring_none(first.owner, second.owner),
        first.copies + second.copies,
    )


def _batches_to_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        yield from map(Entry, *(column.to_pylist() for column in batch.columns))


def _entries_to_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry.key) + 16
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=_ENTRY_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=_ENTRY_SCHEMA)
