"""Corpus n-gram counts for Kneser-Ney smoothing, computed with one shuffle per order.

The highest-order n-grams are counted from the texts. Each shard then emits two things for the next lower order:
continuation counts for each n-gram's suffix, and follower counts for its prefix. All of these are sums, pre-aggregated
within each task and partitioned by a hash of the whole n-gram, so frequent words and phrases do not cause skew.

Words are shuffled as ids, with smaller ids for frequent words, in blocks of compressed byte planes. This takes about
four bytes per n-gram.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ladlehouse.llm.arrays import (
    hash_words,
    downcast_unsigned,
    lengths_to_offsets,
    hash_rows,
    find_run_starts,
    concat_ranges,
)
from ladlehouse.llm.hash_arrays import (
    Shard,
    look_up,
    mapped_shard,
    get_shard_ids,
    write_shard,
)
from ladlehouse.llm.planes import encode_block, read_block
from ladlehouse.llm.runtime import TaskFolder

# Id 0 is reserved for out-of-vocabulary words and id 1 for the start-of-text token.
START_ID, _FIRST_WORD_ID = 1, 2

# The end-of-text token is counted as a word. It is hashed from a space, which cannot occur as a word.
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))

# The order 0 table is the vocabulary, with each word's id and frequency. The others store an n-gram's adjusted count,
# the total count of the n-grams that extend it, and how many of those have a count of 1, 2, and 3 or more.
VOCABULARY_ORDER = 0
NGRAM_COLUMNS = 5

_BLOCK_SCHEMA = pa.schema({"shard": pa.int64(), "block": pa.binary()})


@dataclass(frozen=True)
class NgramTables:
    """Handle to a model's tables, stored as one subfolder of hash arrays per order."""

    folder: str
    name: str
    order: int
    shard_bits: int

    def subfolder(self, order: int) -> str:
        """Return a table's path. Its name is unique because files distributed to executors share one namespace."""
        return f"{self.folder}/{self.name}-{order}"

    def distribute(self, spark: SparkSession, order: int) -> None:
        """Distribute a table to every executor, unless it can be memory-mapped in place."""
        if not self.folder.startswith("file:"):
            spark.sparkContext.addFile(self.subfolder(order), recursive=True)

    def shard(self, order: int, shard_id: int) -> Shard:
        """Return a memory-mapped shard. Runs on a worker."""
        return mapped_shard(self._mounted(order), shard_id)

    def look_up(
        self, order: int, hashes: np.ndarray, num_columns: int = NGRAM_COLUMNS
    ) -> np.ndarray:
        """Look up n-gram counts by the hash of their word ids, taken from last to first. Runs on a worker."""
        return look_up(self._mounted(order), self.shard_bits, hashes, num_columns)

    def tokens(
        self, texts: pa.Array, padding: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each text as `padding` start tokens, its words and an end token.

        Returns the token ids, their training counts and the offsets of the texts.
        """
        hashes, word_indices, lengths = hash_words(texts)
        vocab_entries = self.look_up(
            VOCABULARY_ORDER, hash_rows([np.append(hashes, _END_HASH)]), 2
        )
        ids, counts = np.column_stack([vocab_entries, [START_ID, 0]])
        offsets = lengths_to_offsets(lengths + padding + 1)
        tokens = np.full(offsets[-1], len(hashes) + 1, np.int32)
        tokens[offsets[1:] - 1] = len(hashes)
        tokens[concat_ranges(offsets[:-1] + padding, lengths)] = word_indices
        return (
            downcast_unsigned(ids)[tokens],
            downcast_unsigned(counts)[tokens],
            offsets,
        )

    def _mounted(self, order: int) -> str:
        if self.folder.startswith("file:"):
            return TaskFolder(self.subfolder(order)).mounted_path
        return SparkFiles.get(f"{self.name}-{order}")


def count_ngrams(texts: DataFrame, tables: NgramTables) -> None:
    """Write the vocabulary and n-gram tables of every order for the `text` column. Task retries are idempotent."""
    spark = texts.sparkSession
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    # Every shard is written, even an empty one, so that a missing file is always an error.
    all_shards = spark.range(2**tables.shard_bits, numPartitions=1).selectExpr(
        "id", "CAST(NULL AS binary)"
    )

    def apply_per_shard(blocks: DataFrame, write_fn: partial) -> DataFrame:
        return (
            blocks.union(all_shards)
            .groupBy("shard")
            .applyInArrow(lambda rows: write_fn(rows), schema)
        )

    apply_per_shard(
        texts.mapInArrow(partial(_count_words, tables), schema),
        partial(_write_vocabulary, tables),
    ).collect()
    tables.distribute(spark, VOCABULARY_ORDER)
    blocks = texts.mapInArrow(partial(_count_highest_order_ngrams, tables), schema)
    for order in range(tables.order, 0, -1):
        blocks = apply_per_shard(blocks, partial(_write_ngrams, tables, order))
    blocks.collect()


def _count_words(
    tables: NgramTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, word_indices, _ = hash_words(batch["text"])
        counts = np.append(np.bincount(word_indices, minlength=len(hashes)), len(batch))
        yield _partition_by_shard(
            [np.append(hashes, _END_HASH)], [counts], tables.shard_bits
        )


def _write_vocabulary(tables: NgramTables, blocks: pa.Table) -> pa.Table:
    shard_id = blocks["shard"][0].as_py()
    hashes, _, (counts,) = _aggregate_counts(*_unpack_blocks(blocks, 1, 1))
    ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
    ids = _FIRST_WORD_ID + (ranks << tables.shard_bits) + shard_id
    write_shard(
        tables.subfolder(VOCABULARY_ORDER),
        shard_id,
        tables.shard_bits,
        hashes,
        [ids, counts],
        np.uint64,
    )
    return _BLOCK_SCHEMA.empty_table()


def _count_highest_order_ngrams(
    tables: NgramTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = tables.tokens(batch["text"], padding=tables.order - 1)[0]
        end_positions = np.flatnonzero(ids != START_ID)
        words = [ids[end_positions - lag] for lag in reversed(range(tables.order))]
        yield _partition_by_shard(
            words, [np.ones(len(end_positions), np.uint8)], tables.shard_bits
        )


def _write_ngrams(tables: NgramTables, order: int, blocks: pa.Table) -> pa.Table:
    """Write one shard of the given order and return its partial counts for the next lower order."""
    hashes, words, counts = _aggregate_counts(
        *_unpack_blocks(blocks, order, 1 if order == tables.order else NGRAM_COLUMNS)
    )
    # An n-gram with two or more start tokens represents a shorter one at the start of a text. No word can precede
    # that shorter n-gram, so it keeps its raw count.
    is_full_order = words[1] != START_ID if order > 1 else np.ones(len(hashes), bool)
    shard_id = blocks["shard"][0].as_py()
    bits = tables.shard_bits
    write_shard(
        tables.subfolder(order),
        shard_id,
        bits,
        hashes[is_full_order],
        [column[is_full_order] for column in counts],
    )
    if order == 1:
        return _BLOCK_SCHEMA.empty_table()
    count = counts[0][is_full_order]
    suffix_blocks = _partition_by_shard(
        words[1:], [np.where(is_full_order, 1, counts[0])], bits
    )
    follower_counts = [np.zeros_like(count), count, count == 1, count == 2, count >= 3]
    prefix_blocks = _partition_by_shard(
        [column[is_full_order] for column in words[:-1]], follower_counts, bits
    )
    return pa.Table.from_batches([suffix_blocks, prefix_blocks])


def _aggregate_counts(
    words: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sum the counts of each distinct n-gram and return the hashes, words and sums, sorted by hash."""
    hashes = hash_rows(reversed(words))
    sort_indices = np.argsort(hashes)
    words = [column[sort_indices] for column in words]
    run_starts = find_run_starts(*words)
    run_bounds = np.append(run_starts, len(sort_indices))
    sums = [
        downcast_unsigned(np.diff(lengths_to_offsets(column[sort_indices])[run_bounds]))
        for column in counts
    ]
    return (
        hashes[sort_indices[run_starts]],
        [column[run_starts] for column in words],
        sums,
    )


def _partition_by_shard(
    words: Sequence[np.ndarray], counts: Sequence[np.ndarray], shard_bits: int
) -> pa.RecordBatch:
    """Pre-aggregate the counts and encode them as one block per shard."""
    hashes, words, counts = _aggregate_counts(words, counts)
    shard_ids = get_shard_ids(hashes, shard_bits)
    blocks = []
    run_starts = find_run_starts(shard_ids)
    for start, stop in pairwise([*run_starts, len(shard_ids)]):
        # Sort by the first word and delta-encode it, since the deltas take far fewer bits than the raw values.
        sort_indices = start + np.argsort(words[0][start:stop])
        first, *others = (column[sort_indices] for column in (*words, *counts))
        blocks.append(
            b"".join(
                map(
                    encode_block, [np.diff(first, prepend=first.dtype.type(0)), *others]
                )
            )
        )
    return pa.record_batch(
        [shard_ids[run_starts].astype(np.int64), blocks], schema=_BLOCK_SCHEMA
    )


def _unpack_blocks(
    blocks: pa.Table, num_word_cols: int, num_count_cols: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Decode all blocks into word and count columns. Trailing columns omitted from a block are filled with zeros."""
    columns = [[np.zeros(0, np.uint8)] for _ in range(num_word_cols + num_count_cols)]
    for block in blocks["block"].drop_null().to_pylist():
        stream = io.BytesIO(block)
        columns[0].append(
            first := downcast_unsigned(np.cumsum(read_block(stream), dtype=np.uint64))
        )
        for column in columns[1:]:
            column.append(
                read_block(stream)
                if stream.tell() < len(block)
                else np.zeros(len(first), np.uint8)
            )
    concatenated = [np.concatenate(column) for column in columns]
    return concatenated[:num_word_cols], concatenated[num_word_cols:]
