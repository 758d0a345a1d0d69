"""Sequence packing for training, using first-fit decreasing independently within random groups of documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladlehouse.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    find_run_starts,
    concat_ranges,
)
from ladlehouse.llm.runtime import estimate_num_partitions, configure_session
from ladlehouse.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    broadcast_vocabulary,
    library_encoder,
)

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node holds the maximum of its two children."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity and return the bin index and the item's offset in it."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"No bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while (node := node // 2) and remaining[node] != (
            child_max := max(remaining[2 * node], remaining[2 * node + 1])
        ):
            remaining[node] = child_max
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items from largest to smallest and return each item's bin and offset. Ties keep their input order."""
    tree = TournamentTree(len(sizes), capacity)
    sort_indices = np.argsort(-sizes, kind="stable")
    placements = np.empty((len(sizes), 2), np.int64)
    placements[sort_indices] = np.reshape(
        [tree.place(size) for size in sizes[sort_indices].tolist()], (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the tokens into sequences of at most `sequence_length`.

    A document is split only if it is longer than a sequence, into full sequences and a remainder. Documents are
    bucketed by a seeded hash into groups of about `group_bytes` of text. Groups are packed independently, so the result
    does not depend on partitioning or retries.

    Returns one row per document piece with `doc_id`, its `start` in the document, `length`, `doc_tokens`, `sequence_id`
    (not consecutive), its `offset` in the sequence, and `ids` as little-endian uint32. A null or empty text produces
    only `end_id`. Duplicate rows and rows with a null id are packed like any other. Empty input returns no rows, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    configure_session(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    num_groups = estimate_num_partitions(texts, group_bytes)
    hashed = texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    partitioned = hashed.withColumn(
        "group", F.pmod("draw", F.lit(num_groups))
    ).repartition("group")
    pack = partial(
        _pack_groups,
        vocabulary=broadcast_vocabulary(spark, tokenizer_file),
        end_id=end_id,
        capacity=sequence_length,
        groups=num_groups,
        lot_bytes=2 * group_bytes,
    )
    return partitioned.sortWithinPartitions("group", "draw", "doc_id").mapInArrow(
        pack, from_arrow_schema(_PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble the result of `pack_documents` into one row per sequence.

    Returns `sequence_id`, `n_tokens`, the `doc_ids` and `offsets` of its pieces, and `ids` as little-endian uint32.
    `ids` is padded to `sequence_length` unless `n_tokens` is a power of two, which gets its own batch shape.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_bytes = F.expr(
        f"CAST({TOKEN_ID_DTYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) AS int)"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            concatenated_ids,
            padded_bytes,
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
    )


def _pack_groups(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    end_id: int,
    capacity: int,
    groups: int,
    lot_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for group_id, group_batches in groupby(_split_by_group(batches), itemgetter(0)):
        num_sequences = 0
        for batch in _coalesce_batches(
            (batch for _, batch in group_batches), lot_bytes
        ):
            ids, doc_offsets = library_encoder(vocabulary.value).encode(
                batch["text"], end_id
            )
            doc_tokens = np.diff(doc_offsets)
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
            bins, offsets = first_fit_decreasing(lengths, capacity)
            sequence_ids = (num_sequences + bins) * groups + group_id
            num_sequences += int(bins.max()) + 1
            piece_tokens = build_binary_array(
                ids, np.append(doc_offsets[doc_indices] + starts, len(ids))
            )
            int_columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                sequence_ids,
                offsets,
            ]
            yield pa.record_batch([*int_columns, piece_tokens], schema=_PIECE_SCHEMA)


def _split_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        for start, stop in pairwise([*find_run_starts(group_ids), len(batch)]):
            yield int(group_ids[start]), batch[start:stop]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], lot_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce a group's rows into batches of up to about `lot_bytes` of text.

    A group normally fits in one batch, but duplicate rows share a hash and can skew a group so that it needs several.
    """
    pending, remaining_bytes = [], lot_bytes
    for batch in batches:
        start = 0
        for stop, size in enumerate(
            np.diff(flatten_bytes(batch["text"])[1]).tolist(), 1
        ):
            remaining_bytes -= size + 1
            if remaining_bytes <= 0:
                yield pa.concat_batches([*pending, batch[start:stop]])
                pending = []
                remaining_bytes = lot_bytes
                start = stop
        if start < len(batch):
            pending.append(batch[start:])
    if pending:
        yield pa.concat_batches(pending)
