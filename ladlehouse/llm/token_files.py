"""Read and write a corpus as one token id stream, stored in plane-shuffled, compressed blocks with a chunk index.

    <folder>/part-*.planes   consecutive blocks (see `planes`); all but the last in a file have the same token count
    <folder>/index/          Parquet, one row per block: its location and the documents that start in it

Each task writes one range of document ids to a file whose name is unique to the task attempt. A file becomes part of
the dataset only when Spark commits the index, so readers never see leftovers from failed or retried tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladlehouse.files import Folder
from ladlehouse.llm.arrays import build_binary_array, lengths_to_offsets
from ladlehouse.llm.planes import BIT_PLANES, BYTE_PLANES, encode_block, read_block
from ladlehouse.llm.runtime import TaskFolder, configure_session
from ladlehouse.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    broadcast_vocabulary,
    library_encoder,
)
from ladlehouse.session import get_shuffle_partitions

INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "byte_size": pa.int64(),
        # The block's token offset within the file, and its token count.
        "ids_before": pa.int64(),
        "ids": pa.int64(),
        # Number of leading tokens that continue a document from an earlier block.
        "carried_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_ids: int = 2**16,
    plane_bits: int = BYTE_PLANES,
    level: int = 3,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    Null or empty text produces only `end_id`; long texts span multiple blocks. Every row is written: null `doc_id`
    values sort first, and ties are broken by a hash of the text. Empty input produces an empty index.
    Other columns are ignored.
    """
    if plane_bits not in (BIT_PLANES, BYTE_PLANES) or block_ids < 1:
        raise ValueError("A plane has 1 or 8 bits, and a block at least one id")
    spark = documents.sparkSession
    configure_session(spark)
    write = partial(
        _write_partition,
        folder=Folder(spark, folder).path,
        vocabulary=broadcast_vocabulary(spark, tokenizer_file),
        end_id=end_id,
        block_ids=block_ids,
        encode=partial(encode_block, plane_bits=plane_bits, level=level),
    )
    keyed_df = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    sorted_df.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens`, and `ids` as little-endian uint32.

    If `doc_range` is given, return only documents in that inclusive id range and read only their blocks.
    """
    configure_session(spark)
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    part_sizes = dict(sorted(index.groupBy("part").agg(F.sum("ids")).collect()))
    part_starts = dict(
        zip(part_sizes, accumulate(part_sizes.values(), initial=0), strict=False)
    )
    if doc_range:
        index = index.where(
            F.exists("doc_ids", lambda doc_id: doc_id.between(*doc_range))
        )
    # Repartition because the index is tiny relative to the decoding work; its input splits would leave most cores idle.
    chunks = index.where("size(doc_ids) > 0").repartitionByRange(
        get_shuffle_partitions(spark), "part", "byte_offset"
    )
    read = partial(
        _read_chunks, folder=Folder(spark, folder).path, part_starts=part_starts
    )
    documents = chunks.sortWithinPartitions("part", "byte_offset").mapInArrow(
        read, from_arrow_schema(_DOCUMENT_SCHEMA)
    )
    return (
        documents.where(F.col("doc_id").between(*doc_range)) if doc_range else documents
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    block_ids: int,
    encode: partial,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = library_encoder(vocabulary.value)
    encoded = (
        (batch["doc_id"].to_pylist(), *encoder.encode(batch["text"], end_id))
        for batch in chain([first_batch], batches)
    )
    partition_id = TaskContext.get().partitionId()
    location = {
        "part": partition_id,
        "file": f"part-{partition_id:06d}-{uuid.uuid4().hex}.planes",
        "byte_offset": 0,
        "ids_before": 0,
    }
    with TaskFolder(folder).create(location["file"]) as stream:
        for ids, metadata in _split_into_blocks(encoded, block_ids):
            byte_size = stream.write(encode(ids))
            yield pa.RecordBatch.from_pylist(
                [{**location, "byte_size": byte_size, "ids": len(ids), **metadata}],
                INDEX_SCHEMA,
            )
            location["byte_offset"] += byte_size
            location["ids_before"] += len(ids)


def _split_into_blocks(
    encoded: Iterable[tuple[list[int | None], np.ndarray, np.ndarray]], block_size: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Split encoded batches into blocks of `block_size` ids, each with metadata for the documents that start in it."""
    segments = []
    free_slots = block_size
    metadata = {"carried_ids": 0, "doc_ids": [], "doc_lengths": []}
    for doc_ids, ids, offsets in encoded:
        for doc_id, remaining in zip(
            doc_ids, np.split(ids, offsets[1:-1]), strict=True
        ):
            metadata["doc_ids"].append(doc_id)
            metadata["doc_lengths"].append(len(remaining))
            while len(remaining) >= free_slots:
                yield np.concatenate([*segments, remaining[:free_slots]]), metadata
                segments = []
                remaining = remaining[free_slots:]
                free_slots = block_size
                metadata = {
                    "carried_ids": min(len(remaining), block_size),
                    "doc_ids": [],
                    "doc_lengths": [],
                }
            segments.append(remaining)
            free_slots -= len(remaining)
    if free_slots < block_size:
        yield np.concatenate(segments), metadata


def _read_chunks(
    batches: Iterator[pa.RecordBatch], folder: str, part_starts: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_name, file_chunks in groupby(chunks, itemgetter("file")):
        with TaskFolder(folder).open(file_name) as stream:
            position, block = None, None
            for chunk in file_chunks:
                # Reuse the decoded block if the previous chunk's last document ended in it.
                if position != chunk["byte_offset"]:
                    position, block = stream.seek(chunk["byte_offset"]), read_block(
                        stream
                    )
                offsets = chunk["carried_ids"] + lengths_to_offsets(
                    np.array(chunk["doc_lengths"])
                )
                blocks, num_decoded = [block], len(block)
                while num_decoded < offsets[-1]:
                    position, block = stream.tell(), read_block(stream)
                    blocks.append(block)
                    num_decoded += len(block)
                ids = build_binary_array(
                    np.concatenate(blocks, dtype=TOKEN_ID_DTYPE), offsets
                )
                starts = part_starts[chunk["part"]] + chunk["ids_before"] + offsets[:-1]
                yield pa.record_batch(
                    [chunk["doc_ids"], starts, np.diff(offsets), ids],
                    schema=_DOCUMENT_SCHEMA,
                )
