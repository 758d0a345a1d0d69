"""Read-only lookup tables from 64-bit hashes to counts, stored as sorted arrays that workers memory-map.

The top bits of a hash select the shard, which is one uncompressed Arrow file. The next bits select a bucket of about
eight entries via the `starts` offset array, and only the bits after those are stored, in `tails`. Count rows are
dictionary-encoded, since few are distinct. With 32-bit tails an entry takes six or seven bytes, and the false positive
rate for missing keys is about two in a billion.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ladlehouse.llm.arrays import (
    downcast_unsigned,
    lengths_to_offsets,
    hash_rows,
    find_run_starts,
)
from ladlehouse.llm.runtime import TaskFolder


def get_shard_ids(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard ID of each hash, taken from its top `shard_bits` bits."""
    return downcast_unsigned(hashes >> np.uint64(64 - shard_bits))


def write_shard(
    folder: str,
    shard: int,
    shard_bits: int,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    tail_dtype: type = np.uint32,
) -> None:
    """Write one shard to an Arrow file. Rows must be sorted by hash in ascending order."""
    bucket_bits = (len(hashes) // 12).bit_length()
    buckets, tails = _split_hashes(
        hashes << np.uint64(shard_bits), bucket_bits, np.dtype(tail_dtype)
    )
    codes = pa.array(hash_rows(columns)).dictionary_encode().indices.to_numpy()
    row_by_code = np.empty(codes.max(initial=-1) + 1, np.int64)
    row_by_code[codes] = np.arange(len(codes))
    arrays = {
        "starts": downcast_unsigned(
            lengths_to_offsets(np.bincount(buckets, minlength=2**bucket_bits))
        ),
        "tails": tails,
        "codes": downcast_unsigned(codes),
        **{
            f"column_{index}": downcast_unsigned(column[row_by_code])
            for index, column in enumerate(columns)
        },
    }
    batch = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(a)], a)
            for key, a in arrays.items()
        }
    )
    with TaskFolder(folder).create(_shard_file_name(shard)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


class Shard:
    """A memory-mapped shard file. Pages are loaded on demand and shared by all workers on a machine."""

    def __init__(self, path: str) -> None:
        with pa.memory_map(path) as source:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            ]
        self._starts, self._tails, self.codes, *self.columns = arrays

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hashes found and their dictionary codes. The shard bits must already be shifted out."""
        buckets, query_tails = _split_hashes(
            hashes, (len(self._starts) - 1).bit_length() - 1, self._tails.dtype
        )
        low = self._starts[buckets].astype(np.int64)
        high = self._starts[buckets + 1].astype(np.int64)
        if not len(self._tails):
            return low < high, self.codes
        for bit in reversed(range(int((high - low).max(initial=1) - 1).bit_length())):
            probe = low + 2**bit
            low = np.where(
                (probe < high) & (self._tails.take(probe, mode="clip") <= query_tails),
                probe,
                low,
            )
        present = (low < high) & (self._tails.take(low, mode="clip") == query_tails)
        return present, self.codes[low[present]]


@lru_cache(maxsize=2**15)
def mapped_shard(folder: str, shard: int) -> Shard:
    """Memory-map a shard and cache it for later tasks on this worker."""
    return Shard(f"{folder}/{_shard_file_name(shard)}")


def look_up(
    folder: str, shard_bits: int, hashes: np.ndarray, num_columns: int
) -> np.ndarray:
    """Return the first `num_columns` counts of each hash, indexed by column and then hash. Missing hashes get zeros."""
    shard_ids = get_shard_ids(hashes, shard_bits)
    order = np.argsort(shard_ids, kind="stable")
    counts = np.zeros((num_columns, len(hashes)), np.int64)
    for start, stop in pairwise([*find_run_starts(shard_ids[order]), len(order)]):
        indices = order[start:stop]
        shard = mapped_shard(folder, int(shard_ids[indices[0]]))
        present, codes = shard.find(hashes[indices] << np.uint64(shard_bits))
        indices = indices[present]
        for values, column in zip(counts, shard.columns, strict=False):
            values[indices] = column.take(codes)
    return counts


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.arrow"


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, tail_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    tails = (hashes << np.uint64(bucket_bits)) >> np.uint64(
        64 - 8 * tail_dtype.itemsize
    )
    return (hashes >> np.uint64(64 - bucket_bits)).astype(np.int64), tails.astype(
        tail_dtype
    )
