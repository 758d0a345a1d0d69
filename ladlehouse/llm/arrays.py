"""Vectorized operations on text batches and ragged arrays that avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def hash_rows(columns: Iterable[np.ndarray], seeds: np.ndarray | int = 0) -> np.ndarray:
    """Compute a 64-bit hash per row of integer columns. Pass hashes of earlier columns as `seeds` to chain calls."""
    for column in columns:
        # The increment, shifts and multipliers come from the SplitMix64 generator.
        mixed = (column.astype(np.uint64, copy=False) ^ seeds) + np.uint64(
            0x9E3779B97F4A7C15
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed ^= mixed >> shift
            mixed *= np.uint64(multiplier)
        mixed ^= mixed >> 31
        seeds = mixed
    return seeds


def to_binary_array(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes with 64-bit offsets, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit them."""
    texts = to_binary_array(texts)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, split at `offsets` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    cumulative_bytes = flatten_bytes(texts)[1] + np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
                )
            )
            - 1,
        )
        yield texts[start:stop]
        start = stop


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace, and hash the words.

    Returns a 64-bit hash of each distinct word, the index into those hashes of every word in text order, and the word
    count of each text.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_counts = np.diff(
        lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            token_lists.offsets.to_numpy()
        ]
    )
    return hashes, words.indices.to_numpy(), word_counts
