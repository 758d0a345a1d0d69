"""Tokenize texts with a per-word cache to avoid re-encoding repeated words.

Most tokenizers never merge across the start of a word or between a word and its trailing punctuation. Texts are split
at those boundaries, and each worker reuses cached ids for words it has seen. The result matches whole-text encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ladlehouse.llm.arrays import build_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_VOCABULARY_BYTES = 2**27

# Word cache capacity: about 70 MB per worker.
_REMEMBERED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 48

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Common trailing punctuation. If left attached, each mark would create a separate cache entry for the same word.
_TRAILING_PUNCTUATION = ".,;:!?"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

# A single-token separator, used to encode many words in one call and then split the ids by word.
_SEPARATOR = b" ~"

# These texts detect tokenizers that depend on context across words or add a prefix or suffix to each text.
_PROBE_TEXTS = (
    "It's the end.\nOf  the\n\n\nline, in the 12 34!\n x \t\né ́Σ   y\r\nz \n",
    " a.b;c:d?e!f",
    "",
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so that workers do not need a local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes that a vocabulary may take"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class CachingEncoder:
    """Batch encoder that adds a per-word cache to `encode`, a function mapping strings to lists of token ids.

    Words that could start one of the `special_tokens` stay attached to the preceding text. If `vocabulary` is given,
    trailing punctuation is split off unless it follows a letter in some token. Falls back to encoding whole texts if
    splitting changes the tokenizer's output.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        special_tokens: Iterable[str] = (),
        vocabulary: Collection[str] = (),
    ) -> None:
        self._encode = encode
        merged_punctuation = (
            re.findall(f"[A-Za-z]([{_TRAILING_PUNCTUATION}])", " ".join(vocabulary))
            if vocabulary
            else _TRAILING_PUNCTUATION
        )
        self._closes_word = np.isin(
            np.arange(256),
            [
                ord(char)
                for char in _TRAILING_PUNCTUATION
                if char not in merged_punctuation
            ],
        )
        self._remembered: dict[bytes, bytes] = {}
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in special_tokens),
            ]
        ] = False
        (self._divider_ids,) = encode([_SEPARATOR.decode()])
        if self.encode(pa.array(_PROBE_TEXTS))[0].tolist() != list(
            chain.from_iterable(encode(list(_PROBE_TEXTS)))
        ):
            self._starts_word[:] = self._closes_word[:] = False
            self._remembered.clear()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null text is treated as empty.

        If `end_id` is given, it is appended to each text's ids.
        """
        content, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        space_indices = np.flatnonzero(
            (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
        )
        is_boundary[space_indices] = self._starts_word[content[space_indices + 1]]
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        is_boundary[text_offsets - 1] = False
        punctuation_indices = np.flatnonzero(self._closes_word[content])
        is_boundary[punctuation_indices] = _IS_LETTER[content[punctuation_indices - 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = build_binary_array(content, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        packed, word_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        ids = packed.view(TOKEN_ID_DTYPE)
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: Sequence[bytes]) -> list[bytes]:
        cache = self._remembered
        results = list(map(cache.get, words))
        for miss_indices in batched(
            (i for i, ids in enumerate(results) if ids is None), 256
        ):
            if len(cache) >= _REMEMBERED_WORDS:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(_REMEMBERED_WORDS // 4):
                    cache.popitem()
            ids_by_word = self._encode_new([words[i] for i in miss_indices])
            for i in miss_indices:
                word = words[i]
                results[i] = ids_by_word[word]
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    cache[word] = results[i]
        return results

    def _encode_new(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed ids. For speed, words starting at a whitespace split are encoded as one text."""
        starts_word, separator_byte, ids_by_word = (
            self._starts_word.tolist(),
            _SEPARATOR[-1],
            {},
        )
        joinable = [
            w
            for w in words
            if len(w) > 1
            and w[0] in b" \n"
            and starts_word[w[1]]
            and separator_byte not in w
        ]
        if len(self._divider_ids) == 1:
            ids = np.array(
                self._encode([_SEPARATOR.join(joinable).decode(errors="replace")])[0],
                TOKEN_ID_DTYPE,
            )
            packed = ids.tobytes()
            item_size = TOKEN_ID_DTYPE.itemsize
            separator_offsets = (
                np.flatnonzero(ids == self._divider_ids[0]) * item_size
            ).tolist()
            if len(separator_offsets) == len(joinable) - 1:
                segments = (
                    packed[start + item_size : stop]
                    for start, stop in pairwise(
                        [-item_size, *separator_offsets, len(packed)]
                    )
                )
                ids_by_word = dict(zip(joinable, segments, strict=True))
        remaining = [word for word in words if word not in ids_by_word]
        for word, ids in zip(
            remaining,
            self._encode([word.decode(errors="replace") for word in remaining]),
            strict=True,
        ):
            ids_by_word[word] = np.array(ids, TOKEN_ID_DTYPE).tobytes()
        return ids_by_word


@lru_cache(maxsize=1)
def library_encoder(definition: bytes) -> CachingEncoder:
    """Return this worker's encoder for a `tokenizers` JSON file. It never adds special tokens, pads or truncates."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    special_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return CachingEncoder(encode, special_tokens, tokenizer.get_vocab())
