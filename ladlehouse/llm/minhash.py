"""Shingling, MinHash signatures, and an inverted-index similarity join for clustering bounded blocks of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from ladlehouse.llm.arrays import (
    hash_words,
    lengths_to_offsets,
    hash_rows,
    find_run_starts,
    concat_ranges,
)

_SHINGLES_PER_STEP = 512
_LISTS_PER_STEP = 32


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for finding near-duplicates: texts whose word shingle sets have at least `percent`% Jaccard similarity.

    Only pairs whose signatures collide in enough of their `coordinates` are compared. The false negative rate is at
    most `miss_rate` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-7

    @cached_property
    def min_collisions(self) -> int:
        """The match threshold: the lower `miss_rate` quantile of the binomially distributed collision count."""
        p, n = self.percent / 100, self.coordinates
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    @property
    def prefix_length(self) -> int:
        """The prefix filter length: matching signatures collide at least once in any coordinate subset of this size."""
        return self.coordinates - self.min_collisions + 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        hashes, word_indices, lengths = hash_words(texts)
        word_hashes = hashes[word_indices]
        shingle_size = self.shingle_words
        shingles = hash_rows(
            np.roll(word_hashes, -offset) for offset in range(shingle_size)
        )
        shingle_sets = []
        for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
            if 0 < stop - start < shingle_size:
                shingle_sets.append(hash_rows(word_hashes[start:stop, None]))
            else:
                sorted_shingles = np.sort(
                    shingles[start : max(start, stop - shingle_size + 1)]
                )
                shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        return shingle_sets

    def signatures(
        self, shingle_sets: list[np.ndarray], length: int | None = None
    ) -> np.ndarray:
        """Compute one MinHash signature row per shingle set, limited to the first `length` coordinates if given.

        Each entry packs a coordinate-value pair: the coordinate index, followed by the low bits of its minimum hash.
        """
        coordinates = np.arange(self.coordinates, dtype=np.uint64)[:length]
        multipliers = hash_rows([coordinates])[:, None] | np.uint64(1)
        min_hashes = np.full(
            (len(shingle_sets), len(coordinates)), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                np.minimum(
                    row,
                    (multipliers * shingles[start : start + _SHINGLES_PER_STEP]).min(
                        axis=1
                    ),
                    out=row,
                )
        value_bits = 64 - (self.coordinates - 1).bit_length()
        return (
            coordinates << np.uint64(value_bits)
            | min_hashes & np.uint64(2**value_bits - 1)
        ).view(np.int64)


class Postings:
    """An inverted index from each coordinate-value pair to the documents whose signatures contain it."""

    def __init__(self, signatures: np.ndarray) -> None:
        _, list_ids, self._lengths = np.unique(
            signatures.ravel(), return_inverse=True, return_counts=True
        )
        self._lists = list_ids.reshape(signatures.shape).astype(np.int32)
        self._starts = lengths_to_offsets(self._lengths)
        self._documents = np.argsort(list_ids, kind="stable") // signatures.shape[1]

    def matches(
        self, doc_index: int, min_collisions: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return `eligible` documents on at least `min_collisions` of this document's lists, most collisions first.

        A match must appear in one of the shortest posting lists (the prefix), so only those are merged. The long
        lists are probed only for existing candidates, and a candidate is pruned as soon as it cannot reach the
        threshold with the remaining lists (DivideSkip; Li, Lu and Lu, 2008).
        """
        list_ids = self._lists[doc_index]
        prefix, suffix = np.split(
            np.argsort(self._lengths[list_ids]), [len(list_ids) - min_collisions + 1]
        )
        merged = self._documents[
            concat_ranges(
                self._starts[list_ids[prefix]], self._lengths[list_ids[prefix]]
            )
        ]
        counts = np.bincount(merged, minlength=len(eligible)) * eligible
        candidates = np.flatnonzero(counts)
        counts = counts[candidates]
        while len(suffix) and len(candidates):
            batch = suffix[:_LISTS_PER_STEP]
            suffix = suffix[_LISTS_PER_STEP:]
            counts += (self._lists[candidates[:, None], batch] == list_ids[batch]).sum(
                axis=1
            )
            can_match = counts + len(suffix) >= min_collisions
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates[np.argsort(-counts)]


class _ExactSimilarity:
    """Verifies candidates using the exact Jaccard similarity of their full shingle sets."""

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        distinct, self._shingles = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = lengths_to_offsets(self._sizes)
        self._last_holder = np.full(len(distinct), -1, np.int32)

    def reaching(
        self, min_percent: int, doc_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        self._last_holder[
            self._shingles[self._starts[doc_index] : self._starts[doc_index + 1]]
        ] = doc_index
        sizes = self._sizes[candidates]
        is_shared = (
            self._last_holder[
                self._shingles[concat_ranges(self._starts[candidates], sizes)]
            ]
            == doc_index
        )
        num_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * num_shared
            >= min_percent * (sizes + self._sizes[doc_index] - num_shared)
        ]


def cluster_block_pair(
    texts: pa.Array, labels: np.ndarray, left_size: int, config: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Merge the clusters of near-duplicate texts and yield (old label, smallest label in cluster) for changed labels.

    If `left_size` is nonzero, the first `left_size` texts are compared only with the remaining texts. Texts already in
    the same cluster are not compared, so a group of near-duplicates takes about one comparison per member.
    """
    shingle_sets = config.shingle_sets(texts)
    postings = Postings(config.signatures(shingle_sets))
    verifier = None
    indices = np.arange(len(shingle_sets))
    cluster_ids = labels.copy()
    for doc_index in range(left_size or 1, len(shingle_sets)):
        eligible = (indices < (left_size or doc_index)) & (
            cluster_ids != cluster_ids[doc_index]
        )
        candidates = postings.matches(doc_index, config.min_collisions, eligible)
        batch_size = 1
        while len(candidates):
            verifier = verifier or _ExactSimilarity(shingle_sets)
            if len(
                duplicates := verifier.reaching(
                    config.percent, doc_index, candidates[:batch_size]
                )
            ):
                ids_to_merge = cluster_ids[np.append(duplicates, doc_index)]
                cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
            remaining = candidates[batch_size:]
            candidates = remaining[cluster_ids[remaining] != cluster_ids[doc_index]]
            batch_size = 16 * batch_size
    yield from {
        pair
        for pair in zip(labels.tolist(), cluster_ids.tolist(), strict=True)
        if pair[0] != pair[1]
    }
