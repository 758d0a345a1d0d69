"""Test exact and near-duplicate detection against dictionary-based and all-pairs reference implementations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ladlehouse.llm import queries
from ladlehouse.llm.exact_duplicates import (
    EXACT_DUPLICATES_SQL,
    TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ladlehouse.llm.minhash import Postings, MinHashConfig
from ladlehouse.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from ladlehouse.llm.radix_trie import RadixTrie
from tests.llm.samples import (
    compute_reference_components,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    shingles_of,
)
from tests.support import values

KEYS = st.lists(st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff"]), max_size=5).map(
    b"".join
)


@given(st.lists(st.tuples(KEYS, st.none() | st.integers(-5, 5))), st.integers(0, 3000))
def test_trie_preserves_min_id_per_key_across_eviction(pairs, keep_bytes):
    trie, ids_by_key = RadixTrie(), defaultdict(list)
    for key, doc_id in pairs:
        trie.insert(key, doc_id)
        ids_by_key[key].append(doc_id)
    expected = [
        (key, min(set(ids) - {None}, default=None), len(ids))
        for key, ids in sorted(ids_by_key.items())
    ]
    assert list(trie.entries()) == expected

    evicted = list(trie.evict(keep_bytes))
    retained = list(trie.entries())
    assert trie.size_in_bytes <= keep_bytes
    assert evicted == sorted(evicted) and sorted(evicted + retained) == expected
    assert not {entry.key[:1] for entry in evicted} & {
        entry.key[:1] for entry in retained
    }


@pytest.mark.parametrize("trie_bytes", [3000, TRIE_BYTES])
def test_exact_duplicates_with_and_without_spilling(strained_spark, trie_bytes):
    rows = [row[:2] for row in make_edge_case_rows()]
    rows += [
        (1000 + n, generate_prose(n % 30).replace(" ", " \t"[n % 2] * (1 + n % 3)))
        for n in range(120)
    ]
    rows += [(2000 + n, generate_prose("hot")) for n in range(100)] + [
        (2000, generate_prose("hot")),
        (None, "only null ids"),
    ] * 2
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    expected = Counter()
    for digest, ids in groups.items():
        min_id = min(set(ids) - {None}, default=None)
        expected.update(
            (doc_id, min_id, len(ids), i == ids.index(min_id), digest)
            for i, doc_id in enumerate(ids)
        )

    df = documents(strained_spark, rows)
    assert (
        Counter(map(tuple, find_exact_duplicates(df, trie_bytes).collect())) == expected
    )
    deduped_rows = drop_exact_duplicates(df, trie_bytes).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        row[0] for row in expected if row[3]
    )
    assert set(deduped_rows) <= set(df.collect())


def test_exact_duplicate_groups_match_reference_sql(spark, medium_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_folder}/documents.parquet'"
        )
        expected = connection.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert values(queries.exact_duplicate_groups(spark, medium_folder)) == sorted(
        expected
    )


@pytest.mark.parametrize("threshold", [1, 45, 64, 100])
def test_postings_find_all_signatures_meeting_collision_threshold(threshold):
    rng = np.random.default_rng(threshold)
    diff_mask = rng.random((80, 100)) < rng.random((80, 1))
    signatures = 10 * np.arange(100) + diff_mask * rng.integers(1, 4, diff_mask.shape)
    postings = Postings(signatures)
    eligible = np.arange(80) % 5 > 0
    for doc_index, signature in enumerate(signatures):
        expected = np.flatnonzero(
            ((signatures == signature).sum(axis=1) >= threshold) & eligible
        )
        assert (
            sorted(postings.matches(doc_index, threshold, eligible))
            == expected.tolist()
        )


def test_minhash_collisions_match_binomial_mean_and_variance():
    config, z_scores = MinHashConfig(), []
    for seed in range(300):
        texts = [
            generate_prose(seed, 200),
            apply_random_edits(generate_prose(seed, 200), seed, 4),
        ]
        left, right = map(shingles_of, texts)
        jaccard = len(left & right) / len(left | right)
        collisions = np.equal(
            *config.signatures(config.shingle_sets(pa.array(texts)))
        ).sum()
        z_scores.append(
            (collisions - 128 * jaccard) / np.sqrt(128 * jaccard * (1 - jaccard))
        )
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


def make_near_duplicates():
    """Build a cluster at varying edit distances, a long transitive chain, and pairs at and just below 85% similarity."""
    cluster = [
        apply_random_edits(generate_prose("crowd", 150), seed, seed % 7)
        for seed in range(160)
    ]
    cluster += [
        apply_random_edits(text, 500 + seed, 1)
        for seed, text in enumerate(cluster[::3])
    ]
    chain = [
        " ".join(f"link{n}" for n in range(start, start + 104))
        for start in range(0, 240, 6)
    ]
    sizes = [("a", 104), ("a", 89), ("b", 104), ("b", 88)]
    borderline = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes
    ]
    return [
        *(row[:2] for row in make_edge_case_rows()),
        *enumerate([*cluster, *chain, *borderline, "ONE", "", None], 1000),
    ]


@pytest.mark.parametrize("block_shingles", [12_000, BLOCK_SHINGLES])
def test_near_duplicates_match_reference_regardless_of_block_size(
    strained_spark, block_shingles
):
    rows = make_near_duplicates()
    actual = find_near_duplicates(
        documents(strained_spark, rows), MinHashConfig(percent=85), block_shingles
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        compute_reference_components(rows, 85)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_prose(1)),
        (2, apply_random_edits(generate_prose(1), 0, 1)),
        (None, generate_prose(1)),
        (4, generate_prose(2)),
        (4, generate_prose(2)),
        (4, generate_prose(3)),
    ]
    df = documents(spark, [*rows, (5, None), (6, "")])
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert values(deduped_df, "doc_id", "text") == [
        *sorted([rows[1], rows[4], rows[5]]),
        (5, None),
        (6, ""),
    ]


def test_near_duplicate_groups_match_reference_on_sample_corpus(spark, medium_folder):
    rows = values(
        spark.read.parquet(f"{medium_folder}/documents.parquet"), "doc_id", "text"
    )
    actual_df = queries.near_duplicate_groups(spark, medium_folder)
    assert values(
        actual_df, "doc_id", "n_shingles", "component_id"
    ) == compute_reference_components(rows, 85)
