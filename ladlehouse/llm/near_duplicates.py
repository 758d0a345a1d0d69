"""Near-duplicate detection using an inverted-index join on MinHash signatures.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed by the (position, value) pairs of its signature. With pairs sorted by ascending frequency, two
   nodes that reach the match threshold must share a pair in their *prefixes* (prefix filtering). A first pass over
   truncated signatures prunes most nodes, because their prefixes contain only unique pairs. Texts are fetched for the
   remaining nodes. Boilerplate pairs have long posting lists but rarely appear in a prefix.
3. Prefix posting lists with the same leader node are merged into a candidate group, or *cell*. A task counts the
   collisions within a cell and verifies matches against the full shingle sets (see `minhash.cluster_block_pair`).
4. A large cell is split into blocks that each include the leader, which is enough to connect a large cluster of near
   duplicates. Nodes outside the cell's largest component are then compared with every block, so no match is missed.

Candidate pairs are never materialized: a task returns at most one edge per node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladlehouse.llm.corpus import deduplicate_by_key, row_key, filter_by_keys
from ladlehouse.llm.minhash import MinHashConfig, cluster_block_pair
from ladlehouse.llm.runtime import (
    configure_session,
    checkpoint_to_parquet,
    checkpoint_with_metrics,
)
from ladlehouse.operators.components import connected_components
from ladlehouse.operators.lookups import lookup_join

# Target number of shingles per block. A task holds at most two blocks.
BLOCK_SHINGLES = 2**20

# Fixed overhead added to each node's shingle count, which also limits the number of short texts in a block.
_NODE_WEIGHT = 512

_SIGNATURE_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.list_(pa.int64())}
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def find_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (whether `doc_id` equals `component_id`).

    Text is split on ASCII whitespace, and A to Z are lowercased. A null text, or one without words, has no shingles and
    matches nothing. Rows that share an id are treated as separate documents. `component_id` is null only if the group
    has no non-null id. Empty input returns no rows, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(documents, config, block_shingles)
    kept_expr = "key.doc_id <=> first.doc_id AS kept"
    return groups.selectExpr(
        "key.doc_id", "n_shingles", "first.doc_id AS component_id", kept_expr
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each near-duplicate group, preserving all columns."""
    canonical_keys = (
        _assign_duplicate_groups(documents, config, block_shingles)
        .where("key = first")
        .select("key")
    )
    return filter_by_keys(documents, row_key("text"), canonical_keys, once=True)


def _assign_duplicate_groups(
    documents: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with the key of its group's canonical row as `first`."""
    configure_session(documents.sparkSession)
    keyed = documents.select(row_key("text").alias("key"), "text")
    # Compute a third more than the prefix length to allow for shared passages in otherwise unique texts.
    signatures = _compute_signatures(
        keyed, config, length=config.prefix_length * 4 // 3
    )
    rows = checkpoint_to_parquet(
        signatures.withColumn("node", F.monotonically_increasing_id())
    )
    canonical_row = F.expr(
        "min(struct(key.doc_id IS NULL AS nameless, key, node, n_shingles)) AS first"
    )
    digest_groups = rows.where("n_shingles > 0").groupBy("digest").agg(canonical_row)
    nodes = checkpoint_to_parquet(
        digest_groups.select("digest", "first.key", "first.node", "first.n_shingles")
    )

    candidates = checkpoint_to_parquet(
        nodes.join(_find_isolated_nodes(rows, config), "node", "left_anti").select(
            "key", "node"
        )
    )
    # Force a sort-merge join: keys grow with the corpus and compress so well that file size understates broadcast cost.
    texts = checkpoint_to_parquet(
        deduplicate_by_key(
            keyed.join(candidates.hint("merge"), "key"), F.col("node")
        ).select("node", "text")
    )
    members = checkpoint_to_parquet(
        _cells(checkpoint_to_parquet(_compute_signatures(texts, config)), config)
    )
    labels = _find_connected_components(members, texts, config, block_shingles)

    labelled = _with_labels(nodes, labels)
    canonical = lookup_join(
        labelled, labelled.groupBy("label").agg(canonical_row), "label"
    )
    assigned = lookup_join(
        rows.drop("signature"),
        canonical.selectExpr("digest", "first.key AS first"),
        "digest",
        how="left",
    )
    return assigned.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")


def _compute_signatures(
    df: DataFrame, config: MinHashConfig, length: int | None = None
) -> DataFrame:
    """Replace `text` with `n_shingles`, a shingle set `digest` and a `signature`, optionally truncated to `length`."""

    @F.arrow_udf(from_arrow_schema(_SIGNATURE_SCHEMA))
    def compute_minhash(texts: pa.Array) -> pa.Array:
        sets = config.shingle_sets(texts)
        columns = [
            map(len, sets),
            map(xxhash.xxh3_128_digest, sets),
            config.signatures(sets, length),
        ]
        return pa.record_batch(
            list(map(list, columns)), schema=_SIGNATURE_SCHEMA
        ).to_struct_array()

    return df.withColumn("text", compute_minhash("text")).selectExpr(
        "* EXCEPT (text)", "text.*"
    )


def _find_isolated_nodes(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each `node` that has too many unique signature pairs to reach the match threshold with any other."""
    postings = signatures.selectExpr("node", "explode(signature) AS pair")
    unique_pairs = (
        postings.groupBy("pair")
        .agg(F.min("node").alias("node"), F.count("*").alias("length"))
        .where("length = 1")
    )
    return (
        unique_pairs.groupBy("node")
        .count()
        .where(F.col("count") >= config.prefix_length)
    )


def _cells(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Group candidates into cells, returning `cell` (the leader's node id), each member `node` and its `weight`."""
    postings = nodes.selectExpr(
        "node", f"n_shingles + {_NODE_WEIGHT} AS weight", "explode(signature) AS pair"
    )
    shared = lookup_join(
        postings, postings.groupBy("pair").count().where("count > 1"), "pair"
    )
    ranked = shared.groupBy("node", "weight").agg(
        F.expr("sort_array(collect_list(struct(count, pair))).pair AS pairs")
    )
    # Unique pairs sort first in a prefix; `reach` is the number of prefix positions left for shared pairs.
    candidates = ranked.withColumn(
        "reach", F.size("pairs") - config.min_collisions + 1
    ).where("reach > 0")
    prefixes = checkpoint_to_parquet(
        candidates.selectExpr(
            "node", "weight", "reach", "explode(slice(pairs, 1, reach)) AS pair"
        )
    )
    # The node with the largest `reach` is in the most posting lists of its group, so as leader it gives the fewest cells.
    leaders = prefixes.groupBy("pair").agg(
        F.expr("max(struct(reach, node)).node AS cell"), F.expr("count(*) AS length")
    )
    return (
        lookup_join(prefixes, leaders.where("length > 1"), "pair")
        .select("cell", "node", "weight")
        .distinct()
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return a connected component `label` for every `node` that has at least one edge."""
    block_counts = members.groupBy("cell").agg(
        F.expr(f"ceil(sum(weight) / {block_shingles}) AS blocks")
    )
    cells, metrics = checkpoint_with_metrics(block_counts, large="count_if(blocks > 1)")
    blocks_expr = "if(node = cell, sequence(0, blocks - 1), array(pmod(xxhash64(cell, node), blocks)))"
    assignments = lookup_join(members, cells, "cell").selectExpr(
        "cell", "node", f"explode({blocks_expr}) AS block"
    )
    edges = _find_similarity_edges(
        assignments.selectExpr("*", "block AS other", "node AS label"), texts, config
    )
    labels = _merge_components(_label_by_min_neighbour(edges), edges)
    if not metrics["large"]:
        return labels

    large_cell_members = _with_labels(
        lookup_join(members, cells.where("blocks > 1"), "cell", how="left_semi"), labels
    )
    edges = _find_similarity_edges(
        _build_candidate_block_pairs(large_cell_members, block_shingles), texts, config
    )
    new_labels = _label_by_min_neighbour(edges).join(labels, "node", "left_anti")
    return _merge_components(labels.union(new_labels), edges)


def _build_candidate_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build block pairs so that any two members of a cell are compared, unless both are in its largest component."""
    members = checkpoint_to_parquet(members)
    component_weights = members.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("cell").agg(
        F.expr("max(struct(weight, label)).label AS core"),
        F.expr(f"ceil(max(weight) / {block_shingles}) AS core_blocks"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS rest_blocks"),
    )
    hashed = lookup_join(members, layouts.where("rest_blocks > 0"), "cell").withColumn(
        "draw", F.xxhash64("cell", "node")
    )
    return hashed.selectExpr(
        "cell",
        "node",
        "label",
        "if(label = core, rest_blocks + pmod(draw, core_blocks), pmod(draw, rest_blocks)) AS block",
        "explode(sequence(0, rest_blocks + if(label = core, 0, core_blocks) - 1)) AS other",
    )


def _find_similarity_edges(
    block_pairs: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare each (`block`, `other`) pair within a cell and return edges from a label `a` to a smaller label `b`."""

    def find_edges(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("block")
        blocks = block_pair["block"].to_numpy()
        labels = block_pair["label"].to_numpy()
        split_index = int(np.searchsorted(blocks, blocks[-1]))
        edges = cluster_block_pair(
            block_pair["text"].combine_chunks(), labels, split_index, config
        )
        return pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges], _EDGE_SCHEMA)

    with_texts = lookup_join(block_pairs, texts, "node").selectExpr(
        "cell",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "label",
        "text",
    )
    return checkpoint_to_parquet(
        with_texts.groupBy("cell", "low", "high").applyInArrow(
            find_edges, from_arrow_schema(_EDGE_SCHEMA)
        )
    )


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _label_by_min_neighbour(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest id among itself and its neighbours.

    The edges form star graphs, most of which are complete components, so few labels need merging afterwards.
    """
    return (
        edges.selectExpr("explode(array(a, b)) AS node", "b")
        .groupBy("node")
        .agg(F.min("b").alias("label"))
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign one label to all nodes connected by a shared label or an edge. Every edge endpoint must be labelled."""
    labels = checkpoint_to_parquet(labels)
    for endpoint in "ab":
        edges = (
            lookup_join(edges, labels.toDF(endpoint, "label"), endpoint)
            .withColumn(endpoint, F.col("label"))
            .drop("label")
        )
    merged = lookup_join(
        labels,
        connected_components(edges).toDF("label", "component"),
        "label",
        how="left",
    )
    return checkpoint_to_parquet(
        merged.select("node", F.coalesce("component", "label").alias("label"))
    )
