"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlehouse.operators.lookups import broadcast_if_small, lookup_join
from ladlehouse.scratch import materialize_with_count, materialize_with_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (columns a and b) with its `component`, identified by a member node.

    Each iteration merges every node into its first neighbour in a new pseudo-random order (its leader), then contracts
    the graph to the edges between leaders. The number of iterations is logarithmic in the number of nodes, even for
    long chains, and each runs on a smaller graph. Nodes that have only a self-loop are excluded.
    """
    leader_mappings: list[DataFrame] = []
    remaining_edges, edge_count = _symmetrize_edges(edges)
    while edge_count:
        leaders, size = materialize_with_size(
            _select_leaders(remaining_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        leaders = broadcast_if_small(leaders, size)
        remaining_edges, edge_count = _symmetrize_edges(
            _relabel(
                _relabel(remaining_edges.filter("a < b"), "a", leaders), "b", leaders
            )
        )

    # Later mappings are smaller, so resolve labels from the last iteration back to the first.
    resolved = (
        leader_mappings.pop()
        if leader_mappings
        else remaining_edges.toDF("node", "leader")
    )
    for leaders in reversed(leader_mappings):
        resolved = _relabel(leaders, "leader", resolved)
    return resolved.selectExpr("node", "leader AS component")


def _symmetrize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    directed_edges = edges.filter("a != b").selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    return materialize_with_count(directed_edges.distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_rank, neighbour_rank = (
        f"struct(xxhash64({seed}, {column}) AS rank, {column} AS node)"
        for column in "ab"
    )
    return edges.groupBy(F.expr("a AS node")).agg(
        F.expr(f"min(least({node_rank}, {neighbour_rank})).node AS leader")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df,
        leaders.selectExpr(f"node AS {column}", "leader AS _leader"),
        column,
        how="left",
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({column}, _leader)", f"coalesce(_leader, {column}) AS {column}"
    )
