"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from skyledger.operators.rows import join_lookup
from skyledger.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "peer")
    reverse = struct(col("peer").alias("node"), col("node").alias("peer"))
    return (
        edges.filter(col("node") != col("peer"))
        .select(inline(array(forward, reverse)))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's `leader` in two hops, each to the lowest seeded hash among a node and its neighbours."""

    def rank_by_hash(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("id")
        )

    hops = edges.groupBy("node").agg(
        F.min(least(rank_by_hash("node"), rank_by_hash("peer")))["id"].alias("hop")
    )
    return join_lookup(hops, hops.toDF("hop", "leader"), ["hop"]).select(
        "node", "leader"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` on an edge to a `component`, identified by one of its members.

    `edges` has two columns of the same type. Each iteration contracts every node into its leader, which
    shrinks the graph by a constant fraction, so even a long chain takes O(log n) iterations.
    """
    edges = materialize(_symmetrize_edges(edges.toDF("node", "peer")), "edges")
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        contracted_edges = (
            edges.join(leaders, "node")
            .join(leaders.toDF("peer", "peer_leader"), "peer")
            .select(col("leader").alias("node"), col("peer_leader").alias("peer"))
        )
        edges = materialize(_symmetrize_edges(contracted_edges), "edges")

    components = edges.toDF("node", "component").limit(0)
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components
