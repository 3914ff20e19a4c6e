"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node merges into its leader, the node with the lowest hash among itself and its neighbours. Each
iteration removes a constant fraction of the nodes on average, so even a long chain takes O(log n)
iterations, each processing less data than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.operators.joins import skew_join
from tremorcast.sources.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    drop_size_estimates,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with its `component`, identified by a member node.

    Edges are undirected. Self-loops are ignored, so nodes with only self-loops are omitted.
    """
    contractions = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        leaders, contracted_edges = _contract(
            drop_size_estimates(edges), 2 * edge_count, seed=len(contractions)
        )
        contractions.append((leaders, 2 * edge_count))
        edges, edge_count = _deduplicate_edges(contracted_edges)
    if not contractions:
        return edges.toDF("node", "component")

    # Propagate labels from the last contraction to the first to keep all but the final joins small.
    labels, max_label_rows = contractions.pop()
    for leaders, max_leader_rows in reversed(contractions):
        leader_labels = labels.toDF("leader", "final")
        joined = skew_join(
            leaders,
            leader_labels,
            ["leader"],
            spread_by=["node"],
            table_rows=max_label_rows,
        )
        labels = joined.select("node", F.coalesce("final", "leader"))
        max_label_rows = max_leader_rows
    return labels.toDF("node", "component")


def _contract(
    edges: DataFrame, max_nodes: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return each node's `leader` and the edges between leaders."""

    def rank_node(endpoint: str):
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    leaders = checkpoint(
        endpoints.groupBy("node").agg(
            F.min(F.least(rank_node("a"), rank_node("b")))["node"].alias("leader")
        )
    )
    contracted_edges = (
        skew_join(
            endpoints,
            leaders,
            ["node"],
            "inner",
            spread_by=["a", "b"],
            table_rows=max_nodes,
        )
        .groupBy(F.col("a").alias("old_a"), F.col("b").alias("old_b"))
        .agg(F.min("leader").alias("a"), F.max("leader").alias("b"))
    )
    return leaders, contracted_edges


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, and return the remaining edges and their count."""
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_with_aggregates(canonical_edges.distinct(), F.count("*"))
