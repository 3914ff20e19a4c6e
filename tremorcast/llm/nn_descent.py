"""Approximate inner-product k-NN graph built with NN-descent (Dong, Charikar and Li 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass joins the graph with its reverse
to form every node's neighbourhood, joins that with the vectors, scores the pairs within each
neighbourhood, and merges the resulting candidate edges into the neighbour lists.

Nodes are partitioned into blocks, so a vector is shuffled once per block that needs it rather than
once per edge, quantised to 16 bits per component. Quantisation only affects link selection;
searches score the original vectors. Neighbourhoods have a fixed size and identical vectors share a
node, so neither hub nodes nor duplicates cause task skew.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.llm import parcels
from tremorcast.llm.arrays import positions_within_runs, sorted_distinct, stable_argsort
from tremorcast.operators.running import with_row_index
from tremorcast.sources.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    drop_size_estimates,
)

_log = logging.getLogger(__name__)

# Vector components per block, e.g. 4,096 nodes of 64 dimensions.
_BLOCK_VALUES = 1 << 18
_BLOCKS_PER_SHARD = 8
_SEED_SHARE = 8
_SEEDS_AT_ONCE = 128
_NEIGHBOURHOODS_AT_ONCE = 16
_LARGEST_CODE = np.iinfo(np.int16).max
_LISTS = parcels.schema("code", "scale", "neighbour", "score", "fresh", "worst")


@dataclass(frozen=True)
class GraphLayout:
    """Partitioning of a graph's nodes: node `n` is row `n // blocks` of block `n % blocks`.

    Its original vector is row `n % shard_size` of shard `n // shard_size`.
    """

    nodes: int
    blocks: int
    dimensions: int
    precision: str
    degree: int
    shard_size: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return max(1, -(-self.nodes // self.shard_size))

    @property
    def link_type(self) -> type:
        """An integer type wide enough for every node id."""
        return np.int32 if self.nodes < 1 << 31 else np.int64

    @property
    def row_types(self) -> dict[str, np.dtype]:
        """The per-node dtype of each array in a block."""
        return {
            "vector": np.dtype((self.precision, (self.dimensions,))),
            "code": np.dtype((np.int16, (self.dimensions,))),
            "scale": np.dtype(np.float64),
            "neighbour": np.dtype((np.int64, (self.degree,))),
            "score": np.dtype((np.float64, (self.degree,))),
            "fresh": np.dtype((bool, (self.degree,))),
            "worst": np.dtype(np.float64),
            "links": np.dtype((self.link_type, (2 * self.degree,))),
            "untried": np.dtype((bool, (2 * self.degree,))),
        }

    def read(self, table: pa.Table, *names: str) -> list[np.ndarray]:
        """Deserialise the named arrays from a block or from the messages sent to it."""
        return [parcels.read(table, name, self.row_types[name]) for name in names]

    def nodes_in(self, block: int) -> np.ndarray:
        """Return a block's node ids in row order."""
        return np.arange(block, self.nodes, self.blocks)

    def each(self, blocks: DataFrame, func: Callable, output_schema: str) -> DataFrame:
        """Apply `func` to the rows of each block."""
        return (
            parcels.spread(blocks, self.blocks)
            .groupBy("block")
            .applyInArrow(func, output_schema)
        )

    def join(
        self, blocks: DataFrame, messages: DataFrame, func: Callable, output_schema: str
    ) -> DataFrame:
        """Cogroup each block with the messages sent to it and apply `func`."""
        sides = (parcels.spread(side, self.blocks) for side in (blocks, messages))
        return parcels.join(*sides, func, output_schema)

    def ask(self, nodes: np.ndarray, requester: int) -> pa.Table:
        """Build deduplicated node lookup requests for `fetch`."""
        distinct_nodes = sorted_distinct(nodes).astype(np.int64)
        return parcels.scatter(
            distinct_nodes % self.blocks, requester, node=distinct_nodes
        )

    def fetch(
        self, blocks: DataFrame, requests: DataFrame, key: str, *names: str
    ) -> DataFrame:
        """Look up requested nodes and send each requester their ids, as `key`, and named arrays."""

        def lookup_nodes(block: pa.Table, block_requests: pa.Table) -> pa.Table:
            nodes = parcels.read(block_requests, "node", np.int64)
            rows = (values[nodes // self.blocks] for values in self.read(block, *names))
            requesters = parcels.read_senders(block_requests, "node", np.int64)
            arrays = {key: nodes, **dict(zip(names, rows))}
            return parcels.scatter(
                requesters, parcels.get_destination_block(block), **arrays
            )

        return self.join(
            blocks.select("block", *names),
            requests,
            lookup_nodes,
            parcels.schema(key, *names),
        )

    def fetched(self, responses: pa.Table, key: str, *names: str) -> list[np.ndarray]:
        """Return the node ids and named arrays from `fetch` responses, sorted by node id."""
        nodes = parcels.read(responses, key, np.int64)
        order = np.argsort(nodes)
        return [
            nodes[order],
            *(values[order] for values in self.read(responses, *names)),
        ]

    def matrix(self, vectors: pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to the graph's dimensions."""
        lengths = vectors.combine_chunks().value_lengths().to_numpy()
        values = vectors.combine_chunks().flatten().to_numpy()
        rows = np.zeros(
            (len(lengths), max(self.dimensions, lengths.max(initial=0))), values.dtype
        )
        rows[
            np.repeat(np.arange(len(lengths)), lengths), positions_within_runs(lengths)
        ] = values
        return rows[:, : self.dimensions]


@dataclass(frozen=True)
class NeighbourGraph:
    """A checkpointed nearest-neighbour index.

    `members` holds each `node` with its `vector` and its smallest `vec_ids`, enough for searches of
    up to `max_results`. `blocks` holds each node's `links`: its neighbours, its top-scoring reverse
    neighbours, and random nodes in any unfilled slots. `shards` holds the original `vector`.
    """

    layout: GraphLayout
    members: DataFrame
    blocks: DataFrame
    shards: DataFrame
    max_results: int


def is_valid_vector(vector: str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its shuffle files, which would accumulate across passes."""
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return drop_size_estimates(checkpointed)


def build_graph(
    vectors: DataFrame,
    *,
    degree: int = 32,
    max_results: int = 100,
    min_change: float = 0.05,
    max_passes: int = 30,
) -> NeighbourGraph:
    """Build a nearest-neighbour index over the valid `(vec_id, embedding)` rows.

    Rows with a null id or an invalid vector are dropped, duplicates are removed, and shorter
    vectors are zero-padded. Iteration stops when the fraction of edges replaced in a pass falls
    below `min_change`; a warning is logged if `max_passes` is reached first.
    """
    members, num_nodes, dimensions = checkpoint_with_aggregates(
        _assign_node_ids(vectors, max_results), F.count("*"), F.max(F.size("vector"))
    )
    dimensions = dimensions or 1
    precision = (
        "float32" if dict(members.dtypes)["vector"] == "array<float>" else "float64"
    )
    num_blocks = max(1, min(num_nodes, -(-num_nodes * dimensions // _BLOCK_VALUES)))
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        num_blocks, num_cores * -(-num_blocks // (num_cores * _BLOCKS_PER_SHARD))
    )
    layout = GraphLayout(
        num_nodes,
        num_blocks,
        dimensions,
        precision,
        degree,
        max(1, -(-num_nodes // num_shards)),
    )

    neighbour_lists = checkpoint_and_clean_shuffle(
        _init_neighbour_lists(members, layout)
    )
    for pass_index in range(max_passes):
        updated = checkpoint_and_clean_shuffle(
            _run_descent_pass(neighbour_lists, layout, pass_index)
        )
        change_rate = (updated.agg(F.sum("replaced")).first()[0] or 0) / max(
            1, num_nodes * degree
        )
        neighbour_lists = updated.drop("replaced")
        _log.info(
            "pass %d of NN-descent replaced %.1f%% of the edges",
            pass_index + 1,
            100 * change_rate,
        )
        if change_rate < min_change:
            break
    else:
        _log.warning("NN-descent was still improving after %d passes", max_passes)
    links = checkpoint_and_clean_shuffle(
        _build_neighbourhoods(neighbour_lists, layout, max_passes).drop("untried")
    )
    return NeighbourGraph(
        layout,
        members,
        links,
        checkpoint_and_clean_shuffle(_build_vector_shards(members, layout)),
        max_results,
    )


def _assign_node_ids(vectors: DataFrame, max_results: int) -> DataFrame:
    """Assign each distinct vector a node id, ordered by smallest `vec_id` for tie-breaking."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    # Spark applies the rank limit before the shuffle too, so duplicate vectors cause no skew.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (
        df.filter(F.isnotnull("vec_id") & is_valid_vector("vector"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_results + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
    )
    indexed = with_row_index(distinct, [F.col("vec_ids")[0], "vector"])
    return indexed.select(F.col("place").alias("node"), "vector", "vec_ids")


def _build_vector_shards(members: DataFrame, layout: GraphLayout) -> DataFrame:
    def pack_shard(table: pa.Table) -> pa.Table:
        vector = layout.matrix(table.sort_by("node")["vector"])
        return parcels.keep(parcels.get_destination_block(table), vector=vector)

    df = members.selectExpr(f"node div {layout.shard_size} AS block", "node", "vector")
    shards = parcels.spread(df, layout.shards).groupBy("block")
    return shards.applyInArrow(pack_shard, parcels.schema("vector"))


def _top_k_edges(
    node: np.ndarray, other: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and ranks of each node's top `k` edges, keeping the first of duplicates."""
    edge_key = node * (other.max(initial=0) + 1) + other
    order = stable_argsort(edge_key)
    order = order[np.diff(edge_key[order], prepend=-1) != 0]
    order = order[stable_argsort(np.unique(-score[order], return_inverse=True)[1])]
    order = order[stable_argsort(node[order])]
    rank = positions_within_runs(np.bincount(node[order]))
    return order[rank < k], rank[rank < k]


def _build_neighbour_lists(
    layout: GraphLayout, block: int, *edges: np.ndarray, **passthrough: np.ndarray
) -> pa.Table:
    """Build a block's neighbour lists from the top-scoring `edges` (row, neighbour, score, fresh).

    Unfilled slots are self-loops with a score of negative infinity.
    """
    row, *edge_attrs = edges
    top_idx, rank = _top_k_edges(row, edge_attrs[0], edge_attrs[1], layout.degree)
    neighbour = np.repeat(layout.nodes_in(block)[:, None], layout.degree, axis=1)
    score = np.full(neighbour.shape, -np.inf)
    fresh = np.zeros(neighbour.shape, bool)
    for output, values in zip((neighbour, score, fresh), edge_attrs):
        output[row[top_idx], rank] = values[top_idx]
    return parcels.keep(
        block,
        **passthrough,
        neighbour=neighbour,
        score=score,
        fresh=fresh,
        worst=score[:, -1],
    )


def _init_neighbour_lists(members: DataFrame, layout: GraphLayout) -> DataFrame:
    """Initialise each neighbour list with the nearest nodes in a random subset of its block."""

    def init_block(table: pa.Table) -> pa.Table:
        block_id = parcels.get_destination_block(table)
        vector = layout.matrix(table.sort_by("node")["vector"])
        max_abs = np.abs(vector).max(axis=1).astype(np.float64)
        code = np.rint(vector / max_abs[:, None] * _LARGEST_CODE).astype(np.int16)
        scale = max_abs / _LARGEST_CODE
        shuffled = np.random.default_rng(block_id).permutation(len(vector))
        edges = []
        for group in np.array_split(shuffled, -(-_SEED_SHARE // layout.blocks)):
            dequantised = code[group] * scale[group, None]
            k = min(layout.degree, len(group) - 1)
            for start in range(0, len(group), _SEEDS_AT_ONCE):
                batch = slice(start, start + _SEEDS_AT_ONCE)
                neg_scores = -dequantised[batch] @ dequantised.T
                np.fill_diagonal(neg_scores[:, batch], np.inf)
                top_idx = np.argpartition(neg_scores, k, axis=1)[:, :k]
                scores = -np.take_along_axis(neg_scores, top_idx, 1)
                edges.append(
                    (np.repeat(group[batch], k), group[top_idx].ravel(), scores.ravel())
                )
        row, other, score = map(np.concatenate, zip(*edges))
        other = layout.nodes_in(block_id)[other]
        fresh = np.ones(len(row), bool)
        return _build_neighbour_lists(
            layout, block_id, row, other, score, fresh, code=code, scale=scale
        )

    df = members.select(
        (F.col("node") % layout.blocks).alias("block"), "node", "vector"
    )
    return layout.each(df, init_block, _LISTS)


def _build_neighbourhoods(
    neighbour_lists: DataFrame, layout: GraphLayout, seed: int
) -> DataFrame:
    """Merge forward and reverse edges into each node's `links` and their `untried` flags."""
    degree = layout.degree

    def reverse_edges(block: pa.Table) -> pa.Table:
        block_id = parcels.get_destination_block(block)
        neighbour, score, fresh = map(
            np.ravel, layout.read(block, "neighbour", "score", "fresh")
        )
        source = np.repeat(layout.nodes_in(block_id), degree)
        top_idx, _ = _top_k_edges(
            np.unique(neighbour, return_inverse=True)[1], source, score, degree
        )
        edges = {
            "node": neighbour,
            "source": source,
            "weight": score,
            "is_fresh": fresh,
        }
        edges = {name: values[top_idx] for name, values in edges.items()}
        return parcels.scatter(edges["node"] % layout.blocks, block_id, **edges)

    def merge_edges(block: pa.Table, incoming: pa.Table) -> pa.Table:
        block_id = parcels.get_destination_block(block)
        neighbour, score, fresh = layout.read(block, "neighbour", "score", "fresh")
        rng = np.random.default_rng([seed, block_id])
        links = rng.integers(layout.nodes, size=(len(neighbour), 2 * degree))
        untried = np.ones(links.shape, bool)
        filled = np.nonzero(score > -np.inf)
        links[filled], untried[filled] = neighbour[filled], fresh[filled]

        row = parcels.read(incoming, "node", np.int64) // layout.blocks
        source = parcels.read(incoming, "source", np.int64)
        weight = parcels.read(incoming, "weight", float)
        non_mutual = np.flatnonzero((neighbour[row] != source[:, None]).all(axis=1))
        top_idx, rank = _top_k_edges(
            row[non_mutual], source[non_mutual], weight[non_mutual], degree
        )
        top_idx = non_mutual[top_idx]
        links[row[top_idx], degree + rank] = source[top_idx]
        untried[row[top_idx], degree + rank] = parcels.read(incoming, "is_fresh", bool)[
            top_idx
        ]
        return parcels.keep(
            block_id, links=links.astype(layout.link_type), untried=untried
        )

    edges = neighbour_lists.select("block", "neighbour", "score", "fresh")
    incoming = layout.each(
        edges, reverse_edges, parcels.schema("node", "source", "weight", "is_fresh")
    )
    return layout.join(edges, incoming, merge_edges, parcels.schema("links", "untried"))


def _run_descent_pass(
    neighbour_lists: DataFrame, layout: GraphLayout, seed: int
) -> DataFrame:
    """Run one pass and return the updated lists with each block's count of `replaced` edges."""

    def request_members(block: pa.Table) -> pa.Table:
        return layout.ask(
            *layout.read(block, "links"), parcels.get_destination_block(block)
        )

    def generate_candidates(block: pa.Table, responses: pa.Table) -> pa.Table:
        links, untried = layout.read(block, "links", "untried")
        nodes, *node_attrs = layout.fetched(responses, "node", "code", "scale", "worst")
        candidates = []
        for start in range(0, len(links), _NEIGHBOURHOODS_AT_ONCE):
            batch = slice(start, start + _NEIGHBOURHOODS_AT_ONCE)
            members = np.searchsorted(nodes, links[batch])
            candidates.append(
                _find_candidate_pairs(
                    members, untried[batch], *node_attrs, layout.degree
                )
            )
        target, other, score = map(np.concatenate, zip(*candidates))
        top_idx, _ = _top_k_edges(target, other, score, layout.degree)
        target = nodes[target[top_idx]]
        other = nodes[other[top_idx]]
        score = score[top_idx]
        sender = parcels.get_destination_block(block)
        return parcels.scatter(
            target % layout.blocks, sender, node=target, other=other, weight=score
        )

    def merge_candidates(block: pa.Table, candidates: pa.Table) -> pa.Table:
        code, scale, neighbour, score = layout.read(
            block, "code", "scale", "neighbour", "score"
        )
        filled = np.nonzero(score > -np.inf)
        row = np.append(
            filled[0], parcels.read(candidates, "node", np.int64) // layout.blocks
        )
        other = np.append(
            neighbour[filled], parcels.read(candidates, "other", np.int64)
        )
        weight = np.append(score[filled], parcels.read(candidates, "weight", float))
        is_candidate = np.arange(len(row)) >= len(filled[0])
        block_id = parcels.get_destination_block(block)
        updated = _build_neighbour_lists(
            layout, block_id, row, other, weight, is_candidate, code=code, scale=scale
        )
        return updated.append_column(
            "replaced", [[int(layout.read(updated, "fresh")[0].sum())]]
        )

    neighbourhoods = checkpoint_and_clean_shuffle(
        _build_neighbourhoods(neighbour_lists, layout, seed)
    )
    requests = layout.each(neighbourhoods, request_members, parcels.schema("node"))
    members = layout.fetch(neighbour_lists, requests, "node", "code", "scale", "worst")
    candidates = layout.join(
        neighbourhoods,
        members,
        generate_candidates,
        parcels.schema("node", "other", "weight"),
    )
    return layout.join(
        neighbour_lists, candidates, merge_candidates, f"{_LISTS}, replaced long"
    )


def _find_candidate_pairs(
    members: np.ndarray,
    untried: np.ndarray,
    code: np.ndarray,
    scale: np.ndarray,
    worst: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find untried pairs within each neighbourhood that score at least the target's `worst`."""
    vectors = code.take(members, 0).astype(np.float64)
    vectors *= scale[members][:, :, None]
    scores = vectors @ vectors.transpose(0, 2, 1)
    pair_idx = np.flatnonzero(scores >= worst[members][:, :, None])
    size = members.shape[1]
    left_idx = pair_idx // size
    right_idx = pair_idx // size**2 * size + pair_idx % size
    target = members.take(left_idx)
    other = members.take(right_idx)
    new_idx = np.flatnonzero(
        (target != other) & (untried.take(left_idx) | untried.take(right_idx))
    )
    target = target[new_idx]
    other = other[new_idx]
    score = scores.take(pair_idx[new_idx])
    # Pruning to the top k needs a sort, which is only worthwhile when there are many candidates.
    if len(new_idx) <= 4 * members.size:
        return target, other, score
    top_idx, _ = _top_k_edges(target, other, score, k)
    return target[top_idx], other[top_idx], score[top_idx]
