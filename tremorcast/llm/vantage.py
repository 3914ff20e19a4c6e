"""An exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

A node splits fingerprints by their distance `d` from its vantage point. By the triangle inequality,
two fingerprints within `reach` of each other differ by at most `reach` in `d`. So either both have
`d > radius`, or both have `d <= radius + reach`: the two branches overlap by `reach`, and no
cross-branch comparisons are needed.

The top of the tree is fitted on a bounded sample and partitions the fingerprints into overlapping
shards. Each shard is split further inside its task, and points are compared only within small
leaves. The sample affects shard balance but never the pairs found.
"""

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorcast.llm.arrays import mix64
from tremorcast.session import get_shuffle_partitions

_SAMPLE_ROWS = 1_000_000
_MAX_SAMPLE_FRACTION = 0.1
_MIN_SAMPLES_TO_SPLIT = 32
_SHARD_ROWS = 1_000_000
_MAX_SHARDS = 1 << 21
_LEAF_ROWS = 256
_VANTAGE_TRIALS = 3


class _Split(NamedTuple):
    vantage: int
    radius: int
    inner: np.ndarray
    outer: np.ndarray


class _Tree(NamedTuple):
    """Arrays indexed by node. The outer child is `inner + 1`; leaves (shards) have `inner == 0`."""

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray


def find_close_pairs(fingerprints: DataFrame, reach: int) -> DataFrame:
    """Find all pairs `a < b` of the distinct `fingerprint`s within Hamming distance `reach`.

    The input is read several times, so it should be cached or checkpointed.
    """
    return _search_shards(fingerprints, reach, lambda pairs: pairs).distinct()


def find_spanning_edges(fingerprints: DataFrame, reach: int) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as `find_close_pairs`.

    Each shard emits at most one edge per fingerprint.
    """
    return _search_shards(fingerprints, reach, _to_star_edges)


def _search_shards(
    fingerprints: DataFrame,
    reach: int,
    reduce_pairs: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    points = fingerprints.select("fingerprint")
    n_partitions = get_shuffle_partitions(points.sparkSession)
    sample_fraction = min(_MAX_SAMPLE_FRACTION, _SAMPLE_ROWS / max(points.count(), 1))
    sample = _unsigned_fingerprints(
        points.sample(fraction=sample_fraction, seed=0).toArrow()
    )
    tree = _fit_tree(sample, reach, n_partitions, _SHARD_ROWS * sample_fraction)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_by_node = np.cumsum(tree.inner == 0, dtype=np.int32)
        for batch in batches:
            for nodes, members in _route_to_leaves(
                tree, _unsigned_fingerprints(batch), reach
            ):
                columns = {
                    "shard": shard_by_node[nodes],
                    "fingerprint": members.view(np.int64),
                }
                yield pa.record_batch(columns)

    def search_shard(shard: pa.Table) -> pa.Table:
        pairs = reduce_pairs(
            _find_pairs_within_radius(_unsigned_fingerprints(shard), reach)
        )
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    shards = points.mapInArrow(
        assign_shards, "shard int, fingerprint long"
    ).repartitionById(n_partitions, "shard")
    return shards.groupBy("shard").applyInArrow(search_shard, "a long, b long")


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _find_best_split(points: np.ndarray, reach: int) -> _Split:
    """Find the split that minimises the larger branch, trying a few vantage points and all radii.

    Candidates include input points and pseudorandom points, since a distant vantage point splits a
    dense cluster best.
    """
    candidates = points[:: -(-len(points) // _VANTAGE_TRIALS)]
    trials = []
    for vantage in (*candidates, *mix64(candidates)):
        cum_counts = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + reach
        ).cumsum()
        n_inner = cum_counts[reach:]
        n_outer = len(points) - cum_counts[:65]
        cost = np.maximum(n_inner, n_outer) + np.minimum(n_inner, n_outer) / (
            len(points) + 1
        )
        trials.append((cost.min(), vantage, int(cost.argmin())))
    _, vantage, radius = min(trials)
    distance = np.bitwise_count(points ^ vantage)
    return _Split(
        vantage, radius, points[distance <= radius + reach], points[distance > radius]
    )


def _fit_tree(
    sample: np.ndarray, reach: int, least_shards: int, most_per_shard: float
) -> _Tree:
    """Repeatedly split the largest shard until the shard count and size targets are met."""
    nodes, n_shards = [(0, 0, 0)], 1
    max_heap = [(-len(sample), 0, sample)]
    while max_heap and n_shards < _MAX_SHARDS:
        _, node, points = heapq.heappop(max_heap)
        targets_met = n_shards >= least_shards and len(points) <= most_per_shard
        if targets_met or len(points) < _MIN_SAMPLES_TO_SPLIT:
            break
        split = _find_best_split(points, reach)
        if max(len(split.inner), len(split.outer)) < len(points):
            nodes[node] = (split.vantage, split.radius, len(nodes))
            for branch in (split.inner, split.outer):
                heapq.heappush(max_heap, (-len(branch), len(nodes), branch))
                nodes.append((0, 0, 0))
            n_shards += 1
    vantage, radius, inner = zip(*nodes)
    return _Tree(np.array(vantage, np.uint64), np.array(radius), np.array(inner))


def _route_to_leaves(
    tree: _Tree, points: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the tree level by level, yielding leaf node ids and the points routed to them."""
    nodes = np.zeros(len(points), np.int64)
    while len(points):
        is_leaf = tree.inner[nodes] == 0
        yield nodes[is_leaf], points[is_leaf]
        nodes, points = nodes[~is_leaf], points[~is_leaf]
        margin = np.bitwise_count(points ^ tree.vantage[nodes]) - tree.radius[nodes]
        is_inner, is_outer = margin <= reach, margin > 0
        nodes = np.concatenate(
            [tree.inner[nodes[is_inner]], tree.inner[nodes[is_outer]] + 1]
        )
        points = np.concatenate([points[is_inner], points[is_outer]])


def _find_pairs_within_radius(shard: np.ndarray, reach: int) -> np.ndarray:
    """Return a shard's pairs within `reach` as rows of two signed fingerprints.

    Overlapping branches may produce duplicate pairs.
    """
    pair_batches = [np.empty((0, 2), np.uint64)]
    stack = [shard]
    while stack:
        points = stack.pop()
        if len(points) > _LEAF_ROWS:
            split = _find_best_split(points, reach)
            if len(split.inner) ** 2 + len(split.outer) ** 2 < len(points) ** 2:
                stack += [split.inner, split.outer]
                continue
        for start in range(0, len(points), _LEAF_ROWS):
            block = points[start : start + _LEAF_ROWS]
            candidates = points[start:]
            a, b = np.nonzero(np.bitwise_count(block[:, None] ^ candidates) <= reach)
            pair_batches.append(np.column_stack([block[a], candidates[b]])[a < b])
    return np.sort(np.concatenate(pair_batches).view(np.int64), axis=1)


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to edges from each connected component's smallest vertex to its other vertices."""
    vertices, edges = np.unique(pairs, return_inverse=True)
    parent = np.arange(len(vertices))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return np.column_stack([vertices[parent], vertices])[vertices[parent] != vertices]
