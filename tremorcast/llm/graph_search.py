"""Approximate nearest-neighbour search using beam search over a `NeighbourGraph`.

Each query keeps a *beam* of the highest-scoring nodes found so far. Each iteration expands the best
unvisited nodes, scores their neighbours and prunes the beam, until no unvisited nodes remain. All
queries advance together, in blocks that are joined with the graph's blocks, so neither the queries
nor the graph need to fit on one machine.

A query scores thousands of nodes, so their vectors stay in their shards. Instead, the query is sent
to each shard with a list of candidates, and only scores that can enter its beam are returned.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.llm import parcels
from tremorcast.llm.arrays import (
    lengths_to_offsets,
    mix64,
    sorted_distinct,
    stable_argsort,
)
from tremorcast.llm.nn_descent import (
    GraphLayout,
    NeighbourGraph,
    is_valid_vector,
    checkpoint_and_clean_shuffle,
)
from tremorcast.operators.joins import skew_join
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

_log = logging.getLogger(__name__)

# Budget per query block and iteration: links fetched plus query vector components sent.
_FETCHED_VALUES = 1 << 23
_MOST_FOLLOWED = 256
_QUERIES_WORTH_A_TASK = 32
_RANDOM_ENTRIES = 32
_RECALL_QUERIES = 256
_BEAMS = (
    parcels.schema("query_id", "query", "node", "score", "followed") + ", open long"
)
_QUESTIONS = ("row", "count", "place", "query", "bar")
_ANSWERS = ("row", "count", "node", "score")
_NODE_SCORES = "query_id long, node long, score double"


class _Beams(NamedTuple):
    """One beam per query, by descending score. Empty slots have node -1 and are `followed`."""

    query_id: np.ndarray
    query: np.ndarray
    node: np.ndarray
    score: np.ndarray
    followed: np.ndarray

    @classmethod
    def read(cls, block: pa.Table) -> "_Beams":
        query_id = parcels.read(block, "query_id", np.int64)
        dtypes = {"query": float, "node": np.int64, "score": float, "followed": bool}
        arrays = (parcels.read(block, name, dtype) for name, dtype in dtypes.items())
        return cls(query_id, *(values.reshape(len(query_id), -1) for values in arrays))

    def write(self, block: int) -> pa.Table:
        unvisited_count = int((~self.followed).sum())
        return parcels.keep(block, **self._asdict()).append_column(
            "open", [[unvisited_count]]
        )

    def next_to_follow(self, limit: int) -> np.ndarray:
        return ~self.followed & (np.cumsum(~self.followed, axis=1) <= limit)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 160,
    min_recall: float = 0.92,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours for each `(query_id, embedding)` row.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision inner product.
    Ties are broken by the smaller id, and a query never matches the row with its own id. Queries
    with a null id or an invalid vector are dropped, and duplicate queries count once.

    Recall is then estimated against brute-force search on a sample of 256 queries. While it is
    below `min_recall`, the search resumes with double the beam width. `min_recall=0` skips this.
    """
    if not 0 < k <= graph.max_results:
        raise ValueError(
            f"this graph serves from 1 to {graph.max_results} results per query"
        )
    queries, query_count = checkpoint_with_aggregates(
        _filter_valid_queries(queries, graph), F.count("*")
    )
    layout = graph.layout
    max_links = _MOST_FOLLOWED * 2 * layout.degree
    values_per_query = max_links + min(max_links, layout.shards) * layout.dimensions
    cores = queries.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, query_count // _QUERIES_WORTH_A_TASK)
    num_blocks = max(
        1, parallelism, -(-query_count * values_per_query // _FETCHED_VALUES)
    )

    beams = _init_beams(graph, queries, num_blocks)
    width = max(beam, k + 1)
    while True:
        beams = _run_beam_search(graph, beams, width, num_blocks)
        results = checkpoint(_rank_results(graph, _select_top_nodes(beams, k + 1), k))
        if min_recall <= 0:
            return results
        recall = estimate_recall(graph, queries, results, k)
        _log.info("a beam of %d reached a recall of %.3f", width, recall)
        if recall >= min_recall:
            return results
        if width >= layout.nodes:
            _log.warning(
                "the graph allows a recall of only %.3f; raise its degree", recall
            )
            return results
        beams, width = _reset_visited(beams), 2 * width


def estimate_recall(
    graph: NeighbourGraph, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Estimate the recall@k of `results` on the 256 queries with the lowest id hashes."""
    layout = graph.layout
    queries_by_hash = _filter_valid_queries(queries, graph).orderBy(
        F.xxhash64("query_id")
    )
    sample = queries_by_hash.limit(_RECALL_QUERIES).toArrow()
    query_id = sample["query_id"].to_numpy()
    query_vectors = layout.matrix(sample["embedding"])

    def select_top_indices(scores: np.ndarray) -> np.ndarray:
        count = min(k + 1, len(scores))
        indices = np.flatnonzero(~(scores < np.partition(scores, -count)[-count]))
        return indices[_argsort_by_score(indices, scores[indices])[:count]]

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            vectors = layout.read(shard, "vector")[0].astype(np.float64)
            shard_offset = parcels.get_destination_block(shard) * layout.shard_size
            for start in range(0, len(query_vectors), _QUERIES_WORTH_A_TASK):
                chunk = slice(start, start + _QUERIES_WORTH_A_TASK)
                scores = query_vectors[chunk] @ vectors.T
                top_indices = np.array([select_top_indices(row) for row in scores])
                scores = np.take_along_axis(scores, top_indices, 1)
                yield from _build_node_score_table(
                    query_id[chunk], shard_offset + top_indices, scores
                ).to_batches()

    ground_truth = _rank_results(
        graph, graph.shards.mapInArrow(brute_force_search, _NODE_SCORES), k
    )
    hits = results.filter(F.col("query_id").isin(query_id.tolist())).withColumn(
        "hit", F.lit(1)
    )
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    hit_count, true_count = joined.agg(F.count("hit"), F.count("*")).first()
    return hit_count / true_count if true_count else 1.0


def _filter_valid_queries(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    typed_queries = queries.select(
        F.col("query_id").cast("long"), embedding.alias("embedding")
    )
    is_valid = (
        F.isnotnull("query_id")
        & is_valid_vector("embedding")
        & F.lit(graph.layout.nodes > 0)
    )
    return typed_queries.filter(is_valid)


def _init_beams(
    graph: NeighbourGraph, queries: DataFrame, num_blocks: int
) -> DataFrame:
    """Seed each beam with random entry points and the node matching the query vector, if any."""
    layout = graph.layout

    def init_block(rows: pa.Table) -> pa.Table:
        query_id = rows["query_id"].to_numpy()
        random_nodes = (mix64(query_id) % np.uint64(layout.nodes)).astype(np.int64)
        matched_nodes = rows["node"].fill_null(-1).to_numpy()
        num_entries = min(_RANDOM_ENTRIES, layout.nodes)
        offsets = np.arange(num_entries) * layout.nodes // num_entries
        entry_nodes = (
            np.where(matched_nodes < 0, random_nodes, matched_nodes)[:, None] + offsets
        ) % layout.nodes
        scores = np.full(entry_nodes.shape, -np.inf)
        visited = np.zeros(entry_nodes.shape, bool)
        beams = _Beams(
            query_id, layout.matrix(rows["embedding"]), entry_nodes, scores, visited
        )
        return beams.write(parcels.get_destination_block(rows))

    node_lookup = graph.members.select(
        F.col("vector").cast("array<double>").alias("embedding"), "node"
    )
    joined = skew_join(queries, node_lookup, ["embedding"], spread_by=["query_id"])
    joined = joined.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
    )
    return joined.groupBy("block").applyInArrow(init_block, _BEAMS)


def _run_beam_search(
    graph: NeighbourGraph, beams: DataFrame, width: int, num_blocks: int
) -> DataFrame:
    """Iterate until no beam has unvisited nodes. This terminates because beams only improve."""
    # While a beam is empty or low-scoring, most scores meet its threshold and are returned. Doubling
    # the step size from a small start raises the threshold as fast as the number of scores grows.
    step_size = _RANDOM_ENTRIES
    max_step_size = min(_MOST_FOLLOWED, max(_RANDOM_ENTRIES, width // 2))
    while True:
        beams = checkpoint_and_clean_shuffle(beams).coalesce(num_blocks)
        if not beams.agg(F.sum("open")).first()[0]:
            return beams
        beams = _expand_beams(graph, beams, width, step_size, num_blocks)
        step_size = min(2 * step_size, max_step_size)


def _expand_beams(
    graph: NeighbourGraph, beams: DataFrame, width: int, step_size: int, num_blocks: int
) -> DataFrame:
    """Expand the top `step_size` unvisited nodes of every beam."""
    layout = graph.layout

    def build_link_requests(block: pa.Table) -> pa.Table:
        state = _Beams.read(block)
        return layout.ask(
            state.node[state.next_to_follow(step_size)],
            parcels.get_destination_block(block),
        )

    beams = parcels.spread(beams, num_blocks)
    link_requests = beams.groupBy("block").applyInArrow(
        build_link_requests, parcels.schema("node")
    )
    score_requests = parcels.join(
        beams,
        parcels.spread(
            layout.fetch(graph.blocks, link_requests, "origin", "links"), num_blocks
        ),
        lambda block, links: _build_score_requests(
            layout, block, links, width, step_size
        ),
        parcels.schema(*_QUESTIONS),
    )
    score_responses = parcels.join(
        parcels.spread(graph.shards, layout.shards),
        parcels.spread(score_requests, layout.shards),
        lambda shard, requests: _score_candidates(layout, shard, requests),
        parcels.schema(*_ANSWERS),
    )
    return parcels.join(
        beams,
        parcels.spread(score_responses, num_blocks),
        lambda block, responses: _update_beams(
            layout, block, responses, width, step_size
        ),
        _BEAMS,
    )


def _build_score_requests(
    layout: GraphLayout,
    block: pa.Table,
    link_responses: pa.Table,
    width: int,
    step_size: int,
) -> pa.Table:
    """Build one score request for each shard that holds new candidates for these beams.

    For each requesting beam, it has the `row` index, the `query` vector, the minimum score to enter
    the beam (`bar`), the candidate `count`, and each candidate's index within the shard (`place`).
    """
    state = _Beams.read(block)
    origins, links = layout.fetched(link_responses, "origin", "links")
    frontier = state.next_to_follow(step_size)
    candidates_by_shard = defaultdict(list)
    shard_offsets = np.arange(layout.shards + 1) * layout.shard_size
    for row in np.flatnonzero(frontier.any(axis=1)):
        sources = state.node[row, frontier[row]].astype(layout.link_type)
        neighbours = np.append(
            sources, links.take(np.searchsorted(origins, sources), 0)
        )
        neighbours = sorted_distinct(neighbours)
        scored_nodes = state.node[row, state.score[row] > -np.inf]
        positions = np.searchsorted(neighbours, scored_nodes) % len(neighbours)
        candidates = np.delete(
            neighbours, positions[neighbours[positions] == scored_nodes]
        )
        offsets = np.searchsorted(candidates, shard_offsets)
        for shard in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            candidates_by_shard[shard].append(
                (row, candidates[offsets[shard] : offsets[shard + 1]])
            )

    thresholds = state.score[:, width - 1 :].max(axis=1, initial=-np.inf)
    requests = []
    for shard, entries in candidates_by_shard.items():
        rows, nodes = zip(*entries)
        row = np.array(rows, np.int32)
        count = np.array(list(map(len, nodes)), np.int32)
        local_indices = (np.concatenate(nodes) - shard * layout.shard_size).astype(
            _shard_index_dtype(layout)
        )
        arrays = dict(
            zip(
                _QUESTIONS,
                (row, count, local_indices, state.query[row], thresholds[row]),
            )
        )
        requests.append(
            parcels.pack(shard, parcels.get_destination_block(block), **arrays)
        )
    return parcels.to_table(requests, *_QUESTIONS)


def _score_candidates(
    layout: GraphLayout, shard: pa.Table, requests: pa.Table
) -> pa.Table:
    """Score the candidates from `_build_score_requests` and return those meeting the threshold."""
    (vectors,), shard_id, responses = (
        layout.read(shard, "vector"),
        parcels.get_destination_block(shard),
        [],
    )
    for request in (requests[i : i + 1] for i in range(len(requests))):
        row, count = (
            parcels.read(request, name, np.int32) for name in ("row", "count")
        )
        local_indices = parcels.read(request, "place", _shard_index_dtype(layout))
        offsets = lengths_to_offsets(count)
        queries = parcels.read(request, "query", float).reshape(len(row), -1)
        score = np.empty(len(local_indices))
        for query, (start, stop) in zip(queries, pairwise(offsets.tolist())):
            candidate_vectors = vectors.take(local_indices[start:stop], 0).astype(
                np.float64, copy=False
            )
            np.einsum("nd,d->n", candidate_vectors, query, out=score[start:stop])
        accepted = np.flatnonzero(
            ~(score < np.repeat(parcels.read(request, "bar", float), count))
        )
        count = np.diff(np.searchsorted(accepted, offsets)).astype(np.int32)
        node = (
            local_indices[accepted].astype(layout.link_type)
            + shard_id * layout.shard_size
        )
        arrays = dict(zip(_ANSWERS, (row, count, node, score[accepted])))
        responses.append(parcels.pack(request["sender"][0].as_py(), shard_id, **arrays))
    return parcels.to_table(responses, *_ANSWERS)


def _update_beams(
    layout: GraphLayout,
    block: pa.Table,
    responses: pa.Table,
    width: int,
    step_size: int,
) -> pa.Table:
    """Merge the scored candidates into each beam and keep the top `width` nodes."""
    old = _Beams.read(block)
    beam_rows = np.repeat(
        *(parcels.read(responses, name, np.int32) for name in ("row", "count"))
    )
    nodes = parcels.read(responses, "node", layout.link_type)
    scores = parcels.read(responses, "score", float)
    order = stable_argsort(beam_rows)
    offsets = lengths_to_offsets(np.bincount(beam_rows, minlength=len(old.query_id)))

    shape = len(old.query_id), width
    new = _Beams(
        *old[:2], np.full(shape, -1), np.full(shape, -np.inf), np.ones(shape, bool)
    )
    converged = old.followed.all(axis=1)
    visited = old.followed | old.next_to_follow(step_size)
    for target, values in zip(new[2:], old[2:]):
        target[converged, : values.shape[1]] = values[converged, :width]
    for row in np.flatnonzero(~converged):
        is_scored = old.score[row] > -np.inf
        candidate_indices = order[offsets[row] : offsets[row + 1]]
        entry_nodes = old.node[row, visited[row] & ~is_scored & (old.node[row] >= 0)]
        node = np.append(old.node[row, is_scored], nodes[candidate_indices])
        score = np.append(old.score[row, is_scored], scores[candidate_indices])
        followed = np.append(
            visited[row, is_scored],
            (entry_nodes[:, None] == nodes[candidate_indices]).any(axis=0),
        )
        top_indices = _argsort_by_score(node, score)[:width]
        for target, values in zip(new[2:], (node, score, followed)):
            target[row, : len(top_indices)] = values[top_indices]
    return new.write(parcels.get_destination_block(block))


def _shard_index_dtype(layout: GraphLayout) -> np.dtype:
    return np.min_scalar_type(layout.shard_size)


def _argsort_by_score(node: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Argsort by descending score, then ascending node. Only ties need the slower lexsort."""
    order = np.argsort(-score)
    sorted_scores = score[order]
    return (
        np.lexsort((node, -score))
        if (sorted_scores[1:] == sorted_scores[:-1]).any()
        else order
    )


def _reset_visited(beams: DataFrame) -> DataFrame:
    """Mark every node as unvisited, since a wider beam can retain more of its neighbours."""

    def reset_block(block: pa.Table) -> pa.Table:
        state = _Beams.read(block)
        return state._replace(followed=state.node < 0).write(
            parcels.get_destination_block(block)
        )

    return beams.groupBy("block").applyInArrow(reset_block, _BEAMS)


def _build_node_score_table(
    query_id: np.ndarray, node: np.ndarray, score: np.ndarray
) -> pa.Table:
    repeated_ids = np.repeat(query_id, node.shape[1])
    table = pa.table(
        {"query_id": repeated_ids, "node": node.ravel(), "score": score.ravel()}
    )
    return table.filter(node.ravel() >= 0)


def _select_top_nodes(beams: DataFrame, count: int) -> DataFrame:
    def select_from_block(block: pa.Table) -> pa.Table:
        state = _Beams.read(block)
        return _build_node_score_table(
            state.query_id, state.node[:, :count], state.score[:, :count]
        )

    return beams.groupBy("block").applyInArrow(select_from_block, _NODE_SCORES)


def _rank_results(graph: NeighbourGraph, node_scores: DataFrame, k: int) -> DataFrame:
    """Map scored nodes to vector ids and return the top `k` per query, excluding self-matches."""
    candidates = (
        skew_join(
            node_scores,
            graph.members.drop("vector"),
            ["node"],
            "inner",
            spread_by=["query_id"],
        )
        .withColumn("vec_id", F.explode(F.slice("vec_ids", 1, k + 1)))
        .filter(F.col("vec_id") != F.col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
