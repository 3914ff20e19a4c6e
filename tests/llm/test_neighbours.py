"""Test NN-descent and graph search against brute-force nearest neighbours."""

import logging

import numpy as np
import pytest

from tests.helpers import assert_rows, recording_stages, collect_rows, sql_rows
from tremorcast.llm import graph_search, nn_descent, parcels, queries
from tremorcast.llm.graph_search import search
from tremorcast.llm.nn_descent import build_graph

VECTORS_SCHEMA = "vec_id long, embedding array<double>, node string"


def brute_force_neighbours(rows, query_ids, k):
    vectors = dict(rows)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def reference_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def select_queries(df, condition):
    return df.filter(condition).withColumnRenamed("vec_id", "query_id")


def test_query_returns_true_neighbours_with_exact_scores(spark, small_data):
    rows = sql_rows(small_data, "SELECT vec_id, embedding FROM embeddings")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    assert_rows(queries.nearest_neighbours(spark, small_data), expected)


def test_multi_block_graph_converges_and_beam_widens_to_meet_recall(
    table, monkeypatch, caplog
):
    monkeypatch.setattr(nn_descent, "_BLOCK_VALUES", 500 * 24)
    monkeypatch.setattr(graph_search, "_FETCHED_VALUES", 1 << 20)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(2500, 24)) * rng.uniform(0.8, 1.2, (2500, 1))
    df = table(
        [(i, vector, "") for i, vector in enumerate(matrix.tolist())], VECTORS_SCHEMA
    )
    graph = build_graph(df, degree=12)

    scores, hits = matrix @ matrix.T, []
    np.fill_diagonal(scores, -np.inf)
    blocks = graph.blocks.toArrow()
    for block in (blocks[i : i + 1] for i in range(len(blocks))):
        nearest = scores[
            graph.layout.nodes_in(parcels.get_destination_block(block))
        ].argmax(axis=1)
        hits += (graph.layout.read(block, "links")[0][:, 0] == nearest).tolist()
    assert len(blocks) == 5 and np.mean(hits) > 0.9

    with caplog.at_level(logging.INFO, logger="tremorcast"):
        actual = collect_rows(
            search(
                graph,
                select_queries(df, "vec_id % 25 = 0"),
                20,
                beam=1,
                min_recall=0.98,
            )
        )
    assert "a beam of 42" in caplog.text
    assert (
        reference_recall(
            actual, brute_force_neighbours(enumerate(matrix), range(0, 2500, 25), 20)
        )
        >= 0.98
    )


def test_search_shuffle_write_per_stage_is_bounded(spark, table, monkeypatch):
    monkeypatch.setattr(graph_search, "_FETCHED_VALUES", 1 << 16)
    matrix = np.random.default_rng(5).normal(size=(1000, 128))
    df = table(
        [(i, vector, "") for i, vector in enumerate(matrix.tolist())], VECTORS_SCHEMA
    )
    graph = build_graph(df)
    with recording_stages(spark) as stages:
        actual = collect_rows(
            search(graph, select_queries(df, "vec_id % 25 = 0"), 5, min_recall=0)
        )
    assert max(stage.shuffleWriteBytes() for stage in stages) < 2 * matrix.nbytes
    assert_rows(
        actual, brute_force_neighbours(enumerate(matrix), range(0, 1000, 25), 5)
    )


def test_duplicate_vectors_and_tied_scores_rank_by_smallest_id(table):
    rng = np.random.default_rng(1)
    rows = [
        (i, [3, 3, 3] if i % 3 == 0 else rng.integers(1, 4, 3).tolist())
        for i in range(600)
    ]
    rows += [(600, [-1, 0, 1]), (601, [0, -1, 0])]
    df = table([(*row, "") for row in rows], VECTORS_SCHEMA)
    result_df = search(
        build_graph(df, max_results=5),
        select_queries(df, "vec_id < 4 OR vec_id > 596"),
        5,
    )
    assert_rows(
        result_df, brute_force_neighbours(rows, [*range(4), *range(597, 602)], 5)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, [0.5, 1, 7]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 4),
    ]
    df = table([(*row, "") for row in rows], VECTORS_SCHEMA)
    graph = build_graph(df)
    result_df = search(graph, select_queries(df, "vec_id IS DISTINCT FROM 3"), 20)
    assert_rows(
        result_df, [(1, 1, 3, 2.5), (1, 2, 2, -3.0), (2, 1, 3, -1.5), (2, 2, 1, -3.0)]
    )
    with pytest.raises(ValueError, match="from 1 to 100"):
        search(graph, select_queries(df, "true"), 101)
