"""Test packing against sequential best-fit-decreasing, and sequences against source documents."""

import bisect
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from tests.helpers import assert_rows, many_partitions, sql_rows
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tremorcast.llm import queries
from tremorcast.llm.packing import assemble_sequences, pack_best_fit, split_documents

RNG = random.Random(2)
LENGTHS = {
    "natural": [int(RNG.lognormvariate(4, 1)) % 256 + 1 for _ in range(4000)],
    "a third empty": [
        RNG.choice([1, RNG.randint(1, 256), RNG.randint(1, 99)]) for _ in range(4000)
    ],
    "all tiny": [1] * 3000,
    "all just over a third": [86] * 1001,
    "all full": [256] * 3,
}


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(placements, capacity):
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    baseline_count = sequential_best_fit([row.length for row in placements], capacity)
    assert len(sequences) <= 1.005 * baseline_count + 1


def expected_pieces(rows, capacity):
    return [
        (row[0], start // capacity, start, len(piece), as_bytes(piece))
        for row, token_ids in zip(
            rows, reference_token_ids([row[1] for row in rows], 0)
        )
        for start in range(0, len(token_ids), capacity)
        if (piece := token_ids[start : start + capacity])
    ]


@pytest.mark.parametrize("name", LENGTHS)
def test_packing_efficiency_matches_sequential_best_fit(spark, table, name):
    rows = [(i, length, "stale") for i, length in enumerate(LENGTHS[name])]
    with many_partitions(spark):
        placements = pack_best_fit(
            table(rows, "size int, length int, offset string"), 256
        ).collect()
    assert_rows([row[:2] for row in placements], [row[:2] for row in rows])
    assert_well_packed(placements, 256)


def test_piece_uses_best_fit_and_falls_back_to_next_best_on_conflict(table):
    placements = pack_best_fit(
        table([(n,) for n in (51, 60, 70, 80, 30, 29)], "length int"), 100
    )
    sequence_ids = {row.length: row.sequence_id for row in placements.collect()}
    assert (sequence_ids[30], sequence_ids[29]) == (sequence_ids[70], sequence_ids[60])


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_best_fit(table([(5,), (length,)], "length int"), 100)


def test_edge_case_documents_are_split_and_assembled_losslessly(
    odd_documents, odd_rows
):
    pieces_df = split_documents(
        odd_documents, queries.TOKENIZER, 512, end_id=0
    ).checkpoint()
    expected = expected_pieces(odd_rows, 512)
    assert_rows(pieces_df, expected)

    pieces_df = pieces_df.filter(f"doc_id IS DISTINCT FROM {odd_rows[2][0]}")
    placements = pack_best_fit(pieces_df.drop("ids"), 512)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(placements, pieces_df).collect()
    }
    bytes_by_piece = {row[:2]: row[-1] for row in expected}
    placements = placements.collect()
    assert sum(map(len, sequences.values())) == 4 * sum(
        row.length for row in placements
    )
    for row in placements:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(
            bytes_by_piece[row.doc_id, row.piece]
        )


def test_query_packs_every_piece(spark, small_data):
    placements = queries.best_fit_packing(spark, small_data).collect()
    expected = expected_pieces(
        sql_rows(small_data, "SELECT doc_id, text FROM documents"), 2048
    )
    assert_rows(
        [row[:5] for row in placements],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert_well_packed(placements, 2048)
