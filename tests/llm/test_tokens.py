"""Tests for parity with the tokenizers library and for Simple-8b and token file round trips."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.helpers import assert_rows, many_partitions, collect_rows, sql_rows
from tremorcast.llm import queries, simple8b, token_files
from tremorcast.llm.tokens import _Encoder, load_tokenizer_definition

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\xa0",
    "'s",
    "J̌",
    "İ",
    "ΟΔΟΣ",
    "<|endoftext|>",
    "e.",
    "..,",
    "Ab",
    "7",
]
EDGE_CASE_FRAGMENTS += ["'", "r", "é?!", "я)", "=\u0338", "|>", "$", "ß"]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=4)), max_size=12
).map("".join)


def reference_token_ids(texts, end_id):
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(queries.TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_fast_paths_preserve_token_ids(name, by_word):
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(name))
    encoder = _Encoder(load_tokenizer_definition(name))
    assert encoder._splits == by_word

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_matches_tokenizer(texts):
        ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected

    assert_matches_tokenizer()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=5), st.data()
)
def test_simple8b_round_trips_arbitrary_integers_and_spans(runs, data):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, 2**bit_width, count, np.uint64).view(np.int64)
        for bit_width, count in runs
    ]
    ids = np.concatenate([np.empty(0, np.int64), *parts])
    encoded = simple8b.encode(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(simple8b.decode(encoded), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


def test_simple8b_packs_words_greedily_and_escapes_outliers():
    encoded = simple8b.encode(
        np.array([*[0] * 240, *[1] * 29, -100, *[1] * 30, 1, 2, 30_000, 4])
    )
    assert encoded.words.tolist() == [
        0,
        2 << 60 | (2**60 - 1) ^ 1 << 29,
        12 << 60 | 4 << 45 | 30_000 << 30 | 2 << 15 | 1,
    ]
    assert (encoded.escape_positions.tolist(), encoded.escape_values.tolist()) == (
        [269],
        [-100],
    )


def test_token_files_round_trip_edge_case_rows_in_order(
    spark, odd_documents, odd_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_CHUNK_IDS", 700)
    with many_partitions(spark):
        token_files.write_token_files(
            odd_documents, tmp_path, queries.TOKENIZER, end_id=2**31
        )
    stored = sorted(
        token_files.read_documents(spark, tmp_path).collect(), key=lambda row: row.start
    )

    expected = reference_token_ids([row[1] for row in odd_rows], 2**31)
    assert_rows(
        [(row.doc_id, row.n_tokens, bytes(row.ids)) for row in stored],
        [(row[0], len(ids), as_bytes(ids)) for row, ids in zip(odd_rows, expected)],
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    files = sorted(tmp_path.glob("chunks/*.parquet"))
    file_doc_ids = [
        doc_id
        for path in files
        for doc_id in chain(*pq.read_table(path)["doc_ids"].to_pylist())
    ]
    assert len(files) > 1
    assert (
        file_doc_ids
        == [row.doc_id for row in stored]
        == [None, *sorted(file_doc_ids[1:])]
    )

    stream = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    span = sorted(collect_rows(token_files.read_span(spark, tmp_path, 600, 40_000)))
    assert (
        span[0][0] == 600
        and [*chain(*(ids for _, ids in span))] == stream[600:40_000].tolist()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            odd_documents, tmp_path, queries.TOKENIZER, end_id=2
        )


def test_token_id_files_query_matches_reference_tokenizer(spark, small_data):
    doc_ids, texts = zip(
        *sql_rows(small_data, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    encoded = reference_token_ids(texts, 2)
    lengths = list(map(len, encoded))
    checksums = [zlib.crc32(as_bytes(ids)) for ids in encoded]
    expected = zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums)
    assert_rows(queries.token_id_files(spark, small_data), expected)
