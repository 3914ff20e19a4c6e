"""Test cross-entropy difference scoring against leave-one-out n-gram reference models."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_rows, get_physical_plan, sql_rows
from tremorcast.llm import lm_scoring, queries
from tremorcast.llm.lm_scoring import cross_entropy_difference
from tremorcast.llm.simhash import drop_near_duplicates
from tremorcast.sources.dataset import read_table

END, UNKNOWN = "end", "unknown"


def reference_scores(rows, target_ids, order, prior):
    tokenised_docs = [
        (row[1] or "").replace("İ", "i").lower().encode().split() for row in rows
    ]
    target_word_counts = Counter(
        word
        for row, words in zip(rows, tokenised_docs)
        if row[0] in target_ids
        for word in words
    )
    sequences = [
        (
            END,
            *(word if target_word_counts[word] > 1 else UNKNOWN for word in words),
            END,
        )
        for words in tokenised_docs
    ]

    def extract_ngrams(tokens):
        return [
            (tokens[i - length : i], tokens[i])
            for i in range(1, len(tokens))
            for length in range(min(order, i + 1))
        ]

    def count_ngrams(token_sequences):
        ngrams = [
            ngram for tokens in token_sequences for ngram in extract_ngrams(tokens)
        ]
        return Counter(ngrams) + Counter(context for context, _ in ngrams)

    background = count_ngrams(sequences)
    target = count_ngrams(
        tokens for row, tokens in zip(rows, sequences) if row[0] in target_ids
    )

    def compute_cross_entropy(tokens, model, held_out):
        probs = []
        for context, token in extract_ngrams(tokens):
            lower_order_prob = (
                probs.pop() if context else background[(), token] / background[()]
            )
            count = model[context, token] - held_out[context, token]
            probs.append(
                (count + prior * lower_order_prob)
                / (model[context] - held_out[context] + prior)
            )
        return -fmean(map(math.log2, probs))

    for row, tokens in zip(rows, sequences):
        held_out = count_ngrams([tokens])
        target_held_out = held_out if row[0] in target_ids else Counter()
        losses = compute_cross_entropy(
            tokens, target, target_held_out
        ), compute_cross_entropy(tokens, background, held_out)
        yield row[0], row[0] in target_ids, len(tokens) - 1, *losses


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 1 << 30), (2, 40_000), (3, 200_000)]
)
def test_scores_match_brute_force_for_any_block_count(
    odd_documents, odd_rows, table, monkeypatch, order, block_bytes
):
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", block_bytes)
    target_ids = {*range(-3, 60, 2), *range(1000, 1040)}
    target_ids_df = table(
        [(doc_id,) for doc_id in [*target_ids, 1, None]], "doc_id long"
    )
    scored_df = cross_entropy_difference(
        odd_documents, target_ids_df, order=order, prior_tokens=20
    )
    assert_rows(
        scored_df.drop("score"), reference_scores(odd_rows, target_ids, order, 20)
    )


def test_partitions_scale_with_block_count_and_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", 10_000)
    monkeypatch.setattr(lm_scoring, "_MOST_BLOCKS_PER_TASK", 2)
    documents = spark.range(12_000).selectExpr("id AS doc_id", "'a bc' AS text")
    scored_df = cross_entropy_difference(documents, documents.filter("doc_id < 9"))
    partition_ids_df = scored_df.select(F.spark_partition_id())
    partition_sizes = Counter(
        partition_id for (partition_id,) in partition_ids_df.collect()
    )
    assert list(partition_sizes.values()) == [pytest.approx(1000, rel=0.15)] * 12
    assert "hashpartitioning(block" not in get_physical_plan(partition_ids_df)


def test_scores_are_finite_with_empty_target_set(corpus, table):
    scored_rows = cross_entropy_difference(
        corpus(["a b.", None]), table([], "doc_id long")
    ).collect()
    assert sorted(row.n_tokens for row in scored_rows) == [1, 4]
    assert all(math.isfinite(row.score) for row in scored_rows)


def test_low_quality_documents_score_higher_after_deduplication(spark, medium_data):
    documents = drop_near_duplicates(read_table(spark, medium_data, "documents"))
    scored_df = cross_entropy_difference(
        documents, read_table(spark, medium_data, "labels").filter("quality = 1")
    )
    is_low_quality = dict(
        sql_rows(medium_data, "SELECT doc_id, 1 - quality FROM labels")
    )
    labelled_scores = [
        (row.score, is_low_quality[row.doc_id])
        for row in scored_df.collect()
        if row.doc_id in is_low_quality
    ]
    assert brute_force.auc(*zip(*labelled_scores)) > 0.85


def test_query_scores_every_document_and_scans_text_once(spark, small_data):
    scored_df = queries.language_model_scores(spark, small_data)
    assert_rows(
        [row[:1] for row in scored_df.collect()],
        sql_rows(small_data, "SELECT doc_id FROM documents"),
    )
    plan_lines = (
        get_physical_plan(scored_df).split("== Initial Plan ==")[0].splitlines()
    )
    assert sum("FileScan" in line and "text" in line for line in plan_lines) == 1
