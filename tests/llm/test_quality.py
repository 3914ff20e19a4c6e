"""Tests for the quality classifier's held-out accuracy and its FTRL updates."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows, sql_rows
from tremorcast.llm import quality, queries
from tremorcast.llm.quality import FtrlParams, QualityModel, featurise, train
from tremorcast.sources.dataset import read_table

LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_accuracy_is_high_for_both_classes(spark, medium_data):
    labels = dict(sql_rows(medium_data, "SELECT doc_id, quality FROM labels"))
    scored = queries.quality_classifier(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(is_correct) > 10 and np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    labels = read_table(spark, small_data, "labels")
    flipped = F.when(queries._is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_data, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    models = [
        queries.standard_quality_model(spark, folder)
        for folder in (small_data, tmp_path)
    ]
    assert np.array_equal(models[0].weights, models[1].weights)


def test_training_is_accurate_with_many_shards_and_capped_sample(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_SHARD", 40)
    documents = read_table(spark, medium_data, "documents")
    labels = read_table(spark, medium_data, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    assert quality._sample_labels(labels, 160)[1] == 160
    is_correct = (train(documents, labels, max_examples=160).score() >= 0.5) == (
        F.col("label") == 1
    )
    assert (
        documents.join(labels, "doc_id")
        .select(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.97
    )


def test_weights_minimise_ftrl_objective():
    rng = np.random.default_rng(0)
    ftrl = FtrlParams(alpha=0.7, beta=0.3, l1=0.9, l2=0.2)
    state, steps = np.zeros((2, 12)), []
    for features in rng.normal(size=(30, 12)):
        weights = ftrl.weights(*state)
        label = int(features[0] > 0)
        steps.append(
            (weights, (1 / (1 + np.exp(-weights @ features)) - label) * features)
        )
        ftrl.learn(state, np.arange(12), features, label)

    # At the optimum, zero is a subgradient of linearised losses + proximal terms + penalties.
    weight_history, gradients = map(np.array, zip(*steps))
    sigmas = (
        np.diff(np.sqrt(np.cumsum(gradients**2, axis=0)), axis=0, prepend=0)
        / ftrl.alpha
    )
    final_weights = ftrl.weights(*state)
    smooth_grad = (gradients + sigmas * (final_weights - weight_history)).sum(axis=0)
    smooth_grad += (ftrl.l2 + ftrl.beta / ftrl.alpha) * final_weights
    assert 0 < np.count_nonzero(final_weights) < 12 and np.all(
        np.abs(smooth_grad) <= ftrl.l1 + 1e-9
    )
    assert smooth_grad[final_weights != 0] == pytest.approx(
        -ftrl.l1 * np.sign(final_weights[final_weights != 0])
    )


def test_features_cover_full_text_and_ignore_adjacent_rows():
    def get_last_row_features(*texts):
        rows, buckets, values = featurise(pa.array(texts))
        return dict(
            zip(buckets[rows == len(texts) - 1], values[rows == len(texts) - 1])
        )

    long_text = "some words " * 50_000
    assert (
        get_last_row_features("some", "", long_text)
        == get_last_row_features(long_text)
        != get_last_row_features(f"{long_text} end")
    )


def test_model_trains_scores_and_reloads_with_edge_case_rows(
    spark, table, odd_documents, odd_rows, tmp_path
):
    labels = table(
        [(row[0], [0, 1, 1, None, 7][i % 5]) for i, row in enumerate(odd_rows)],
        LABELS_SCHEMA,
    )
    model = train(odd_documents, labels)
    scores = [score for (score,) in collect_rows(odd_documents.select(model.score()))]
    assert len(scores) == len(odd_rows) and all(0 < score < 1 for score in scores)
    accepted_df = model.accepted(odd_documents)
    assert accepted_df.columns == odd_documents.columns
    assert (
        0 < accepted_df.count() == sum(score >= 0.5 for score in scores) < len(scores)
    )

    model.save(spark, f"{tmp_path}/model")
    assert np.array_equal(
        QualityModel.load(spark, f"{tmp_path}/model").weights, model.weights
    )


def test_accepts_all_documents_when_training_set_is_empty(corpus, table):
    documents = corpus(["a", None])
    assert train(documents, table([], LABELS_SCHEMA)).accepted(documents).count() == 2
