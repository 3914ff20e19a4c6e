"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The features are unigrams and bigrams of words and of word *shapes* (case, attached punctuation, and
whether the word repeats the previous one), so that the model generalises to unseen words. The
updates follow McMahan et al., "Ad click prediction: a view from the trenches" (2013). Training runs
in parallel on shards of the examples, and their states are averaged after each epoch. Scores are
computed from the sparse dot product of a text's features with the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.llm.arrays import (
    hash_strings,
    list_column,
    positions_within_runs,
    mix64,
    split_words,
    text_slices,
)
from tremorcast.llm.documents import clean_text
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»¿¡“”„‘’…–—"
# Each of the four n-gram types hashes into its own bucket range. The intercept comes last.
_BUCKET_BITS = 17
_INTERCEPT = 4 << _BUCKET_BITS
_EXAMPLES_PER_SHARD = 4096


class SparseFeatures(NamedTuple):
    """A sparse text-by-bucket feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlParams:
    """FTRL learning rate `alpha / (beta + sqrt(sum of squared gradients))` and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the optimal regularised weights from the accumulators `z` and `n`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the two rows of `state`, `z` and `n`, in place with one example."""
        z, n = state[0, buckets], state[1, buckets]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, buckets] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, buckets] = new_n


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per bucket; a few megabytes regardless of training size."""

    weights: np.ndarray

    def score(self) -> Column:
        """Return P(label = 1) for the full `text`. Texts without words use only the intercept."""
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for chunk in text_slices(texts):
                rows, buckets, values = featurise(texts[chunk])
                margins[chunk] = np.bincount(rows, weights[buckets] * values)
            return pa.array(_sigmoid(margins))

        return F.arrow_udf(score_texts, "double")(clean_text())

    def accepted(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least `threshold`, keeping all columns. Needs no shuffle."""
        return documents.filter(self.score() >= threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the non-zero weights to a new folder."""
        buckets = np.flatnonzero(self.weights)
        table = pa.table({"bucket": buckets, "weight": self.weights[buckets]})
        spark.createDataFrame(table).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a model written by `save`."""
        table = spark.read.parquet(folder).toArrow()
        weights = np.zeros(_INTERCEPT + 1)
        weights[table["bucket"].to_numpy()] = table["weight"].to_numpy()
        return cls(weights)


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 32_768,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on the full text of the documents labelled 0 or 1 in `labels` `(doc_id, label)`.

    At most `max_examples` labels are sampled by a hash of the id. Null ids and other labels are
    ignored, and duplicate rows count as separate examples. With no examples, every score is 0.5.
    Examples are ordered deterministically, so input partitioning does not affect the model.
    """
    sampled_labels, num_labels = _sample_labels(labels, max_examples)
    num_shards = max(1, -(-num_labels // _EXAMPLES_PER_SHARD))
    examples = checkpoint(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(F.xxhash64("doc_id", "text"), "label")
        .select("shard", "label", clean_text())
        .mapInArrow(
            _build_examples,
            "shard int, label int, buckets array<int>, values array<float>",
        )
    )
    state = np.zeros((2, _INTERCEPT + 1))
    for _ in range(epochs):
        state = state + _compute_epoch_update(examples, state, ftrl) / num_shards
    return QualityModel(ftrl.weights(*state))


def featurise(texts: pa.Array) -> SparseFeatures:
    """Compute square-root n-gram frequencies, unit-norm per n-gram type, plus an intercept of 1."""
    words = split_words(texts)
    text_idx = np.repeat(np.arange(len(texts)), words.per_text)
    is_first = positions_within_runs(words.per_text) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(is_first, np.uint64(0), np.roll(values, 1))

    stripped = pc.utf8_trim(words.distinct, _PUNCTUATION)
    word_hash = hash_strings(pc.utf8_lower(stripped))[words.indices]
    shape_hash = mix64(_encode_word_shapes(words.distinct, stripped))[words.indices] + (
        word_hash == lag(word_hash)
    )

    all_rows = np.arange(len(texts))
    parts = [(all_rows, np.full(len(texts), _INTERCEPT), np.ones(len(texts)))]
    bucket_mask = (1 << _BUCKET_BITS) - 1
    ngram_hashes = (
        word_hash,
        mix64(lag(word_hash)) + word_hash,
        shape_hash,
        mix64(lag(shape_hash)) + shape_hash,
    )
    for ngram_type, hashes in enumerate(ngram_hashes):
        keys = (text_idx << _BUCKET_BITS) | (hashes.view(np.int64) & bucket_mask)
        keys, counts = np.unique(keys, return_counts=True)
        rows = keys >> _BUCKET_BITS
        buckets = (ngram_type << _BUCKET_BITS) | (keys & bucket_mask)
        parts.append((rows, buckets, np.sqrt(counts / words.per_text[rows])))
    return SparseFeatures(*map(np.concatenate, zip(*parts)))


def _encode_word_shapes(words: pa.Array, stripped: pa.Array) -> np.ndarray:
    """Encode each word's case, attached punctuation count and trailing mark as an integer."""
    case_checks = pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_alpha
    case_bits = sum(
        check(stripped).cast(pa.int64()).to_numpy() << bit
        for bit, check in enumerate(case_checks)
    )
    punct_count = pc.subtract(
        pc.utf8_length(words), pc.utf8_length(stripped)
    ).to_numpy()
    trailing_punct = pc.index_in(
        pc.utf8_slice_codeunits(words, -1), pa.array(list(_PUNCTUATION))
    )
    return (
        case_bits
        | np.minimum(punct_count, 3) << 4
        | (trailing_punct.fill_null(-1).to_numpy() + 1) << 6
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _sample_labels(labels: DataFrame, max_examples: int) -> tuple[DataFrame, int]:
    """Return up to `max_examples` valid labels with the lowest id hashes, and their count."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    # Pre-filter to keep the final top-k small regardless of the number of partitions.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples
    )
    sampled = candidates.orderBy(sample_key, "doc_id", "label").limit(max_examples)
    return checkpoint_with_aggregates(
        sampled.select("doc_id", F.col("label").cast("int")), F.count("*")
    )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            rows, buckets, values = featurise(batch["text"][chunk])
            order = np.argsort(rows, kind="stable")
            lengths = np.bincount(rows)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][chunk],
                    "label": batch["label"][chunk],
                    "buckets": list_column(buckets[order].astype(np.int32), lengths),
                    "values": list_column(values[order].astype(np.float32), lengths),
                }
            )


def _compute_epoch_update(
    examples: DataFrame, state: np.ndarray, ftrl: FtrlParams
) -> np.ndarray:
    """Train each shard for one epoch starting from `state`, and return the summed state deltas."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, shard in groupby(rows, key=lambda row: row[0]):
            shard_state = state.copy()
            for _, label, buckets, values in shard:
                ftrl.learn(
                    shard_state,
                    buckets.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
            updated_buckets = np.flatnonzero((shard_state != state).any(axis=0))
            z, n = shard_state[:, updated_buckets] - state[:, updated_buckets]
            yield pa.record_batch({"bucket": updated_buckets, "z": z, "n": n})

    totals = (
        examples.mapInArrow(train_shards, "bucket long, z double, n double")
        .groupBy("bucket")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    deltas = np.zeros_like(state)
    deltas[:, totals["bucket"].to_numpy()] = (
        totals["z"].to_numpy(),
        totals["n"].to_numpy(),
    )
    return deltas
