"""Score documents by cross-entropy difference (Moore and Lewis 2010).

A *target* n-gram model is estimated from trusted documents and a *background* model from the whole
corpus. Both use the same order, smoothing and vocabulary: the words that recur in the target, with
all others mapped to a single unknown token. A document's score is its mean per-token target loss
minus its mean per-token background loss. Lower scores are closer to the target.

Neither model is pruned, broadcast or collected. Each block of documents pre-aggregates its n-gram
counts, sends them to shards by n-gram hash, and receives the corpus totals. A frequent n-gram
therefore adds only one entry per block to its shard, and the texts are shuffled only once. Blocks
and shards are assigned to tasks round-robin, which keeps the load per task even and bounded.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.llm import parcels
from tremorcast.llm.arrays import (
    slice_by_size,
    hash_strings,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
    split_words,
    text_slices,
)
from tremorcast.llm.documents import clean_text
from tremorcast.session import get_shuffle_partitions

_BLOCK_BYTES = 8 << 20
_MOST_BLOCKS_PER_TASK = 16
_ROW_BYTES = 16
_TOKENS_AT_ONCE = 1 << 16
_END, _UNKNOWN = mix64(np.arange(2))
# An n-gram is identified by its shard plus this many bytes of its hash.
_KEY_BYTES = 6
_KEY = np.dtype((np.uint8, _KEY_BYTES))
_SCORES = """
    doc_id long, in_target boolean, n_tokens long,
    target_entropy double, background_entropy double, score double
"""


class _Block(NamedTuple):
    """A block of documents, with their token hashes and each token's document index (`owner`)."""

    doc_ids: pa.Array
    in_target: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    owner: np.ndarray

    def part(self, documents: slice, tokens: slice) -> "_Block":
        """Return the sub-block for a slice of documents and the corresponding slice of tokens."""
        doc_indices = self.owner[tokens] - documents.start
        return _Block(
            *(values[documents] for values in self[:3]),
            self.tokens[tokens],
            doc_indices,
        )


class _NgramCounts(NamedTuple):
    """A block's distinct n-grams in request/response order, and each occurrence's index in them."""

    hashes: np.ndarray
    shards: np.ndarray
    counts: np.ndarray
    places: list[np.ndarray]


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = 2,
    min_target_count: int = 2,
    prior_tokens: float = 1000.0,
) -> DataFrame:
    """Score every row against the documents whose `doc_id` is in `target_ids`.

    Returns `doc_id`, `in_target`, `n_tokens`, and `target_entropy`, `background_entropy` and their
    difference `score` in bits per token. To target an external corpus, append it to the documents.

    Tokens are lower-cased words, full stops, commas and an end token, so an empty or null text has
    one token. Each order is smoothed with `prior_tokens` pseudo-counts from the next lower order,
    and unigrams with the corpus frequencies. Scoring is leave-one-out: a row's own counts are
    excluded from both models, so target documents gain no advantage from being counted. Duplicate
    rows are counted separately and lower each other's loss, so deduplicate first. With an empty
    target, all words are out of vocabulary and the scores are meaningless.
    """
    texts = documents.select(F.col("doc_id").cast("long"), clean_text())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
    num_shards = -(-total_bytes // _BLOCK_BYTES)
    num_partitions = max(
        get_shuffle_partitions(documents.sparkSession),
        -(-num_shards // _MOST_BLOCKS_PER_TASK),
    )

    def repartition(df: DataFrame) -> DataFrame:
        return parcels.repartition_round_robin(df, min(num_shards, num_partitions))

    # Route each target id to its document's block as a marker row with null text.
    target_markers = target_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    row_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    rows = texts.unionByName(target_markers, allowMissingColumns=True)
    rows = repartition(rows.withColumn("block", F.pmod(row_hash, F.lit(num_shards))))

    def apply_vocabulary(block_rows: pa.Table, responses: pa.Table) -> _Block:
        block = _read_block(block_rows)
        (word_indices,) = _count_ngrams(block, [block.tokens], num_shards).places
        is_known = _read_responses(responses, "known", bool)[word_indices] | (
            block.tokens == _END
        )
        return block._replace(tokens=np.where(is_known, block.tokens, _UNKNOWN))

    def count_words(block_rows: pa.Table) -> pa.Table:
        block = _read_block(block_rows)
        return _build_count_requests(
            _count_ngrams(block, [block.tokens], num_shards),
            parcels.get_destination_block(block_rows),
        )

    def count_ngrams(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = apply_vocabulary(block_rows, responses)
        return _build_count_requests(
            _count_ngrams(block, _hash_ngrams(block, order), num_shards),
            parcels.get_destination_block(block_rows),
        )

    def score_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = apply_vocabulary(block_rows, responses)
        ngram_indices = _count_ngrams(
            block, _hash_ngrams(block, order), num_shards
        ).places
        totals = _read_responses(responses, "totals", (np.int64, 2))
        offsets = lengths_to_offsets(block.lengths)
        scored_batches = []
        for doc_slice in [*slice_by_size(block.lengths, _TOKENS_AT_ONCE)] or [
            slice(0, 0)
        ]:
            tokens = slice(offsets[doc_slice.start], offsets[doc_slice.stop])
            batch_indices = [indices[tokens] for indices in ngram_indices]
            scored_batches.append(
                _score_documents(
                    block.part(doc_slice, tokens), batch_indices, totals, prior_tokens
                )
            )
        return pa.concat_tables(scored_batches).combine_chunks()

    request_schema = parcels.schema("key", "counts")
    word_counts = repartition(
        rows.groupBy("block").applyInArrow(count_words, request_schema)
    )
    vocabulary = _aggregate_and_respond(
        word_counts, "known", lambda totals: totals[:, 0] >= min_target_count
    )
    ngram_counts = repartition(
        parcels.join(rows, repartition(vocabulary), count_ngrams, request_schema)
    )
    ngram_totals = _aggregate_and_respond(ngram_counts, "totals", lambda totals: totals)
    return parcels.join(
        rows,
        repartition(vocabulary.unionByName(ngram_totals, True)),
        score_block,
        _SCORES,
    )


def _read_block(block_rows: pa.Table) -> _Block:
    has_text = pc.is_valid(block_rows["text"])
    doc_ids = block_rows["doc_id"].filter(has_text).combine_chunks()
    target_ids = block_rows["doc_id"].filter(pc.invert(has_text)).combine_chunks()
    texts = block_rows["text"].drop_null()

    tokens = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for text_slice in text_slices(texts, _BLOCK_BYTES // 4):
        lowered = pc.utf8_lower(texts[text_slice].combine_chunks())
        spaced = pc.replace_substring(
            pc.replace_substring(lowered, ".", " ."), ",", " ,"
        )
        words = split_words(spaced)
        hashes = hash_strings(words.distinct)[words.indices]
        tokens.append(np.insert(hashes, np.cumsum(words.per_text), _END))
        lengths.append(words.per_text + 1)
    lengths = np.concatenate(lengths)
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    in_target = pc.is_in(doc_ids, target_ids).to_numpy(zero_copy_only=False)
    return _Block(doc_ids, in_target, lengths, np.concatenate(tokens), doc_indices)


def _shift_by_one_token(block: _Block, values: np.ndarray) -> np.ndarray:
    """Lag values by one token within each document, using its end token as the start token."""
    shifted = np.roll(values, 1, axis=0)
    ends = np.cumsum(block.lengths)
    shifted[ends - block.lengths] = values[ends - 1]
    return shifted


def _hash_ngrams(block: _Block, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for each length from 0 to `order`."""
    hashes = np.zeros(len(block.tokens), np.uint64)
    yield hashes
    for _ in range(order):
        hashes = mix64(_shift_by_one_token(block, hashes)) + block.tokens
        yield hashes


def _count_ngrams(
    block: _Block, ngrams: Iterator[np.ndarray], num_shards: int
) -> _NgramCounts:
    """Count a block's n-grams over its target documents and over all its documents.

    The output order is independent of row order, so responses still line up in a retried task.
    Equal counts are adjacent, so they compress very well in the shuffle.
    """
    in_target = block.in_target[block.owner]
    hashes, counts, ngram_indices = [], [], []
    for occurrences in ngrams:
        distinct, codes = _factorise(occurrences)
        counts_by_model = (
            np.bincount(model_codes, minlength=len(distinct))
            for model_codes in (codes[in_target], codes)
        )
        counts.append(
            np.column_stack(
                [model_counts.astype(np.int32) for model_counts in counts_by_model]
            )
        )
        ngram_indices.append(codes + sum(map(len, hashes)))
        hashes.append(distinct)
    hashes = np.concatenate(hashes)
    counts = np.concatenate(counts)
    shard_ids = (mix64(hashes) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.lexsort((*np.minimum(counts, 255).astype(np.uint8).T, shard_ids))
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order), dtype=np.int32)
    ngram_indices = [inverse_order[codes] for codes in ngram_indices]
    return _NgramCounts(
        hashes[order],
        shard_ids[order].astype(np.int64),
        counts.take(order, axis=0),
        ngram_indices,
    )


def _factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices; cheaper than `np.unique`."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_new = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_new[1:])
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_values[is_new], codes


def _build_count_requests(ngram_counts: _NgramCounts, block: int) -> pa.Table:
    keys = ngram_counts.hashes.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    return parcels.scatter(
        ngram_counts.shards, block, key=keys, counts=ngram_counts.counts
    )


def _aggregate_and_respond(
    requests: DataFrame, name: str, build_response: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum the counts on each shard and send each block `build_response(totals)` for its n-grams."""

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        keys = np.pad(
            parcels.read(shard_requests, "key", _KEY), ((0, 0), (0, 8 - _KEY_BYTES))
        )
        _, ngram_indices = _factorise(keys.view(np.uint64).ravel())
        counts = parcels.read(shard_requests, "counts", (np.int32, 2))
        totals = np.column_stack(
            [
                np.bincount(ngram_indices, model_counts).astype(np.int64)
                for model_counts in counts.T
            ]
        )
        senders = parcels.read_senders(shard_requests, "key", _KEY)
        responses = {name: build_response(totals).take(ngram_indices, axis=0)}
        return parcels.scatter(
            senders, parcels.get_destination_block(shard_requests), **responses
        )

    return requests.groupBy("block").applyInArrow(aggregate_shard, parcels.schema(name))


def _read_responses(responses: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    return parcels.read(
        responses.select(["sender", name]).sort_by("sender"), name, dtype
    )


def _score_documents(
    block: _Block, ngram_indices: list[np.ndarray], totals: np.ndarray, prior: float
) -> pa.Table:
    """Compute each document's mean loss under both models from the corpus n-gram totals."""
    in_doc_counts = []
    for indices in ngram_indices:
        _, doc_ngram_codes = _factorise(
            block.owner.astype(np.int64) * len(totals) + indices
        )
        in_doc_counts.append(np.bincount(doc_ngram_codes)[doc_ngram_codes])
    corpus_counts = [totals.take(indices, axis=0).T for indices in ngram_indices]
    position = positions_within_runs(block.lengths)

    def cross_entropy(model_index: int, in_model: np.ndarray | bool) -> np.ndarray:
        probs = corpus_counts[1][1] / corpus_counts[0][1]
        lower_order_counts = corpus_counts[0][model_index] - in_doc_counts[0] * in_model
        for length in range(1, len(corpus_counts)):
            ngram_counts = (
                corpus_counts[length][model_index] - in_doc_counts[length] * in_model
            )
            smoothed_probs = (ngram_counts + prior * probs) / (
                _shift_by_one_token(block, lower_order_counts) + prior
            )
            probs = np.where(position >= length - 2, smoothed_probs, probs)
            lower_order_counts = ngram_counts
        return np.bincount(block.owner, -np.log2(probs)) / block.lengths

    target_entropy = cross_entropy(0, block.in_target[block.owner])
    background_entropy = cross_entropy(1, True)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_target": block.in_target,
            "n_tokens": block.lengths,
            "target_entropy": target_entropy,
            "background_entropy": background_entropy,
            "score": target_entropy - background_entropy,
        }
    )
