"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending pieces together with the gaps (remaining capacity) of the open
sequences, largest first. Assignment then reduces to bracket matching: gaps are opening brackets and
pieces are closing brackets, so each piece matches the smallest free gap that fits it. When pieces
compete for a gap, the first in sort order gets it and the others get the next smallest. Matching
brackets are adjacent at the same nesting depth, so a pass needs only a running depth across
partitions and a window per depth. The gaps then shrink by the assigned lengths for the next pass.

No group is larger than twice the capacity, however many pieces have the same length. New sequences
are opened only when a lower bound proves them necessary. The result stays within a fraction of a
percent of sequential best-fit-decreasing and typically takes fewer than ten passes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tremorcast.llm.arrays import binary_column, positions_within_runs
from tremorcast.llm.documents import clean_text
from tremorcast.llm.tokens import load_tokenizer_definition, tokenise
from tremorcast.sources.local import create_local_dataframe
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

_GAP, _WAITING, _PLACED = 0, 1, 2


def split_documents(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents and split those longer than `capacity` into pieces of up to that length.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Every document ends in `end_id`, so an empty or null text yields
    one piece of length 1. Duplicate rows each yield their own pieces; null ids are preserved.
    """
    definition = load_tokenizer_definition(tokenizer)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, lengths in tokenise(batches, definition, end_id):
            piece_counts = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = positions_within_runs(piece_counts)
            piece_lengths = np.minimum(
                lengths[doc_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": binary_column(
                        token_ids.astype("<u4", copy=False), piece_lengths
                    ),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), clean_text())
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and contiguous `offset`, replacing any such columns.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. All columns are shuffled
    on each pass, so drop the token ids first and let `assemble_sequences` join them back.
    """
    size = F.col("size")
    indexed, invalid_count, max_id = checkpoint_with_aggregates(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.col("length").cast("long").alias("size"),
            F.monotonically_increasing_id().alias("number"),
        ),
        F.count("*") - F.count_if(size.between(1, capacity)),
        F.coalesce(F.max("number"), F.lit(0)),
    )
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    # Pieces over half the capacity cannot share a sequence, so each opens one with `number` as id.
    is_large = 2 * size > capacity
    indexed = indexed.withColumn("sequence_id", F.when(is_large, F.col("number")))
    placed = indexed.filter(is_large)
    state_df = indexed.withColumns(
        {
            "kind": F.when(is_large, _GAP).otherwise(_WAITING),
            "piece": F.when(~is_large, F.col("piece")),
            "size": F.when(is_large, capacity - size).otherwise(size),
        }
    )
    while True:
        state_df, runs = _range_sort(state_df.filter(size > 0))
        placed = placed.unionByName(
            state_df.filter(F.col("kind") == _PLACED).select(placed.columns)
        )
        if all(run.kind == _GAP for run in runs):
            break
        new_sequence_ids = range(
            max_id + 1, max_id + 1 + _min_additional_sequences(runs, capacity)
        )
        max_id += len(new_sequence_ids)
        state_df = _assign_pieces_to_gaps(
            _with_depths(state_df, runs, new_sequence_ids, capacity)
        )

    sequence_window = Window.partitionBy("sequence_id").orderBy(size.desc(), "number")
    offset = F.sum(size).over(sequence_window) - size
    return placed.withColumn("offset", offset).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Build one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`.

    `placements` come from `pack_best_fit`. Rows sharing a `doc_id` must be copies of one document.
    """
    piece_tokens = pieces.select("doc_id", "piece", "ids").dropDuplicates(
        ["doc_id", "piece"]
    )
    join_key = F.struct("doc_id", "piece").alias("key")
    parts = F.sort_array(F.collect_list(F.struct("offset", "key.doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placements.select(join_key, "sequence_id", "offset")
        .join(piece_tokens.select(join_key, "ids"), "key")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _range_sort(df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Range-sort rows, add `slice` (partition id) and `position`, and collect per-partition runs.

    A run has one size and kind. The run count is at most the partition count plus twice the capacity.
    """
    sort_keys = [F.col("kind") == _PLACED, F.desc("size"), "kind", "number"]
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    runs = (
        sorted_df.filter(F.col("kind") != _PLACED)
        .groupBy("slice", "size", "kind")
        .agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    )
    return sorted_df, sorted(runs.collect(), key=lambda run: run.first)


def _min_additional_sequences(runs: Sequence[Row], capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed for the pending pieces.

    Pieces of at least a given size need gaps of at least that size, both by volume and by count.
    """
    counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        counts[run.kind, run.size] += run.rows

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    excess = suffix_sum((counts[_WAITING] - counts[_GAP]) * np.arange(capacity + 1))
    pieces = suffix_sum(counts[_WAITING])
    gaps = suffix_sum(counts[_GAP])
    lower_bound = 0
    for size in np.flatnonzero(counts[_WAITING]):
        overflow_count = pieces[size] - gaps[size::size].sum()
        lower_bound = max(
            lower_bound,
            -(-excess[size] // capacity),
            -(-overflow_count // (capacity // size)),
        )
    return int(lower_bound)


def _with_depths(
    df: DataFrame, runs: Sequence[Row], new_sequence_ids: range, capacity: int
) -> DataFrame:
    """Return one row per pending piece and per gap slot, with its bracket nesting `depth`.

    A gap gets multiple slots if it fits the longest pending piece multiple times, so small pieces
    do not each need their own pass. Gaps too small for any piece are dropped permanently.
    """
    spark = df.sparkSession
    pending = [run for run in runs if run.kind == _WAITING]
    max_size = pending[0].size
    min_size = pending[-1].size
    num_large_gaps = len(new_sequence_ids) + sum(
        run.rows for run in runs if run.kind == _GAP and run.size >= max_size
    )
    max_slots = 2 * -(-sum(run.rows for run in pending) // num_large_gaps)

    def count_slots(size: int) -> int:
        return max(1, min(size // max_size, max_slots))

    run_depths = []
    depth = len(new_sequence_ids) * count_slots(capacity)
    for run in runs:
        if run.size >= min_size:
            step = count_slots(run.size) if run.kind == _GAP else -1
            run_depths.append(
                (run.slice, run.size, run.kind, run.first, depth + min(step, 0), step)
            )
            depth += run.rows * step
    schema = "slice int, size long, kind int, first long, depth long, step long"
    existing = df.join(
        F.broadcast(create_local_dataframe(spark, run_depths, schema)),
        ["slice", "size", "kind"],
    )
    existing = existing.withColumn("depth", F.expr("depth + (position - first) * step"))
    new_gaps = spark.range(new_sequence_ids.start, new_sequence_ids.stop).select(
        F.col("id").alias("number"),
        F.col("id").alias("sequence_id"),
        F.lit(_GAP).alias("kind"),
        F.lit(capacity).alias("size"),
        F.lit(count_slots(capacity)).alias("step"),
        ((F.col("id") - new_sequence_ids.start) * count_slots(capacity)).alias("depth"),
    )
    return (
        existing.unionByName(new_gaps, allowMissingColumns=True)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.abs("step") - 1)))
        .withColumn("depth", F.col("depth") + F.col("slot"))
    )


def _assign_pieces_to_gaps(brackets: DataFrame) -> DataFrame:
    """Assign each piece to the gap directly before it at the same depth, and shrink the gaps."""
    is_gap = F.col("kind") == _GAP
    depth_window = Window.partitionBy("depth").orderBy(F.desc("size"), "kind")
    # Pending pieces have a null sequence id, so a piece that follows another stays unassigned.
    matched_id = F.coalesce("sequence_id", F.lag("sequence_id").over(depth_window))
    sequence_window = Window.partitionBy(F.coalesce("sequence_id", "number"))
    remaining = F.sum(F.when(is_gap, F.col("size")).otherwise(-F.col("size"))).over(
        sequence_window
    )
    kind = F.when(is_gap | F.isnull("sequence_id"), F.col("kind")).otherwise(_PLACED)
    return (
        brackets.withColumn("sequence_id", matched_id)
        .filter(F.col("slot") == 0)
        .withColumns(
            {"size": F.when(is_gap, remaining).otherwise(F.col("size")), "kind": kind}
        )
        .select("piece", "size", "number", "sequence_id", "kind")
    )
