"""Near-duplicate detection by SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Fingerprints are deduplicated first, so a group of identical documents adds only one row to the
search. Vantage-point trees run an exact similarity join on the distinct fingerprints, and the
resulting edges are grouped into connected components.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tremorcast.llm.documents import filter_kept_rows
from tremorcast.llm.vantage import find_spanning_edges
from tremorcast.operators.components import connected_components
from tremorcast.operators.joins import skew_join
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

_SEED = 42
_HASH_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Repeated shingles count
    each time. A text shorter than a shingle is one shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, the hexadecimal `fingerprint` and `component_id` for each input row.

    Fingerprints are connected when their Hamming distance is at most `max_distance`.
    `component_id` is the smallest `doc_id` in the connected component, and is null only if all of
    its ids are null. Texts with no words have fingerprint 0 and are matched like any other text.
    """
    return _with_component_representatives(
        documents, shingle_words, max_distance
    ).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    rows = _with_component_representatives(documents, shingle_words, max_distance)
    kept_hash = F.when(F.col("row") == F.col("leader"), F.col("row.mark")).alias(
        "kept_mark"
    )
    return filter_kept_rows(
        documents, rows.select("doc_id", kept_hash), F.xxhash64("text")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `mark`, a text hash distinguishing rows with one id."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield batch.set_column(2, "fingerprint", pa.array(values, pa.int64()))

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("mark"),
        F.col("text").cast("binary"),
    )
    return texts.mapInArrow(
        add_fingerprints, "doc_id long, mark long, fingerprint long"
    )


def _with_component_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return fingerprints with a sort key (`row`) and their component's minimum key (`leader`)."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 63"
        )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "mark")
    rows = checkpoint(_compute_fingerprints(documents, shingle_words)).withColumn(
        "row", sort_key
    )
    distinct = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min("row").alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(find_spanning_edges(distinct, max_distance))

    # A row in a singleton component is its own representative, so it needs no lookup entry.
    duplicates, count = checkpoint_with_aggregates(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter(F.isnotnull("component") | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        ),
        F.count("*"),
    )
    min_keys = duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = skew_join(
        duplicates, min_keys, ["component"], spread_by=["fingerprint"], table_rows=count
    )
    lookup = lookup.select("fingerprint", "leader")
    joined = skew_join(
        rows, lookup, ["fingerprint"], spread_by=["doc_id"], table_rows=count
    )
    return joined.withColumn("leader", F.coalesce("leader", "row"))
