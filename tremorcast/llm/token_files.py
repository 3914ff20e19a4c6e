"""Store a corpus as one stream of Simple-8b encoded token ids, in ascending `doc_id` order.

`<folder>/chunks` holds one file per shard of the stream. Each row is a chunk of whole documents:
their ids and lengths, the little-endian 64-bit words, the block offsets and the escapes.
`<folder>/shards` holds each shard's start offset in the stream and is written last. Both use
Parquet, so they work with any storage backend and retried tasks leave no partial output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.llm import simple8b
from tremorcast.llm.arrays import (
    binary_column,
    slice_by_size,
    list_column,
    lengths_to_offsets,
)
from tremorcast.llm.documents import clean_text
from tremorcast.llm.tokens import load_tokenizer_definition, tokenise
from tremorcast.sources.local import create_local_dataframe

_CHUNK = """
    shard_offset long, n_ids long, doc_ids array<long>, doc_lengths array<long>, words binary,
    block_offsets array<long>, escape_positions array<long>, escape_values array<long>
"""
_SHARDS = "shard int, shard_start long"
_CHUNK_IDS = 1 << 17
_ROW_GROUP_BYTES = 32 << 20


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise each text in full, append `end_id` and write the stream to a new folder.

    An empty or null text produces only `end_id`. Null document ids sort first. Rows with duplicate
    ids are all written, in an order that depends only on their texts.
    """
    spark = documents.sparkSession
    tokenizer_json = load_tokenizer_definition(tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for doc_ids, ids, lengths in tokenise(batches, tokenizer_json, end_id):
            offsets = lengths_to_offsets(lengths)
            for rows in slice_by_size(lengths, _CHUNK_IDS):
                chunk_tokens = ids[offsets[rows.start] : offsets[rows.stop]]
                yield _encode_chunk(
                    shard_offset, doc_ids[rows], lengths[rows], chunk_tokens
                )
                shard_offset += len(chunk_tokens)

    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", clean_text())
        .mapInArrow(encode_shard, _CHUNK)
        .withColumn("shard", F.spark_partition_id())
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        .parquet(f"{folder}/chunks", compression="zstd")
    )
    sizes = sorted(
        _read_chunks(spark, folder).groupBy("shard").agg(F.sum("n_ids")).collect()
    )
    starts = lengths_to_offsets(np.array([size for _, size in sizes])).tolist()
    shards = create_local_dataframe(
        spark, zip((shard for shard, _ in sizes), starts), _SHARDS
    )
    shards.coalesce(1).write.parquet(f"{folder}/shards")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `ids` holds the token ids, including the end id, as little-endian unsigned 32-bit integers.
    """

    def decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rows(batches):
            lengths = chunk["doc_lengths"].values.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_ids"].values,
                    "start": chunk["start"].as_py() + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": binary_column(
                        simple8b.decode(_read_encoded_ids(chunk)).astype("<u4"), lengths
                    ),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_chunks_with_offsets(spark, folder).mapInArrow(decode_chunks, schema)


def read_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the range `[start, stop)` of the stream as one `(start, ids)` row per overlapping chunk.

    Only the blocks that contain these ids are decoded.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rows(batches):
            offset = chunk["start"].as_py()
            ids = simple8b.decode(
                _read_encoded_ids(chunk), max(start - offset, 0), stop - offset
            )
            yield pa.record_batch(
                {"start": [max(start, offset)], "ids": _single_row_list_column(ids)}
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.expr("start + n_ids"), F.lit(stop)
    )
    overlapping_chunks = _read_chunks_with_offsets(spark, folder).filter(overlaps)
    return overlapping_chunks.mapInArrow(decode_blocks, "start long, ids array<long>")


def _single_row_list_column(values: np.ndarray | pa.Array) -> pa.Array:
    return list_column(values, np.array([len(values)]))


def _encode_chunk(
    offset: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    encoded = simple8b.encode(ids)
    return pa.record_batch(
        {
            "shard_offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": _single_row_list_column(doc_ids),
            "doc_lengths": _single_row_list_column(lengths),
            "words": [encoded.words.astype("<u8").tobytes()],
            "block_offsets": _single_row_list_column(encoded.block_offsets),
            "escape_positions": _single_row_list_column(encoded.escape_positions),
            "escape_values": _single_row_list_column(encoded.escape_values),
        }
    )


def _read_encoded_ids(chunk: dict[str, pa.Scalar]) -> simple8b.EncodedIds:
    arrays = (chunk[name].values.to_numpy() for name in simple8b.EncodedIds._fields[1:])
    return simple8b.EncodedIds(np.frombuffer(chunk["words"].as_py(), "<u8"), *arrays)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.column_names, values))


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_CHUNK}, shard int").parquet(f"{folder}/chunks")


def _read_chunks_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read chunks with their stream offset, `start`. The broadcast table has one row per file."""
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    chunks = _read_chunks(spark, folder).join(F.broadcast(shards), "shard")
    return chunks.withColumn("start", F.col("shard_start") + F.col("shard_offset"))
