"""Block-level joins for rows that are too numerous and too small to shuffle individually.

All data sent from one block to another is batched into a single message row (a parcel): the
destination `block`, the `sender`, and one binary column per NumPy array. Spark shuffles and joins
the messages on `block`.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.arrays import binary_column

_BLOCKS_PER_TASK = 4


def schema(*array_names: str) -> str:
    """Return the DDL schema for messages with the named arrays."""
    return ", ".join(
        ["block long", "sender long", *(f"{name} binary" for name in array_names)]
    )


def scatter(dest_blocks: np.ndarray, sender: int, **arrays: np.ndarray) -> pa.Table:
    """Partition array rows into one message per destination block, preserving their order."""
    order = np.argsort(dest_blocks, kind="stable")
    blocks, lengths = np.unique(dest_blocks, return_counts=True)
    columns = {
        name: binary_column(rows.take(order, 0), lengths)
        for name, rows in arrays.items()
    }
    return pa.table(
        {"block": blocks, "sender": np.full(len(blocks), sender), **columns}
    )


def pack(dest_block: int, sender: int, **arrays: np.ndarray) -> pa.Table:
    """Serialise arrays, which may differ in length, into a single message."""
    columns = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"block": [dest_block], "sender": [sender], **columns})


def to_table(messages: list[pa.Table], *array_names: str) -> pa.Table:
    """Concatenate zero or more messages with the named arrays into one table."""
    empty = pack(0, 0, **dict.fromkeys(array_names, np.empty(0))).schema.empty_table()
    return pa.concat_tables(messages or [empty])


def keep(block: int, **arrays: np.ndarray) -> pa.Table:
    """Serialise a block's own arrays as a single message addressed to itself."""
    return pack(block, block, **arrays)


def get_destination_block(messages: pa.Table) -> int:
    """Return the id of the block that a group of messages was sent to."""
    return messages["block"][0].as_py()


def read(messages: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    """Deserialise and concatenate the named array from all messages, skipping nulls."""
    buffers = (value.as_buffer() for value in messages[name].drop_null())
    return np.frombuffer(bytearray().join(buffers), dtype)


def read_senders(messages: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    """Return the sender of each row that `read` returns."""
    lengths = (
        pc.binary_length(messages[name]).fill_null(0).to_numpy()
        // np.dtype(dtype).itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), lengths)


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Assign blocks to partitions round-robin, avoiding the skew of hash partitioning.

    Grouping or joining on `block` needs no further shuffle if the partition counts match.
    """
    return df.withColumn("block", F.col("block").cast("int")).repartitionById(
        num_partitions, "block"
    )


def spread(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition blocks evenly across cores, with only a few blocks per task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_round_robin(
        df,
        min(num_blocks, num_cores * -(-num_blocks // (num_cores * _BLOCKS_PER_TASK))),
    )


def join(
    blocks: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Cogroup each block's rows with the messages sent to it and apply `func`."""
    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(func, output_schema)
    )
