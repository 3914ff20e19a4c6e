"""Running aggregates over groups of any size, including the whole table.

A regular window sorts each group in a single task. Here the rows are range-partitioned into
similarly sized partitions, each partition is scanned independently, and the aggregate of the
preceding partitions is joined in from a summary with one row per partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremorcast.session import get_shuffle_partitions
from tremorcast.sources.scratch import checkpoint

Order = Sequence[Column | str]


def running_sums(
    rows: DataFrame, columns: Sequence[str], order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<column>` and the group total `total_<column>`.

    `order` should be unique within a group, because ties are summed in nondeterministic order.
    """
    return _with_running_aggregate(
        rows, columns, order, by, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_maxima(
    rows: DataFrame,
    columns: Sequence[str],
    order: Order,
    by: Sequence[str] = (),
    *,
    exclusive: bool = False,
    hot: Sequence | None = None,
) -> DataFrame:
    """Like `running_sums`, but compute the maximum non-null value instead of the sum.

    If `exclusive`, the running value excludes the current row. When `by` is a single non-null
    column with known hot keys, pass them as `hot`: only those groups are then range-partitioned,
    and the rest use a regular window.
    """
    frame_end = -1 if exclusive else 0
    if hot is None:
        return _with_running_aggregate(
            rows, columns, order, by, F.max, F.greatest, frame_end
        )
    is_hot = F.col(*by).isin(list(hot))
    running_frame, full_frame = _window_frames(
        Window.partitionBy(*by).orderBy(*order), frame_end
    )
    non_hot_maxima = rows.filter(~is_hot).withColumns(
        {
            f"{prefix}_{name}": F.max(name).over(frame)
            for name in columns
            for prefix, frame in (("running", running_frame), ("total", full_frame))
        }
    )
    if not hot:
        return non_hot_maxima
    hot_maxima = running_maxima(
        rows.filter(is_hot), columns, order, by, exclusive=exclusive
    )
    return non_hot_maxima.unionByName(hot_maxima)


def with_row_index(rows: DataFrame, order: Order) -> DataFrame:
    """Add the 0-based row index by `order` as `place`, and the total row count as `places`."""
    running_counts = running_sums(rows.withColumn("_one", F.lit(1)), ["_one"], order)
    return running_counts.select(
        *rows.columns,
        (F.col("running__one") - 1).alias("place"),
        F.col("total__one").alias("places"),
    )


def _window_frames(window: WindowSpec, frame_end: int) -> tuple[WindowSpec, WindowSpec]:
    """Return a running frame that ends at row offset `frame_end`, and an unbounded frame."""
    start = Window.unboundedPreceding
    return window.rowsBetween(start, frame_end), window.rowsBetween(
        start, Window.unboundedFollowing
    )


def _with_running_aggregate(
    rows: DataFrame,
    columns: Sequence[str],
    order: Order,
    by: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int = 0,
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep the partitions stable across both reads.
    helper_columns = {"_slice": F.spark_partition_id(), "_table": F.lit(True)}
    partitioned = checkpoint(
        rows.repartitionByRange(*by, *order).withColumns(helper_columns)
    )
    summary_input = partitioned
    if by:
        # A group that spans partitions must be first in one of them, so no other needs a summary.
        first_keys = (
            partitioned.groupBy("_slice")
            .agg(F.min(F.struct(*by)).alias("_first"))
            .drop("_slice")
        )
        summary_input = partitioned.join(
            F.broadcast(first_keys), F.struct(*by) == F.col("_first"), "left_semi"
        )
    by = by or ["_table"]
    join_key = F.struct("_slice", *by)

    group_window = Window.partitionBy(*by)
    preceding_frame = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = (
        summary_input.groupBy("_slice", *by)
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            join_key.alias("_piece"),
            F.count("*").over(group_window).alias("_slices"),
            *(
                aggregate(name).over(preceding_frame).alias(f"_before_{name}")
                for name in columns
            ),
            *(
                aggregate(name).over(group_window).alias(f"_all_{name}")
                for name in columns
            ),
        )
        .filter(F.col("_slices") > 1)
    )
    # The broadcast has at most two rows per partition: only its first and last group can span.
    joined = partitioned.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    ).join(F.broadcast(summaries), join_key == F.col("_piece"), "left")

    running_frame, full_frame = _window_frames(
        Window.partitionBy("_slice", *by).orderBy(*order), frame_end
    )
    aggregate_columns = []
    for name in columns:
        running = combine(F.col(f"_before_{name}"), aggregate(name).over(running_frame))
        total = F.coalesce(f"_all_{name}", aggregate(name).over(full_frame))
        aggregate_columns += [
            running.alias(f"running_{name}"),
            total.alias(f"total_{name}"),
        ]
    return joined.select(*rows.columns, *aggregate_columns)
