"""Feature encoding for area-month rows.

The categorical *level*, a state or an area, is one-hot encoded, while month and year are numeric
features. Levels are indexed by descending frequency, and the last is dropped as the baseline.
Count and magnitude are excluded to prevent target leakage.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.keys import state_of
from tremorcast.functions.probability import is_positive
from tremorcast.operators.joins import skew_join
from tremorcast.operators.running import with_row_index
from tremorcast.schema import KEY
from tremorcast.sources.scratch import checkpoint_with_aggregates

NUMERIC_FEATURES = ("month", "year")


class Grain(Enum):
    """The geographic granularity of a model's levels."""

    STATE = "state"
    AREA = "area"

    def level(self) -> Column:
        """Return the `level` column, derived from `area`."""
        return (state_of() if self is Grain.STATE else F.col("area")).alias("level")


def count_labels(
    history_df: DataFrame, grain: Grain = Grain.STATE, by: Sequence[str] = ()
) -> DataFrame:
    """Count `positives` and `negatives` per level, year and month.

    Rows in a group have identical features, so the counts are sufficient for fitting and
    evaluation. They take one pass over the history, and each iteration reads only the counts.
    """
    return history_df.groupBy(*by, grain.level(), "year", "month").agg(
        F.count_if(is_positive()).alias("positives"),
        F.count_if(~is_positive()).alias("negatives"),
    )


def total_row_count() -> Column:
    """Return the number of history rows aggregated into a row of label counts."""
    return F.col("positives") + F.col("negatives")


def to_weighted_examples(counts_df: DataFrame) -> DataFrame:
    """Unpivot label counts for MLlib: one row per observed `label`, with its count as `weight`."""
    counts_by_label = F.create_map(F.lit(1.0), "positives", F.lit(0.0), "negatives")
    examples_df = counts_df.select(
        "*", F.explode(counts_by_label).alias("label", "weight")
    )
    return examples_df.filter(F.col("weight") > 0)


def build_frequency_index(history_df: DataFrame, grain: Grain) -> DataFrame:
    """Index levels from 0 by descending `row_count`, breaking ties in code point order.

    Scales to any number of levels.
    """
    level_counts_df = history_df.groupBy(grain.level()).agg(
        F.count("*").alias("row_count")
    )
    return with_row_index(level_counts_df, [F.desc("row_count"), "level"]).select(
        "level",
        "row_count",
        F.col("place").alias("level_index"),
        (F.col("place") == F.col("places") - 1).alias("is_baseline"),
    )


def build_encoding_stages(levels: Sequence[str], grain: Grain = Grain.STATE) -> list:
    """Build MLlib stages that encode area-months as `features`, given `levels` in index order."""
    level_expr = "substring_index(area, '-', 1)" if grain is Grain.STATE else "area"
    # Add a prefix because a level may be empty and MLlib rejects empty category names.
    stages = [
        SQLTransformer(
            statement=f"SELECT *, concat('is_', {level_expr}) AS category FROM __THIS__"
        ),
        StringIndexerModel.from_labels(
            [f"is_{level}" for level in levels],
            inputCol="category",
            outputCol="level_index",
            handleInvalid="skip",
        ),
    ]
    input_cols = list(NUMERIC_FEATURES)
    if len(levels) > 1:
        stages.append(
            OneHotEncoder(inputCol="level_index", outputCol="indicators", dropLast=True)
        )
        input_cols.insert(0, "indicators")
    return [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]


def encode_sparse_features(
    monthly_df: DataFrame, index_df: DataFrame, grain: Grain
) -> DataFrame:
    """Encode the same vectors as `build_encoding_stages`, in plain columns that any tool can read.

    `slots` holds the non-zero indices and `slot_values` their values. Rows whose level is missing
    from `index_df`, the output of `build_frequency_index`, are dropped.
    """
    index_df, num_levels = checkpoint_with_aggregates(index_df, F.count("*"))
    indexed_df = skew_join(
        monthly_df.select(*KEY, grain.level()),
        index_df,
        ["level"],
        "inner",
        spread_by=KEY,
        table_rows=num_levels,
    )
    level_index = F.col("level_index").cast("int")
    entries = [(level_index, (~F.col("is_baseline")).cast("double"))]
    entries += [
        (F.lit(index), F.col(name).cast("double"))
        for index, name in enumerate(NUMERIC_FEATURES, start=num_levels - 1)
    ]
    indices = F.array(
        *(F.when(value != 0, index).otherwise(-1) for index, value in entries)
    )
    return indexed_df.select(
        *KEY,
        level_index.alias("level_index"),
        F.lit(num_levels - 1 + len(NUMERIC_FEATURES)).alias("vector_size"),
        F.array_remove(indices, -1).alias("slots"),
        F.array_remove(F.array(*(value for _, value in entries)), 0.0).alias(
            "slot_values"
        ),
    )
