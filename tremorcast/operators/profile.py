"""Data profiling for a history table before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.months import first_day, month_number
from tremorcast.functions.text import is_decimal, strip
from tremorcast.operators.history import is_clean
from tremorcast.schema import COUNT, KEY, LABEL, MAX_MAG, OBSERVED
from tremorcast.sources.local import create_local_dataframe


def profile_columns(history: DataFrame) -> DataFrame:
    """Return each column's position, type, and counts of null, unparseable and distinct values.

    A single scan counts the rows per column and value; all statistics derive from those counts.
    """
    schema_df = create_local_dataframe(
        history.sparkSession,
        [
            (name, ordinal, dtype)
            for ordinal, (name, dtype) in enumerate(history.dtypes, start=1)
        ],
        "column_name string, ordinal int, data_type string",
    )
    value, row_count = F.col("value"), F.col("count")
    is_unparseable = (F.col("column_name") == MAX_MAG) & ~is_decimal(strip(value))
    column_stats = (
        history.select(*(F.col(name).cast("string") for name in history.columns))
        .unpivot([], history.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(is_unparseable, row_count)).alias("unreadable_rows"),
            F.count(value).alias("distinct_values"),
        )
    )
    return schema_df.join(column_stats, "column_name", "left").na.fill(0)


def compute_run_sizes(history: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute the raw, clean and future row counts for each horizon without building the grid."""
    area_stats = history.groupBy(
        F.when(is_clean(), F.col("area")).alias("clean_area")
    ).agg(
        F.count("*").alias("rows"),
        F.min("year").alias("first"),
        F.max("year").alias("last"),
    )
    is_clean_group = F.col("clean_area").isNotNull()
    totals = area_stats.agg(
        F.zeroifnull(F.sum("rows")).alias("raw_rows"),
        F.min("first").alias("raw_min_year"),
        F.max("last").alias("raw_max_year"),
        F.zeroifnull(F.sum(F.when(is_clean_group, F.col("rows")))).alias("clean_rows"),
        F.count("clean_area").alias("area_count"),
        F.max(F.when(is_clean_group, F.col("last"))).alias("last_year"),
    )
    years_ahead = F.greatest(
        F.col("horizon").cast("bigint") - F.col("last_year"), F.lit(0)
    )
    future_rows = F.col("area_count") * 12 * years_ahead
    return totals.select(
        F.explode(F.lit(list(horizons))).alias("horizon"), "*"
    ).withColumns(
        {
            "future_rows": future_rows,
            "total_rows": F.col("clean_rows") + future_rows,
            "has_future": future_rows > 0,
        }
    )


def find_key_conflicts(clean_df: DataFrame) -> DataFrame:
    """Find duplicate area-month keys and summarise how their rows differ."""
    return (
        clean_df.groupBy(*KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*OBSERVED).alias("variants"),
            F.min(COUNT).alias("min_count"),
            F.max(COUNT).alias("max_count"),
            (F.min(LABEL) != F.max(LABEL)).alias("labels_differ"),
        )
        .filter(F.col("row_count") > 1)
    )


def compute_area_coverage(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the date range and missing-month count of every area in the panel or the registry."""
    spans = panel.groupBy("area").agg(
        F.min(month_number()).alias("first"),
        F.max(month_number()).alias("last"),
        F.count("*").alias("present"),
    )
    registry = areas.select("area", F.lit(True).alias("listed"))
    first_month = F.col("first")
    last_month = F.col("last")
    months_present = F.col("present")
    return spans.join(registry, "area", "full").select(
        "area",
        F.col("listed").isNotNull().alias("registered"),
        first_day(first_month).alias("first_month"),
        first_day(last_month).alias("last_month"),
        F.zeroifnull(months_present).alias("months_present"),
        F.zeroifnull(last_month - first_month + 1 - months_present).alias(
            "months_missing"
        ),
    )
