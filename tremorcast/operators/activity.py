"""Summaries of recorded activity. Each takes a panel with one row per area and calendar month."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremorcast.functions.keys import state_of
from tremorcast.functions.months import first_day, month_number
from tremorcast.functions.probability import is_positive
from tremorcast.schema import COUNT, MAX_MAG


def area_month_window() -> WindowSpec:
    """Return a per-area window ordered by `month_number`; the month count bounds partition size."""
    return Window.partitionBy("area").orderBy("month_number")


def with_trailing_activity(panel: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Add per-area activity features over the `lookback_months` calendar months before each row.

    The windows exclude the current row and all later rows to prevent label leakage.
    """
    current_month = F.col("month_number")
    trailing_window = area_month_window().rangeBetween(-lookback_months, -1)
    preceding_window = area_month_window().rowsBetween(Window.unboundedPreceding, -1)
    last_positive_month = F.max(F.when(is_positive(), current_month)).over(
        preceding_window
    )
    return panel.withColumn("month_number", month_number()).select(
        *panel.columns,
        F.count("*").over(trailing_window).cast("int").alias("months_seen"),
        F.zeroifnull(F.sum(COUNT).over(trailing_window)).alias("prior_quakes"),
        F.count_if(is_positive())
        .over(trailing_window)
        .cast("int")
        .alias("prior_positives"),
        F.max(MAX_MAG).over(trailing_window).alias("prior_max_mag"),
        (current_month - last_positive_month)
        .cast("int")
        .alias("months_since_positive"),
    )


def find_quiet_runs(panel: DataFrame) -> DataFrame:
    """Find each area's runs of consecutive non-positive months and the reason each run ended."""
    current_month = F.col("month_number")
    is_quiet = ~is_positive()
    cumulative_window = area_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_run_ids = panel.withColumn("month_number", month_number()).withColumns(
        {
            # Gaps and islands: month number minus running quiet count is constant within a run.
            "run": current_month - F.count_if(is_quiet).over(cumulative_window),
            "followed": F.lead(current_month)
            .over(area_month_window())
            .eqNullSafe(current_month + 1),
        }
    )
    return (
        with_run_ids.filter(is_quiet)
        .groupBy("area", "run")
        .agg(
            first_day(F.min(current_month)).alias("first_month"),
            F.count("*").cast("int").alias("quiet_months"),
            F.sum(COUNT).alias(COUNT),
            F.when(F.every("followed"), "quake").otherwise("no_data").alias("ended_by"),
        )
        .drop("run")
    )


def compute_seasonal_rates(panel: DataFrame) -> DataFrame:
    """Compute each state's positive rate by calendar month and the lift over its overall rate."""
    state_window = Window.partitionBy("state")
    monthly_rate = F.col("positives") / F.col("observed")
    state_rate = F.sum("positives").over(state_window) / F.sum("observed").over(
        state_window
    )
    return (
        panel.groupBy(state_of().alias("state"), "month")
        .agg(
            F.count("*").alias("observed"), F.count_if(is_positive()).alias("positives")
        )
        .withColumns(
            {
                "base_rate": monthly_rate,
                "seasonal_lift": F.try_divide(monthly_rate, state_rate),
            }
        )
    )


def rollup_state_activity(panel: DataFrame) -> DataFrame:
    """Aggregate activity by state and month, with state-year, state and grand totals."""
    activity = panel.withColumns(
        {"state": state_of(), "positive_months": is_positive().cast("bigint")}
    )
    # Areas are unique within a month, so only the coarser grains need a distinct count. It runs on
    # the yearly pre-aggregate, which is twelve times smaller.
    monthly_totals = (
        activity.groupBy("state", "year", "month")
        .agg(F.count("*").alias("area_count"), *_activity_aggregates())
        .select(F.lit("month").alias("grain"), "*")
    )
    grain = F.when(F.grouping("year") == 0, "year").when(
        F.grouping("state") == 0, "state"
    )
    subtotals = (
        activity.groupBy("state", "area", "year")
        .agg(*_activity_aggregates())
        .rollup("state", "year")
        .agg(
            grain.otherwise("all").alias("grain"),
            F.count_distinct("area").alias("area_count"),
            *_activity_aggregates(),
        )
    )
    return monthly_totals.unionByName(subtotals, allowMissingColumns=True)


def _activity_aggregates() -> list[Column]:
    return [
        F.sum(COUNT).alias(COUNT),
        F.max(MAX_MAG).alias(MAX_MAG),
        F.sum("positive_months").alias("positive_months"),
    ]
