"""Aggregate monthly probabilities over time and across areas, assuming independence."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.functions.keys import SEPARATOR, row_key, state_of
from tremorcast.functions.months import in_period, month_number, split_month_number
from tremorcast.functions.probability import (
    probability_of_any,
    has_probability,
    log_probability_of_none,
)
from tremorcast.operators.joins import lookup_join
from tremorcast.operators.requests import SearchRules, valid_requests
from tremorcast.operators.serving import select_servable_months
from tremorcast.schema import KEY, PROB


def select_forecast_months(scored_df: DataFrame, last_observed_year: int) -> DataFrame:
    """Return the servable months after `last_observed_year` that have a valid probability."""
    months = select_servable_months(
        scored_df.filter(F.col("year") > last_observed_year)
    )
    return months.filter(has_probability()).select(*KEY, PROB)


def compute_yearly_risk(forecast: DataFrame) -> DataFrame:
    """Compute each area's yearly and cumulative probability of at least one positive month."""
    log_none = F.col("log_none")
    cumulative_window = Window.partitionBy("area").orderBy("year")
    return (
        forecast.groupBy("area", "year")
        .agg(
            F.count("*").cast("int").alias("months_found"),
            log_probability_of_none(F.col(PROB)).alias("log_none"),
        )
        .withColumns(
            {
                "year_prob": probability_of_any(log_none),
                "cumulative_prob": probability_of_any(
                    F.sum(log_none).over(cumulative_window)
                ),
            }
        )
        .drop("log_none")
    )


def compute_state_risk(forecast: DataFrame) -> DataFrame:
    """Compute each state's monthly probability of any positive area, and its highest-risk area."""
    return forecast.groupBy(state_of().alias("state"), "year", "month").agg(
        F.count("*").alias("area_count"),
        F.sum(PROB).alias("expected_areas"),
        probability_of_any(log_probability_of_none(F.col(PROB))).alias("any_prob"),
        F.min(F.struct(-F.col(PROB), "area"))["area"].alias("top_area"),
    )


def rank_riskiest_areas(forecast: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` areas with the highest probability in each month.

    Spark applies the rank limit in every task before the shuffle, so no task gets a whole month.
    """
    rank_window = Window.partitionBy("year", "month").orderBy(F.desc(PROB), "area")
    return forecast.select(
        "year",
        "month",
        F.row_number().over(rank_window).alias("risk_rank"),
        "area",
        PROB,
    ).filter(F.col("risk_rank") <= top_n)


def compute_twelve_month_risk(
    requests: DataFrame, scored_df: DataFrame, rules: SearchRules
) -> DataFrame:
    """Compute each valid request's risk over the twelve months starting at the requested month.

    Each request joins to a single row with an array of its area's probabilities for that year and
    the next, then slices out twelve months. This avoids a per-month fan-out on either side.
    """
    area_year = F.concat_ws(SEPARATOR, "area", "year").alias("area_year")

    def prepare_requests(df: DataFrame) -> DataFrame:
        return valid_requests(df, rules).select("request_id", *KEY, area_year)

    servable_df = select_servable_months(
        scored_df.filter(in_period(rules.first_year, rules.last_year + 1))
    )
    lookup_df = _collect_two_year_probabilities(
        servable_df.filter(has_probability())
    ).select(area_year, "probabilities")
    joined_df = lookup_join(
        requests,
        lookup_df,
        "area_year",
        spread_by="request_id",
        prepare=prepare_requests,
    )

    monthly_probs = F.col("ahead")
    non_null_probs = F.col("found")
    peak_month = (
        month_number() + F.array_position(monthly_probs, F.array_max(monthly_probs)) - 1
    )

    def aggregate_probs(merge: Callable[[Column, Column], Column]) -> Column:
        return F.when(
            F.array_size(non_null_probs) > 0,
            F.aggregate(non_null_probs, F.lit(0.0), merge),
        )

    return (
        joined_df.withColumn("ahead", F.slice("probabilities", F.col("month"), 12))
        .withColumn("found", F.array_compact(monthly_probs))
        .select(
            "request_id",
            F.zeroifnull(F.array_size(non_null_probs)).alias("months_found"),
            aggregate_probs(lambda acc, prob: acc + prob).alias("expected_positives"),
            aggregate_probs(lambda acc, prob: acc + (1 - acc) * prob).alias("any_prob"),
            row_key("area", *split_month_number(peak_month)).alias("peak_rowkey"),
        )
    )


def _collect_two_year_probabilities(months: DataFrame) -> DataFrame:
    """Collect 24 monthly `probabilities` per area and year, from January; null where missing."""
    years_back = F.col("years_back")
    monthly_probs = [
        F.max(F.when(F.col("month") == month, F.col(PROB))) for month in range(1, 25)
    ]
    # Shuffle the narrow rows, not the wide arrays. The number of months bounds the rows per area.
    return (
        months.select(*KEY, PROB)
        .repartition("area")
        .withColumn("years_back", F.explode(F.lit([0, 1])))
        .withColumn("year", F.col("year") - years_back)
        .withColumn("month", F.col("month") + 12 * years_back)
        .groupBy("area", "year")
        .agg(F.array(*monthly_probs).alias("probabilities"))
    )
