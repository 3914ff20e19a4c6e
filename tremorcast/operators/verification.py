"""Evaluate an earlier forecast against the months observed since."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.keys import row_key, state_of
from tremorcast.functions.probability import is_positive, surprise
from tremorcast.operators.running import running_sums
from tremorcast.schema import KEY, PROB


def with_outcomes(forecast: DataFrame, panel: DataFrame) -> DataFrame:
    """Inner-join the forecast to the panel's observed months, adding an `outcome` of 1 or 0."""
    outcomes = panel.select(*KEY, is_positive().cast("int").alias("outcome"))
    return forecast.join(outcomes, list(KEY))


def compute_forecast_errors(pairs: DataFrame) -> DataFrame:
    """Compute the Brier score and log loss of forecast-outcome pairs, per state and year."""
    probability = F.col(PROB)
    outcome = F.col("outcome")
    likelihood = F.when(outcome == 1, probability).otherwise(1 - probability)
    return pairs.groupBy(state_of().alias("state"), "year").agg(
        F.count("*").alias("pairs"),
        F.sum(outcome).alias("positives"),
        F.avg(probability).alias("mean_prob"),
        F.avg((probability - outcome) * (probability - outcome)).alias("brier"),
        F.avg(surprise(likelihood)).alias("log_loss"),
    )


def compute_brier_skill(pairs: DataFrame, base_rates: DataFrame) -> DataFrame:
    """Compute per-state Brier scores for the forecast and for a seasonal `base_rate` baseline.

    `skill` is the relative reduction in error; below 0 the forecast is worse than the baseline.
    Only months with a base rate are evaluated. Pairs are aggregated before joining the rates.
    """
    error = F.col(PROB) - F.col("outcome")
    base_rate = F.col("base_rate")
    monthly_totals = pairs.groupBy(state_of().alias("state"), "month").agg(
        F.count("*").alias("pairs"),
        F.sum("outcome").alias("positives"),
        F.sum(error * error).alias("squared_error"),
    )
    positives = F.col("positives")
    negatives = F.col("pairs") - F.col("positives")
    forecast_error = F.sum("squared_error")
    baseline_error = F.sum(positives * (1 - base_rate) ** 2 + negatives * base_rate**2)
    return (
        monthly_totals.join(
            base_rates.select("state", "month", "base_rate"), ["state", "month"]
        )
        .groupBy("state")
        .agg(
            F.sum("pairs").alias("pairs"),
            (forecast_error / F.sum("pairs")).alias("brier"),
            (baseline_error / F.sum("pairs")).alias("baseline_brier"),
            (1 - F.try_divide(forecast_error, baseline_error)).alias("skill"),
        )
    )


def reliability_deciles(pairs: DataFrame) -> DataFrame:
    """Compare forecast and observed rates per probability decile, from lowest risk to highest."""
    keyed = pairs.select(
        PROB, row_key().alias("rowkey"), "outcome", F.lit(1).alias("pairs")
    )
    ranked = running_sums(keyed, ["pairs", "outcome"], [PROB, "rowkey"])
    decile = F.expr("10 * (running_pairs - 1) div total_pairs") + 1
    overall_rate = F.max("total_outcome") / F.max("total_pairs")
    return ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("pairs"),
        F.sum("outcome").alias("positives"),
        F.min(PROB).alias("min_prob"),
        F.avg(PROB).alias("mean_prob"),
        F.max(PROB).alias("max_prob"),
        F.avg("outcome").alias("observed_rate"),
        F.try_divide(F.avg("outcome"), overall_rate).alias("lift"),
    )
