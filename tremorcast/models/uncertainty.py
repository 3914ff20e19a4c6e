"""Forecast uncertainty, estimated with a leave-one-year-out jackknife."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.models.coding import count_labels
from tremorcast.models.risk import FitSettings, fit_models
from tremorcast.operators.history import build_future_grid
from tremorcast.schema import HORIZON, PROB
from tremorcast.sources.scratch import checkpoint_with_aggregates


def forecast_with_std_errors(
    history: DataFrame, horizon: int = HORIZON, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Forecast the probability and its jackknife `std_error` for each state and future month.

    The model is refitted with each year left out, and all fits share the same few passes. `refits`
    counts the refits whose training data included the state and both classes; the error is null if
    there are fewer than two. A single-class history produces no forecast.
    """
    label_counts, years = checkpoint_with_aggregates(
        count_labels(history), F.collect_set("year")
    )
    # The first fit uses the full history.
    fit_columns = F.posexplode(F.lit([None, *years]).cast("array<int>")).alias(
        "fit", "left_out"
    )
    training = label_counts.select("*", fit_columns).filter(
        ~F.col("year").eqNullSafe(F.col("left_out"))
    )
    models = fit_models(training, [settings] * (1 + len(years)))

    future_grid = build_future_grid(
        label_counts.withColumnRenamed("level", "area"), horizon
    )
    scored = models.score(
        future_grid.select(F.col("area").alias("level"), "year", "month", fit_columns)
    )
    refit_prob = F.when(F.isnotnull("left_out"), F.col(PROB))
    refit_count = F.count(refit_prob)
    return (
        scored.filter("learned")
        .groupBy(F.col("level").alias("state"), "year", "month")
        .agg(
            F.max(F.when(F.isnull("left_out"), F.col(PROB))).alias(PROB),
            refit_count.cast("int").alias("refits"),
            F.when(
                refit_count > 1, F.sqrt((refit_count - 1) * F.var_pop(refit_prob))
            ).alias("std_error"),
        )
    )
