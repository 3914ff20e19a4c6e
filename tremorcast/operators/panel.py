"""Building entity-by-month panels from event logs, and making them dense."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.functions.months import (
    explode_range,
    month_number,
    split_month_number,
    extract_year_and_month,
)
from tremorcast.operators.history import zero_measures
from tremorcast.schema import OBSERVED, THRESHOLD
from tremorcast.sources.scratch import checkpoint_with_aggregates


def build_event_panel(
    events: DataFrame, entity: str, time: str, value: str, threshold: float
) -> DataFrame:
    """Roll any event log up by entity and calendar month.

    Returns `entity`, `year`, `month`, `event_count`, `max_value` and `label`, which is 1 if a
    value reached the threshold. Events that lack one of the three columns are skipped, and so
    are NaN values, which would win every maximum.
    """
    return (
        events.filter(F.col(entity).isNotNull() & F.col(time).isNotNull())
        .filter(F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(F.col(entity).alias("entity"), *extract_year_and_month(time))
        .agg(F.count("*").alias("event_count"), F.max(value).alias("max_value"))
        .withColumn("label", (F.col("max_value") >= threshold).cast("int"))
    )


def build_quake_panel(
    quakes: DataFrame, entity: str = "area", threshold: float = THRESHOLD
) -> DataFrame:
    """The six-column history of quakes, with a row for each month that had one."""
    panel = build_event_panel(quakes, entity, "event_time", "mag", threshold)
    return panel.toDF(entity, "year", "month", *OBSERVED)


def zero_fill(panel: DataFrame, entity: str = "area") -> DataFrame:
    """Give every entity a row in every month from the panel's first through its last.

    A model trained on a sparse panel would only ever see months that had a quake.
    """
    panel, first, last = checkpoint_with_aggregates(
        panel, F.min(month_number()), F.max(month_number())
    )
    return _fill_months(panel, entity, F.lit(first), F.lit(last)).drop("observed")


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Continue each area from its own first month through December of the panel's last year.

    `origin` is `observed`, `gap`, or `pending` for months after the last that any area has.
    """
    latest = F.col("_latest")
    marked = panel.withColumn("_latest", panel.agg(F.max(month_number())).scalar())
    december = latest - F.pmod(latest, F.lit(12)) + 11
    origin = (
        F.when(F.col("observed"), "observed")
        .when(month_number() > latest, "pending")
        .otherwise("gap")
    )
    filled = _fill_months(marked, "area", month_number(), december)
    return filled.withColumn("origin", origin).drop("observed", "_latest")


def _fill_months(
    panel: DataFrame, entity: str, first: Column, last: Column
) -> DataFrame:
    """Add zero rows until each entity runs from month number `first` through `last`.

    The panel must lie within those months. `observed` tells its rows from the added ones. Each
    row generates the gap that follows it, so there is no join with a calendar.
    """
    own = month_number()
    in_time = Window.partitionBy(entity).orderBy("year", "month")
    stretches = panel.withColumns(
        {
            "_from": F.when(F.row_number().over(in_time) == 1, first).otherwise(own),
            "_through": F.coalesce(F.lead(own).over(in_time) - 1, last),
        }
    )
    months = stretches.withColumn(
        "_month", explode_range(F.col("_from"), F.col("_through"))
    )
    observed = F.col("_month") == own
    year, month = split_month_number(F.col("_month"))
    measures = {
        name: F.when(observed, F.col(name)).otherwise(zero)
        for name, zero in zero_measures().items()
    }
    filled = months.withColumns(
        {"year": year, "month": month, **measures, "observed": observed}
    )
    return filled.drop("_from", "_through", "_month")
