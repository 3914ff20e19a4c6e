"""Resolve live feed reports, including revisions and withdrawals, into quakes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.keys import state_of
from tremorcast.functions.months import to_month_number, extract_year_and_month
from tremorcast.operators.joins import find_hot_values
from tremorcast.operators.rows import latest_per_key
from tremorcast.operators.running import running_maxima, running_sums
from tremorcast.schema import KEY, THRESHOLD

WITHDRAWN_STATUS = "deleted"
# Report columns that describe the quake.
QUAKE_ATTRIBUTES = ("area", "event_time", "mag", "status")


def is_withdrawal() -> Column:
    """Return whether a report withdraws its quake; false if the status is null."""
    return F.col("status").eqNullSafe(WITHDRAWN_STATUS)


def is_active() -> Column:
    """Return whether a report has an event time and a valid magnitude and is not a withdrawal."""
    return (
        F.isnotnull("event_time")
        & F.isnotnull("mag")
        & ~F.isnan("mag")
        & ~is_withdrawal()
    )


def is_countable() -> Column:
    """Return whether a report is active and has a non-null area."""
    return F.isnotnull("area") & is_active()


def get_active_quakes(reports: DataFrame) -> DataFrame:
    """Return each quake's latest report if it is active, never falling back to an older report."""
    return latest_per_key(reports, ["event_id"], "report_id").filter(is_active())


def get_current_quakes(reports: DataFrame) -> DataFrame:
    """Return the active quakes that have a non-null area."""
    return get_active_quakes(reports).filter(F.isnotnull("area"))


def build_validity_intervals(reports: DataFrame) -> DataFrame:
    """Return the countable reports that were ever current, valid from `received_at` to `until`.

    `until` is the earliest arrival time of a newer report for the quake, or null if there is none.
    `is_countable` is evaluated before the shuffle, so attributes unused downstream can be pruned.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    flagged_df = reports.withColumns(
        {"countable": is_countable(), "earliness": epoch - F.col("received_at")}
    )
    # A duplicate report is superseded by its copy on arrival, so it is counted only once.
    running_df = running_maxima(
        flagged_df,
        ["earliness"],
        [F.desc("report_id")],
        by=["event_id"],
        exclusive=True,
        hot=find_hot_values(reports, "event_id"),
    )
    intervals = running_df.withColumns(
        {
            "received_at": epoch - F.col("earliness"),
            "until": epoch - F.col("running_earliness"),
        }
    )
    has_duration = F.isnull("until") | (F.col("received_at") < F.col("until"))
    return intervals.filter(F.col("countable") & has_duration).select(
        *reports.columns, "until"
    )


def count_exceedances(quakes: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the quakes at or above each threshold, for every area-month with a quake."""
    counts = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(F.col("mag") >= threshold).alias("quakes_reaching"),
        )
        for threshold in thresholds
    ]
    return (
        quakes.groupBy("area", *extract_year_and_month("event_time"))
        .agg(F.array(*counts).alias("counts"))
        .select(*KEY, F.inline("counts"))
        .withColumn("label", (F.col("quakes_reaching") > 0).cast("int"))
    )


def find_restated_months(reports: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Find the area-months whose count or maximum magnitude changed after the month closed.

    The closed snapshot uses only reports received by the end of their quake's month; the final
    snapshot uses all reports. Both are computed in a single pass.
    """
    is_on_time = to_month_number("received_at") <= to_month_number("event_time")

    def build_snapshot(is_final: bool, report_id: Column) -> Column:
        latest_attributes = F.max_by(F.struct(*QUAKE_ATTRIBUTES), report_id)
        return F.struct(
            F.lit(is_final).alias("is_final"), latest_attributes.alias("claim")
        )

    report_id = F.col("report_id")
    is_final = F.col("is_final")
    mag = F.col("mag")
    months = (
        reports.groupBy("event_id")
        .agg(
            F.array(
                build_snapshot(False, F.when(is_on_time, report_id)),
                build_snapshot(True, report_id),
            ).alias("views")
        )
        .select(F.inline("views"))
        .select("is_final", "claim.*")
        .filter(is_countable())
        .groupBy("area", *extract_year_and_month("event_time"))
        .agg(
            F.count_if(~is_final).alias("closed_count"),
            F.count_if(is_final).alias("final_count"),
            F.max(F.when(~is_final, mag)).alias("closed_max_mag"),
            F.max(F.when(is_final, mag)).alias("final_max_mag"),
        )
    )
    closed_max = F.col("closed_max_mag")
    final_max = F.col("final_max_mag")
    has_changed = (
        F.col("closed_count") != F.col("final_count")
    ) | ~closed_max.eqNullSafe(final_max)
    was_positive = (closed_max >= threshold).eqNullSafe(True)
    is_positive = (final_max >= threshold).eqNullSafe(True)
    return months.filter(has_changed).withColumn(
        "label_flipped", was_positive != is_positive
    )


def compute_final_report_delays(reports: DataFrame) -> DataFrame:
    """Count quakes by the number of days from the end of their month to their final report.

    A withdrawal also counts as a final report, attributed to the quake's last reported month.
    Day 0 covers quakes that were finalised within the month or never had an event time. Days on
    which no quake was finalised are omitted.
    """
    dated_report_id = F.when(F.isnotnull("event_time"), F.col("report_id"))
    quakes = reports.groupBy("event_id").agg(
        F.max_by("event_time", dated_report_id).alias("event_time"),
        F.max_by("received_at", "report_id").alias("received_at"),
    )
    month_end = F.last_day(F.col("event_time").cast("date"))
    delay_days = F.greatest(
        F.datediff(F.col("received_at").cast("date"), month_end), F.lit(0)
    )
    histogram = quakes.groupBy(delay_days.alias("days_waited")).agg(
        F.count("*").alias("quakes")
    )
    cumulative_share = (F.col("running_quakes") / F.col("total_quakes")).alias(
        "settled_share"
    )
    return running_sums(histogram, ["quakes"], ["days_waited"]).select(
        *histogram.columns, cumulative_share
    )


def magnitude_quantiles(
    quakes: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 5000
) -> DataFrame:
    """Approximate magnitude percentiles per state and year, to a rank error of `1 / accuracy`."""
    quantiles = [pct / 100 for pct in percentiles]
    return (
        quakes.groupBy(state_of().alias("state"), F.year("event_time").alias("year"))
        .agg(
            F.count("*").alias("quakes"),
            F.percentile_approx("mag", quantiles, accuracy).alias("at"),
        )
        .withColumns({f"p{pct}": F.col("at")[i] for i, pct in enumerate(percentiles)})
        .drop("at")
    )
