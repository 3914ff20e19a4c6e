"""Preprocessed views of the input tables, shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tremorcast.operators.history import clean_history, build_history_panel
from tremorcast.operators.outlook import select_forecast_months
from tremorcast.operators.reports import get_current_quakes
from tremorcast.operators.requests import SearchRules, valid_requests
from tremorcast.operators.serving import build_serving_rows
from tremorcast.plans.publishing import replace_serving_table
from tremorcast.schema import KEY
from tremorcast.session import get_partition_count
from tremorcast.sources.catalog import Workspace, register_table, replace_table
from tremorcast.sources.dataset import read_table, table_path

# The run that produced `scored_months` used history through this year; later rows are forecasts.
LAST_OBSERVED_YEAR = 2020


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned history rows."""
    return clean_history(read_table(spark, folder, "area_months"))


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history with one row per area and calendar month."""
    return build_history_panel(read_table(spark, folder, "area_months"))


def materialise_panel(workspace: Workspace, folder: str) -> DataFrame:
    """Materialise `panel` as a table clustered by area, for jobs that read it repeatedly."""
    spark = workspace.spark
    panel_table = workspace.table("archive")
    history_df = read_table(spark, folder, "area_months")
    repartitioned_df = history_df.repartition(
        get_partition_count(spark, history_df.count()), "area"
    )
    replace_table(
        build_history_panel(repartitioned_df).sortWithinPartitions(*KEY), panel_table
    )
    return spark.table(panel_table)


def register_history_table(workspace: Workspace, folder: str) -> str:
    """Register the raw history in the workspace catalog and return the table name."""
    history_table = workspace.table("area_months")
    register_table(workspace.spark, history_table, table_path(folder, "area_months"))
    return history_table


def quakes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current quakes from the live feed."""
    return get_current_quakes(read_table(spark, folder, "quake_reports"))


def serving(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored scores as serving rows."""
    return build_serving_rows(read_table(spark, folder, "scored_months"))


def write_serving_table(spark: SparkSession, folder: str) -> str:
    """Write the stored scores to a new serving table, and return its name."""
    serving_table = Workspace.scratch(spark).table("serving")
    replace_serving_table(read_table(spark, folder, "scored_months"), serving_table)
    return serving_table


def forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid forecast rows from the stored scores."""
    return select_forecast_months(
        read_table(spark, folder, "scored_months"), LAST_OBSERVED_YEAR
    )


def search_rules(spark: SparkSession, folder: str) -> SearchRules:
    """Return rules that restrict searches to the contiguous US states."""
    return SearchRules.contiguous(read_table(spark, folder, "us_states"))


def valid_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid search requests in normalised form."""
    return valid_requests(
        read_table(spark, folder, "search_requests"), search_rules(spark, folder)
    )
