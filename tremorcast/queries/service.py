"""Queries that run the service end to end from each of its three data sources."""

from pyspark.sql import DataFrame, SparkSession

from tremorcast.plans.service import Refresh, forecast_from_reports, run_service
from tremorcast.queries import inputs
from tremorcast.sources.catalog import Workspace
from tremorcast.sources.dataset import read_table


def refresh_and_answer_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the history, score, publish, and answer all searches from the new table."""
    workspace = Workspace.scratch(spark)
    answers_df = run_service(
        Refresh(workspace, run_id="first"),
        inputs.register_history_table(workspace, folder),
        read_table(spark, folder, "search_requests"),
        inputs.search_rules(spark, folder),
    )
    return answers_df.drop("rowkey")


def build_serving_table_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the serving table using only downloaded catalog lines as quake data."""
    return Refresh(Workspace.scratch(spark), run_id="first").from_downloads(
        read_table(spark, folder, "feed_lines"), read_table(spark, folder, "us_states")
    )


def build_forecast_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build next year's forecast for every area using only the live feed."""
    workspace = Workspace.scratch(spark)
    scored_table = workspace.table("scored")
    reports_df = read_table(spark, folder, "quake_reports")
    forecast_from_reports(
        reports_df, workspace.table("history"), scored_table, workspace.path("model")
    )
    return spark.table(scored_table)
