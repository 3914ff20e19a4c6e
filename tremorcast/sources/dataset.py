"""Access to the input tables, stored as `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tremorcast import schema

_TABLE_SCHEMAS = {
    "us_states": schema.US_STATES,
    "areas": schema.AREAS,
    "feed_lines": schema.FEED_LINES,
    "quake_reports": schema.QUAKE_REPORTS,
    "area_months": schema.AREA_MONTHS,
    "scored_months": schema.SCORED_MONTHS,
    "serving_cells": schema.SERVING_CELLS,
    "search_requests": schema.SEARCH_REQUESTS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, falling back to schema inference.

    An explicit schema saves a Spark job and keeps timestamps as `timestamp_ntz` regardless of
    session settings.
    """
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[table])
        if table in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, table))
