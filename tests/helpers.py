"""Test helpers for comparing results, inspecting Spark execution and injecting failures."""

import math
import uuid
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tremorcast.operators import joins
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.local import create_local_dataframe


def evaluate(spark: SparkSession, expression, values: Sequence, data_type: str) -> list:
    """Apply a column function to each value, using Spark codegen as it would on real data."""
    df = create_local_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    results = df.select("place", expression(df["value"])).collect()
    return [result for _, result in sorted(results)]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual, expected = (
        sorted(
            map(tuple, collect_rows(data) if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its rows as tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, zip(*(column.to_pylist() for column in expected.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans(spark: SparkSession):
    """Yield a list filled on exit with the block's physical plans, including writes and checkpoints."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        executions = store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    last_id = next((e.executionId() for e in iter_executions_newest_first()), -1)
    plans = []
    yield plans
    new_executions = takewhile(
        lambda e: e.executionId() > last_id, iter_executions_newest_first()
    )
    plans += [e.physicalPlanDescription() for e in new_executions]


@contextmanager
def recording_stages(spark: SparkSession):
    """Yield a list filled on exit with the metrics of every stage run in the block."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    tracked_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    stages += map(sc.statusStore().lastStageAttempt, tracked_ids)


@contextmanager
def many_partitions(spark: SparkSession):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def cluster_conditions(spark: SparkSession):
    """Apply `many_partitions` and make joins treat all tables as large and frequent keys as hot."""
    overrides = {
        "BROADCAST_ROWS": 0,
        "LISTED_ROWS": 0,
        "HOT_ROWS": 0,
        "_SAMPLED_SHARE": 1.0,
    }
    with many_partitions(spark), patch.multiple(joins, **overrides):
        yield


@contextmanager
def losing_executors(spark: SparkSession):
    """Simulate executor loss by dropping cached and shuffle data after each checkpoint or commit."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def inject_loss_after(cls: type, method_name: str):
        original_method = getattr(cls, method_name)

        def wrapper(*args):
            result = original_method(*args)
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            return result

        return patch.object(cls, method_name, wrapper)

    with inject_loss_after(type(spark.range(0)), "checkpoint"), inject_loss_after(
        CommitFolder, "commit"
    ):
        yield


@contextmanager
def stop_at_commit(part: str, committed: bool = False):
    """Inject and expect a failure once `part` is written, either before or after its commit."""
    original_commit = CommitFolder.commit

    def commit_with_failure(folder, name, write):
        def write_and_fail(path):
            write(path)
            raise InterruptedError("stopped by the test")

        if f"/{part}" not in f"{folder.path}/{name}":
            return original_commit(folder, name, write)
        original_commit(folder, name, write if committed else write_and_fail)
        raise InterruptedError("stopped by the test")

    errors = (InterruptedError, StreamingQueryException)
    with patch.object(CommitFolder, "commit", commit_with_failure), pytest.raises(
        errors, match="by the test"
    ):
        yield


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    )
