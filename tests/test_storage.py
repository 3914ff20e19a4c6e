"""Tests for crash-safe writes and scratch storage of intermediate results."""

import os
import shutil
from datetime import datetime
from functools import reduce
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import assert_rows, get_physical_plan
from tremorcast.operators.rows import latest_per_key
from tremorcast.sources.batched import BatchedTable, KeyedTable
from tremorcast.sources.catalog import (
    Workspace,
    get_bucket_count,
    conform,
    register_table,
    replace_table,
)
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.landing import backfill, split_into_batches
from tremorcast.sources.scratch import (
    cached,
    checkpoint_with_aggregates,
    fresh_folder,
    get_shared_folder,
)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert fresh_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert fresh_folder(spark) != fresh_folder(spark)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("rows, totals", [(4, [4, 3]), (0, [0, None])])
def test_checkpoint_returns_aggregates(spark, rows, totals):
    numbers_df = spark.range(10).filter(F.col("id") < rows).repartition(3)
    checkpointed_df, *aggregates = checkpoint_with_aggregates(
        numbers_df, F.count("*"), F.max("id")
    )
    assert (checkpointed_df.count(), aggregates) == (rows, totals)


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(InterruptedError), cached(spark.range(7)) as numbers_df:
        assert numbers_df.storageLevel.useDisk
        raise InterruptedError
    assert not numbers_df.storageLevel.useDisk


def test_part_is_visible_only_after_commit(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    folder = CommitFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.current()
    first_path = folder.replace(spark.range(2).write.parquet)
    with pytest.raises(InterruptedError):
        folder.replace(write_then_fail)
    assert folder.current() == first_path

    second_path = folder.replace(spark.range(3).write.parquet)
    assert (folder.current(), folder.superseded()) == (
        second_path,
        [str(Path(first_path).parent)],
    )


def test_versioning_continues_after_superseded_versions_are_deleted(spark, tmp_path):
    folder = CommitFolder(spark, tmp_path)
    for num_rows in (1, 2, 3):
        folder.replace(spark.range(num_rows).write.parquet)
        for expired_path in folder.superseded():
            shutil.rmtree(expired_path)
    assert len(folder.parts()) == 1
    assert spark.read.parquet(folder.current()).count() == 3


def test_workspace_supports_relative_path_with_special_characters(spark, tmp_path):
    jvm_cwd = spark._jvm.System.getProperty("user.dir")
    folder = os.path.relpath(tmp_path / "it's 100% here", jvm_cwd)
    workspace = Workspace.open(spark, folder, "awkward_path")
    for num_rows in (1, 2):
        replace_table(spark.range(num_rows), workspace.table("written"))
    spark.range(3).write.parquet(f"{folder}/loose")
    register_table(spark, workspace.table("registered"), f"{folder}/loose")

    row_counts = [
        spark.table(workspace.table(name)).count() for name in ("written", "registered")
    ]
    assert row_counts == [2, 3]
    assert [entry.name for entry in tmp_path.iterdir()] == ["it's 100% here"]
    assert Path(jvm_cwd, folder, "tables", "written.versions").is_dir()


def test_two_workspaces_cannot_share_a_database(spark, workspace, tmp_path):
    assert Workspace.open(spark, f"{workspace.folder}/", workspace.database)
    with pytest.raises(ValueError, match="another workspace"):
        Workspace.open(spark, tmp_path, workspace.database)


def test_table_can_be_replaced_from_itself_and_survives_failed_write(spark, workspace):
    table_name = workspace.table("numbers")
    replace_table(spark.range(3), table_name)
    replace_table(
        spark.table(table_name).select((F.col("id") * 2).alias("even")), table_name
    )
    with pytest.raises(SparkRuntimeException):
        replace_table(
            spark.range(3).filter(F.assert_true(F.col("id") < 2).isNull()), table_name
        )
    assert_rows(spark.table(table_name), [(0,), (2,), (4,)])


def test_table_stays_readable_during_replace_with_same_schema_and_bucketing(
    spark, workspace, monkeypatch
):
    table_name = workspace.table("numbers")
    run_sql = spark.sql
    row_counts = []
    replace_table(spark.range(1), table_name, bucketed_by="id")

    def run_sql_and_record_count(*args):
        result_df = run_sql(*args)
        row_counts.append(spark.table(table_name).count())
        return result_df

    monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    replace_table(spark.range(2), table_name, bucketed_by="id")
    assert row_counts == sorted(row_counts) and set(row_counts) == {1, 2}
    assert len(spark.catalog.listTables(workspace.database, "numbers*")) == 1


def test_bucketed_table_has_one_file_per_bucket(spark, workspace):
    table_name = workspace.table("numbers")
    replace_table(spark.range(1000, numPartitions=5), table_name, bucketed_by="id")
    assert (
        get_bucket_count(spark, table_name)
        == len(spark.table(table_name).inputFiles())
        == 8
    )
    replace_table(spark.table(table_name), table_name)
    assert get_bucket_count(spark, table_name) == 0
    assert len(spark.catalog.listTables(workspace.database, "numbers*")) == 1


def test_conform_matches_columns_by_name_and_only_widens_types(table):
    target_schema = StructType.fromDDL("a bigint, b double")
    assert (
        conform(table([(1.5, 2)], "b double, a int"), target_schema).schema
        == target_schema
    )
    for ddl in ("a double, b double", "a bigint", "a bigint, b double, c int"):
        with pytest.raises(ValueError, match="do not fit"):
            conform(table([], ddl), target_schema)


def test_batch_writes_are_idempotent_in_any_order_and_across_compaction(
    spark, table, tmp_path
):
    batched_table = BatchedTable(spark, tmp_path, "n int", compact_every=2)
    assert batched_table.read().isEmpty() and batched_table.last_batch() == -1
    for batch_id in (1, 0, 1, 2, 3, 0, 3, 5, 4):
        batched_table.write(table([(batch_id,)], "n int"), batch_id)
    assert_rows(batched_table.read(), [(n,) for n in range(6)])
    assert batched_table.last_batch() == 5
    assert len(batched_table.superseded()) == 5


def test_keyed_table_merges_consistently_before_and_after_compaction(
    spark, table, tmp_path
):
    ddl = "key string, version int, seen bigint"

    def merge(df):
        return latest_per_key(df, ["key"], "version", seen=F.sum("seen"))

    keyed_table = KeyedTable(spark, tmp_path, ddl, merge, compact_every=2)
    keyed_table.write(table([("a", 5, 1), ("a", 1, 1), ("b", 1, 1)], ddl), 0)
    snapshot_df = keyed_table.read()
    keyed_table.write(table([("a", 2, 1), ("b", 2, 1)], ddl), 1)
    keyed_table.write(table([("b", 3, 1)], ddl), 2)
    assert_rows(snapshot_df, [("a", 5, 2), ("b", 1, 1)])
    assert_rows(keyed_table.read(), [("a", 5, 3), ("b", 3, 3)])
    assert keyed_table.stored_rows().count() == 3
    keyed_table.compact()
    assert_rows(keyed_table.read(), [("a", 5, 3), ("b", 3, 3)])
    assert "Exchange" not in get_physical_plan(keyed_table.read())
    keyed_table.write(table([("c", 1, 1)], ddl), 3)
    assert_rows(keyed_table.read(), [("a", 5, 3), ("b", 3, 3), ("c", 1, 1)])


@pytest.mark.parametrize(
    "data_type, values",
    [
        ("bigint", [-(2**63), None, 0, 0, 2**63 - 1]),
        ("timestamp_ntz", [datetime(2025, 3, 9, hour, 30) for hour in range(4)]),
        ("bigint", [7, 7]),
        ("bigint", []),
    ],
)
def test_every_log_row_is_in_exactly_one_batch(table, data_type, values):
    log_df = table([(value,) for value in values], f"arrival {data_type}")
    assert_rows(reduce(DataFrame.union, split_into_batches(log_df, "arrival")), log_df)


@pytest.mark.parametrize("files, is_copied", [(1, True), (6, False)])
def test_backfill_copies_log_only_when_it_has_too_few_files(
    spark, tmp_path, files, is_copied
):
    log_path, batches = str(tmp_path / "log"), []
    spark.range(60, numPartitions=files).write.parquet(log_path)

    def start_stream(landing):
        stream_df = landing.read("id bigint")
        return landing.start(
            stream_df, lambda batch_df, _: batches.append(batch_df.collect())
        )

    job = SimpleNamespace(follow=start_stream)
    backfill(job, spark.read.parquet(log_path), log_path, str(tmp_path / "run"))
    assert len(batches) == 3
    assert_rows(chain(*batches), spark.range(60))
    assert (tmp_path / "run" / "landing").exists() == is_copied
