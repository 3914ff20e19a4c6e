"""Test skew-resistant operators against their plain Spark equivalents."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    many_partitions,
    get_physical_plan,
    recording_plans,
    recording_stages,
)
from tremorcast import schema
from tremorcast.operators.components import connected_components
from tremorcast.operators.history import build_month_grid_between
from tremorcast.operators.intervals import aggregate_active_intervals
from tremorcast.operators.joins import (
    BROADCAST_ROWS,
    prune_to_batch_keys,
    lookup_join,
    skew_join,
)
from tremorcast.operators.running import running_maxima, running_sums, with_row_index
from tremorcast.operators.search import audit_answers
from tremorcast.operators.serving import fetch
from tremorcast.plans.publishing import replace_serving_table
from tremorcast.queries import cells, feeds, searches, serving
from tremorcast.sources.catalog import get_bucket_count, replace_table
from tremorcast.sources.dataset import read_table

NUM_ROWS = 300_000


@pytest.fixture(autouse=True)
def in_many_partitions(spark):
    with many_partitions(spark):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 0).when(remainder == 1, F.col("id") % 5000)
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows per key, covering a subset of the keys in `skewed`."""
    return spark.range(4000).select(
        (F.col("id") % 2000).alias("key"), F.col("id").alias("value")
    )


def with_text_key(rows):
    return rows.withColumn("key", F.col("key").cast("string"))


def max_partition_size(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def count_shuffled_rows(stages):
    return sum(stage.shuffleReadRecords() for stage in stages)


def fingerprint(rows):
    row_hash = F.xxhash64(F.to_json(F.struct(*rows.columns))).cast("decimal(38, 0)")
    return rows.columns, rows.agg(F.count("*"), F.sum(row_hash)).first()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(skewed, lookup, how):
    salted_df = skew_join(skewed, lookup, ["key"], how, spread_by=["id"])
    assert fingerprint(salted_df) == fingerprint(skewed.join(lookup, ["key"], how))


def test_skew_join_distributes_hot_and_null_keys(skewed, lookup):
    deduped_df = lookup.dropDuplicates(["key"])
    plain_df = skewed.join(deduped_df, ["key"], "left").checkpoint()
    salted_df = skew_join(skewed, deduped_df, ["key"], spread_by=["id"]).checkpoint()
    assert (
        max_partition_size(salted_df)
        < NUM_ROWS / 4
        < NUM_ROWS / 3
        < max_partition_size(plain_df)
    )


def test_skew_join_distributes_duplicate_rows(spark, lookup):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = skew_join(
        duplicates_df, lookup, ["key"], "left_semi", spread_by=["key"]
    ).checkpoint()
    assert (
        joined_df.count() == NUM_ROWS and max_partition_size(joined_df) < NUM_ROWS / 3
    )


def test_skew_join_broadcasts_only_within_row_threshold(skewed, lookup):
    def get_plan(table_rows):
        return get_physical_plan(
            skew_join(skewed, lookup, ["key"], spread_by=["id"], table_rows=table_rows)
        )

    assert "SortMergeJoin" not in get_plan(BROADCAST_ROWS)
    assert "SortMergeJoin" in get_plan(BROADCAST_ROWS + 1)


def test_skew_join_rejects_full_join_and_mismatched_key_types(skewed, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew_join(skewed, lookup, ["key"], "full", spread_by=["id"])
    with pytest.raises(TypeError, match="same types"):
        skew_join(
            skewed, lookup.select(F.col("key").cast("int")), ["key"], spread_by=["id"]
        )


@pytest.mark.parametrize("size", [1000, 5000, NUM_ROWS])
def test_lookup_join_matches_plain_join_for_small_and_large_inputs(
    skewed, lookup, size
):
    # Ids and keys collide as strings, so a row partitioned by its id must not match on that id.
    df = skewed.filter(F.col("id") < size)
    deduped_df = with_text_key(lookup.filter("value < 2000"))
    joined_df = lookup_join(
        df, deduped_df, "key", spread_by="id", prepare=with_text_key
    )
    plain_df = (
        with_text_key(df).join(deduped_df, "key", "left").select("id", "key", "value")
    )
    assert fingerprint(joined_df) == fingerprint(plain_df)


def test_lookup_join_avoids_skew_without_shuffling_bucketed_table(
    skewed, lookup, workspace
):
    table_name = workspace.table("stored")
    replace_table(
        with_text_key(lookup.filter("value < 2000")), table_name, bucketed_by="key"
    )
    bucketed_df = workspace.spark.table(table_name)
    joined_df = lookup_join(
        skewed, bucketed_df, "key", spread_by="id", prepare=with_text_key
    )
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1
    assert max_partition_size(joined_df.checkpoint()) < NUM_ROWS / 6


def test_prune_to_batch_keys_handles_any_batch_size(spark):
    table_df = spark.range(10 * NUM_ROWS)
    assert_rows(
        prune_to_batch_keys(table_df, spark.range(5, 10, 2), ["id"]), [(5,), (7,), (9,)]
    )
    assert (
        prune_to_batch_keys(table_df, spark.range(0, 2 * NUM_ROWS, 2), ["id"]).count()
        == NUM_ROWS
    )
    assert (
        prune_to_batch_keys(table_df, spark.range(0, 120_000, 1000), ["id"]).count()
        == 120
    )
    assert prune_to_batch_keys(table_df, spark.range(0), ["id"]).isEmpty()


def test_small_tasks_option_keeps_join_partitions_small_for_large_batch(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    batch_df = spark.range(NUM_ROWS).select((F.col("id") % 1000).alias("id"))
    pruned_df = prune_to_batch_keys(
        spark.range(NUM_ROWS), batch_df, ["id"], small_tasks=True
    ).checkpoint()
    assert pruned_df.count() == 1000 and max_partition_size(pruned_df) < 1000 / 8


@pytest.mark.parametrize("hot", [None, [], [0]])
def test_exclusive_running_maxima_are_independent_of_hot_key_selection(skewed, hot):
    df = skewed.dropna().withColumn("x", F.hash("id"))
    window = Window.partitionBy("key")
    preceding_window = window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "running_x": F.max("x").over(preceding_window),
            "total_x": F.max("x").over(window),
        }
    )
    result_df = running_maxima(df, ["x"], ["id"], ["key"], exclusive=True, hot=hot)
    assert fingerprint(result_df) == fingerprint(expected_df)


def test_aggregate_active_intervals_matches_brute_force(table):
    rng = random.Random(5)
    points = [(n, rng.choice("aab"), rng.randrange(200)) for n in range(700)]
    starts = [rng.randrange(200) for _ in range(300)]
    intervals = [
        (
            n,
            rng.choice("ac"),
            start,
            rng.choice([None, start + 1, start + 37]),
            rng.random(),
        )
        for n, start in enumerate(starts)
    ]

    def compute_expected(key, at):
        values = [
            v
            for _, k, start, stop, v in intervals
            if k == key and start <= at < (stop or 999)
        ]
        return len(values), max(values, default=None)

    result_df = aggregate_active_intervals(
        table(points, "id int, key string, at int"),
        table(intervals, "id int, key string, start int, stop int, value double"),
    )
    assert_rows(
        result_df, [(n, key, *compute_expected(key, at)) for n, key, at in points]
    )


def test_points_between_same_interval_boundaries_share_one_lookup(
    spark, table, as_on_a_cluster
):
    points = [(n, "a", n) for n in range(4000)]
    intervals = [(0, "a", 1000, None, 2.0)]
    with recording_stages(spark) as stages:
        result_df = aggregate_active_intervals(
            table(points, "id int, key string, at int"),
            table(intervals, "id int, key string, start int, stop int, value double"),
        )
        assert_rows(
            result_df,
            [(n, "a", *((0, None) if n < 1000 else (1, 2.0))) for n in range(4000)],
        )
    assert count_shuffled_rows(stages) < 6 * len(points)


def test_audit_does_not_shuffle_reports_received_after_last_search(spark, table):
    early, requested_at, late = (datetime(2025, 1, day) for day in (1, 2, 3))
    reports = [
        (n, n, "CA", early, 4.0, 0.0, 0.0, 0.0, None, late if n else early, None)
        for n in range(5000)
    ]
    valid_requests = [(1, "CA#2025#01", requested_at)]
    with recording_stages(spark) as stages:
        audited_df = audit_answers(
            table(
                valid_requests,
                "request_id bigint, rowkey string, requested_at timestamp_ntz",
            ),
            table(reports, schema.QUAKE_REPORTS),
            table([("CA#2025#01", 0, 0.0, 0, 0.5)], schema.SERVING),
        )
        assert_rows(audited_df, [(1, "CA#2025#01", 1, 4.0, "false_no")])
    assert count_shuffled_rows(stages) < len(reports) / 10


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize(
    "running, aggregate", [(running_sums, F.sum), (running_maxima, F.max)]
)
def test_running_aggregates_match_window_functions_without_skew(
    skewed, by, running, aggregate
):
    df = skewed.withColumn("x", F.when(F.col("id") % 7 > 1, F.hash("id")))
    window = Window.partitionBy(*by)
    expected_df = df.select(
        "*",
        aggregate("x").over(window.orderBy(F.desc("id"))).alias("running_x"),
        aggregate("x").over(window).alias("total_x"),
    )
    result_df = running(df, ["x"], [F.desc("id")], by).checkpoint()
    assert fingerprint(result_df) == fingerprint(expected_df)
    assert max_partition_size(result_df) < NUM_ROWS / 4


def test_row_index_is_contiguous(table):
    df = table([(word,) for word in "dbeac"], "word string")
    assert_rows(
        with_row_index(df, ["word"]), [(w, index, 5) for index, w in enumerate("abcde")]
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(table):
    chain = random.Random(3).sample(range(3000), 3000)
    expected = [set(chain), set(range(5000, 6000)), {7000, 7001}, {7002, 7003}]
    edges = [*zip(chain, chain[1:]), *((5500, leaf) for leaf in expected[1])]
    edges += [(7000, 7001), (7001, 7000), (7003, 7002), (9000, 9000)]

    nodes_by_component = {}
    for node, component in connected_components(table(edges, "a int, b int")).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_fetch_pushes_down_key_filter_and_scans_one_bucket(spark, small_data):
    result_df = serving.point_lookup(spark, small_data)
    assert "EqualTo(rowkey,CA#2030#03)" in get_physical_plan(result_df)
    assert result_df.rdd.getNumPartitions() == 1 < len(result_df.inputFiles())


def test_fetch_from_reopened_workspace_scans_one_bucket(spark, workspace, small_data):
    replace_serving_table(
        read_table(spark, small_data, "scored_months"), workspace.table("serving")
    )
    result_df = fetch(spark.table(workspace.reopened().table("serving")), "ca", 2030, 3)
    assert (
        result_df.count()
        == result_df.rdd.getNumPartitions()
        == 1
        < len(result_df.inputFiles())
    )


@pytest.mark.parametrize("hot_rows", [1, 1000])
def test_larger_release_gets_more_buckets_and_quarantines_invalid_rows(
    spark, table, workspace, as_on_a_cluster, monkeypatch, hot_rows
):
    monkeypatch.setattr("tremorcast.session.ROWS_PER_TASK", 50)
    monkeypatch.setattr("tremorcast.operators.serving.ROWS_PER_TASK", hot_rows)
    valid = [(f"CA-{n // 12}", 2030, n % 12 + 1, n, 0.0, 0, 0.5) for n in range(1080)]
    rejected = [
        ("NV", 2030, 1, 1, 0.0, 0, 0.5, "conflicting_rows"),
        ("NV", 2030, 1, None, 0.0, 0, 0.5, "conflicting_rows"),
        ("NV", 2030, 13, 1, 0.0, 0, 0.5, "bad_month"),
        ("NV", 2030, None, 1, 0.0, 0, 0.5, "null_key"),
        (None, 2030, 13, 1, 0.0, 0, 0.5, "null_key"),
    ]
    scored_df = table(
        [*valid, valid[0], *(row[:-1] for row in rejected)], schema.SCORED_MONTHS
    )
    table_name = workspace.table("serving")
    quarantine_table = workspace.table("refused")
    with recording_plans(spark) as plans:
        replace_serving_table(scored_df, table_name, quarantine_table)

    assert (
        get_bucket_count(spark, table_name)
        == len(spark.table(table_name).inputFiles())
        == 24
    )
    assert any("SortMergeJoin" in plan for plan in plans) == (hot_rows == 1)
    assert_rows(
        spark.table(table_name),
        [("{}#{}#{:02d}".format(*row), *row[3:]) for row in valid],
    )
    assert_rows(spark.table(quarantine_table), rejected)


def test_month_grid_from_aggregated_areas_is_distributed_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    areas_df = (
        spark.range(4000)
        .select((F.col("id") % 400).cast("string").alias("area"))
        .distinct()
    )
    assert (
        max_partition_size(
            build_month_grid_between(areas_df, 24_000, 24_119).checkpoint()
        )
        < 400 * 120 / 4
    )


def test_as_of_lookup_without_hot_keys_uses_one_window(spark, small_data):
    plan = get_physical_plan(searches.lookup_as_of(spark, small_data))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Window ")) == (
        2,
        2,
        1,
    )


@pytest.mark.parametrize("hot_rows", [0, 6000])
def test_missing_keys_report_shuffles_each_served_month_once(
    spark, table, tmp_path, as_on_a_cluster, hot_rows
):
    months = [
        (f"CA-{n // 24}", 2030 + n % 24 // 12, n % 12 + 1, 0, 0.0, 0, 0.5)
        for n in range(12_000)
    ]
    conflicting = [("CA-0", 2030, 6, n, 0.0, 1, 0.5) for n in range(hot_rows)]
    requests = [
        (n, datetime(2025, 1, 1), 1, "CA-0", str(2029 + n), "6") for n in range(3)
    ]
    tables = {
        "us_states": table([("CA", "California", True)], schema.US_STATES),
        "scored_months": table(months + conflicting, schema.SCORED_MONTHS),
        "search_requests": table(requests, schema.SEARCH_REQUESTS),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [("CA-0#2029#06", 1, 1, "too_early"), ("CA-0#2030#06", 1, 1, "gap")]
    with recording_stages(spark) as stages:
        missing_df = searches.missing_keys_report(spark, str(tmp_path))
        assert_rows(missing_df, expected if hot_rows else expected[:1])
    assert count_shuffled_rows(stages) < 1.3 * len(months)


def test_fold_cells_scans_values_once_and_keys_twice(spark, small_data):
    scans = [
        line
        for line in get_physical_plan(cells.fold_cells(spark, small_data)).split("\n")
        if "Scan" in line
    ]
    assert ["cell_value" in scan for scan in scans] == [True, False]


def test_release_changes_shuffles_each_join_side_once(spark, small_data):
    assert (
        get_physical_plan(cells.release_changes(spark, small_data)).count("Exchange")
        == 2
    )


def test_previews_and_rankings_avoid_full_sort(spark, small_data):
    assert "TakeOrderedAndProject" in get_physical_plan(
        serving.forecast_preview(spark, small_data)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        serving.top_risk_areas(spark, small_data)
    )


def test_scans_prune_unused_columns(spark, small_data):
    assert "remark" not in get_physical_plan(
        feeds.restate_late_months(spark, small_data)
    )
    assert "remark" not in get_physical_plan(
        feeds.exceedance_by_threshold(spark, small_data)
    )
    assert "visitor_id" not in get_physical_plan(
        searches.search_validated(spark, small_data)
    )


def test_each_request_field_is_parsed_once(spark, small_data):
    assert (
        get_physical_plan(searches.approx_search_reach(spark, small_data)).count(
            "RLIKE"
        )
        == 2
    )
