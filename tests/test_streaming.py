"""Tests for the streaming jobs under mid-batch failures and out-of-order input."""

import os
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    recording_plans,
    recording_stages,
    collect_rows,
    sql_rows,
    stop_at_commit,
)
from tremorcast import schema
from tremorcast.operators.cells import current_cells
from tremorcast.operators.requests import SearchRules
from tremorcast.plans.publishing import replace_serving_table
from tremorcast.queries import inputs, streams
from tremorcast.queries import shared_sql as sql
from tremorcast.sources.batched import KeyedTable
from tremorcast.sources.dataset import read_table
from tremorcast.sources.landing import Landing
from tremorcast.streaming import quakes
from tremorcast.streaming.quakes import QuakeCatalogIngest, LivePanel, ThresholdAlerts
from tremorcast.streaming.releases import ContinuousRelease
from tremorcast.streaming.replica import CellReplica
from tremorcast.streaming.searches import SearchAnswers, SearchDemand


@pytest.fixture
def feed_roughly(spark, odd_data, tmp_path):
    """Run a job on out-of-order input, interrupting it once at the commit of `part`."""

    def run_with_restart(job, table_name, part="batches", committed=False):
        log_df = read_table(spark, odd_data, table_name).withColumn(
            "lot", F.floor(F.rand(1) * 2)
        )
        first_df, second_df = (
            log_df.filter(F.col("lot") == i).drop("lot") for i in range(2)
        )
        landing = Landing(spark, str(tmp_path / "landing"), str(tmp_path / "progress"))
        landing.deliver(first_df)
        job.follow(landing).awaitTermination()
        landing.deliver(second_df)
        with stop_at_commit(part, committed):
            job.follow(landing).awaitTermination()
        job.follow(landing).awaitTermination()
        return job.read()

    return run_with_restart


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def reports(table):
    """Build reports from `(report_id, event_id, area, event_time, mag, status)` tuples.

    Each report is received at its event time.
    """

    def build_reports(*records):
        rows = [
            (*record[:5], 0.0, 0.0, 0.0, record[5], record[3], None)
            for record in records
        ]
        return table(rows, schema.QUAKE_REPORTS)

    return build_reports


def test_catalog_ingest_matches_sql_after_restart(
    spark, odd_data, feed_roughly, output
):
    job = QuakeCatalogIngest(spark, output)
    ingested_df = feed_roughly(job, "feed_lines", part="quakes/batches")
    assert_rows(ingested_df, sql_rows(odd_data, streams.STREAM_FEED_INGEST_SQL))
    quarantine_sql = f"WITH {sql.PARSED_LINES_CTE} SELECT line_id, problem FROM parsed_lines WHERE problem > ''"
    assert_rows(
        job.quarantine().select("line_id", "problem"),
        sql_rows(odd_data, quarantine_sql),
    )


@pytest.mark.parametrize(
    "part", ["magnitudes/batches", "months/batches", "claims/batches"]
)
def test_live_panel_matches_sql_after_restart(
    spark, odd_data, feed_roughly, output, part
):
    panel_df = feed_roughly(LivePanel(spark, output), "quake_reports", part)
    assert_rows(panel_df, sql_rows(odd_data, streams.STREAM_MONTHLY_PANEL_SQL))


def test_revisions_retract_previous_values_from_aggregates(spark, reports, output):
    january = datetime(2025, 1, 31)
    february = datetime(2025, 2, 1)
    panel = LivePanel(spark, output)
    panel.apply(
        reports((1, 1, "CA", january, 5.0, None), (2, 2, "CA", january, 3.0, None)), 0
    )
    assert_rows(panel.read(), [("CA", 2025, 1, 2, 5.0, 1)])
    panel.apply(reports((5, 1, "NV", february, 4.5, None)), 1)
    assert_rows(panel.read(), [("CA", 2025, 1, 1, 3.0, 0), ("NV", 2025, 2, 1, 4.5, 1)])
    panel.apply(
        reports((6, 2, None, None, None, "deleted"), (3, 1, "CA", january, 9.0, None)),
        2,
    )
    assert_rows(panel.read(), [("NV", 2025, 2, 1, 4.5, 1)])


def test_live_panel_handles_compaction_and_replayed_batches(
    spark, odd_data, output, monkeypatch
):
    monkeypatch.setattr(quakes, "KeyedTable", partial(KeyedTable, compact_every=2))
    panel = LivePanel(spark, output)
    log_df = read_table(spark, odd_data, "quake_reports")
    for batch_id in (0, 1, 0, 2, 3, 3):
        panel.apply(
            log_df.filter(F.pmod(F.hash("report_id"), F.lit(4)).isin(0, batch_id)),
            batch_id,
        )
    assert_rows(panel.read(), sql_rows(odd_data, streams.STREAM_MONTHLY_PANEL_SQL))


def test_late_revision_reads_only_affected_month_partitions(spark, reports, output):
    panel = LivePanel(spark, output)
    panel.apply(
        reports(
            *(
                (n, n, "CA", datetime(2020, 1 + n // 50, 1), 3.0, None)
                for n in range(600)
            )
        ),
        0,
    )
    for month in range(1, 11):
        (data_file,) = Path(output).glob(
            f"magnitudes/*/data/month_number={2020 * 12 + month}/*.parquet"
        )
        # Corrupt the partitions between January and December so that reading any of them fails.
        data_file.write_bytes(b"?" * data_file.stat().st_size)

    revision = (700, 0, "CA", datetime(2020, 1, 1), 5.0, None)
    with recording_plans(spark) as plans:
        panel.apply(
            reports(revision, (701, 600, "CA", datetime(2020, 12, 1), 2.0, None)), 1
        )
    assert any("LessThanOrEqual(event_id,0)" in plan for plan in plans)
    changed_df = panel.read().filter("quake_count != 50 OR max_mag != 3")
    assert_rows(changed_df, [("CA", 2020, 1, 50, 5.0, 1), ("CA", 2020, 12, 51, 3.0, 0)])


def test_live_panel_writes_event_state_without_extra_shuffle(spark, reports, output):
    df = reports(
        *((n, n, "CA", datetime(2025, 1, 1), n % 50 / 10, None) for n in range(5000))
    )
    panel = LivePanel(spark, output)
    with recording_stages(spark) as stages:
        panel.apply(df, 0)
    assert sum(stage.shuffleReadRecords() for stage in stages) < 2.5 * 5000
    assert_rows(panel.read(), [("CA", 2025, 1, 5000, 4.9, 1)])


def test_skewed_magnitude_is_aggregated_before_shuffle(
    spark, reports, output, as_on_a_cluster
):
    df = reports(*((n, n, "CA", datetime(2025, 1, 1), 2.0, None) for n in range(5000)))
    panel = LivePanel(spark, output)
    with recording_stages(spark) as stages:
        panel.apply(df, 0)
    assert sum(stage.shuffleReadRecords() for stage in stages) < 1.5 * 5000
    assert_rows(panel.read(), [("CA", 2025, 1, 5000, 2.0, 0)])


def test_live_panel_handles_edge_case_reports_and_no_op_batches(spark, reports, output):
    # Synthetic data: duplicates, a null event ID, and invalid reports that are not counted.
    ts = datetime(2025, 1, 1)
    null_id_row = (2, None, "CA", ts, 3.0, None)
    initial = [(1, 1, "CA", ts, 4.0, None)] * 2
    initial += [(3, 3, None, ts, 9.0, None), (4, 4, "CA", None, 9.0, None)]
    initial += [(5, 5, "CA", ts, float("nan"), None), (6, 6, "CA", ts, None, None)]
    initial += [(7, 7, "", ts, 0.0, None), (8, 8, "", ts, -0.0, None)]
    reviewed = (20, 1, "CA", ts, 4.0, "reviewed")
    stale = (10, 1, "NV", ts, 9.0, None)
    panel = LivePanel(spark, output)
    for batch_id, rows in enumerate(
        [[null_id_row, *initial], [reviewed], [], [stale, *initial]]
    ):
        panel.apply(reports(*rows), batch_id)
        assert_rows(
            panel.read(), [("CA", 2025, 1, 2, 4.0, 1), ("", 2025, 1, 2, 0.0, 0)]
        )
    # A report with a null event ID cannot be deduplicated against earlier batches.
    panel.apply(reports(null_id_row), 4)
    assert_rows(panel.read(), [("CA", 2025, 1, 3, 4.0, 1), ("", 2025, 1, 2, 0.0, 0)])


def test_threshold_alerts_match_sql_after_restart(
    spark, odd_data, feed_roughly, output
):
    job = ThresholdAlerts(spark, output, inputs.write_serving_table(spark, odd_data))
    alerts_df = feed_roughly(job, "quake_reports")
    assert_rows(alerts_df, sql_rows(odd_data, streams.STREAM_THRESHOLD_ALERTS_SQL))


@pytest.mark.parametrize("committed", [False, True])
def test_search_answers_match_sql_after_restart(
    spark, odd_data, feed_roughly, output, committed
):
    serving_table = inputs.write_serving_table(spark, odd_data)
    rules = inputs.search_rules(spark, odd_data)
    job = SearchAnswers(spark, output, serving_table, rules)
    answers_df = feed_roughly(job, "search_requests", committed=committed)
    assert_rows(answers_df, sql_rows(odd_data, streams.STREAM_SEARCH_SQL))


def test_running_stream_picks_up_new_release(spark, workspace, table, tmp_path, output):
    serving_table = workspace.table("serving")
    paths = str(tmp_path / "landing"), str(tmp_path / "progress")
    landing = Landing(spark, *paths, interval="100 milliseconds")

    def publish_and_search(version):
        scored_df = table([("CA", 2030, 3, version, 0.0, 0, 0.5)], schema.SCORED_MONTHS)
        replace_serving_table(scored_df, serving_table)
        request = (version, datetime(2025, 1, 1), None, "CA", "2030", "3")
        landing.deliver(table([request], schema.SEARCH_REQUESTS))

    job = SearchAnswers(spark, output, serving_table, SearchRules())
    publish_and_search(1)
    query = job.follow(landing)
    try:
        query.processAllAvailable()
        with recording_plans(spark) as plans:
            publish_and_search(2)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read().select("request_id", "quake_count"), [(1, 1), (2, 2)])
    assert any("EqualTo(rowkey,CA#2030#03)" in plan for plan in plans)


@pytest.mark.parametrize("committed", [False, True])
def test_search_demand_matches_sql_after_restart(
    spark, odd_data, feed_roughly, output, committed
):
    job = SearchDemand(spark, output, inputs.search_rules(spark, odd_data))
    counts_df = feed_roughly(job, "search_requests", committed=committed)
    assert_rows(counts_df, sql_rows(odd_data, streams.STREAM_SEARCH_DEMAND_SQL))
    assert not Path(output).with_name("progress").joinpath("state").exists()


def test_cell_replica_matches_current_cells_after_restart(
    spark, odd_data, feed_roughly, output
):
    log_df = read_table(spark, odd_data, "serving_cells")
    replica_df = feed_roughly(CellReplica(spark, output), "serving_cells")
    assert_rows(replica_df, current_cells(log_df).select(*log_df.columns))


def test_reads_files_with_old_modification_times(spark, odd_data, tmp_path, output):
    log_df = read_table(spark, odd_data, "serving_cells")
    landing = Landing(spark, str(tmp_path / "landing"), str(tmp_path / "progress"))
    replica = CellReplica(spark, output)
    landing.deliver(log_df.filter("seq < 1000"))
    replica.follow(landing).awaitTermination()
    landing.deliver(log_df.filter("seq >= 1000"))
    old_mtime = datetime(2001, 1, 1).timestamp()
    for path in (tmp_path / "landing").iterdir():
        os.utime(path, (old_mtime, old_mtime))
    replica.follow(landing).awaitTermination()
    assert_rows(replica.read(), current_cells(log_df).select(*log_df.columns))


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, odd_data, tmp_path, output
):
    log_df = read_table(spark, odd_data, "serving_cells")
    paths = str(tmp_path / "landing"), str(tmp_path / "progress")
    landing = Landing(spark, *paths, interval="100 milliseconds", files_per_batch=1)
    replica = CellReplica(spark, output)
    landing.deliver(log_df.filter("seq >= 1000"))
    query = replica.follow(landing)
    try:
        query.processAllAvailable()
        landing.deliver(log_df.filter("seq < 1000"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(replica.read(), current_cells(log_df).select(*log_df.columns))


@pytest.fixture
def archive(table):
    """Build a historical panel for 2015 through 2024 with one quake per area and month."""
    rows = [
        (area, year, month, 1, 3.0, int((year * 12 + month) % 10 < positives_per_ten))
        for area, positives_per_ten in {"CA": 8, "NV": 2}.items()
        for year in range(2015, 2025)
        for month in range(1, 13)
    ]
    return table(rows, schema.PANEL)


def test_release_keeps_late_reports_fills_gaps_and_ignores_implausible_timestamps(
    spark, workspace, archive, reports, caplog
):
    job = ContinuousRelease(
        workspace, archive.filter("year < 2024"), horizon=2026, tolerance=1.0
    )

    def apply_batch(batch_id, event_time, received_at):
        df = reports((batch_id, batch_id, "CA", event_time, 5.0, None))
        job.apply(
            df.withColumn("received_at", F.lit(received_at).cast("timestamp_ntz")),
            batch_id,
        )

    apply_batch(0, datetime(2024, 12, 30), "2025-01-02")
    apply_batch(1, datetime(2035, 2, 1), "2035-02-01")
    apply_batch(2, datetime(2025, 3, 9), "2025-04-01")
    counts = dict(collect_rows(job.read().select("rowkey", "quake_count")))
    assert [counts[f"CA#{month}"] for month in ("2024#06", "2024#12", "2025#03")] == [
        0,
        1,
        1,
    ]
    assert (
        len(counts) == 2 * 12 * 12 and "1 reports have no credible time" in caplog.text
    )

    history_df = spark.table(workspace.table("history")).filter(
        "area = 'CA' AND year >= 2024"
    )
    assert_rows(
        history_df.select("year", "month"),
        [(2024, 12), (2025, 1), (2025, 2), (2025, 3)],
    )
    assert spark.table(workspace.table("refused_months")).isEmpty()


@pytest.mark.parametrize("repeats", [0, 1])
def test_release_shuffles_archive_only_for_bucketing_unless_keys_are_duplicated(
    spark, table, workspace, reports, repeats
):
    keys = [(f"CA-{n // 600}", 1975 + n // 12 % 50, n % 12 + 1) for n in range(6000)]
    rows = [(*key, 1, 3.0 + n % 2, n % 2) for n, key in enumerate(keys)]
    archive_df = table(rows + rows[:repeats], schema.PANEL)
    job = ContinuousRelease(workspace, archive_df, horizon=2025)
    with recording_stages(spark) as stages, recording_plans(spark) as plans:
        job.apply(reports((1, 1, "CA-0", datetime(2025, 1, 5), 5.0, None)), 0)

    assert (
        sum(stage.shuffleWriteRecords() >= len(rows) for stage in stages) == 1 + repeats
    )
    assert not any("InMemoryRelation" in plan and "agreed" in plan for plan in plans)
    assert_rows(spark.table(workspace.table("history")), rows)
    assert job.read().count() == len(rows) + 10 * 12


def test_release_is_replaced_only_if_holdout_auc_does_not_regress(
    workspace, archive, reports, monkeypatch
):
    job = ContinuousRelease(workspace, archive, horizon=2027)

    def apply_batch(batch_id, *event_times):
        rows = [
            (ts.toordinal(), ts.toordinal(), "NV", ts, 5.0, None) for ts in event_times
        ]
        job.apply(reports(*rows), batch_id)

    def get_counts(year, area="NV"):
        year_df = job.read().filter(F.col("rowkey").startswith(f"{area}#{year}"))
        return [
            count
            for _, count in sorted(
                collect_rows(year_df.select("rowkey", "quake_count"))
            )
        ]

    def mock_current_model_auc(auc):
        monkeypatch.setattr(
            "tremorcast.streaming.releases.held_out_auc", lambda *_: auc
        )

    assert job.read().isEmpty()
    apply_batch(0, datetime(2025, 1, 5), datetime(2025, 3, 5))
    assert (get_counts(2024), get_counts(2025), get_counts(2027)) == (
        [1] * 12,
        [1] + [0] * 11,
        [0] * 12,
    )
    assert (get_counts(2025, "CA"), get_counts(2028)) == ([0] * 12, [])
    first_release = collect_rows(job.read())

    apply_batch(1, datetime(2025, 3, 20))
    mock_current_model_auc(1.0)
    apply_batch(2, datetime(2025, 4, 1))
    assert_rows(job.read(), first_release)

    mock_current_model_auc(0.5)
    with stop_at_commit("decisions"):
        apply_batch(3, datetime(2025, 5, 1))
    apply_batch(3, datetime(2025, 5, 1))
    apply_batch(3, datetime(2025, 5, 1))
    assert get_counts(2025) == [1, 0, 2, 1] + [0] * 8
    decisions_df = job.decisions().select("batch", "published", "release")
    assert_rows(decisions_df, [(0, True, 0), (2, False, 0), (3, True, 3)])
