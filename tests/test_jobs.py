"""End-to-end tests for the batch jobs: outputs, idempotency and failure recovery."""

import logging
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import ReferenceRiskModel, state
from tests.helpers import (
    assert_rows,
    recording_plans,
    collect_rows,
    sql_rows,
    stop_at_commit,
)
from tremorcast import cli, schema
from tremorcast.models.risk import RiskModel
from tremorcast.operators.cells import Decoding, decode_cell_value, current_cells
from tremorcast.operators.history import extend_history, with_split
from tremorcast.plans import ingestion, publishing, service, training
from tremorcast.plans.service import Refresh
from tremorcast.queries import cells, feeds, history, inputs, modelling, streams
from tremorcast.queries import service as service_queries
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import KEY, LABEL, MEASURES, PROB
from tremorcast.sources.catalog import Workspace, read_current_table, replace_table
from tremorcast.sources.dataset import read_table
from tremorcast.streaming.replica import CellReplica


def fit_reference_model(rows):
    """Fit the reference model on `(area, year, month, label)` rows."""
    return ReferenceRiskModel([(state(area), *rest) for area, *rest in rows])


def fit_reference_on_training_split(months_df):
    """Fit the reference model on the training rows of the default split."""
    return fit_reference_model(
        collect_rows(
            with_split(months_df).filter("split = 'train'").select(*KEY, LABEL)
        )
    )


def with_key_parts(serving_df):
    """Replace the serving row key with its area, year and month columns."""
    area, year, month = (
        F.regexp_extract("rowkey", r"^(.*)#(\d+)#(\d+)$", n) for n in (1, 2, 3)
    )
    months_df = serving_df.select(area, year.cast("int"), month.cast("int"), *MEASURES)
    return months_df.toDF(*KEY, *MEASURES)


def assert_scored_by(reference, scored_df, tolerance=1e-4):
    """Assert that probabilities match the reference model and are null for unseen states."""
    rows = [
        (state(area), *rest)
        for area, *rest in collect_rows(scored_df.select(*KEY, PROB))
    ]
    scorable = [row for row in rows if row[0] in reference.levels]
    assert [row[-1] for row in scorable] == pytest.approx(
        reference.predict(scorable), abs=tolerance
    )
    assert all(row[-1] is None for row in rows if row[0] not in reference.levels)


def test_batch_run_produces_scores_model_and_report(spark, workspace, odd_data):
    raw_table = inputs.register_history_table(workspace, odd_data)
    scored_table = workspace.table("scored")
    replace_table(spark.range(1), scored_table)
    settings = training.TrainingSettings(train_share=0.3)
    months_df, report = training.run_batch(
        spark, raw_table, scored_table, workspace.path("m"), 2040, settings
    )

    extended_df = months_df.withColumn("split", F.col("split") == "future").drop(PROB)
    assert_rows(extended_df, sql_rows(odd_data, history.EXTEND_TO_HORIZON_SQL))
    reference = fit_reference_model(
        collect_rows(months_df.filter("split = 'train'").select(*KEY, LABEL))
    )
    assert_scored_by(reference, months_df)
    assert_scored_by(
        reference,
        RiskModel.load(spark, workspace.path("m")).score(months_df.select(*KEY)),
    )
    assert_rows(
        spark.table(scored_table), months_df.filter(F.isnotnull(PROB)).drop("split")
    )

    split_counts = Counter(
        split for (split,) in collect_rows(months_df.select("split"))
    )
    test_rows = collect_rows(
        months_df.filter("split = 'test'").select(PROB, LABEL).na.drop()
    )
    assert report.unscored_rows > 0
    assert report == training.RunReport(
        history_schema=spark.table(raw_table).schema.toDDL(),
        first_year=1899,
        last_year=2026,
        history_rows=split_counts["train"] + split_counts["test"],
        future_rows=split_counts["future"],
        total_rows=split_counts.total(),
        train_rows=split_counts["train"],
        test_rows=split_counts["test"],
        unscored_rows=months_df.filter(F.isnull(PROB)).count(),
        test_auc=pytest.approx(brute_force.auc(*zip(*test_rows))),
    )


def test_train_and_score_returns_every_month(spark, small_data):
    months_df = modelling.train_and_score(spark, small_data)
    assert months_df.columns == [*KEY, *MEASURES, "split"]
    assert months_df.count() == len(sql_rows(small_data, history.EXTEND_TO_HORIZON_SQL))
    reference = fit_reference_model(
        collect_rows(months_df.filter("split = 'train'").select(*KEY, LABEL))
    )
    assert_scored_by(reference, months_df)


def test_training_reports_predictions_and_test_auc(spark, odd_data, caplog):
    with caplog.at_level(logging.INFO, logger="tremorcast"):
        result_df = modelling.train_risk_model(spark, odd_data)
    assert (
        sum(message.startswith("test prediction") for message in caplog.messages) == 20
    )

    reference = fit_reference_model(
        collect_rows(result_df.filter("split = 'train'").select(*KEY, LABEL))
    )
    assert_scored_by(reference, result_df)
    rows = result_df.na.drop().collect()
    assert all(row.prediction == (row[PROB] > 0.5) for row in rows)
    test_rows = [(row[PROB], row[LABEL]) for row in rows if row.split == "test"]
    assert list({row.test_auc for row in rows}) == [
        pytest.approx(brute_force.auc(*zip(*test_rows)))
    ]


def test_saved_model_scores_later_months_and_omits_unseen_states(
    spark, odd_data, caplog
):
    train_sql = f"WITH {sql.CLEAN_CTE} SELECT area, year, month, {LABEL} FROM clean WHERE year <= 2022"
    reference = fit_reference_model(sql_rows(odd_data, train_sql))
    later_rows = sql_rows(
        odd_data,
        f"""SELECT DISTINCT area, year, month, is_future
        FROM ({history.EXTEND_TO_HORIZON_SQL}) WHERE year > 2022""",
    )
    scorable = [row for row in later_rows if state(row[0]) in reference.levels]

    with caplog.at_level(logging.INFO, logger="tremorcast"):
        scored_df = modelling.score_with_saved_model(spark, odd_data)
    assert_rows(scored_df.drop(PROB), scorable)
    assert_scored_by(reference, scored_df)
    assert (
        len(later_rows) > len(scorable)
        and f"omits {len(later_rows) - len(scorable)} months" in caplog.text
    )


def test_forecast_from_reports_trains_on_zero_filled_months(spark, odd_data):
    dense_panel_sql = f"""
    WITH {sql.MONTHLY_ROLLUP_CTE},
    active AS (SELECT *, year * 12 + month - 1 AS n FROM rolled_up WHERE year >= 1900),
    calendar AS (
        SELECT DISTINCT area, unnest((SELECT generate_series(min(n), max(n)) FROM active)) AS n
        FROM active
    )
    SELECT area, n // 12, n % 12 + 1, coalesce({LABEL}, 0)
    FROM calendar LEFT JOIN active USING (area, n)
    """
    rows = sql_rows(odd_data, dense_panel_sql)
    forecast_df = service_queries.build_forecast_from_reports(spark, odd_data)
    assert_rows(
        forecast_df.drop(PROB),
        {(row[0], 2026, m) for row in rows for m in range(1, 13)},
    )
    assert_scored_by(fit_reference_model(rows), forecast_df)


def test_edge_case_feed_is_scored_by_model_fitted_on_training_split(
    spark, table, odd_data
):
    observed_df = table(sql_rows(odd_data, feeds.FEED_STATE_MONTHS_SQL), schema.PANEL)
    serving_df = with_key_parts(
        service_queries.build_serving_table_from_feed(spark, odd_data)
    )
    assert_rows(
        serving_df.select(*observed_df.columns),
        extend_history(observed_df).drop("is_future"),
    )
    assert_scored_by(fit_reference_on_training_split(observed_df), serving_df)


def test_feed_replay_publishes_complete_release_trained_on_closed_months(
    spark, table, odd_data
):
    serving_df = with_key_parts(streams.stream_retrain_and_publish(spark, odd_data))
    pre_feed_filter = "year * 100 + month < 202411"
    archive_sql = f"WITH {sql.PANEL_CTE} SELECT * EXCLUDE (first_day) FROM panel WHERE {pre_feed_filter}"
    late_data_sql = f"WITH {sql.MONTHLY_ROLLUP_CTE} FROM rolled_up WHERE year >= 1900 AND {pre_feed_filter}"
    rows_by_key = {
        row[:3]: row
        for query in (late_data_sql, archive_sql)
        for row in sql_rows(odd_data, query)
    }
    areas = {area for (area,) in collect_rows(serving_df.select("area"))}
    gap_rows = [
        (area, 2024, 10, 0, 0.0, 0)
        for area in areas
        if (area, 2024, 10) not in rows_by_key
    ]
    assert_rows(
        serving_df.filter(pre_feed_filter).drop(PROB),
        [*rows_by_key.values(), *gap_rows],
    )
    assert serving_df.filter(f"NOT ({pre_feed_filter})").count() == len(areas) * (
        2 + 12 * (2040 - 2024)
    )
    observed_df = serving_df.join(table(gap_rows, schema.PANEL), list(KEY), "left_anti")

    def compute_max_error(cutoff_month):
        reference = fit_reference_on_training_split(
            observed_df.filter(f"year * 100 + month <= {cutoff_month}")
        )
        rows = [
            (state(area), *rest)
            for area, *rest in collect_rows(serving_df.select(*KEY, PROB))
        ]
        return abs(reference.predict(rows) - [row[-1] for row in rows]).max()

    assert min(map(compute_max_error, (202412, 202502))) < 1e-4


def test_builds_serving_table_from_feed(spark, small_data):
    observed_rows = sql_rows(small_data, feeds.FEED_STATE_MONTHS_SQL)
    future_rows = {
        (area, year, month, 0, 0.0, 0)
        for area in {row[0] for row in observed_rows}
        for year in range(max(row[1] for row in observed_rows) + 1, 2041)
        for month in range(1, 13)
    }
    expected = {
        f"{row[0]}#{row[1]}#{row[2]:02d}": row for row in [*observed_rows, *future_rows]
    }

    serving_rows = collect_rows(
        service_queries.build_serving_table_from_feed(spark, small_data)
    )
    assert_rows(
        [row[:4] for row in serving_rows],
        [(key, *row[3:]) for key, row in expected.items()],
    )
    full_model = fit_reference_model([(*row[:3], row[5]) for row in observed_rows])
    errors = full_model.predict([expected[row[0]] for row in serving_rows]) - [
        row[4] for row in serving_rows
    ]
    assert abs(errors).mean() < 0.01


def test_searches_are_answered_from_refreshed_table(spark, odd_data):
    expected_sql = f"""
    WITH {sql.VALIDATED_REQUESTS_CTE},
    published AS (
        SELECT *, {sql.key()} AS rowkey
        FROM (SELECT DISTINCT * FROM ({history.EXTEND_TO_HORIZON_SQL}))
        QUALIFY count(*) OVER (PARTITION BY area, year, month) = 1
    )
    SELECT request_id,
           if(c.rowkey IS NULL, 'invalid', if(p.rowkey IS NULL, 'missing', 'ok')),
           quake_count, max_mag, {LABEL}, p.rowkey IS NOT NULL
    FROM checked c LEFT JOIN published p USING (rowkey)
    """
    answers_df = service_queries.refresh_and_answer_searches(spark, odd_data)
    has_probability = F.col(PROB).between(0, 1).eqNullSafe(True)
    assert_rows(
        answers_df.withColumn(PROB, has_probability), sql_rows(odd_data, expected_sql)
    )

    matched_df = inputs.valid_searches(spark, odd_data).join(
        answers_df.filter("status = 'ok'"), "request_id"
    )
    clean_df = inputs.clean(spark, odd_data)
    assert_scored_by(fit_reference_on_training_split(clean_df), matched_df)
    rows = [
        (state(area), *rest)
        for area, *rest in collect_rows(matched_df.select(*KEY, PROB))
    ]
    full_model = fit_reference_model(collect_rows(clean_df.select(*KEY, LABEL)))
    assert abs(full_model.predict(rows) - [row[-1] for row in rows]).mean() < 0.05


def test_resumed_run_publishes_its_own_scores_after_another_run(
    spark, workspace, small_data
):
    raw_table = inputs.register_history_table(workspace, small_data)
    interrupted_run = Refresh(workspace, "far", horizon=2040)
    with stop_at_commit("publish"):
        interrupted_run.from_history(raw_table)
    Refresh(workspace, "near", horizon=2026).from_history(raw_table)
    assert (
        with_key_parts(interrupted_run.from_history(raw_table))
        .agg(F.max("year"))
        .first()[0]
        == 2040
    )


def test_batch_run_scans_history_three_times(spark, workspace, small_data):
    raw_table = inputs.register_history_table(workspace, small_data)
    with recording_plans(spark) as plans:
        training.run_batch(
            spark, raw_table, workspace.table("scored"), workspace.path("model")
        )
    assert sum(f"Scan parquet spark_catalog.{raw_table}" in plan for plan in plans) == 3


def test_refresh_resumes_in_new_catalog_without_retraining(
    spark, workspace, small_data, monkeypatch
):
    read_table(spark, small_data, "area_months").createOrReplaceTempView("raw_history")
    search_args = read_table(spark, small_data, "search_requests"), inputs.search_rules(
        spark, small_data
    )
    with stop_at_commit("publish"):
        service.run_service(
            Refresh(workspace, "night", horizon=2030), "raw_history", *search_args
        )

    for catalog_table in spark.catalog.listTables(workspace.database):
        if not catalog_table.isTemporary:
            spark.sql(f"DROP TABLE {workspace.database}.{catalog_table.name}")
    monkeypatch.setattr(service, "run_batch", lambda *_: pytest.fail("trained again"))
    resumed_run = Refresh(
        Workspace.open(spark, workspace.folder, workspace.database), "night"
    )
    answers_df = service.run_service(resumed_run, "raw_history", *search_args)

    assert answers_df.count() == search_args[0].count()
    assert answers_df.filter("status = 'ok'").count() > 0
    assert 0.5 < resumed_run.report().test_auc < 1
    assert spark.table(workspace.table("scored")).agg(F.max("year")).first()[0] == 2030


def test_publish_overwrites_table_and_quarantines_invalid_rows(spark, workspace, table):
    table_names = [workspace.table(name) for name in ("scored", "serving", "refused")]
    valid_row = ("ca ", 15, 3, None, float("nan"), 0, 0.5)
    rejected_rows = [
        (None, 2020, 1, 1, 4.0, 1, 0.5, "null_key"),
        ("CA", 2020, 123, 1, 4.0, 1, 0.5, "bad_month"),
        ("CA", 2020, 2, 1, 4.0, 1, 0.5, "conflicting_rows"),
        ("CA", 2020, 2, 1, 4.0, 1, None, "conflicting_rows"),
    ]
    publishing.create_serving_table(spark, table_names[1])
    table([("OLD#2000#01", 1, 1.0, 0, 0.1)], schema.SERVING).write.insertInto(
        table_names[1]
    )
    scored_rows = [valid_row, valid_row, *(row[:-1] for row in rejected_rows)]
    replace_table(table(scored_rows, schema.SCORED_MONTHS), table_names[0])
    for _ in range(2):
        publishing.publish(spark, *table_names)
        assert_rows(spark.table(table_names[1]), [("ca #15#03", *valid_row[3:])])
        assert_rows(spark.table(table_names[2]), rejected_rows)


def test_failed_publish_preserves_existing_serving_rows(
    spark, table, tmp_path, monkeypatch
):
    workspace = Workspace.open(spark, tmp_path / "it's 100% here", "failing_load")
    table_names = [workspace.table(name) for name in ("scored", "serving", "refused")]
    replace_table(
        table([("CA", 2020, 1, 7, 4.5, 1, 0.25)], schema.SCORED_MONTHS), table_names[0]
    )
    publishing.create_serving_table(spark, table_names[1])
    publishing.publish(spark, *table_names)

    failing_filter = F.assert_true(F.col("quake_count") < 0).isNull()
    monkeypatch.setattr(publishing, "conform", lambda df, _: df.filter(failing_filter))
    with pytest.raises(SparkRuntimeException):
        publishing.publish(spark, *table_names)
    assert_rows(
        read_current_table(spark, table_names[1]), [("CA#2020#01", 7, 4.5, 1, 0.25)]
    )


def test_publish_validates_schemas_before_writing(spark, workspace, table):
    scored_table, serving_table, quarantine_table = (
        workspace.table(name) for name in ("scored", "serving", "refused")
    )
    replace_table(
        table([("CA", 2020, 1, 7, 4.5, 1, 0.25)], schema.SCORED_MONTHS), scored_table
    )

    reordered_df = table([], schema.SERVING).select(*reversed(MEASURES), "rowkey")
    replace_table(reordered_df, serving_table)
    publishing.publish(spark, scored_table, serving_table, quarantine_table)
    assert_rows(spark.table(serving_table), [(0.25, 1, 4.5, 7, "CA#2020#01")])

    replace_table(spark.range(1), serving_table)
    with pytest.raises(ValueError, match="do not fit"):
        publishing.publish(spark, scored_table, serving_table, quarantine_table)
    with pytest.raises(ValueError, match="lacks the columns"):
        publishing.publish(spark, serving_table, serving_table, quarantine_table)
    assert_rows(spark.table(serving_table), [(0,)])


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_cell_export_round_trips_measures(spark, request, data):
    data_dir = request.getfixturevalue(data)
    measures_sql = f"""
    WITH {sql.SERVING_CTE}
    SELECT rowkey, 's:' || name, value
    FROM (SELECT rowkey, COLUMNS('count|mag|ge_4')::DOUBLE FROM serving)
    UNPIVOT (value FOR name IN ({sql.MEASURES}))
    """
    exported_rows = collect_rows(cells.export_cells(spark, data_dir).drop("value_hex"))
    assert sorted(map(repr, exported_rows)) == sorted(
        map(repr, sql_rows(data_dir, measures_sql))
    )


def test_cell_export_is_sorted_decodes_consistently_and_overwrites_previous(
    spark, odd_data, as_on_a_cluster, tmp_path
):
    serving_df = inputs.serving(spark, odd_data)
    publishing.write_cells(serving_df.withColumn("rowkey", F.lit("stale")), tmp_path)
    publishing.write_cells(serving_df, tmp_path)
    cells_df = publishing.read_cells(spark, tmp_path)

    keys = [
        (row["rowkey"], row["cell_name"])
        for path in sorted(cells_df.inputFiles())
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(cells_df.inputFiles()) > 1 and keys == sorted(set(keys))
    assert {rowkey for rowkey, _ in keys} == {
        row.rowkey for row in serving_df.collect()
    }
    decodings_match = decode_cell_value(Decoding.DECLARED).eqNullSafe(
        decode_cell_value(Decoding.LENIENT)
    )
    assert cells_df.filter(~decodings_match).isEmpty()


def test_release_load_is_idempotent_after_failed_commit(spark, odd_data, tmp_path):
    store = publishing.ReleaseStore(spark, tmp_path)
    release_df = inputs.serving(spark, odd_data)
    expected = sql_rows(odd_data, cells.UPSERT_RELEASE_SQL)
    store.inherit(read_table(spark, odd_data, "serving_cells"))
    with stop_at_commit("batches"):
        store.load(release_df, 1)
    store.load(release_df, 1)
    assert_rows(store.read(), expected)
    store.load(release_df, 2)
    assert_rows(store.read().drop("outcome"), [row[:-1] for row in expected])


def test_history_upsert_is_atomic_and_idempotent(spark, table, tmp_path):
    store = ingestion.HistoryStore(spark, tmp_path)
    old = [("CA", 2024, 1, 9, 5.0, 1), ("CA", 2024, 2, 9, 5.0, 1)]
    new = [("CA", 2024, 2, 1, 3.0, 0), ("CA", 2024, 3, 2, 4.0, 1)]
    store.upsert(table(old, schema.PANEL), 0)
    with stop_at_commit("batches"):
        store.upsert(table(new, schema.PANEL), 1)
    assert_rows(store.read().drop("outcome"), old)
    for _ in range(2):
        store.upsert(table(new, schema.PANEL), 1)
        assert_rows(
            store.read(),
            [(*old[0], "kept"), (*new[0], "updated"), (*new[1], "inserted")],
        )


def test_catalog_merge_handles_deletes_redelivery_and_failed_commit(
    spark, table, tmp_path
):
    def make_reports(*versions):
        rows = [
            (
                report_id,
                1,
                "CA",
                None,
                None,
                None,
                None,
                None,
                status,
                datetime(2025, 1, day),
                None,
            )
            for report_id, status, day in versions
        ]
        return table(rows, schema.QUAKE_REPORTS)

    catalog = ingestion.QuakeCatalog(spark, tmp_path)
    catalog.merge(make_reports((10, "automatic", 2), (30, "deleted", 3)), 0)
    late_and_duplicate_df = make_reports((20, "reviewed", 1), (10, "automatic", 2))
    with stop_at_commit("quakes/batches"):
        catalog.merge(late_and_duplicate_df, 1)
    catalog.merge(late_and_duplicate_df, 1)
    catalog.merge(late_and_duplicate_df, 1)
    assert catalog.read().isEmpty()

    catalog.merge(make_reports((40, None, 4), (40, None, 4), (20, "reviewed", 1)), 2)
    assert_rows(
        catalog.read(), [(1, 40, "CA", None, None, None, 4, datetime(2025, 1, 1))]
    )


def test_validation_accepts_or_quarantines_every_history_row(
    spark, workspace, odd_data
):
    raw_df = read_table(spark, odd_data, "area_months")
    valid_table = workspace.table("passed")
    quarantine_table = workspace.table("failed")
    ingestion.validate_and_quarantine_history(raw_df, valid_table, quarantine_table)
    expected_df = raw_df.exceptAll(spark.table(quarantine_table).drop("reason"))
    assert_rows(
        spark.table(valid_table),
        expected_df.withColumn("max_mag", F.col("max_mag").cast("double")),
    )


def test_ingestion_is_idempotent_and_quarantines_invalid_and_unmatched_rows(
    spark, workspace, odd_data
):
    lines_df = read_table(spark, odd_data, "feed_lines")
    valid_table, quarantine_table, panel_table, unmatched_table = map(
        workspace.table, ("good", "bad", "panel", "unplaced")
    )
    for _ in range(2):
        ingestion.ingest_lines(lines_df, valid_table, quarantine_table)
    quarantine_sql = f"""
    WITH {sql.PARSED_LINES_CTE}
    SELECT feed_lines.*, problem FROM feed_lines JOIN parsed_lines USING (line_id)
    WHERE problem IS NOT NULL
    """
    assert_rows(spark.table(quarantine_table), sql_rows(odd_data, quarantine_sql))

    states_df = read_table(spark, odd_data, "us_states")
    ingestion.build_state_history(
        spark.table(valid_table), states_df, panel_table, unmatched_table
    )
    matched_count = spark.table(panel_table).agg(F.sum("quake_count")).first()[0]
    quake_count = spark.table(valid_table).select("quake_id").distinct().count()
    assert 0 < spark.table(unmatched_table).count() == quake_count - matched_count


def test_cli_runs_refresh_lookup_query_and_list(spark, small_data, tmp_path, capsys):
    workspace_args = [str(tmp_path / "it's here"), "--database", "command_line"]
    cli.main(
        [
            "refresh",
            workspace_args[0],
            small_data,
            *workspace_args[1:],
            "--run-id",
            "one",
            "--answer",
        ]
    )
    cli.main(["lookup", workspace_args[0], "ca", "2030", "3", *workspace_args[1:]])
    cli.main(
        [
            "query",
            "history_run_summary",
            small_data,
            "--output",
            str(tmp_path / "sizes"),
        ]
    )
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "test_auc=0." in stdout and "CA#2030#03" in stdout and "quiet_spells" in stdout
    )
    assert not spark.table("command_line.answers").isEmpty()
    assert spark.read.parquet(str(tmp_path / "sizes")).count() == 3


def test_cli_lists_superseded_versions(spark, workspace, capsys):
    for row_count in (1, 2):
        replace_table(spark.range(row_count), workspace.table("numbers"))
    cli.main(
        ["superseded", workspace.folder, "numbers", "--database", workspace.database]
    )
    (output_line,) = capsys.readouterr().out.splitlines()
    assert "numbers.versions/version-00000000" in output_line


def test_cli_follow_resumes_stream_across_restarts(spark, odd_data, tmp_path, capsys):
    changelog_df = read_table(spark, odd_data, "serving_cells")
    landing_dir = str(tmp_path / "landing")
    for batch_filter in ("seq >= 1000", "seq < 1000"):
        changelog_df.filter(batch_filter).write.mode("append").parquet(landing_dir)
        cli.main(
            [
                "follow",
                str(tmp_path),
                odd_data,
                "replica",
                landing_dir,
                "--database",
                "following",
            ]
        )
    assert "cell_name" in capsys.readouterr().out
    replica = CellReplica(spark, tmp_path / "streams" / "replica" / "output")
    assert_rows(
        replica.read(), current_cells(changelog_df).select(*changelog_df.columns)
    )


def test_readme_example_runs_and_every_query_is_listed(
    spark, small_data, tmp_path, capsys
):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in cli.available_queries() if f"| `{name}` |" not in readme
    ] == []

    for name in ("area_months", "us_states", "search_requests"):
        read_table(spark, small_data, name).createOrReplaceTempView(name)
    example = readme.split("```python")[1].split("```")[0]
    exec(example, {"spark": spark, "model_folder": str(tmp_path)})
    assert "Activity and risk" in capsys.readouterr().out
