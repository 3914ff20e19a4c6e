"""Query tests on small inputs, checked against hand-computed results rather than reference SQL."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import assert_rows
from tremorcast import schema
from tremorcast.operators import borrowing
from tremorcast.queries import activity, cells, evaluation, feeds, searches, serving

NAN = float("nan")


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on a dataset containing only the given tables and a small `us_states` table."""

    def run_query(query, **tables):
        states = [
            ("CA", "California", True),
            ("NV", "Nevada", True),
            ("AK", "Alaska", False),
        ]
        for name, rows in {"us_states": states, **tables}.items():
            pa_schema = to_arrow_schema(
                StructType.fromDDL(getattr(schema, name.upper()))
            )
            records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, pa_schema), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def day(day_of_month, month=1):
    return datetime(2025, month, day_of_month)


def report(
    report_id, event_id, mag, received_at, *, at=day(1), area="CA", status=None, lon=0.0
):
    return report_id, event_id, area, at, mag, 0.0, lon, None, status, received_at, None


def scored(area, year, month, probability, label=0):
    return area, year, month, 0, 0.0, label, probability


def count_cell(seq, rowkey, count, written_at):
    return seq, rowkey, "s:quake_count", count.to_bytes(8), written_at


def test_as_of_lookup_returns_latest_write_at_or_before_request_time(run):
    key = "CA#2025#03"
    cell_log = [
        count_cell(9, key, 1, day(2)),
        count_cell(3, key, 2, day(4)),
        count_cell(4, key, 3, day(4)),
        (5, key, "s:quake_count", b"short", day(6)),
        (6, key, "s:max_mag", b"4.5", day(8)),
    ]
    requests = [(n, day(n), None, " ca", "2025", "03") for n in (1, 3, 4, 7)]
    requests += [
        (8, day(7), None, "NV", "2025", "3"),
        (9, day(7), None, "AK", "2025", "3"),
    ]
    assert_rows(
        run(searches.lookup_as_of, search_requests=requests, serving_cells=cell_log),
        [
            (1, key, None, None, True),
            (3, key, 9, 1, True),
            (4, key, 4, 3, True),
            (7, key, 5, None, False),
            (8, "NV#2025#03", None, None, False),
        ],
    )


def test_outlook_covers_twelve_months_across_year_boundary(run):
    probs = {
        (2030, 10): 0.9,
        (2030, 11): 0.5,
        (2031, 1): NAN,
        (2031, 10): 0.5,
        (2031, 11): 0.9,
    }
    result = run(
        searches.twelve_month_outlook,
        scored_months=[
            scored("CA", *year_month, prob) for year_month, prob in probs.items()
        ],
        search_requests=[
            (1, day(1), None, "CA", "2030", "11"),
            (2, day(1), None, "CA", "2032", "1"),
        ],
    )
    assert_rows(result, [(1, 2, 1.0, 0.75, "CA#2030#11"), (2, 0, None, None, None)])


def test_late_reports_and_deletes_restate_closed_month(run):
    reports = [
        report(1, 1, 4.5, day(2)),
        report(2, 1, 4.5, day(2, 2), status="deleted"),
        report(3, 2, 3.0, day(3)),
        report(4, 3, 3.5, day(1, 2), area="NV"),
        report(5, 4, 5.0, day(31), area="WA"),
    ]
    assert_rows(
        run(feeds.restate_late_months, quake_reports=reports),
        [
            ("CA", 2025, 1, 2, 1, 4.5, 3.0, True),
            ("NV", 2025, 1, 0, 1, None, 3.5, False),
        ],
    )


def test_late_delete_increases_closing_delay(run):
    reports = [
        report(1, 1, 3.0, day(2), area=None),
        report(2, 2, 3.0, day(2)),
        report(3, 2, None, day(10, 2), at=None, status="deleted"),
    ]
    assert_rows(
        run(feeds.closing_delay, quake_reports=reports), [(0, 1, 0.5), (10, 1, 1.0)]
    )


def test_mainshock_detection_handles_null_area_and_antimeridian(run):
    reports = [
        report(1, 1, 4.0, day(1)),
        report(2, 2, 6.0, day(1), area=None),
        report(3, 3, 3.0, day(1), lon=179.99),
        report(4, 4, 3.5, day(1), lon=-179.99),
    ]
    flags_df = run(feeds.flag_mainshocks, quake_reports=reports).select(
        "event_id", "is_mainshock"
    )
    assert_rows(flags_df, [(1, False), (2, True), (3, False), (4, True)])


def test_magnitude_frequency_reports_out_of_range_counts(run):
    quakes = [("CA", 3.0), ("CA", 99.0), ("CA", 99.0), ("NV", -9.0)]
    reports = [
        report(n, n, mag, day(1), area=area) for n, (area, mag) in enumerate(quakes)
    ]
    assert_rows(
        run(feeds.magnitude_frequency, quake_reports=reports),
        [("CA", 3.0, 1, None, None, 2, 2), ("NV", None, 0, None, None, 0, 1)],
    )


def test_line_is_malformed_only_for_wrong_field_count_or_unclosed_quote(run):
    cases = {
        '5 km N of "Old" Town CA,ok': (None, '5 km N of "Old" Town CA'),
        '"Town, CA" ,ok': (None, "Town, CA "),
        '"The ""Old"" Town, CA",': (None, 'The "Old" Town, CA'),
        '"",ok': (None, None),
        '"Town, CA,ok': ("malformed", None),
        '"Town"",ok': ("malformed", None),
        'Town,ok,"more': ("malformed", None),
        "Town, CA,ok": ("malformed", None),
    }
    lines = [
        (n, "a.csv", f"2015-03-09T04:05:06.780Z,1,2,3,4,q,{tail}")
        for n, tail in enumerate(cases)
    ]
    assert_rows(
        run(feeds.ingest_feed_files, feed_lines=lines).select(
            "line_id", "problem", "place"
        ),
        [(n, *expected) for n, expected in enumerate(cases.values())],
    )


HISTORY = [
    ("CA", 2019, 12, 1, "2.0", 0),
    ("CA", 2020, 1, 2, "3.0", 0),
    ("CA", 2020, 1, 1, " 3.5", 0),
    ("CA", 2020, 2, 4, "4.5", 1),
    ("CA", 2020, 3, 8, "2.5", 0),
    ("CA", 2020, 4, 9, "NaN", 0),
    ("CA", 2021, 3, 16, "1.0", 0),
]


def test_quiet_spell_ends_at_quake_or_data_gap(run):
    assert_rows(
        run(activity.quiet_spells, area_months=HISTORY),
        [
            ("CA", date(2019, 12, 1), 2, 3, "quake"),
            ("CA", date(2020, 3, 1), 1, 8, "no_data"),
            ("CA", date(2021, 3, 1), 1, 16, "no_data"),
        ],
    )


def test_trailing_activity_aggregates_preceding_calendar_months(run):
    assert_rows(
        run(activity.trailing_activity, area_months=HISTORY),
        [
            ("CA", 2019, 12, 0, 0, 0, None, None),
            ("CA", 2020, 1, 1, 1, 0, 2.0, None),
            ("CA", 2020, 2, 2, 3, 0, 3.5, None),
            ("CA", 2020, 3, 3, 7, 1, 4.5, 1),
            ("CA", 2021, 3, 1, 8, 0, 2.5, 13),
        ],
    )


def test_deciles_break_ties_by_key(run):
    samples = {"A": (0.1, 0), "B": (0.5, 1), "C": (0.5, 0), "D": (0.9, 1)}
    result = run(
        evaluation.calibration_deciles,
        scored_months=[
            scored(area, 2021, 1, prob) for area, (prob, _) in samples.items()
        ],
        area_months=[
            (area, 2021, 1, 1, "4.0", label) for area, (_, label) in samples.items()
        ],
    )
    assert_rows(
        result,
        [
            (1, 1, 0, 0.1, 0.1, 0.1, 0.0, 0.0),
            (3, 1, 1, 0.5, 0.5, 0.5, 1.0, 2.0),
            (6, 1, 0, 0.5, 0.5, 0.5, 0.0, 0.0),
            (8, 1, 1, 0.9, 0.9, 0.9, 1.0, 2.0),
        ],
    )


def test_best_alert_threshold_breaks_ties_by_highest_threshold(run):
    samples = [(0.9, 1), (0.6, 0), (0.5, 0), (0.2, 1)]
    scores = [scored(f"CA-{n}", 2020, 1, *sample) for n, sample in enumerate(samples)]
    scores += [scored("NV", 2020, 1, 0.9), scored("CA", 2021, 1, 0.1, 1)]
    assert_rows(
        run(evaluation.best_alert_threshold, scored_months=scores),
        [("CA", 0.9, 1, 0, 1, 2 / 3, 0.5)],
    )


def test_upsert_overwrites_only_measures_that_are_non_null_in_release(run):
    cell_log = [
        count_cell(1, "CA#2020#01", 7, day(1)),
        (2, "CA#2020#01", "s:max_mag", b" 4.5", day(1)),
        (3, "NV#2020#01", "s:max_mag", b"junk", day(1)),
    ]
    release = [
        ("CA", 2020, 1, None, NAN, 1, None),
        ("WA", 2020, 1, 2, None, None, 0.25),
    ]
    assert_rows(
        run(cells.upsert_release, serving_cells=cell_log, scored_months=release),
        [
            ("CA#2020#01", 7, NAN, 1.0, 0.0, "updated"),
            ("NV#2020#01", 0, NAN, 0.0, 0.0, "stale"),
            ("WA#2020#01", 2, 0.0, 0.0, 0.25, "inserted"),
        ],
    )


def test_audit_compares_answers_with_feed_as_of_request_time(run):
    reports = [
        report(1, 1, 4.5, day(2)),
        report(1, 1, 4.5, day(2)),
        report(2, 1, 9.0, day(6)),
        report(3, 1, 3.5, day(4)),
        report(4, 2, 3.0, day(3)),
        report(5, 2, 5.0, day(7), area="NV"),
    ]
    requests = [(n, day(n), None, "CA", "2025", "1") for n in (1, 2, 3, 6, 7)]
    requests += [
        (8, day(8), None, "NV", "2025", "1"),
        (9, day(8), None, "NV", "2025", "2"),
    ]
    result = run(
        searches.audit_answers_against_feed,
        search_requests=requests,
        quake_reports=reports,
        scored_months=[scored("CA", 2025, 1, 0.5, None), scored("NV", 2025, 2, 0.5, 1)],
    )
    assert_rows(
        result.drop("rowkey"),
        [
            (1, 0, None, "no"),
            (2, 1, 4.5, "false_no"),
            (3, 2, 4.5, "false_no"),
            (6, 2, 3.5, "no"),
            (7, 1, 3.5, "no"),
            (8, 1, 5.0, "missing"),
            (9, 0, None, "yes"),
        ],
    )


def test_audit_handles_duplicate_requests_and_null_or_boundary_timestamps(run):
    # Synthetic data: the last request falls in the DST gap of the session time zone.
    first_ts = day(3)
    last_ts = datetime(2025, 3, 9, 2, 30)
    reports = [
        report(1, 1, 7.0, day(1)),
        report(2, 1, 3.0, first_ts),
        report(3, 2, 4.5, last_ts),
        report(4, 2, None, day(1, month=4), status="deleted"),
        report(5, 3, 8.0, day(1)),
        report(6, 3, 8.0, day(2), at=datetime(2024, 12, 31)),
        report(7, 4, 9.0, None),
        report(8, 5, 9.0, day(1), area=None),
        report(9, 6, 9.0, day(1), at=None),
        report(10, 7, NAN, day(1)),
    ]
    requests = [(1, first_ts, "1"), (2, last_ts, "1"), (3, None, "1")]
    requests += [(4, day(4), "1"), (4, day(5), "1"), (5, day(4), "2"), (5, day(4), "2")]
    result = run(
        searches.audit_answers_against_feed,
        search_requests=[
            (req_id, ts, None, "CA", "2025", month) for req_id, ts, month in requests
        ],
        quake_reports=reports,
        scored_months=[scored("CA", 2025, 1, 0.5)],
    )
    assert_rows(
        result.drop("rowkey"),
        [
            (1, 1, 3.0, "no"),
            (2, 2, 4.5, "false_no"),
            (3, 0, None, "no"),
            (4, 2, 3.0, "no"),
            (5, 0, None, "missing"),
        ],
    )


def test_missing_keys_are_classified_using_only_served_months(run):
    scores = [
        scored("CA", 2025, month, 0.5)
        for month in (1, 2, 3, 3, 4, 7, 8, 9, 10, 13, None)
    ]
    scores += [scored("CA", 2025, month, None) for month in (1, 8, 10)]
    scores += [
        scored("NV", 2025, 1, 0.1),
        scored("NV", 2025, 1, NAN),
        scored(None, 2025, 5, 0.5),
    ]
    scores += [scored("CA-1", 2024, 12, NAN)] * 2 + [scored("CA-1", 2025, 2, 0.5)]
    requests = [(None, "CA", "2025", str(month)) for month in range(1, 12)]
    requests += [(visitor_id, " ca", "2025", "05") for visitor_id in (1, 1, 2)]
    requests += [
        (1, "NV", "2025", "1"),
        (1, "CA-1", "2024", "12"),
        (1, "CA-1", "2025", "1"),
    ]
    requests += [(1, None, "2025", "5"), (1, "CA", "", "5"), (1, "CA", "2025", "13")]
    result = run(
        searches.missing_keys_report,
        search_requests=[(0, day(1), *fields) for fields in requests],
        scored_months=scores,
    )
    assert_rows(
        result,
        [
            ("CA#2025#01", 1, 0, "too_early"),
            ("CA#2025#05", 4, 2, "gap"),
            ("CA#2025#06", 1, 0, "gap"),
            ("CA#2025#08", 1, 0, "gap"),
            ("CA#2025#10", 1, 0, "too_late"),
            ("CA#2025#11", 1, 0, "too_late"),
            ("CA-1#2025#01", 1, 1, "gap"),
            ("NV#2025#01", 1, 1, "unknown_area"),
        ],
    )


@pytest.mark.parametrize("crowded_above", [1, 2, 8])
def test_imputed_forecast_counts_each_neighbour_once(run, monkeypatch, crowded_above):
    monkeypatch.setattr(borrowing, "CROWDED_CORNER", crowded_above)
    vertex_lons = {
        "CA": [0, 1, 2],
        "CA-1": [-0.0, 1],
        "NV": [0],
        "CA-2": [2, None],
        "WA": [None],
    }
    areas = [
        (area, None, [{"lon": x, "lat": 0} for x in xs])
        for area, xs in vertex_lons.items()
    ]
    scores = [
        scored(area, 2030, 1, p)
        for area, p in {"CA-1": 0.1, "NV": 0.7, "CA-9": 0.4}.items()
    ]
    assert_rows(
        run(serving.forecast_uncovered_areas, areas=areas, scored_months=scores).drop(
            "year", "month"
        ),
        [
            ("CA", 0.4, "neighbours", 2),
            ("CA-1", 0.1, "own", 1),
            ("CA-2", 0.25, "state", 2),
            ("NV", 0.7, "own", 1),
            ("WA", 0.4, "all", 3),
        ],
    )


def test_cache_warmup_selects_most_requested_key_per_state_even_if_missing(run):
    requests = [("CA", "2"), ("CA", "2"), ("CA-1", "1"), ("NV", "4"), ("NV", "3")]
    result = run(
        serving.warm_cache_after_restart,
        search_requests=[
            (n, day(1), None, area, "2030", month)
            for n, (area, month) in enumerate(requests)
        ],
        scored_months=[scored("CA", 2030, 2, 0.5), scored("NV", 2030, 4, 0.5)],
    )
    assert_rows(
        result,
        [
            ("CA", "CA#2030#02", 2, "ok", 0, 0.0, 0, 0.5),
            ("NV", "NV#2030#03", 1, "missing", None, None, None, None),
        ],
    )
