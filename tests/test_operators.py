"""Example-based tests for history, search and spatial operators, plus approximation error bounds."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_rows, collect_rows, sql_rows
from tremorcast import schema
from tremorcast.operators import demand, search, seismicity, spatial
from tremorcast.operators.cells import Decoding, diff_cells, current_cells, decode_rows
from tremorcast.operators.history import clean_history, extend_history, with_split
from tremorcast.operators.panel import build_event_panel, build_quake_panel, zero_fill
from tremorcast.operators.ranking import binned_auc
from tremorcast.operators.requests import SearchRules
from tremorcast.operators.serving import fetch
from tremorcast.queries import evaluation, feeds, history, inputs, searches
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import KEY, LABEL, MAX_MAG, PROB
from tremorcast.sources.dataset import read_table

NAN = float("nan")

HISTORY = [
    ("CA", 2022, 1, 12, 4.5, 1),
    ("CA", 2022, 2, 7, 3.9, 0),
    ("CA", 2023, 6, 9, 4.0, 1),
    ("NV", 2022, 1, 3, 2.8, 0),
    ("NV", 2023, 3, 0, 0.0, 0),
    ("WA", 2022, 12, 2, 4.2, 1),
    ("AK", 2023, 1, 40, 6.1, 1),
    ("OR", 2024, 5, 1, None, 0),
    (None, 2022, 4, 1, 2.5, 0),
    ("UT", 2022, 7, 1, NAN, 0),
]
SERVING = [
    ("CA#2022#01", 12, 4.5, 1, 0.875),
    ("WA#2022#12", 2, 4.2, 1, 0.5),
    ("AK#2023#01", 40, 6.1, 1, 0.99),
    ("CA#2050#01", None, None, None, None),
]
RULES = SearchRules(states=("CA", "TX", "WA"))


@pytest.mark.parametrize("stored_as", ["double", "string"])
@pytest.mark.parametrize("horizon", [2020, 2023, 2040])
def test_future_grid_starts_after_last_clean_year(table, stored_as, horizon):
    raw_df = table(HISTORY, schema.PANEL).withColumn(
        MAX_MAG, F.col(MAX_MAG).cast(stored_as)
    )
    future = [
        (area, year, month, 0, 0.0, 0, True)
        for area in ("AK", "CA", "NV", "WA")
        for year in range(2024, horizon + 1)
        for month in range(1, 13)
    ]
    observed = [(*row, False) for row in HISTORY[:7]]
    assert_rows(extend_history(clean_history(raw_df), horizon), observed + future)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_hash_split_is_unbiased_consistent_per_key_and_partition_independent(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    split_df = history.train_test_split(spark, data_dir)
    clean_df = inputs.clean(spark, data_dir)
    assert_rows(
        split_df.drop("split"), sql_rows(data_dir, f"WITH {sql.CLEAN_CTE} FROM clean")
    )
    assert_rows(split_df, with_split(clean_df.repartition(5)))

    splits_by_key = defaultdict(set)
    for *key, split in collect_rows(split_df.select(*KEY, "split")):
        splits_by_key[tuple(key)].add(split)
    assert all(len(splits) == 1 for splits in splits_by_key.values())
    for year in {None, *(key[1] for key in splits_by_key)}:
        is_train = [
            splits == {"train"}
            for key, splits in splits_by_key.items()
            if year in (None, key[1])
        ]
        assert abs(sum(is_train) / len(is_train) - 0.8) < 2 / math.sqrt(len(is_train))


def test_random_split_preserves_rows_and_is_stable_across_evaluations(
    spark, small_data
):
    clean_df = inputs.clean(spark, small_data)
    split_df = with_split(clean_df.repartition(4), train_share=0.5, method="random")
    assert_rows(
        split_df.filter("split = 'train'").union(split_df.filter("split = 'test'")),
        split_df,
    )
    assert_rows(split_df.drop("split"), clean_df)
    assert split_df.filter(
        "split = 'train'"
    ).count() / clean_df.count() == pytest.approx(0.5, abs=0.05)


def test_builds_panels_from_events(table):
    events_df = table(
        [
            ("CA", datetime(2022, 1, 1), 2.5),
            ("CA", datetime(2022, 1, 31, 23, 59, 59), 4.0),
            ("NV", datetime(2022, 3, 1), 3.99),
            ("NV", datetime(2022, 3, 2), NAN),
            (None, datetime(2022, 9, 2), 5.0),
        ],
        "area string, event_time timestamp_ntz, mag double",
    )
    active = [("CA", 2022, 1, 2, 4.0, 1), ("NV", 2022, 3, 1, 3.99, 0)]
    zero_filled = [
        (area, 2022, m, 0, 0.0, 0)
        for area, m in [("CA", 2), ("CA", 3), ("NV", 1), ("NV", 2)]
    ]
    assert_rows(build_event_panel(events_df, "area", "event_time", "mag", 4.0), active)
    assert_rows(zero_fill(build_quake_panel(events_df)), active + zero_filled)


@pytest.fixture
def ask(table):
    """Return a function that answers `(area, year, month)` searches from `SERVING`, in order."""

    def run_searches(search_params, rules):
        rows = [
            (n, datetime(2025, 1, 1), None, *fields)
            for n, fields in enumerate(search_params)
        ]
        requests_df = table(rows, schema.SEARCH_REQUESTS)
        return sorted(
            search.answer(requests_df, table(SERVING, schema.SERVING), rules).collect()
        )

    return run_searches


def test_search_returns_first_matching_status(ask):
    cases = {
        ("CA", "2022", "1"): ("ok", 12),
        (" ca\t", " 2022 ", "001"): ("ok", 12),
        ("CA", "2023", "7"): ("missing", None),
        ("TX", "2022", "1"): ("missing", None),
        ("AK", "2023", "1"): ("invalid_state", None),
        ("ZZ", "", "1"): ("incomplete", None),
        (None, "2022", "1"): ("incomplete", None),
        ("WA", "2022", "123"): ("invalid_period", None),
        ("CA", "abc", "1"): ("invalid_period", None),
        ("CA", "2050", "1"): ("invalid_period", None),
        ("CA", "2022", "0"): ("invalid_period", None),
    }
    answers = ask(cases, RULES)
    assert [(row.status, row.quake_count) for row in answers] == list(cases.values())
    for (area, _, _), row in zip(cases, answers):
        assert row.message and (
            row.status == "incomplete" or area.strip().upper() in row.message
        )


def test_allowlist_and_year_limits_are_configurable(ask):
    answers = ask(
        [("AK", "2023", "1"), ("CA", "2050", "1")], SearchRules(last_year=2100)
    )
    assert [(row.status, row.quake_count) for row in answers] == [
        ("ok", 40),
        ("ok", None),
    ]


def test_fetch_normalises_area_and_does_not_truncate_month(table):
    serving_df = table(SERVING, schema.SERVING)
    assert_rows(
        fetch(serving_df, " wa", 2022, 12),
        [("WA#2022#12", "WA", 2022, 12, 2, 4.2, 1, 0.5)],
    )
    assert fetch(serving_df, "WA", 2022, 123).isEmpty()


def test_session_ends_after_30_minutes_of_inactivity(table):
    start = datetime(2025, 3, 9, 1, 50)
    first, second, third, fourth = (
        start + timedelta(minutes=n) for n in (0, 29, 58, 88)
    )
    search_events = [
        (first, 7, "CA"),
        (second, 7, "TX"),
        (third, 7, "CA"),
        (fourth, 7, "TX"),
    ]
    search_events += [(first, 8, None), (first, None, "CA")]
    rows = [
        (request_id, *fields, "2022", "1")
        for request_id, fields in enumerate(search_events)
    ]
    requests_df = table(rows, schema.SEARCH_REQUESTS)
    serving_df = table(SERVING, schema.SERVING)
    assert_rows(
        demand.sessionise_searches(requests_df, serving_df, RULES),
        [(7, first, third, 3, 2), (7, fourth, fourth, 1, 0), (8, first, first, 1, 0)],
    )


def test_store_matches_release_after_applying_diff(spark, odd_data):
    release_df = inputs.serving(spark, odd_data)
    log_df = read_table(spark, odd_data, "serving_cells")
    changes_df = (
        diff_cells(release_df, log_df).withColumn("seq", F.lit(2**62)).checkpoint()
    )
    merged_df = current_cells(log_df.unionByName(changes_df, allowMissingColumns=True))
    live_rows_df = merged_df.join(
        changes_df.filter("action = 'delete_row'"), "rowkey", "left_anti"
    )
    store_df = live_rows_df.filter(~F.col("action").eqNullSafe("delete")).checkpoint()
    expected_df = release_df.select("rowkey", *map(F.zeroifnull, schema.MEASURES))
    assert_rows(decode_rows(store_df, Decoding.LENIENT), expected_df)
    assert diff_cells(release_df, store_df).isEmpty()


def test_gutenberg_richter_fit_recovers_known_b_value(spark):
    # Evenly spaced quantiles of a catalog with b-value 1.2 that misses most quakes below 2.5.
    mag = 2 - F.log10((F.col("id") + 0.5) / 100_000) / 1.2
    quakes_df = spark.range(100_000).select(
        F.lit("CA-1").alias("area"), mag.alias("mag"), "id"
    )
    fit = seismicity.fit_gutenberg_richter(
        quakes_df.filter("mag >= 2.5 OR id % 10 = 0")
    ).first()
    assert (fit.state, fit.complete_from) == ("CA", 2.5)
    assert fit.b_value == pytest.approx(1.2, abs=0.001)
    assert fit.expected_reaching == pytest.approx(fit.observed_reaching, rel=0.01)


def test_aftershock_requires_stronger_quake_within_space_time_window(table):
    cases = {
        (0, 0.01, 6.0): True,
        (15, -0.1, 4.0): False,
        (-15, 0.2, 4.0): False,
        (0, 0.02, 6.0): True,
        (31, 0.01, 3.0): True,
        (5, 0.26, 3.0): True,
        (0, NAN, 9.0): None,
    }
    rows = [
        (event_id, datetime(2025, 1, 1) + timedelta(days), longitude, 30.0, mag)
        for event_id, (days, longitude, mag) in enumerate(cases)
    ]
    ddl = "event_id int, event_time timestamp_ntz, longitude double, latitude double, mag double"
    flagged_df = seismicity.with_mainshocks(table(rows, ddl))
    assert_rows(
        flagged_df.select("event_id", "is_mainshock"), enumerate(cases.values())
    )


def test_locate_points_handles_polygons_of_any_size(table):
    def make_square(half_width):
        return [
            {"lon": x * half_width, "lat": y * half_width}
            for x, y in [(-1, -1), (1, -1), (1, 1), (-1, 1)]
        ]

    half_widths = {"a": 1e-12, "b": 0.01, "c": 3.0, "d": 1e300}
    areas_df = table(
        [
            (area, None, make_square(half_width))
            for area, half_width in half_widths.items()
        ],
        schema.AREAS,
    )
    points = [
        (area, -0.9 * half_width, 0.9 * half_width)
        for area, half_width in half_widths.items()
    ]
    points += [("beyond", 1e305, 0.0), ("unknown", NAN, 0.0)]
    located_df = spatial.locate_points(
        table(points, "id string, longitude double, latitude double"), areas_df
    )
    assert_rows(located_df, [*zip("abcd", "abcd"), ("beyond", None), ("unknown", None)])


def test_locate_points_checks_every_polygon_in_hot_cell(
    table, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(spatial, "_OUTLINES_PER_PILE", 4)
    widths = {f"a{n:02}": 1.1 + n / 100 for n in range(60)}
    rows = [
        (area, None, [(0, 0), (east, 0), (east, 1), (0, 1)])
        for area, east in widths.items()
    ]
    areas_df = table(
        [*rows, ("apart", None, [(9, 0), (10.5, 0), (9, 1.5)])], schema.AREAS
    )
    points = [(area, east - 0.005, 0.5) for area, east in widths.items()]
    points += [("apart", 9.1, 0.1), ("outside", 1.9, 0.5), ("unknown", None, 0.5)]
    located_df = spatial.locate_points(
        table(points, "id string, longitude double, latitude double"), areas_df
    )
    expected_matches = [(area, area) for area in (*widths, "apart")]
    assert_rows(located_df, [*expected_matches, ("outside", None), ("unknown", None)])


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_auc_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labelled_scores_sql = f"""
    SELECT year, list({PROB}), list({LABEL}) FROM scored_months
    WHERE year <= 2020 AND area IS NOT NULL AND {LABEL} IS NOT NULL AND {sql.is_probability()}
    GROUP BY year
    """
    expected = {
        year: (
            labels.count(1),
            len(labels) - labels.count(1),
            pytest.approx(brute_force.auc(scores, labels), abs=0.005),
        )
        for year, scores, labels in sql_rows(data_dir, labelled_scores_sql)
    }
    estimates = collect_rows(evaluation.approx_auc_by_year(spark, data_dir))
    assert {row[0]: row[1:] for row in estimates} == expected


def test_binned_auc_is_exact_when_scores_share_one_bin(table):
    rows = [("crowded", n * 1e-6, int(n >= 50)) for n in range(100)]
    rows += [
        ("tied", p, label) for p, label in [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    ]
    rows += [("alone", 0.5, 1)]
    result_df = binned_auc(
        table(rows, f"name string, {PROB} double, {LABEL} int"), ["name"]
    )
    assert_rows(
        result_df,
        [("crowded", 50, 50, 1.0), ("tied", 2, 2, 0.875), ("alone", 1, 0, None)],
    )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_magnitude_quantiles_have_bounded_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    grouped_sql = f"SELECT {sql.STATE}, year(event_time), list(mag) FROM ({sql.quakes()}) GROUP BY ALL"
    groups = {
        (state, year): sorted(mags)
        for state, year, mags in sql_rows(data_dir, grouped_sql)
    }
    estimates = collect_rows(feeds.approx_magnitude_quantiles(spark, data_dir))
    assert_rows(
        [row[:3] for row in estimates], [(*key, len(v)) for key, v in groups.items()]
    )
    for state, year, size, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                n for n, mag in enumerate(groups[state, year], start=1) if mag == value
            ]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.002 * size + 1
            )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_search_reach_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_sql = f"""
    WITH {sql.VALIDATED_REQUESTS_CTE}
    SELECT {sql.STATE}, date_trunc('week', requested_at)::DATE, count(*),
           count(DISTINCT visitor_id), count(DISTINCT rowkey)
    FROM valid
    GROUP BY ALL
    """
    estimates = collect_rows(searches.approx_search_reach(spark, data_dir))
    assert {row[:3]: row[3:] for row in estimates} == {
        row[:3]: pytest.approx(row[3:], rel=0.05)
        for row in sql_rows(data_dir, exact_sql)
    }


def test_find_hot_keys_detects_key_at_threshold_despite_long_tail(spark):
    key = F.when(F.col("id") < 1000, "hot").when(F.col("id") % 201 == 0, "warm")
    valid_df = spark.range(200_000).select(
        key.otherwise(F.col("id").cast("string")).alias("rowkey")
    )
    assert_rows(demand.find_hot_keys(valid_df), [("hot", 1000)])
