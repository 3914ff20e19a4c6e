"""Tests that compare the models with brute-force reference implementations."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import ReferenceRiskModel, state
from tests.helpers import assert_rows, collect_rows, sql_rows
from tremorcast.functions.probability import positive_probability
from tremorcast.models import risk
from tremorcast.models.blocks import bounded_iterations
from tremorcast.models.challenger import Challenger, with_history_features
from tremorcast.models.coding import (
    Grain,
    build_encoding_stages,
    build_frequency_index,
    encode_sparse_features,
    count_labels,
)
from tremorcast.models.counts import forecast_counts
from tremorcast.models.portable import to_pipeline_model, export
from tremorcast.models.risk import FitSettings, RiskModel
from tremorcast.models.selection import backtest, cross_validate, held_out_auc
from tremorcast.models.trends import fit_area_trends
from tremorcast.models.uncertainty import forecast_with_std_errors
from tremorcast.plans.experiments import train_and_evaluate_challenger
from tremorcast.queries import evaluation, inputs, modelling
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import KEY, LABEL, PANEL, PROB
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.dataset import read_table


@pytest.fixture
def history(table):
    """Return a factory for clean history DataFrames from `(area, year, month, label)` rows."""
    return lambda rows: table([(*row[:3], 1, 3.0, row[3]) for row in rows], PANEL)


def make_synthetic_rows():
    """Generate 20 years of monthly rows with positive rates of 90% (CA), 50% (NV) and 10% (WA)."""
    return [
        (area, year, month, int((year * 12 + month) % 10 < positives_per_ten))
        for area, positives_per_ten in {"CA": 9, "NV": 5, "WA": 1}.items()
        for year in range(2000, 2020)
        for month in range(1, 13)
    ]


def load_labelled_rows(data_dir, level=state):
    rows = sql_rows(
        data_dir, f"WITH {sql.CLEAN_CTE} SELECT area, year, month, {LABEL} FROM clean"
    )
    return [(level(area), *rest) for area, *rest in rows]


def assert_optimal(model, df, train_rows):
    scored_rows = collect_rows(model.score(df).select(*KEY, PROB))
    expected = ReferenceRiskModel(train_rows).predict(scored_rows)
    assert [row[-1] for row in scored_rows] == pytest.approx(expected, abs=1e-4)


def test_fit_reaches_optimum_with_heavily_duplicated_row(history):
    rows = (
        make_synthetic_rows()
        + [("NV", 2001, 123, 1)] * 2000
        + [("", 2005, 0, 2), ("VT", 1, 1, 1)]
    )
    assert_optimal(risk.fit(history(rows)), history(rows), rows)


def test_fit_handles_single_state_and_constant_year(history):
    rows = [("CA", 2020, month, int(month > 8)) for month in range(1, 13)]
    model = risk.fit(history(rows))
    assert_optimal(model, history(rows), rows)
    assert ("year", 0.0, 0.0) in collect_rows(model.terms())


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_fit_predicts_that_class_and_has_no_terms(history, label):
    df = history([("CA", 2020, 1, label), ("NV", 2021, 2, label)])
    model = risk.fit(df)
    assert collect_rows(model.score(df).select(PROB)) == [(label,), (label,)]
    assert model.terms().isEmpty()
    assert held_out_auc(model, count_labels(df)) is None


def test_fit_and_auc_match_mllib_on_raw_rows(history):
    df = history(make_synthetic_rows())
    stages = [
        StringIndexer(inputCol="area", outputCol="code"),
        OneHotEncoder(inputCol="code", outputCol="indicators"),
        VectorAssembler(
            inputCols=["indicators", "month", "year"], outputCol="features"
        ),
        LogisticRegression(labelCol=LABEL, regParam=0.01, tol=1e-12),
    ]
    mllib_model = Pipeline(stages=stages).fit(df)
    model = risk.fit(df)
    assert model.intercept == pytest.approx(mllib_model.stages[-1].intercept, abs=1e-3)
    assert to_pipeline_model(model).stages[-1].coefficients.toArray() == pytest.approx(
        mllib_model.stages[-1].coefficients.toArray(), abs=1e-5
    )
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, numBins=0)
    auc = held_out_auc(model, count_labels(df))
    assert auc == pytest.approx(evaluator.evaluate(mllib_model.transform(df)), abs=1e-4)
    assert auc > 0.75


def test_save_overwrites_previous_model_and_preserves_scores(spark, history, tmp_path):
    df = history([*make_synthetic_rows(), ("VT", 2020, 1, 1)])
    risk.fit(df.filter("area = 'WA'")).save(tmp_path)
    model = risk.fit(df.filter("area != 'VT'"))
    model.save(tmp_path)
    reloaded_scores = collect_rows(RiskModel.load(spark, tmp_path).score(df))
    assert reloaded_scores == collect_rows(model.score(df))
    assert [row[0] for row in reloaded_scores if row[-1] is None] == ["VT"]


def test_export_of_loaded_model_overwrites_previous_and_preserves_scores(
    spark, history, tmp_path
):
    df = history([*make_synthetic_rows(), ("CA-7", 2001, 2, 1), ("", 2001, 2, 0)])
    export(risk.fit(df.filter("area = 'WA'")), tmp_path / "export")
    model = risk.fit(df)
    model.save(tmp_path / "model")
    path = export(RiskModel.load(spark, tmp_path / "model"), tmp_path / "export")

    assert path == CommitFolder(spark, tmp_path / "export").current()
    exported_model = PipelineModel.load(path)
    assert all(
        type(stage).__module__.startswith("pyspark.ml")
        for stage in exported_model.stages
    )
    predictions_df = exported_model.transform(df.select(*KEY))
    assert_rows(
        predictions_df.select(*KEY, positive_probability(F.col("probability"))),
        model.score(df.select(*KEY)),
    )


def test_portable_area_model_matches_reference(spark, odd_data):
    rows = load_labelled_rows(odd_data, level=str)
    result = collect_rows(modelling.export_portable_model(spark, odd_data))
    assert_rows([row[:3] for row in result], {row[:3] for row in rows})
    fitted_probs, exported_probs, margins, predictions = np.array(
        [row[3:] for row in result]
    ).T
    assert fitted_probs == pytest.approx(
        ReferenceRiskModel(rows).predict(result), abs=1e-6
    )
    assert exported_probs == pytest.approx(fitted_probs, abs=1e-10)
    assert brute_force.sigmoid(margins) == pytest.approx(fitted_probs)
    assert list(predictions) == list(exported_probs > 0.5)


def test_fit_reports_non_convergence_at_max_iterations(history, caplog):
    risk.fit(history(make_synthetic_rows()))
    assert "not converged" not in caplog.text
    risk.fit(history(make_synthetic_rows()), settings=FitSettings(max_iterations=1))
    assert "not converged after 1 iterations" in caplog.text
    with pytest.raises(ArithmeticError, match="not converged"):
        list(bounded_iterations(3))


def test_standard_errors_match_leave_one_year_out_jackknife(history):
    rows = [row for row in make_synthetic_rows() if row[1] > 2015]
    rows += [("VT", 2017, 1, 1), ("VT", 2017, 2, 0)]
    refits = [
        ReferenceRiskModel([row for row in rows if row[1] != year])
        for year in range(2016, 2020)
    ]
    full_model = ReferenceRiskModel(rows)
    expected = []
    for key in product(full_model.levels, (2020, 2021), range(1, 13)):
        probs = np.array(
            [refit.predict([key])[0] for refit in refits if key[0] in refit.levels]
        )
        std_error = np.sqrt((len(probs) - 1) * probs.var())
        expected.append((*key, full_model.predict([key])[0], len(probs), std_error))

    result = sorted(collect_rows(forecast_with_std_errors(history(rows), horizon=2021)))
    assert result == [pytest.approx(row, abs=1e-6) for row in sorted(expected)]


def test_single_class_refits_are_excluded_from_standard_errors(history):
    rows = [("CA", 2019, 1, 0), ("CA", 2020, 1, 0), ("CA", 2020, 2, 1)]
    result_df = forecast_with_std_errors(history(rows), horizon=2021)
    assert_rows(result_df.select("refits", "std_error"), [(1, None)] * 12)
    assert forecast_with_std_errors(history(rows[:2])).isEmpty()


def test_sparse_features_match_pipeline_vectors(history):
    index_df = build_frequency_index(
        history([(area, 2022, 3, 0) for area in "bbca"]), Grain.STATE
    )
    assert_rows(index_df, [("b", 2, 0, False), ("a", 1, 1, False), ("c", 1, 2, True)])

    months_df = history(
        [("a", 2022, 3, 0), ("b", 2022, 0, 0), ("c", 0, 5, 0), ("z", 2022, 1, 0)]
    )
    encoded_df = (
        Pipeline(stages=build_encoding_stages("bac"))
        .fit(months_df)
        .transform(months_df)
    )
    dense_vectors = {
        row.area: row.features.toArray().tolist() for row in encoded_df.collect()
    }
    assert dense_vectors == {
        "a": [0, 1, 3, 2022],
        "b": [1, 0, 0, 2022],
        "c": [0, 0, 5, 0],
    }
    assert dense_vectors == {
        row.area: [
            dict(zip(row.slots, row.slot_values)).get(n, 0)
            for n in range(row.vector_size)
        ]
        for row in encode_sparse_features(months_df, index_df, Grain.STATE).collect()
    }


def test_reported_coefficients_minimise_objective(spark, odd_data):
    reference = ReferenceRiskModel(load_labelled_rows(odd_data))
    terms = {
        row.term: row for row in modelling.model_coefficients(spark, odd_data).collect()
    }
    intercept = terms.pop("intercept")
    feature_names = [
        *(f"state={level}" for level in reference.levels[:-1]),
        "month",
        "year",
    ]
    assert sorted(terms) == sorted(feature_names) and intercept.feature_sd is None
    std_devs = [terms[name].feature_sd for name in feature_names]
    assert std_devs == pytest.approx(reference.features.std(axis=0, ddof=1))

    weights = np.array([terms[name].weight for name in feature_names])
    actual_loss = brute_force.objective(
        reference.features, reference.labels, intercept.weight, weights
    )
    optimal_loss = brute_force.objective(
        reference.features, reference.labels, reference.intercept, reference.weights
    )
    assert actual_loss == pytest.approx(optimal_loss, abs=1e-8)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_area_effect_model_forecasts_next_year(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = load_labelled_rows(data_dir, level=str)
    forecast = collect_rows(modelling.area_effect_model(spark, data_dir))
    areas = {row[0] for row in rows}
    assert_rows(
        [row[:3] for row in forecast],
        [(a, 2025, m) for a in areas for m in range(1, 13)],
    )
    reference = ReferenceRiskModel(rows)
    assert [row[3] for row in forecast] == pytest.approx(
        reference.predict(forecast), abs=1e-4
    )


def test_high_cardinality_area_effects_are_optimal_and_saved(
    spark, large_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(modelling, "fresh_folder", lambda _: tmp_path)
    forecast_df = modelling.area_effect_model(spark, large_data)
    saved_model = RiskModel.load(spark, tmp_path)
    assert saved_model.levels > 900
    assert_rows(saved_model.score(forecast_df.select(*KEY)), forecast_df)

    # The objective is strictly convex, so a zero gradient implies the global optimum.
    areas, years, months, labels = zip(*load_labelled_rows(large_data, level=str))
    levels, level_indices, level_counts = np.unique(
        areas, return_inverse=True, return_counts=True
    )
    effect_by_level = dict(collect_rows(saved_model.effects.select("level", "effect")))
    effects = np.array([effect_by_level[level] for level in levels])
    numeric_features = np.array([months, years]).T
    margins = (
        saved_model.intercept
        + effects[level_indices]
        + numeric_features @ saved_model.weights
    )
    residuals = (brute_force.sigmoid(margins) - np.equal(labels, 1)) / len(labels)
    variances = (
        level_counts * (len(labels) - level_counts) / len(labels) / (len(labels) - 1)
    )
    effect_gradient = np.bincount(level_indices, residuals) + 0.01 * variances * effects
    weight_gradient = (
        residuals @ numeric_features
        + 0.01 * numeric_features.var(axis=0, ddof=1) * saved_model.weights
    )
    base_level_index = np.flatnonzero(level_counts == level_counts.min())[-1]
    assert effects[base_level_index] == 0
    assert (
        np.abs(
            [
                residuals.sum(),
                *weight_gradient,
                *np.delete(effect_gradient, base_level_index),
            ]
        ).max()
        < 1e-8
    )


def test_every_area_trend_is_optimal(spark, odd_data, history):
    edge_cases = [("split", 2000 + n, 1, int(n > 5)) for n in range(9)]
    edge_cases += [("flat", 2020, 3, 0), ("flat", 2020, 3, 1), ("single", 2020, 1, 1)]
    edge_cases += [("rare", 2000 + n % 20, n % 12, 0) for n in range(5000)] + [
        ("rare", 1, 123, 1)
    ]
    rows = load_labelled_rows(odd_data, level=str) + edge_cases
    rows_by_area = defaultdict(list)
    for area, year, month, label in rows:
        rows_by_area[area].append((month, year, label == 1))

    trends = collect_rows(fit_area_trends(history(rows)))
    assert sorted(trend[0] for trend in trends) == sorted(rows_by_area)
    for area, row_count, positive_count, intercept, *weights in trends:
        area_rows = np.array(rows_by_area[area], dtype=float)
        features = area_rows[:, :2]
        labels = area_rows[:, 2]
        assert (row_count, positive_count) == (len(labels), labels.sum())
        if positive_count in (0, row_count):
            assert [intercept, *weights] == [None] * 3
            continue
        best_intercept, best_weights = brute_force.logistic_optimum(features, labels)
        assert [intercept, *weights] == pytest.approx(
            [best_intercept, *best_weights], abs=1e-5
        )


def test_area_trends_handle_more_areas_than_block_size(spark):
    df = spark.range(2500 * 4).selectExpr(
        "string(id div 4) AS area",
        "2020 AS year",
        "int(id % 4) AS month",
        f"id % 2 AS {LABEL}",
    )
    trend_stats = (
        fit_area_trends(df.coalesce(1))
        .agg(F.count("*"), F.stddev("month_weight"))
        .first()
    )
    assert tuple(trend_stats) == (2500, pytest.approx(0, abs=1e-9))


def test_cross_validation_saves_model_refitted_with_best_penalty(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(modelling, "fresh_folder", lambda _: tmp_path)
    rows = load_labelled_rows(odd_data)
    trials_df = modelling.tune_penalty(spark, odd_data)
    best_model = RiskModel.load(spark, tmp_path)
    losses = defaultdict(list)
    for trial in trials_df.collect():
        reference = ReferenceRiskModel(
            [row for row in rows if row[1] % 5 != trial.fold], trial.penalty
        )
        test_rows = [
            row
            for row in rows
            if row[1] % 5 == trial.fold and row[0] in reference.levels
        ]
        probs = reference.predict(test_rows)
        is_positive = [row[3] == 1 for row in test_rows]
        expected = -np.log(np.where(is_positive, probs, 1 - probs)).mean()
        assert (trial.test_rows, trial.log_loss) == (
            len(test_rows),
            pytest.approx(expected, abs=1e-4),
        )
        losses[trial.penalty].append(trial.log_loss)

    best_penalty = min(losses, key=lambda penalty: np.mean(losses[penalty]))
    assert_rows(
        trials_df.filter("chosen").select("penalty", "fold"),
        [(best_penalty, n) for n in range(5)],
    )
    assert best_model.weights == pytest.approx(
        ReferenceRiskModel(rows, best_penalty).weights[-2:], abs=1e-5
    )


def test_cross_validation_picks_larger_penalty_when_folds_have_no_training_rows(
    history,
):
    trials_df, _ = cross_validate(
        history([("CA", 2020, 1, 0), ("CA", 2020, 2, 1)]), (0.01, 0.1)
    )
    assert_rows(trials_df, [(0.01, 0, 0, None, False), (0.1, 0, 0, None, True)])


def test_backtest_trains_on_earlier_years_only(spark, odd_data):
    rows = load_labelled_rows(odd_data)
    results = modelling.rolling_origin_backtest(spark, odd_data).collect()
    assert sorted(result.test_year for result in results) == [
        2020,
        2021,
        2022,
        2023,
        2024,
    ]
    for year, *metrics in results:
        train_rows, year_rows = [r for r in rows if r[1] < year], [
            r for r in rows if r[1] == year
        ]
        reference = ReferenceRiskModel(train_rows)
        test_rows = [row for row in year_rows if row[0] in reference.levels]
        probs = reference.predict(test_rows)
        is_positive = np.array([row[3] == 1 for row in test_rows])
        expected_counts = [
            len(train_rows),
            len(test_rows),
            len(year_rows) - len(test_rows),
        ]
        expected_scores = [
            brute_force.auc(probs, is_positive),
            np.mean((probs - is_positive) ** 2),
        ]
        assert metrics == pytest.approx(expected_counts + expected_scores, abs=1e-3)


def test_backtest_metrics_are_null_for_empty_or_single_class_training_data(history):
    result_df = backtest(
        history([("CA", 2019, 1, 0), ("CA", 2020, 1, 0), ("CA", 2020, 2, 1)])
    )
    assert_rows(result_df, [(2019, 0, 0, 1, None, None), (2020, 1, 2, 0, None, None)])


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_count_forecast_matches_dense_poisson_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_counts_sql = (
        "SELECT area, year, month, quake_count FROM panel WHERE quake_count >= 0"
    )
    expected = brute_force.poisson_forecast(
        sql_rows(data_dir, f"WITH {sql.PANEL_CTE} {valid_counts_sql}")
    )
    forecast = collect_rows(modelling.quake_count_forecast(spark, data_dir))
    assert {row[:3]: row[3] for row in forecast} == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "counts, expected",
    [
        pytest.param({(2019, 1): 2, (2020, 1): 6}, {1: 18}, id="growing"),
        pytest.param(
            {(2019, 1): 2, (2020, 1): 6, (2020, 2): 0}, {1: 18, 2: 0}, id="silent month"
        ),
        pytest.param({(2020, 1): 2, (2020, 2): 6}, {1: 2, 2: 6}, id="one year"),
        pytest.param(
            {(2019, 12): 2, (2020, 1): 6}, {1: 6, 12: 2}, id="month tells the year"
        ),
        pytest.param({(2019, 1): 0, (2020, 1): 6}, {1: 3}, id="unbounded growth"),
        pytest.param({(2019, 1): 6, (2020, 1): 0}, {1: 0}, id="died out"),
        pytest.param(
            {(1900, 1): 6, (1901, 1): 0, (2020, 1): 0}, {1: 0}, id="died out long ago"
        ),
        pytest.param({(2020, 1): 0}, {1: 0}, id="no quake at all"),
    ],
)
def test_count_forecast_handles_sparse_data(table, counts, expected):
    rows = [("CA", *year_month, count, 0.0, 0) for year_month, count in counts.items()]
    rows += [("NV", 2020, 1, 0, 0.0, 0), ("WA", 2030, 5, -1, 0.0, 0)]
    forecast = {
        row[:3]: row[3] for row in collect_rows(forecast_counts(table(rows, PANEL)))
    }
    expected_forecast = {
        ("CA", 2021, month): count for month, count in expected.items()
    }
    expected_forecast |= {("NV", 2021, month): 0 for month in expected}
    assert forecast == pytest.approx(expected_forecast, abs=1e-6)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_recalibration_matches_isotonic_regression(
    spark, request, as_on_a_cluster, data
):
    data_dir = request.getfixturevalue(data)
    ctes = f"WITH {sql.FORECAST_CTE}, {sql.PANEL_CTE}"
    calibration_sql = (
        f"SELECT p, {LABEL} = 1 FROM forecast JOIN panel USING (area, year, month)"
    )
    boundaries, calibrated_probs = brute_force.isotonic(
        sql_rows(data_dir, f"{ctes} {calibration_sql}")
    )
    expected = [
        (rowkey, p, float(np.interp(p, boundaries, calibrated_probs)))
        for rowkey, p in sql_rows(data_dir, f"{ctes} SELECT rowkey, p FROM forecast")
    ]
    assert_rows(evaluation.recalibrate_forecast(spark, data_dir), expected)


def test_challenger_outperforms_baseline_on_held_out_years(
    spark, medium_data, tmp_path
):
    scored_df, aucs = train_and_evaluate_challenger(
        read_table(spark, medium_data, "area_months"), tmp_path, 2022
    )
    scored_rows = np.array(collect_rows(scored_df.select(LABEL, "baseline_prob", PROB)))
    labels, baseline_probs, challenger_probs = scored_rows.T
    assert aucs == pytest.approx(
        {
            "baseline": brute_force.auc(baseline_probs, labels),
            "challenger": brute_force.auc(challenger_probs, labels),
        }
    )
    assert aucs["challenger"] > aucs["baseline"]
    assert np.mean((challenger_probs - labels) ** 2) < np.mean(
        (baseline_probs - labels) ** 2
    )


def test_baseline_uses_state_rate_and_falls_back_to_overall_rate(spark, odd_data):
    expected_sql = f"""
    WITH {sql.PANEL_CTE},
    known AS (SELECT *, CASE WHEN year <= 2022 THEN ({LABEL} = 1)::INTEGER END AS seen FROM panel)
    SELECT area, year, month, {LABEL},
           coalesce(avg(seen) OVER (PARTITION BY {sql.STATE}), avg(seen) OVER ())
    FROM known
    QUALIFY year > 2022
    """
    scored_df = modelling.activity_aware_model(spark, odd_data)
    assert_rows(scored_df.drop(PROB), sql_rows(odd_data, expected_sql))
    assert all(
        0 <= probability <= 1 for (probability,) in collect_rows(scored_df.select(PROB))
    )


def test_challenger_has_no_target_leakage(spark, small_data):
    panel_df = inputs.panel(spark, small_data)
    model = Challenger.fit(with_history_features(panel_df).filter("year <= 2022"))
    is_target_or_later = F.col("year") >= 2024
    perturbed_df = panel_df.withColumns(
        {
            name: F.when(is_target_or_later, 1).otherwise(F.col(name))
            for name in panel_df.columns[3:]
        }
    )

    def score_target_month(df):
        return model.score(
            with_history_features(df).filter("year = 2024 AND month = 1")
        ).select(*KEY, PROB)

    assert not score_target_month(panel_df).isEmpty()
    assert_rows(score_target_month(perturbed_df), score_target_month(panel_df))
