"""Evaluate the stored scores against their historical labels and subsequently observed months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.functions.keys import row_key
from tremorcast.models.calibration import recalibrate
from tremorcast.operators import ranking, verification
from tremorcast.operators.activity import compute_seasonal_rates
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import PROB
from tremorcast.sources.dataset import read_table

_LABELLED_CTE = f"""judged AS (
    SELECT {sql.STATE} AS state, pred_prob_ge_4 AS p, label_quake_ge_4 = 1 AS positive
    FROM scored_months
    WHERE year <= 2020 AND area IS NOT NULL AND positive IS NOT NULL AND {sql.is_probability()}
)"""
_PAIRED_CTE = f"""{sql.FORECAST_CTE}, {sql.PANEL_CTE},
paired AS (
    SELECT forecast.*, (label_quake_ge_4 = 1)::INTEGER AS outcome
    FROM forecast JOIN panel USING (area, year, month)
)"""


def stored_scores_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored scores, overall and per state."""
    return ranking.auc_by_state(_load_labelled_scores(spark, folder))


STORED_SCORES_AUC_SQL = f"""
WITH {_LABELLED_CTE},
ranked AS (
    SELECT *,
           rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS overall,
           rank() OVER (PARTITION BY state ORDER BY p)
               + (count(*) OVER (PARTITION BY state, p) - 1) / 2 AS in_state
    FROM judged
)
SELECT if(grouping(state) = 1, 'all', 'state') AS scope, coalesce(state, '') AS state,
       count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (if(scope = 'all', sum(overall) FILTER (positive), sum(in_state) FILTER (positive))
           - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY ROLLUP (state)
"""


def approx_auc_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ROC AUC per year to within 0.005."""
    return ranking.binned_auc(_load_labelled_scores(spark, folder), ["year"])


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute true positives, false positives and precision at every possible alert threshold."""
    return ranking.compute_roc_points(
        ranking.count_labels_by_score(_load_labelled_scores(spark, folder))
    )


ROC_CURVE_SQL = f"""
WITH {_LABELLED_CTE}
SELECT DISTINCT dense_rank() OVER falling AS ordinal, p AS threshold,
       count(*) FILTER (positive) OVER falling AS true_positives,
       count(*) FILTER (NOT positive) OVER falling AS false_positives,
       true_positives / nullif(count(*) FILTER (positive) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (NOT positive) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_rate
FROM judged
WINDOW falling AS (ORDER BY p DESC)
"""


def best_alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold with the highest F1 per state and compare it with the default of 0.5."""
    label_counts = ranking.count_labels_by_score(
        _load_labelled_scores(spark, folder), ["state"]
    )
    return ranking.find_best_cutoffs(label_counts, ["state"])


BEST_ALERT_THRESHOLD_SQL = f"""
WITH {_LABELLED_CTE},
candidates AS (
    SELECT state, p AS threshold,
           count(*) FILTER (positive) OVER falling AS true_positives,
           count(*) FILTER (NOT positive) OVER falling AS false_positives,
           count(*) FILTER (positive) OVER whole - true_positives AS false_negatives,
           2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1,
           2 * count(*) FILTER (positive AND p > 0.5) OVER whole / (
               count(*) FILTER (p > 0.5) OVER whole + count(*) FILTER (positive) OVER whole
           ) AS default_f1
    FROM judged
    WINDOW whole AS (PARTITION BY state), falling AS (PARTITION BY state ORDER BY p DESC)
)
SELECT * FROM candidates
WHERE true_positives + false_negatives > 0
QUALIFY row_number() OVER (PARTITION BY state ORDER BY f1 DESC, threshold DESC) = 1
"""


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored forecast's error metrics against later outcomes, per state and year."""
    return verification.compute_forecast_errors(_load_forecast_outcomes(spark, folder))


FORECAST_BACKTEST_SQL = f"""
WITH {_PAIRED_CTE}
SELECT {sql.STATE} AS state, year, count(*) AS pairs, sum(outcome)::BIGINT AS positives,
       avg(p) AS mean_prob, avg(pow(p - outcome, 2)) AS brier,
       avg(-ln(greatest(if(outcome = 1, p, 1 - p), 1e-15))) AS log_loss
FROM paired
GROUP BY ALL
"""


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-state Brier skill scores against seasonal base rates known at forecast time."""
    history = inputs.panel(spark, folder).filter(
        F.col("year") <= inputs.LAST_OBSERVED_YEAR
    )
    return verification.compute_brier_skill(
        _load_forecast_outcomes(spark, folder), compute_seasonal_rates(history)
    )


FORECAST_SKILL_SQL = f"""
WITH {_PAIRED_CTE},
rates AS (
    SELECT {sql.STATE} AS state, month, avg((label_quake_ge_4 = 1)::INTEGER) AS rate
    FROM panel
    WHERE year <= 2020
    GROUP BY ALL
)
SELECT state, count(*) AS pairs, avg(pow(p - outcome, 2)) AS brier,
       avg(pow(rate - outcome, 2)) AS baseline_brier,
       1 - brier / nullif(baseline_brier, 0) AS skill
FROM paired JOIN rates ON state = {sql.STATE} AND rates.month = paired.month
GROUP BY state
"""


def calibration_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast probabilities with observed positive rates by decile."""
    return verification.reliability_deciles(_load_forecast_outcomes(spark, folder))


CALIBRATION_DECILES_SQL = f"""
WITH {_PAIRED_CTE}
SELECT decile::INTEGER AS decile, count(*) AS pairs, sum(outcome)::BIGINT AS positives,
       min(p) AS min_prob, avg(p) AS mean_prob, max(p) AS max_prob, avg(outcome) AS observed_rate,
       avg(outcome) / nullif((SELECT avg(outcome) FROM paired), 0) AS lift
FROM (
    SELECT *, 10 * (row_number() OVER (ORDER BY p, rowkey) - 1) // count(*) OVER () + 1 AS decile
    FROM paired
)
GROUP BY decile
"""


def recalibrate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate the stored forecast on later outcomes, preserving its rank order."""
    forecast = inputs.forecast(spark, folder).select(row_key().alias("rowkey"), PROB)
    return recalibrate(forecast, _load_forecast_outcomes(spark, folder))


def _load_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    scored = read_table(spark, folder, "scored_months")
    return ranking.filter_labelled_scores(scored, inputs.LAST_OBSERVED_YEAR)


def _load_forecast_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return verification.with_outcomes(
        inputs.forecast(spark, folder), inputs.panel(spark, folder)
    )
