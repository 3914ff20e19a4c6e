"""Queries that train and interpret the risk model and evaluate challenger models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.models import risk
from tremorcast.models.coding import (
    Grain,
    build_frequency_index,
    encode_sparse_features,
)
from tremorcast.models.counts import forecast_counts
from tremorcast.models.selection import backtest
from tremorcast.models.trends import fit_area_trends
from tremorcast.models.uncertainty import forecast_with_std_errors
from tremorcast.plans import experiments, training
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import KEY
from tremorcast.sources.catalog import Workspace
from tremorcast.sources.dataset import read_table
from tremorcast.sources.scratch import fresh_folder

# Inclusive training cutoff for queries that evaluate a model on later months.
LAST_TRAINING_YEAR = 2022


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch pipeline and return each past and future month's probability and split."""
    workspace = Workspace.scratch(spark)
    scored_df, _ = training.run_batch(
        spark,
        history_table=inputs.register_history_table(workspace, folder),
        scored_table=workspace.table("scored"),
        model_folder=workspace.path("model"),
    )
    return scored_df


def train_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the history, save the model, and return all predictions with the test AUC."""
    result = training.train_and_save(
        read_table(spark, folder, "area_months"), fresh_folder(spark)
    )
    return result.predictions().withColumn(
        "test_auc", F.lit(result.test_auc).cast("double")
    )


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model trained through 2022, then reload it to score all later months."""
    workspace = Workspace.scratch(spark)
    model_folder = workspace.path("model")
    scored_table = workspace.table("scored")
    risk.fit(_load_training_history(spark, folder)).save(model_folder)
    history_df = read_table(spark, folder, "area_months")
    training.score_later_months(
        history_df, model_folder, scored_table, LAST_TRAINING_YEAR
    )
    return spark.table(scored_table)


def area_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index areas by descending frequency, for encoding one effect per area."""
    index_df = build_frequency_index(inputs.clean(spark, folder), Grain.AREA)
    return index_df.withColumnsRenamed({"level": "area", "level_index": "area_index"})


AREA_FREQUENCY_INDEX_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT area, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, area) - 1 AS area_index,
       area_index = count(*) OVER () - 1 AS is_baseline
FROM clean
GROUP BY area
"""


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode area-months as sparse feature vectors using the state index fitted through 2022."""
    index_df = build_frequency_index(_load_training_history(spark, folder), Grain.STATE)
    area_months_df = inputs.clean(spark, folder).select(*KEY).distinct()
    features_df = encode_sparse_features(area_months_df, index_df, Grain.STATE)
    return features_df.withColumnRenamed("level_index", "state_index")


FEATURE_VECTORS_SQL = f"""
WITH {sql.CLEAN_CTE},
coding AS (
    SELECT {sql.STATE} AS state, count(*) OVER () AS k,
           row_number() OVER (ORDER BY count(*) DESC, state) - 1 AS state_index
    FROM clean
    WHERE year <= 2022
    GROUP BY state
),
dense AS (
    SELECT area, year, month, state_index::INTEGER AS state_index,
           [(slot = state_index)::DOUBLE FOR slot IN range(k - 1)] || [month, year] AS vector
    FROM (SELECT DISTINCT area, year, month FROM clean) JOIN coding ON state = {sql.STATE}
)
SELECT * EXCLUDE (vector), len(vector)::INTEGER AS vector_size,
       [slot::INTEGER FOR slot IN range(len(vector)) IF vector[slot + 1] <> 0] AS slots,
       [value FOR value IN vector IF value <> 0] AS slot_values
FROM dense
"""


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the risk model on the full history and return its state and trend coefficients."""
    return risk.fit(inputs.clean(spark, folder)).terms()


def per_area_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a separate trend model per area to show where risk is rising or falling."""
    return fit_area_trends(inputs.clean(spark, folder))


def area_effect_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next year using a model with one effect per area instead of per state."""
    history_df = inputs.clean(spark, folder)
    return experiments.forecast_next_year(history_df, fresh_folder(spark), Grain.AREA)


def export_portable_model(spark: SparkSession, folder: str) -> DataFrame:
    """Export the saved area model as a standard MLlib pipeline and return a score comparison."""
    history_df = inputs.clean(spark, folder)
    return experiments.export_and_verify(
        history_df, fresh_folder(spark), fresh_folder(spark)
    )


def forecast_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each state's risk through 2040 with leave-one-year-out standard errors."""
    return forecast_with_std_errors(inputs.clean(spark, folder))


def tune_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Tune regularisation with five-fold cross-validation over years and save the best model."""
    return experiments.tune_and_save(
        read_table(spark, folder, "area_months"), fresh_folder(spark)
    )


def rolling_origin_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the model on each of the last five years, training only on earlier years."""
    return backtest(inputs.clean(spark, folder))


def activity_aware_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a challenger using seasonality and past area activity with a state-rate baseline."""
    history_df = read_table(spark, folder, "area_months")
    scored_df, _ = experiments.train_and_evaluate_challenger(
        history_df, fresh_folder(spark), LAST_TRAINING_YEAR
    )
    return scored_df


def quake_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each area's expected quake count for every month of the next year."""
    return forecast_counts(inputs.panel(spark, folder))


def _load_training_history(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.clean(spark, folder).filter(F.col("year") <= LAST_TRAINING_YEAR)
