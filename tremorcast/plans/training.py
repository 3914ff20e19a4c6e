"""Training and batch scoring for the risk model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.models.coding import Grain, total_row_count, count_labels
from tremorcast.models.risk import FitSettings, RiskModel, fit_from_counts
from tremorcast.models.selection import held_out_auc
from tremorcast.operators.history import (
    SEED,
    TRAIN_FRACTION,
    clean_history,
    build_future_grid,
    build_grid_after_year,
    is_clean,
    with_split,
)
from tremorcast.operators.ranking import DEFAULT_CUTOFF
from tremorcast.operators.rows import PREVIEW_ROWS
from tremorcast.schema import HORIZON, KEY, LABEL, MEASURES, PROB
from tremorcast.sources.catalog import replace_table
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

log = logging.getLogger(__name__)

# Cap rows per file to preserve read parallelism: Spark partitions scans by bytes and files, and
# placeholder months compress to almost nothing.
_SCORED_ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the train/test split and model fitting."""

    train_share: float = TRAIN_FRACTION
    seed: int = SEED
    split_method: str = "hash"
    grain: Grain = Grain.STATE
    fit: FitSettings = FitSettings()


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, the `history` with its `split` column, and test set metrics."""

    model: RiskModel
    history: DataFrame
    test_tallies: DataFrame
    test_rows: int
    test_auc: float | None

    def predictions(self, threshold: float = DEFAULT_CUTOFF) -> DataFrame:
        """Return the label, probability and predicted class for each history row."""
        prediction = (F.col(PROB) > threshold).cast("int").alias("prediction")
        return self.model.score(self.history).select(
            *KEY, LABEL, "split", PROB, prediction
        )


@dataclass(frozen=True)
class RunReport:
    """Metrics for one batch run. The year range covers the history before cleaning."""

    history_schema: str
    first_year: int | None
    last_year: int | None
    history_rows: int
    future_rows: int
    total_rows: int
    train_rows: int
    test_rows: int
    unscored_rows: int
    test_auc: float | None


def train(
    cleaned: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> TrainingResult:
    """Split the history, fit on the training set and evaluate on the test set in a single scan."""
    history = with_split(
        cleaned, settings.train_share, settings.seed, settings.split_method
    )
    is_test = F.col("split") == "test"
    label_counts, test_rows = checkpoint_with_aggregates(
        count_labels(history, settings.grain, by=["split"]),
        F.zeroifnull(F.sum(F.when(is_test, total_row_count()))),
    )
    test_counts = label_counts.filter(is_test)
    model = fit_from_counts(label_counts.filter(~is_test), settings.grain, settings.fit)
    result = TrainingResult(
        model, history, test_counts, test_rows, held_out_auc(model, test_counts)
    )
    log.info(
        "trained on %d rows; AUC %s on %d test rows",
        model.rows,
        result.test_auc,
        test_rows,
    )
    return result


def train_and_save(
    history: DataFrame,
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingResult:
    """Clean the history, train, log some test predictions and replace the folder's model."""
    result = train(clean_history(history), settings)
    for row in result.predictions().filter(F.col("split") == "test").take(PREVIEW_ROWS):
        log.info("test prediction: %s", row.asDict())
    result.model.save(model_folder)
    return result


def run_batch(
    spark: SparkSession,
    history_table: str,
    scored_table: str,
    model_folder: str,
    horizon: int = HORIZON,
    settings: TrainingSettings = TrainingSettings(),
) -> tuple[DataFrame, RunReport]:
    """Train on a history table, save the model and score every month through `horizon`.

    Returns every month with its `split` (`train`, `test` or `future`), and the run's metrics.
    Months in states with no training rows get a null probability and are excluded from the
    scored table.
    """
    history = spark.table(history_table)
    year_ranges = history.groupBy("area").agg(
        F.min("year").alias("first"),
        F.max("year").alias("last"),
        F.max(F.when(is_clean(), F.col("year"))).alias("last_clean"),
    )
    year_ranges, first_year, last_year, last_clean_year, num_clean_areas = (
        checkpoint_with_aggregates(
            year_ranges,
            F.min("first"),
            F.max("last"),
            F.max("last_clean"),
            F.count("last_clean"),
        )
    )
    result = train(clean_history(history), settings)
    result.model.save(model_folder)

    future = build_grid_after_year(
        year_ranges.filter(F.isnotnull("last_clean")), last_clean_year, horizon
    )
    future = future.withColumn("split", F.lit("future"))
    scored = result.model.score(result.history.unionByName(future))
    scored_rows = write_scored(scored.select(*KEY, *MEASURES), scored_table).count()

    history_rows = result.model.rows + result.test_rows
    future_rows = (
        num_clean_areas * max(horizon - last_clean_year, 0) * 12
        if num_clean_areas
        else 0
    )
    report = RunReport(
        history_schema=history.schema.toDDL(),
        first_year=first_year,
        last_year=last_year,
        history_rows=history_rows,
        future_rows=future_rows,
        total_rows=history_rows + future_rows,
        train_rows=result.model.rows,
        test_rows=result.test_rows,
        unscored_rows=history_rows + future_rows - scored_rows,
        test_auc=result.test_auc,
    )
    log.info("%s", report)
    return scored.select(*KEY, *MEASURES, "split"), report


def score_later_months(
    history: DataFrame,
    model_folder: str,
    scored_table: str,
    after_year: int,
    horizon: int = HORIZON,
) -> int:
    """Score the observed months after `after_year`, and the future grid, with the saved model.

    Returns the number of months dropped because their state was not in the training data.
    """
    cleaned = clean_history(history)
    observed = checkpoint(
        cleaned.filter(F.col("year") > after_year).select(*KEY).distinct()
    )
    months = observed.withColumn("is_future", F.lit(False)).unionByName(
        build_future_grid(cleaned, horizon).select(*KEY, F.lit(True).alias("is_future"))
    )
    model = RiskModel.load(history.sparkSession, model_folder)
    num_dropped = (
        months.count() - write_scored(model.score(months), scored_table).count()
    )
    log.info(
        "%s omits %d months of states that the model never saw",
        scored_table,
        num_dropped,
    )
    return num_dropped


def write_scored(scored: DataFrame, table: str) -> DataFrame:
    """Overwrite a table with the rows that have a non-null probability, and return it."""
    replace_table(
        scored.filter(F.isnotnull(PROB)), table, rows_per_file=_SCORED_ROWS_PER_FILE
    )
    return scored.sparkSession.table(table)
