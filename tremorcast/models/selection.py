"""Out-of-sample evaluation of the risk model.

The history is scanned once. All training and evaluation then run on its aggregated label counts,
and the models in one comparison are fitted in the same passes over the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.probability import surprise
from tremorcast.models.coding import total_row_count, count_labels, to_weighted_examples
from tremorcast.models.risk import FitSettings, RiskModel, fit_models
from tremorcast.operators.ranking import area_under_roc, merge_label_counts
from tremorcast.schema import PROB
from tremorcast.sources.local import create_local_dataframe
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

_FOLD_RESULTS_SCHEMA = (
    "penalty double, fold int, test_rows bigint, log_loss double, chosen boolean"
)
_YEAR_RESULTS_SCHEMA = (
    "test_year int, train_rows bigint, test_rows bigint, skipped_rows bigint, "
    "auc double, brier double"
)


def held_out_auc(model: RiskModel, label_counts: DataFrame) -> float | None:
    """Return the exact ROC AUC over the scorable rows, or None if either class is missing."""
    scored, positives, negatives = checkpoint_with_aggregates(
        model.score_levels(label_counts).filter(F.isnotnull(PROB)),
        F.sum("positives"),
        F.sum("negatives"),
    )
    if not (positives and negatives):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=PROB, weightCol="weight", numBins=0
    )
    return evaluator.evaluate(to_weighted_examples(scored))


def cross_validate(
    history: DataFrame,
    penalties: Sequence[float],
    num_folds: int = 5,
    settings: FitSettings = FitSettings(),
) -> tuple[DataFrame, RiskModel]:
    """Select the penalty with the lowest mean log loss, using folds grouped by year.

    Returns the log loss per penalty and fold, and the model refitted on all rows with the best
    penalty. Ties go to the larger penalty.
    """
    # Each penalty gets an extra fold with no held-out rows, so its full refit shares the same passes.
    trials = list(product(penalties, range(num_folds + 1)))
    label_counts = checkpoint(count_labels(history)).withColumn(
        "fit", F.explode(F.lit(list(range(len(trials)))))
    )
    is_held_out = F.pmod("year", F.lit(num_folds)) == F.col("fit") % (num_folds + 1)
    models = fit_models(
        label_counts.filter(~is_held_out),
        [replace(settings, penalty=penalty) for penalty, _ in trials],
    )
    fold_metrics = (
        models.score(label_counts.filter(is_held_out))
        .groupBy("fit")
        .agg(_scored_row_count(), F.when(F.first("learned"), _mean_error(surprise)))
    )
    results = [
        (*trials[fit_id], test_rows, loss)
        for fit_id, test_rows, loss in sorted(fold_metrics.collect())
    ]

    def selection_key(penalty: float) -> tuple[float, float]:
        losses = [
            loss
            for candidate, _, _, loss in results
            if candidate == penalty and loss is not None
        ]
        return fmean(losses) if losses else float("inf"), -penalty

    best_penalty = min(penalties, key=selection_key)
    rows = [(*result, result[0] == best_penalty) for result in results]
    best_model = models.model(trials.index((best_penalty, num_folds)))
    return (
        create_local_dataframe(history.sparkSession, rows, _FOLD_RESULTS_SCHEMA),
        best_model,
    )


def backtest(
    history: DataFrame, num_years: int = 5, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Evaluate on each of the latest `num_years` years, training on all earlier years."""
    label_counts = checkpoint(count_labels(history))
    latest_years = (
        label_counts.select("year").distinct().orderBy(F.desc("year")).take(num_years)
    )
    if not latest_years:
        return create_local_dataframe(history.sparkSession, [], _YEAR_RESULTS_SCHEMA)

    fit_columns = F.posexplode(F.lit([row.year for row in latest_years])).alias(
        "fit", "test_year"
    )
    label_counts = label_counts.select("*", fit_columns)
    test_year = F.col("test_year")
    models = fit_models(
        label_counts.filter(F.col("year") < test_year), [settings] * len(latest_years)
    )
    predictions = checkpoint(
        models.score(label_counts.filter(F.col("year") == test_year))
    )
    valid_predictions = predictions.filter(F.col("learned") & F.isnotnull(PROB))
    auc_by_year = area_under_roc(
        merge_label_counts(valid_predictions, ["year"]), ["year"]
    )
    metrics_by_year = predictions.groupBy("year", "train_rows", "learned").agg(
        _scored_row_count().alias("test_rows"),
        (F.sum(total_row_count()) - _scored_row_count()).alias("skipped_rows"),
        F.when(F.col("learned"), _mean_error(lambda prob: (1 - prob) ** 2)).alias(
            "brier"
        ),
    )
    return metrics_by_year.join(auc_by_year, "year", "left").select(
        F.col("year").alias("test_year"),
        "train_rows",
        "test_rows",
        "skipped_rows",
        "auc",
        "brier",
    )


def _scored_row_count() -> Column:
    return F.zeroifnull(F.sum(F.when(F.isnotnull(PROB), total_row_count())))


def _mean_error(loss_fn: Callable[[Column], Column]) -> Column:
    """Average `loss_fn`, applied to the predicted probability of the true class, over scored rows."""
    total_loss = F.col("positives") * loss_fn(F.col(PROB)) + F.col(
        "negatives"
    ) * loss_fn(1 - F.col(PROB))
    return F.try_divide(F.sum(total_loss), _scored_row_count())
