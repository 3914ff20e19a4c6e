"""Jobs that train, evaluate and save alternatives to the standard risk model."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.models import risk
from tremorcast.models.challenger import (
    BASELINE_PROB,
    Challenger,
    with_history_features,
)
from tremorcast.models.coding import Grain, count_labels
from tremorcast.models.portable import export
from tremorcast.models.selection import cross_validate
from tremorcast.operators.history import (
    clean_history,
    build_grid_after_year,
    build_history_panel,
)
from tremorcast.operators.ranking import (
    DEFAULT_CUTOFF,
    area_under_roc,
    count_labels_by_score,
)
from tremorcast.schema import KEY, LABEL, PROB
from tremorcast.sources.local import create_local_dataframe
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

log = logging.getLogger(__name__)

PENALTIES = (0.001, 0.01, 0.1)

_VERIFICATION_SCHEMA = (
    f"area string, year int, month int, fitted_prob double, {PROB} double, margin double, "
    "prediction int"
)


def forecast_next_year(
    cleaned_history: DataFrame, model_folder: str, grain: Grain
) -> DataFrame:
    """Fit on the full cleaned history, save the model and score the next year for every area."""
    label_counts, last_year = checkpoint_with_aggregates(
        count_labels(cleaned_history, grain), F.max("year")
    )
    model = risk.fit_from_counts(label_counts, grain)
    model.save(model_folder)
    if grain is Grain.AREA:
        areas = model.effects.select(F.col("level").alias("area"))
    else:
        areas = cleaned_history.select("area").distinct()
    return model.score(
        build_grid_after_year(areas, last_year, horizon=None).select(*KEY)
    )


def export_and_verify(
    cleaned_history: DataFrame, model_folder: str, export_folder: str
) -> DataFrame:
    """Fit and save a per-area model, export the saved model, and score using only the export.

    Returns each distinct month with its `fitted_prob` from before saving, and the exported model's
    probability, `margin` and `prediction`. Unless the data has both classes and at least two
    areas, nothing is exported and the result is empty.
    """
    spark = cleaned_history.sparkSession
    label_counts = checkpoint(count_labels(cleaned_history, Grain.AREA))
    model = risk.fit_from_counts(label_counts, Grain.AREA)
    if not model.saw_both_classes or model.levels < 2:
        return create_local_dataframe(spark, [], _VERIFICATION_SCHEMA)
    model.save(model_folder)
    exported_model = PipelineModel.load(
        export(risk.RiskModel.load(spark, model_folder), export_folder)
    )

    months = label_counts.select(F.col("level").alias("area"), "year", "month")
    probability = vector_to_array(F.col("probability"))[1]
    return exported_model.transform(
        model.score(months).withColumnRenamed(PROB, "fitted_prob")
    ).select(
        *KEY,
        "fitted_prob",
        probability.alias(PROB),
        vector_to_array(F.col("rawPrediction"))[1].alias("margin"),
        (probability > DEFAULT_CUTOFF).cast("int").alias("prediction"),
    )


def tune_and_save(
    history: DataFrame, model_folder: str, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Cross-validate the penalties, save the model refitted with the best and return the trials."""
    trials, model = cross_validate(clean_history(history), penalties)
    model.save(model_folder)
    return trials


def train_and_evaluate_challenger(
    history: DataFrame, model_folder: str, last_training_year: int
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train the challenger through `last_training_year`, save it and evaluate it on later months.

    Returns the test months with both probabilities, and the ROC AUC of the `baseline` and of the
    `challenger`. If there are no training rows, the probabilities are null.
    """
    features = checkpoint(with_history_features(build_history_panel(history)))
    is_training = F.col("year") <= last_training_year
    train_df = features.filter(is_training)
    test_df = features.filter(~is_training)
    if train_df.isEmpty():
        log.warning(
            "no months through %d to train the challenger on", last_training_year
        )
        null_prob = F.lit(None).cast("double")
        return (
            test_df.select(
                *KEY, LABEL, null_prob.alias(BASELINE_PROB), null_prob.alias(PROB)
            ),
            {},
        )

    Challenger.fit(train_df).save(model_folder)
    scored = checkpoint(
        Challenger.load(history.sparkSession, model_folder).score(test_df)
    )
    prob_by_model = F.create_map(
        F.lit("baseline"), BASELINE_PROB, F.lit("challenger"), PROB
    )
    label_counts = count_labels_by_score(
        scored.select(LABEL, F.explode(prob_by_model).alias("model", PROB)), ["model"]
    )
    auc_by_model = dict(
        area_under_roc(label_counts, ["model"]).select("model", "auc").collect()
    )
    log.info("AUC after %d: %s", last_training_year, auc_by_model)
    return scored, auc_by_model
