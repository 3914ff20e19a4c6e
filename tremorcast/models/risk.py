"""The risk model: a ridge logistic regression of the label on level, month and year.

It minimises the mean log loss plus `penalty / 2` times the squared L2 norm of the weights, each
scaled by its feature's standard deviation. The intercept is not penalised.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.functions.probability import sigmoid
from tremorcast.models.coding import NUMERIC_FEATURES, Grain, count_labels
from tremorcast.models.effects import EFFECTS_SCHEMA, fit_effects
from tremorcast.models.moments import Moments
from tremorcast.operators.joins import skew_join
from tremorcast.schema import PROB
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.local import create_local_dataframe
from tremorcast.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_SHARED_PARAMS_SCHEMA = (
    "grain string, levels bigint, rows bigint, intercept double, "
    "weights array<double>, deviations array<double>"
)


@dataclass(frozen=True)
class FitSettings:
    """The ridge penalty and iteration limit. Each iteration is one pass over the label counts."""

    penalty: float = 0.01
    max_iterations: int = 50

    def __post_init__(self):
        if not self.penalty > 0:
            raise ValueError(
                "without a positive penalty, a level with one class has no optimum"
            )


@dataclass(frozen=True)
class RiskModel:
    """A fitted model that scores rows by joining them to its per-level `effects` DataFrame.

    `weights` and `deviations` refer to month and year. If the training set had only one class,
    the intercept is infinite and every probability is 0 or 1.
    """

    grain: Grain
    levels: int
    rows: int
    intercept: float
    weights: list[float]
    deviations: list[float]
    effects: DataFrame

    @property
    def saw_both_classes(self) -> bool:
        """Whether the training set had both positive and negative labels."""
        return math.isfinite(self.intercept)

    def score(self, monthly_df: DataFrame) -> DataFrame:
        """Add the predicted probability to area-months, or null for levels not seen in training."""
        return self.score_levels(monthly_df.select("*", self.grain.level())).drop(
            "level"
        )

    def score_levels(self, df: DataFrame) -> DataFrame:
        """Like `score`, but for rows with a `level` instead of an area, such as label counts."""
        effects_df = self.effects.select("level", "effect")
        joined_df = skew_join(
            df, effects_df, ["level"], spread_by=df.columns, table_rows=self.levels
        )
        return joined_df.select(
            *df.columns, _predict_probability(self.intercept, self.weights)
        )

    def terms(self) -> DataFrame:
        """Return each `term` with its `feature_sd` and its `weight` on the unscaled feature."""
        shared_df = create_local_dataframe(
            self.effects.sparkSession,
            [
                ("intercept", None, self.intercept),
                *zip(NUMERIC_FEATURES, self.deviations, self.weights),
            ],
            "term string, feature_sd double, weight double",
        )
        if not self.saw_both_classes:
            return shared_df.limit(0)
        proportion = F.col("row_count") / self.rows
        indicators_df = self.effects.filter(~F.col("is_baseline")).select(
            F.concat(F.lit(f"{self.grain.value}="), "level").alias("term"),
            F.sqrt(proportion * (1 - proportion) * self.rows / (self.rows - 1)).alias(
                "feature_sd"
            ),
            F.col("effect").alias("weight"),
        )
        return shared_df.unionByName(indicators_df)

    def save(self, folder: str) -> None:
        """Replace the model in `folder`. An interrupted save leaves the previous one current."""
        CommitFolder(self.effects.sparkSession, folder).replace(self._write)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """Load the latest model saved in `folder`."""
        path = CommitFolder(spark, folder).current()
        grain, *shared = (
            spark.read.schema(_SHARED_PARAMS_SCHEMA).parquet(f"{path}/shared").first()
        )
        return cls(
            Grain(grain),
            *shared,
            spark.read.schema(EFFECTS_SCHEMA).parquet(f"{path}/effects"),
        )

    def _write(self, path: str) -> None:
        metadata = (self.grain.value, self.levels, self.rows)
        shared = (*metadata, self.intercept, self.weights, self.deviations)
        create_local_dataframe(
            self.effects.sparkSession, [shared], _SHARED_PARAMS_SCHEMA
        ).write.parquet(f"{path}/shared")
        self.effects.write.parquet(f"{path}/effects")


@dataclass(frozen=True)
class FittedModels:
    """A batch of models fitted together. `effects` holds all their effects, keyed by `fit`."""

    moments: list[Moments]
    shared: list[list[float]]
    effects: DataFrame

    def model(self, fit_id: int, grain: Grain = Grain.STATE) -> RiskModel:
        """Return the model for `fit_id`. `grain` must match the grain it was trained at."""
        moments, (intercept, *weights) = self.moments[fit_id], self.shared[fit_id]
        effects_df = self.effects.filter(F.col("fit") == fit_id).drop("fit")
        sizes = moments.levels, moments.rows
        return RiskModel(
            grain, *sizes, intercept, weights, list(moments.deviations), effects_df
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score each row as in `score_levels`, using the model identified by its `fit` column.

        Also adds that model's `train_rows` and `learned`, which is true if it saw both classes.
        """
        model_rows = [
            (fit_id, moments.rows, moments.has_both_classes, *shared)
            for fit_id, (moments, shared) in enumerate(zip(self.moments, self.shared))
        ]
        models_df = create_local_dataframe(
            df.sparkSession,
            model_rows,
            "fit int, train_rows bigint, learned boolean, "
            "intercept double, month_weight double, year_weight double",
        )
        join_keys = ["fit", "level"]
        num_levels = sum(moments.levels for moments in self.moments)
        weights = [F.col("month_weight"), F.col("year_weight")]
        probability = _predict_probability(F.col("intercept"), weights)
        return (
            skew_join(
                df, self.effects, join_keys, spread_by=df.columns, table_rows=num_levels
            )
            .join(F.broadcast(models_df), "fit")
            .select(*df.columns, "train_rows", "learned", probability)
        )


def fit(
    history_df: DataFrame,
    grain: Grain = Grain.STATE,
    settings: FitSettings = FitSettings(),
) -> RiskModel:
    """Fit a risk model on all the given history rows."""
    return fit_from_counts(checkpoint(count_labels(history_df, grain)), grain, settings)


def fit_from_counts(
    counts_df: DataFrame,
    grain: Grain = Grain.STATE,
    settings: FitSettings = FitSettings(),
) -> RiskModel:
    """Fit a risk model on label counts, which are read several times and should be checkpointed."""
    return fit_models(counts_df.withColumn("fit", F.lit(0)), [settings]).model(0, grain)


def fit_models(counts_df: DataFrame, settings: Sequence[FitSettings]) -> FittedModels:
    """Fit one model per entry of `settings`, on the label counts whose `fit` matches its index.

    The models share each pass over the data, so a batch needs no more Spark jobs than a single fit.
    """
    moments = Moments.per_fit(counts_df, len(settings))
    for stats in moments:
        if not stats.has_both_classes:
            log.warning("the %d training rows do not hold both classes", stats.rows)
    penalties = [config.penalty for config in settings]
    max_iterations = max(config.max_iterations for config in settings)
    shared, effects_df = fit_effects(counts_df, moments, penalties, max_iterations)
    return FittedModels(moments, shared.tolist(), effects_df)


def _predict_probability(
    intercept: Column | float, weights: Sequence[Column | float]
) -> Column:
    margin = F.col("effect") + intercept
    for name, weight in zip(NUMERIC_FEATURES, weights):
        margin += F.col(name) * weight
    return sigmoid(margin).alias(PROB)
