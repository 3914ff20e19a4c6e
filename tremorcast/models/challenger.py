"""A challenger model that adds seasonality and per-area history features.

The risk model predicts the same probability for all areas in a state and has no seasonal peak.
This model distinguishes between areas, but its forecast horizon is only one month.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorcast.functions.keys import state_of
from tremorcast.functions.months import month_number
from tremorcast.functions.probability import is_positive, logit, positive_probability
from tremorcast.operators.activity import area_month_window
from tremorcast.operators.joins import skew_join
from tremorcast.schema import COUNT, KEY, LABEL, PROB
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.scratch import checkpoint_with_aggregates

BASELINE_PROB = "baseline_prob"

_STATES_SCHEMA = "state string, state_rows bigint, state_positives bigint"
# Each area's rate is shrunk towards its state's, with a prior weight of this many months.
_PRIOR_MONTHS = 12
_RECENT_MONTHS = 12
# Standard normal prior on each standardised weight; regularisation weakens as the row count grows.
_PRIOR_PRECISION = 1.0


def with_history_features(panel_df: DataFrame) -> DataFrame:
    """Return each row's key, label and state, with features from the area's earlier months only."""
    history_window = area_month_window().rowsBetween(Window.unboundedPreceding, -1)
    recent_window = area_month_window().rangeBetween(-_RECENT_MONTHS, -1)
    previous_month_window = area_month_window().rangeBetween(-1, -1)
    activity_df = panel_df.withColumns(
        {
            "month_number": month_number(),
            "activity": F.log1p(F.greatest(COUNT, F.lit(0))),
        }
    )
    return activity_df.select(
        *KEY,
        LABEL,
        state_of().alias("state"),
        F.count("*").over(history_window).alias("past_months"),
        F.count_if(is_positive()).over(history_window).alias("past_positives"),
        F.avg("activity").over(history_window).alias("usual_activity"),
        F.avg("activity").over(recent_window).alias("recent_activity"),
        F.avg("activity").over(previous_month_window).alias("previous_activity"),
    )


@dataclass(frozen=True)
class Challenger:
    """A logistic regression on history features, with the per-state counts used as priors."""

    regression: LogisticRegressionModel
    states: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Challenger":
        """Fit on the output of `with_history_features`, which must not be empty."""
        counts_df = train_df.groupBy("state").agg(
            F.count("*").alias("state_rows"),
            F.count_if(is_positive()).alias("state_positives"),
        )
        states_df, num_rows = checkpoint_with_aggregates(counts_df, F.sum("state_rows"))
        if not num_rows:
            raise ValueError("there are no rows to train the challenger on")
        examples_df = _with_features(train_df, states_df).withColumn(
            "label", is_positive().cast("int")
        )
        estimator = LogisticRegression(
            family="binomial", regParam=_PRIOR_PRECISION / num_rows
        )
        return cls(estimator.fit(examples_df), states_df)

    def score(self, df: DataFrame) -> DataFrame:
        """Score the output of `with_history_features`.

        Returns each row's key, label, unsmoothed state rate and predicted probability.
        """
        predictions_df = self.regression.transform(_with_features(df, self.states))
        probability = positive_probability(F.col("probability"))
        return predictions_df.select(
            *KEY, LABEL, BASELINE_PROB, probability.alias(PROB)
        )

    def save(self, folder: str) -> None:
        """Replace the model in `folder`. An interrupted save leaves the previous one current."""

        def write(path: str) -> None:
            self.regression.save(f"{path}/regression")
            self.states.write.parquet(f"{path}/states")

        CommitFolder(self.states.sparkSession, folder).replace(write)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Challenger":
        """Load the latest model saved in `folder`."""
        path = CommitFolder(spark, folder).current()
        states_df = spark.read.schema(_STATES_SCHEMA).parquet(f"{path}/states")
        return cls(LogisticRegressionModel.load(f"{path}/regression"), states_df)


def _with_features(df: DataFrame, states_df: DataFrame) -> DataFrame:
    num_states, total_rows, total_positives = states_df.agg(
        F.count("*"), F.sum("state_rows"), F.sum("state_positives")
    ).first()
    joined_df = skew_join(
        df, states_df, ["state"], spread_by=KEY, table_rows=num_states
    )
    # Fall back to the global counts for states not seen in training.
    row_count = F.coalesce("state_rows", F.lit(total_rows))
    positives = F.coalesce("state_positives", F.lit(total_positives))
    features = array_to_vector(
        F.array(*_feature_columns((positives + 0.5) / (row_count + 1)))
    )
    return joined_df.withColumns(
        {BASELINE_PROB: positives / row_count, "features": features}
    )


def _feature_columns(state_rate: Column) -> list[Column]:
    effective_months = F.col("past_months") + _PRIOR_MONTHS
    history_weight = F.col("past_months") / effective_months
    area_rate = (
        F.col("past_positives") + _PRIOR_MONTHS * state_rate
    ) / effective_months
    mean_activity = F.zeroifnull("usual_activity")
    angle = F.col("month") * (2 * math.pi / 12)
    return [
        logit(state_rate),
        logit(area_rate) - logit(state_rate),
        history_weight,
        history_weight * mean_activity,
        history_weight * F.sqrt(mean_activity),
        F.zeroifnull(F.col("recent_activity") - mean_activity),
        F.zeroifnull(F.col("previous_activity") - mean_activity),
        F.isnull("previous_activity").cast("double"),
        F.sin(angle),
        F.cos(angle),
    ]
