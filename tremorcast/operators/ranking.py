"""Ranking metrics for predicted probabilities: AUC, ROC curves and F1-optimal thresholds.

All metrics are computed from *label counts*: the `positives` and `negatives` per distinct
probability. Ties are aggregated before the shuffle, and the distinct values are scanned in
parallel ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.functions.keys import state_of
from tremorcast.functions.probability import has_probability, is_positive
from tremorcast.operators.joins import skew_join
from tremorcast.operators.running import running_sums
from tremorcast.schema import LABEL, PROB
from tremorcast.sources.local import create_local_dataframe
from tremorcast.sources.scratch import checkpoint_with_aggregates

CLASS_COUNT_COLUMNS = ("positives", "negatives")
DEFAULT_CUTOFF = 0.5


def filter_labelled_scores(scored_df: DataFrame, last_observed_year: int) -> DataFrame:
    """Keep the rows that can be evaluated. Labels after `last_observed_year` are placeholders."""
    is_evaluable = F.isnotnull("area") & F.isnotnull(LABEL) & has_probability()
    return scored_df.filter(
        is_evaluable & (F.col("year") <= last_observed_year)
    ).withColumn("state", state_of())


def count_labels_by_score(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the positive and negative labels per group and probability."""
    return df.groupBy(*by, PROB).agg(*_class_counts())


def merge_label_counts(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the label counts by group and probability."""
    return label_counts.groupBy(*by, PROB).agg(
        *(F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS)
    )


def area_under_roc(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact `auc` per group, counting ties as half; null unless both classes occur."""
    return _auc(running_sums(label_counts, ["negatives"], [PROB], by), by)


def auc_by_state(df: DataFrame) -> DataFrame:
    """Compute the exact `auc` per state, plus an overall row that exists even for empty input."""
    scopes = F.create_map(F.lit("state"), F.col("state"), F.lit("all"), F.lit(""))
    by = ["scope", "state"]
    label_counts = count_labels_by_score(
        df.select(F.explode(scopes).alias(*by), PROB, LABEL), by
    )
    placeholder_df = create_local_dataframe(
        df.sparkSession, [("all", "", 0.0, 0, 0)], label_counts.schema.toDDL()
    )
    return area_under_roc(label_counts.unionByName(placeholder_df), by)


def binned_auc(
    df: DataFrame, by: Sequence[str], bins: int = 1000, tolerance: float = 0.005
) -> DataFrame:
    """Approximate `auc` per group using `bins` score bins, in one pass with a small shuffle.

    Only pairs within the same bin can be misranked, which bounds the error. Groups whose bound
    exceeds `tolerance`, because their scores are concentrated in few bins, fall back to exact AUC.
    """
    binned_df = df.groupBy(*by, F.floor(F.col(PROB) * bins).alias("bin")).agg(
        *_class_counts(), (F.min(PROB) < F.max(PROB)).alias("mixed")
    )
    cumulative_window = Window.partitionBy(*by).orderBy("bin")
    max_bin_error = F.when(
        F.col("mixed"), F.col("positives") * (F.col("negatives") / 2)
    )
    exceeds_tolerance = (
        F.zeroifnull(F.try_divide(F.sum(max_bin_error), _pair_count())) > tolerance
    )
    cumulative_df = binned_df.withColumn(
        "running_negatives", F.sum("negatives").over(cumulative_window)
    )
    estimates, fallback_count = checkpoint_with_aggregates(
        _auc(cumulative_df, by, exceeds_tolerance.alias("rough")), F.count_if("rough")
    )

    accepted_estimates = estimates.filter(~F.col("rough")).drop("rough")
    if not fallback_count:
        return accepted_estimates
    group_key = F.struct(*by).alias("group")
    keyed_df = df.select("*", group_key)
    fallback_groups = estimates.filter("rough").select(group_key)
    fallback_df = skew_join(
        keyed_df,
        fallback_groups,
        ["group"],
        "left_semi",
        spread_by=[PROB],
        table_rows=fallback_count,
    )
    return accepted_estimates.unionByName(
        area_under_roc(count_labels_by_score(fallback_df, by), by)
    )


def compute_roc_points(label_counts: DataFrame) -> DataFrame:
    """Compute ROC points and precision with each distinct probability as an inclusive threshold."""
    counts_df = label_counts.withColumn("points", F.lit(1))
    points = running_sums(counts_df, [*CLASS_COUNT_COLUMNS, "points"], [F.desc(PROB)])
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return points.select(
        F.col("running_points").alias("ordinal"),
        F.col(PROB).alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        F.try_divide(tp, "total_positives").alias("true_positive_rate"),
        F.try_divide(fp, "total_negatives").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_rate"),
    )


def find_best_cutoffs(
    label_counts: DataFrame, by: Sequence[str], default_cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the F1-optimal threshold and the F1 at `default_cutoff` per group with positives."""

    def f1_score(tp: Column, fp: Column, positives: Column) -> Column:
        return F.try_divide(2 * tp, tp + fp + positives)

    def sum_above_default(name: str) -> Column:
        return F.sum(F.when(F.col(PROB) > default_cutoff, F.col(name)).otherwise(0))

    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    positives = F.col("total_positives")
    candidate = F.struct(
        f1_score(tp, fp, positives).alias("f1"),
        F.col(PROB).alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        (positives - tp).alias("false_negatives"),
    )
    default_f1 = f1_score(
        sum_above_default("positives"),
        sum_above_default("negatives"),
        F.sum("positives"),
    )
    metric_cols = (
        "threshold",
        "true_positives",
        "false_positives",
        "false_negatives",
        "f1",
    )
    return (
        running_sums(label_counts, CLASS_COUNT_COLUMNS, [F.desc(PROB)], by)
        .filter(positives > 0)
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"), default_f1.alias("default_f1"))
        .select(*by, *(f"best.{name}" for name in metric_cols), "default_f1")
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(is_positive()).alias("positives"),
        F.count_if(~is_positive()).alias("negatives"),
    ]


def _pair_count() -> Column:
    # Cast to double because the product of two row counts can overflow a bigint.
    return F.sum("positives").cast("double") * F.sum("negatives")


def _auc(cumulative_df: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    negatives_below = F.col("running_negatives") - F.col("negatives") / 2
    return cumulative_df.groupBy(*by).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in CLASS_COUNT_COLUMNS),
        F.try_divide(F.sum(F.col("positives") * negatives_below), _pair_count()).alias(
            "auc"
        ),
        *extra_aggs,
    )
