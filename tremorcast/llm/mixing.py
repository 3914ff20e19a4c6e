"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Based on Hainmueller, "Entropy balancing for causal effects" (2012). Among the sampling rates that
give each source its target word count, choose those closest in relative entropy to using every
document once. They are exponential tilts, `min(max_copies, exp(tilt * size))`, with one multiplier
per source that minimises the convex dual. Sources share no documents, so the dual's Hessian is
diagonal: the multipliers stay in a DataFrame, and a Newton step is one join and one aggregation
over document counts by source and size. The rates are then rounded to integer copy counts.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.llm.documents import replicate_documents, clean_text, word_count
from tremorcast.operators.joins import skew_join
from tremorcast.operators.running import running_sums, with_row_index
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

_log = logging.getLogger(__name__)

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 60
_RANDOM_BITS = 52


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words. Only this step scans the texts."""
    return checkpoint(
        documents.select("doc_id", "source", word_count(clean_text()).alias("size"))
    )


def compute_source_sizes(document_sizes: DataFrame) -> DataFrame:
    """Sum document sizes by `source` into `source_size`. A null source forms its own group."""
    return document_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column, cycling through `weights` by source code point order, nulls last."""
    indexed_sources = with_row_index(sources, [F.asc_nulls_last("source")])
    weight_index = (F.col("place") % len(weights)).cast("int")
    return indexed_sources.select(
        *sources.columns, F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add a `target` column that allocates `total_share` times the total size by `weight`.

    Each target is capped at `max_copies` times its source's size, and the excess is redistributed
    to the other sources by weight. A source without a positive weight gets a target of zero.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.col("source_size") * max_copies
    sources, total_size = checkpoint_with_aggregates(sources, F.sum("source_size"))
    weighted_sources = sources.select(
        "source", weight.alias("weight"), limit.alias("limit")
    )

    # Water-filling: sources reach their caps in this order. Assuming the wrong prefix is capped
    # underestimates the words per unit of weight, so take the maximum over all prefixes.
    order = [F.try_divide("limit", "weight"), "source"]
    cumulative = running_sums(
        weighted_sources.filter(F.col("weight") > 0), ["limit", "weight"], order
    )
    remaining_words = total_share * (total_size or 0) - (
        F.col("running_limit") - F.col("limit")
    )
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", F.least(limit, weight * words_per_weight))


def mix(
    document_sizes: DataFrame,
    targets: DataFrame,
    max_copies: int,
    *,
    size_power: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Add `source_size`, `target`, `rate` and `copies` to the output of `compute_document_sizes`.

    `copies` is the tilted rate rounded down or up, so that each source misses its target by at most
    half of one document. The same ids, sizes and seed give the same copies on any cluster.
    Documents with no words, or whose source is missing from `targets`, get zero copies. Duplicate
    rows count as separate documents.

    The tilt is applied to `size ** size_power`. At 1 the entropy is over documents, and long ones
    absorb most of the change; at 0 it is over words, and a source keeps its length distribution.
    """
    join_key = F.struct("source").alias("key")
    keyed_sizes = document_sizes.select(join_key, "doc_id", "source", "size")
    rate = _tilted_rate(max_copies, size_power)
    duals, num_sources = _solve_duals(
        keyed_sizes,
        targets.select(join_key, "source_size", "target"),
        max_copies,
        size_power,
    )
    document_rates = checkpoint(
        skew_join(
            keyed_sizes, duals, ["key"], spread_by=["doc_id"], table_rows=num_sources
        ).select(
            "doc_id", "source", "size", "source_size", "target", rate.alias("rate")
        )
    )
    return _round_to_copies(document_rates, seed)


def resample_documents(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by the copy count computed by `mix`.

    Copies keep their id. Rows that share an id each get their mean number of copies, rounded.
    """
    copy_counts = mixture.groupBy("doc_id").agg(
        F.round(F.avg("copies")).alias("copies")
    )
    return replicate_documents(documents, copy_counts)


def _tilted_rate(max_copies: int, size_power: float) -> Column:
    """Return a document's expected copy count. A target at either bound implies infinite tilt."""
    uncapped_rate = F.exp(F.col("tilt") * F.pow("size", size_power))
    return (
        F.when((F.col("size") == 0) | (F.coalesce("target", F.lit(0)) <= 0), 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(F.least(uncapped_rate, F.lit(max_copies)))
    )


def _solve_duals(
    keyed_sizes: DataFrame, targets: DataFrame, max_copies: int, size_power: float
) -> tuple[DataFrame, int]:
    """Return the targets with each source's fitted `tilt`, and the number of sources."""
    size_histogram = checkpoint(
        keyed_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    initial_state = {"tilt": 0.0, "below": float("-inf"), "above": float("inf")}
    duals, num_sources = checkpoint_with_aggregates(
        targets.withColumns(
            {name: F.lit(value) for name, value in initial_state.items()}
        ),
        F.count("*"),
    )
    state_columns = duals.columns
    rate = _tilted_rate(max_copies, size_power)
    expected_words = F.col("words") * rate
    feasible_target = F.least(F.col("target"), F.sum("words") * max_copies)
    gradient = F.sum(expected_words) - F.greatest(feasible_target, F.lit(0))
    size_factor = F.pow("size", size_power)
    curvature = F.sum(
        F.when(
            F.exp(F.col("tilt") * size_factor) <= max_copies,
            expected_words * size_factor,
        )
    )

    for _ in range(_MAX_ITERATIONS):
        derivatives = (
            skew_join(
                size_histogram,
                duals,
                ["key"],
                "inner",
                spread_by=["size"],
                table_rows=num_sources,
            )
            .groupBy(*state_columns)
            .agg(gradient.alias("gradient"), curvature.alias("curvature"))
        )
        duals, num_unconverged = checkpoint_with_aggregates(
            _newton_step(derivatives), F.count_if(~F.col("solved"))
        )
        if not num_unconverged:
            break
    else:
        _log.warning(
            "the rates of %d sources had not converged; rounding makes up for it",
            num_unconverged,
        )
    return duals.select("key", "source_size", "target", "tilt"), num_sources


def _newton_step(derivatives: DataFrame) -> DataFrame:
    """Apply a Newton step to each tilt, falling back to bisection if it would leave the bracket."""
    tilt, gradient = F.col("tilt"), F.col("gradient")
    has_converged = F.abs(gradient) <= F.greatest(
        _TOLERANCE * F.col("target"), F.lit(0.5)
    )
    lower_bound = F.when(gradient < 0, tilt).otherwise(F.col("below"))
    upper_bound = F.when(gradient > 0, tilt).otherwise(F.col("above"))
    newton_tilt = tilt - F.try_divide(gradient, "curvature")
    next_tilt = F.when(
        (lower_bound < newton_tilt) & (newton_tilt < upper_bound), newton_tilt
    ).otherwise((lower_bound + upper_bound) / 2)
    return derivatives.withColumns(
        {
            "tilt": F.when(has_converged, tilt).otherwise(next_tilt),
            "below": lower_bound,
            "above": upper_bound,
            "solved": has_converged,
        }
    )


def _round_to_copies(document_rates: DataFrame, seed: int) -> DataFrame:
    """Round all rates down, then round documents up in rank order until the source target is met.

    Documents are ranked as in Pareto sampling (Rosen 1997), so the probability of rounding up is
    close to the fractional part of the rate. Running sums are computed in parallel slices,
    regardless of the size of a source.
    """
    base_copies = F.floor("rate")
    fraction = F.col("rate") - base_copies
    uniform_draw = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**_RANDOM_BITS)) + 0.5
    ) / 2**_RANDOM_BITS
    odds_ratio = F.try_divide(
        uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction
    )
    contributions = document_rates.withColumns(
        {
            "certain": base_copies * F.col("size"),
            "extra": F.when(fraction > 0, F.col("size")).otherwise(0),
        }
    )
    cumulative = running_sums(
        contributions,
        ["certain", "extra"],
        [odds_ratio, "doc_id", "size"],
        by=["source"],
    )
    midpoint = F.col("total_certain") + F.col("running_extra") - F.col("extra") / 2
    should_round_up = (F.col("extra") > 0) & (midpoint <= F.col("target"))
    return cumulative.select(
        *document_rates.columns,
        (base_copies + should_round_up.cast("int")).cast("int").alias("copies"),
    )
