"""A Poisson model of monthly quake counts: area base rate * month factor * yearly growth.

The maximum likelihood estimate of an area's base rate (`level`) is its total count divided by its
total exposure. Profiling it out leaves thirteen shared parameters, regardless of the number of
areas: the logarithms of the twelve month factors and of the growth rate.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.models import blocks
from tremorcast.models.blocks import Block, ObjectiveEvaluation
from tremorcast.schema import COUNT
from tremorcast.sources.scratch import checkpoint

_MONTHS = 12
_GROWTH_INDEX = _MONTHS
_TOLERANCE = 1e-9
# Below this curvature, the growth rate is treated as unidentifiable.
_MIN_CURVATURE = 1e-6


def forecast_counts(panel_df: DataFrame) -> DataFrame:
    """Forecast each area's monthly `expected_quakes` for the year after the panel ends.

    Rows with a negative count are ignored, and only observed calendar months are forecast. The
    growth rate defaults to 1 if it is unidentifiable or unbounded above.
    """
    valid_df = panel_df.filter(F.col(COUNT) >= 0)
    packed_df = checkpoint(
        blocks.pack_groups(valid_df, "area", ["year", "month", COUNT])
    )
    month_stats = sorted(
        packed_df.select(F.inline("months"))
        .groupBy(F.col("month").cast("int").alias("month"))
        .agg(
            F.avg(COUNT).alias("mean_count"),
            F.max("year").cast("int").alias("last_year"),
        )
        .take(_MONTHS)
    )
    last_year = max((row.last_year for row in month_stats), default=0)
    monthly_means = np.zeros(_MONTHS)
    for row in month_stats:
        monthly_means[row.month - 1] = row.mean_count

    likelihood = _ProfileLikelihood(monthly_means, last_year)
    shared = (
        _fit_shared_params(packed_df, likelihood)
        if monthly_means.any()
        else np.zeros(_MONTHS + 1)
    )
    base_rates_df = blocks.map_blocks(
        packed_df,
        partial(likelihood.levels, shared=shared),
        "area string, level double",
    )
    next_year_factors = F.lit(
        (monthly_means * np.exp(shared[:_MONTHS] + shared[_GROWTH_INDEX])).tolist()
    )
    months = F.lit([row.month for row in month_stats]).cast("array<int>")
    return base_rates_df.withColumn("month", F.explode(months)).select(
        "area",
        F.lit(last_year + 1).alias("year"),
        "month",
        (F.col("level") * F.element_at(next_year_factors, F.col("month"))).alias(
            "expected_quakes"
        ),
    )


class _ProfileLikelihood:
    """The negative log-likelihood with the per-area base rates profiled out.

    Month factors are relative to `monthly_means`, an initial estimate that is 0 for months with no
    quakes.
    """

    def __init__(self, monthly_means: np.ndarray, last_year: int):
        self._log_seasons = np.log(
            monthly_means, out=np.full(_MONTHS, -np.inf), where=monthly_means > 0
        )
        self._last_year = last_year

    def slope(self, block: Block, shared: np.ndarray) -> ObjectiveEvaluation:
        """Evaluate the objective on a block, treating each area's monthly counts as multinomial."""
        design, counts = self._design(block), block[COUNT]
        proportions, _ = self._shares(block, shared)
        expected = proportions * block.spread(block.total(counts))
        centred = design - block.spread(block.total(design * proportions[:, None]))
        with np.errstate(divide="ignore"):
            loss = -counts[counts > 0] @ np.log(proportions[counts > 0])
        hessian = centred.T @ (centred * expected[:, None])
        return ObjectiveEvaluation(loss, design.T @ (expected - counts), hessian)

    def levels(self, block: Block, shared: np.ndarray) -> Sequence:
        """Return the area keys and their maximum likelihood base rates."""
        totals = block.total(block[COUNT])
        _, log_exposure = self._shares(block, shared)
        return block.keys, totals * np.exp(-np.where(totals > 0, log_exposure, 0))

    def _design(self, block: Block) -> np.ndarray:
        indicators = np.eye(_MONTHS)[block["month"].astype(int) - 1]
        return np.column_stack([indicators, block["year"] - self._last_year])

    def _shares(
        self, block: Block, shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each month's proportion of its area's exposure, and each area's log exposure."""
        log_month_factors = (self._log_seasons + shared[:_MONTHS])[
            block["month"].astype(int) - 1
        ]
        log_exposures = log_month_factors + shared[_GROWTH_INDEX] * (
            block["year"] - self._last_year
        )
        log_maxima = np.nan_to_num(block.largest(log_exposures), neginf=0.0)
        scaled_exposures = np.exp(log_exposures - block.spread(log_maxima))
        sums = np.maximum(block.total(scaled_exposures), 1)
        return scaled_exposures / block.spread(sums), log_maxima + np.log(sums)


def _fit_shared_params(
    packed_df: DataFrame, likelihood: _ProfileLikelihood
) -> np.ndarray:
    def solve(free_mask: np.ndarray) -> tuple[np.ndarray, ObjectiveEvaluation]:
        def evaluate_objective(shared: np.ndarray) -> ObjectiveEvaluation:
            unmasked = blocks.aggregate_objective(
                packed_df, partial(likelihood.slope, shared=shared), len(free_mask)
            )
            return ObjectiveEvaluation(
                unmasked.value,
                unmasked.gradient * free_mask,
                unmasked.hessian * np.outer(free_mask, free_mask),
            )

        return blocks.minimise(evaluate_objective, np.zeros(len(free_mask)), _TOLERANCE)

    param_indices = np.arange(_MONTHS + 1)
    shared, full_eval = solve(param_indices >= 0)
    if _is_growth_identifiable(full_eval.hessian):
        return shared
    no_growth_params, no_growth_eval = solve(param_indices != _GROWTH_INDEX)
    # The likelihood also flattens as the growth rate approaches 0, which is a valid estimate.
    decays_to_zero = (
        shared[_GROWTH_INDEX] < 0
        and full_eval.value
        < no_growth_eval.value * (1 - _MIN_CURVATURE) - _MIN_CURVATURE
    )
    return shared if decays_to_zero else no_growth_params


def _is_growth_identifiable(hessian: np.ndarray) -> bool:
    """Check whether the growth rate has enough curvature after adjusting for the month factors."""
    month_hessian = hessian[:_MONTHS, :_MONTHS]
    cross_terms = hessian[:_MONTHS, _GROWTH_INDEX]
    explained_curvature = (
        cross_terms @ np.linalg.pinv(month_hessian, 1e-12, hermitian=True) @ cross_terms
    )
    return (
        hessian[_GROWTH_INDEX, _GROWTH_INDEX] * (1 - 1e-10) - explained_curvature
        > _MIN_CURVATURE
    )
