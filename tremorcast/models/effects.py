"""Logistic regression solver for a batch of risk models with any number of levels.

Given the intercept and the month and year weights, each level's optimal effect depends only on
that level's rows. Tasks solve these one-dimensional problems, leaving a convex problem in three
shared parameters per fit. One scan computes a Newton step for all fits, without reshuffling the
label counts.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.models import blocks
from tremorcast.models.blocks import Block, ObjectiveEvaluation, expit, safe_step_size
from tremorcast.models.coding import NUMERIC_FEATURES
from tremorcast.models.moments import Moments
from tremorcast.sources.scratch import checkpoint

EFFECTS_SCHEMA = "level string, row_count bigint, is_baseline boolean, effect double"

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-10


def fit_effects(
    counts_df: DataFrame,
    moments: Sequence[Moments],
    penalties: Sequence[float],
    max_iterations: int,
) -> tuple[np.ndarray, DataFrame]:
    """Return each `fit`'s intercept and month and year weights, and a DataFrame of level effects.

    A single-class fit gets an infinite intercept and zeros for all other coefficients.
    """
    keyed_df = counts_df.withColumn("group", F.struct("fit", "level"))
    packed_df = checkpoint(
        blocks.pack_groups(
            keyed_df, "group", [*NUMERIC_FEATURES, "positives", "negatives"]
        )
    )
    objective = _Objective(moments, penalties)

    params = np.zeros((len(moments), 1 + len(NUMERIC_FEATURES)))
    for fit_id in np.flatnonzero(objective.learnable):
        params[fit_id, 0] = math.log(
            moments[fit_id].positives
            / (moments[fit_id].rows - moments[fit_id].positives)
        )

    def evaluate_objective(shared: np.ndarray) -> ObjectiveEvaluation:
        return blocks.aggregate_objective(
            packed_df, partial(objective.slope, shared=shared), *shared.shape
        )

    if objective.learnable.any():
        params, _ = blocks.minimise(
            evaluate_objective, params, _TOLERANCE, max_iterations
        )
    solve_effects = partial(objective.effect_rows, shared=params)
    effects_df = checkpoint(
        blocks.map_blocks(packed_df, solve_effects, f"fit int, {EFFECTS_SCHEMA}")
    )

    weights = params[:, 1:] * objective.scales
    single_class_intercepts = [
        math.inf if stats.positives else -math.inf for stats in moments
    ]
    intercepts = params[:, 0] - (weights * objective.means).sum(axis=1)
    return (
        np.column_stack(
            [
                np.where(objective.learnable, intercepts, single_class_intercepts),
                weights,
            ]
        ),
        effects_df,
    )


class _BlockSolution(NamedTuple):
    """A block's solution for fixed shared parameters.

    `design` and `margin` have one entry per month; the other arrays have one per level.
    """

    design: np.ndarray
    margin: np.ndarray
    sizes: np.ndarray
    effects: np.ndarray
    ridge: np.ndarray
    is_baseline: np.ndarray


class _Objective:
    """Each fit's mean log loss plus its ridge penalty, with month and year standardised."""

    def __init__(self, moments: Sequence[Moments], penalties: Sequence[float]):
        stddevs = np.array([stats.deviations for stats in moments])
        self.scales = np.divide(
            1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0
        )
        self.means = np.array([stats.means for stats in moments])
        self.learnable = np.array([stats.has_both_classes for stats in moments])
        self._rows = np.array([stats.rows for stats in moments], float)
        self._baselines = np.array([stats.baseline for stats in moments], object)
        self._penalties = np.array(penalties, float)

    def slope(self, block: Block, shared: np.ndarray) -> ObjectiveEvaluation:
        """Evaluate the block's contribution to each objective at the optimal level effects."""
        fit_ids = block.keys.field("fit").to_numpy()
        counts = block["positives"] + block["negatives"]
        design, margin, level_counts, effects, ridge, is_baseline = self._solve(
            block, shared
        )
        probability = expit(margin)
        weighted_design = design * (counts * probability * (1 - probability))[:, None]
        shared_ridge = np.outer(
            self._penalties[fit_ids] * level_counts, [0.0, 1.0, 1.0]
        )

        loss = block.total(
            counts * np.logaddexp(0, margin) - block["positives"] * margin
        )
        loss += (
            ridge * effects**2 + (shared_ridge * shared[fit_ids] ** 2).sum(axis=1)
        ) / 2
        gradient = block.total(
            design * (counts * probability - block["positives"])[:, None]
        )
        gradient += shared_ridge * shared[fit_ids]
        hessian = block.total(weighted_design[:, :, None] * design[:, None])
        # The effects depend on the shared parameters, reducing the curvature (Schur complement).
        free_mask = ~is_baseline
        cross_terms = hessian[~is_baseline, 0]
        sensitivity = cross_terms / (cross_terms[:, 0] + ridge[free_mask])[:, None]
        hessian[free_mask] -= cross_terms[:, :, None] * sensitivity[:, None]
        hessian += shared_ridge[:, None] * np.eye(3)

        fit_weights = np.zeros((len(shared), len(fit_ids)))
        fit_weights[fit_ids, np.arange(len(fit_ids))] = (
            self.learnable[fit_ids] / self._rows[fit_ids]
        )
        return ObjectiveEvaluation(
            (fit_weights @ loss).sum(),
            fit_weights @ gradient,
            np.tensordot(fit_weights, hessian, 1),
        )

    def effect_rows(self, block: Block, shared: np.ndarray) -> Sequence:
        """Return arrays of fit ID, level, row count, baseline flag and optimal effect."""
        solution = self._solve(block, shared)
        level_counts = solution.sizes.astype(np.int64)
        return (
            *block.keys.flatten(),
            level_counts,
            solution.is_baseline,
            solution.effects,
        )

    def _solve(self, block: Block, shared: np.ndarray) -> _BlockSolution:
        fit_ids, levels = (
            field.to_numpy(zero_copy_only=False) for field in block.keys.flatten()
        )
        features = np.column_stack([block[name] for name in NUMERIC_FEATURES])
        standardised = (features - block.spread(self.means[fit_ids])) * block.spread(
            self.scales[fit_ids]
        )
        design = np.column_stack([np.ones(len(features)), standardised])
        offset = np.einsum("ij,ij->i", design, block.spread(shared[fit_ids]))

        counts = block["positives"] + block["negatives"]
        level_counts = block.total(counts)
        total_rows = self._rows[fit_ids]
        # An indicator is penalised in proportion to its sample variance.
        ridge = (
            self._penalties[fit_ids]
            * level_counts
            * (total_rows - level_counts)
            / np.maximum(total_rows - 1, 1)
        )
        is_baseline = levels == self._baselines[fit_ids]
        is_trainable = ~is_baseline & self.learnable[fit_ids]

        effects = np.zeros(len(level_counts))
        for _ in blocks.bounded_iterations(_MAX_ITERATIONS):
            probability = expit(offset + block.spread(effects))
            gradient = (
                block.total(counts * probability - block["positives"]) + ridge * effects
            )
            curvature = block.total(counts * probability * (1 - probability)) + ridge
            step = np.divide(
                gradient, curvature, out=np.zeros_like(gradient), where=is_trainable
            )
            effects -= step * safe_step_size(np.abs(step))
            if np.abs(step).max() < _STEP_TOLERANCE:
                break
        return _BlockSolution(
            design,
            offset + block.spread(effects),
            level_counts,
            effects,
            ridge,
            is_baseline,
        )
