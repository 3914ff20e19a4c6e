"""Per-area logistic regression of the label on month and year."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorcast.models import blocks
from tremorcast.models.blocks import Block, expit, safe_step_size
from tremorcast.models.coding import NUMERIC_FEATURES, Grain, count_labels
from tremorcast.models.risk import FitSettings

_TRENDS_SCHEMA = (
    "area string, row_count bigint, positives bigint, "
    "intercept double, month_weight double, year_weight double"
)
_MAX_ITERATIONS = 500
_STEP_TOLERANCE = 1e-9


def fit_area_trends(
    history: DataFrame, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Fit an intercept and weights for each area independently, using the risk model's objective.

    The coefficients are null for single-class areas, which have no finite optimum.
    """
    penalty = settings.penalty
    columns = [*NUMERIC_FEATURES, "positives", "negatives"]
    packed = blocks.pack_groups(count_labels(history, Grain.AREA), "level", columns)
    return blocks.map_blocks(
        packed, lambda block: _fit_block(block, penalty), _TRENDS_SCHEMA
    )


def _fit_block(block: Block, penalty: float) -> Sequence:
    """Run Newton's method, vectorised across all areas in the block."""
    counts = block["positives"] + block["negatives"]
    group_sizes = block.total(counts)
    positives = block.total(block["positives"])
    has_both_classes = (positives > 0) & (positives < group_sizes)
    design, means, scales = _standardise_features(block, counts)
    l2_penalty = penalty * group_sizes[:, None] * np.array([0.0, 1.0, 1.0])

    weights = np.zeros_like(l2_penalty)
    weights[has_both_classes, 0] = np.log(
        positives[has_both_classes] / (group_sizes - positives)[has_both_classes]
    )
    for _ in blocks.bounded_iterations(_MAX_ITERATIONS):
        probs = expit(_compute_margins(block, design, weights))
        residuals = (counts * probs - block["positives"])[:, None]
        weighted_design = design * (counts * probs * (1 - probs))[:, None]
        gradient = (
            block.total(design * residuals) + l2_penalty * weights
        ) * has_both_classes[:, None]
        hessian = block.total(
            weighted_design[:, :, None] * design[:, None]
        ) + l2_penalty[:, None] * np.eye(3)
        step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        max_margin_change = block.largest(np.abs(_compute_margins(block, design, step)))
        weights -= step * safe_step_size(max_margin_change)[:, None]
        if max_margin_change.max() < _STEP_TOLERANCE:
            break

    coefficients = weights[:, 1:] * scales
    intercepts = weights[:, 0] - (coefficients * means).sum(axis=1)
    terms = [
        pa.array(term, mask=~has_both_classes) for term in (intercepts, *coefficients.T)
    ]
    return block.keys, group_sizes.astype(np.int64), positives.astype(np.int64), *terms


def _standardise_features(block: Block, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Standardise features within each area and return the design matrix, means and scales."""
    counts = counts[:, None]
    group_sizes = block.total(counts)
    features = np.column_stack([block[name] for name in NUMERIC_FEATURES])
    means = block.total(counts * features) / group_sizes
    centred = features - block.spread(means)
    std_devs = np.sqrt(
        block.total(counts * centred**2) / np.maximum(group_sizes - 1, 1)
    )
    has_variance = block.largest(features) > -block.largest(-features)
    scales = np.divide(1, std_devs, out=np.zeros_like(std_devs), where=has_variance)
    return (
        np.column_stack([np.ones(len(counts)), centred * block.spread(scales)]),
        means,
        scales,
    )


def _compute_margins(
    block: Block, design: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.einsum("ij,ij->i", design, block.spread(weights))
