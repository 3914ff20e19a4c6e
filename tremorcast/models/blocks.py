"""Distributed numerical optimisation over many small groups, for models with per-area parameters.

MLlib stores all coefficients in one vector on one machine, which does not scale to one per area.
Here Spark collects each area's months into a single row, tasks solve blocks of areas with
vectorised NumPy, and only aggregates for the few shared parameters leave the executors. The input
is pre-aggregated by month, so row size is bounded by the number of months, not of records.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_GROUPS_PER_BLOCK = 1024
_MAX_PASSES = 100


@dataclass(frozen=True)
class Block:
    """Monthly rows for a batch of groups, stored contiguously in one array per column."""

    keys: pa.Array
    sizes: np.ndarray
    columns: dict[str, np.ndarray]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-month values within each group."""
        return np.add.reduceat(values, self._starts())

    def largest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum per-month value within each group."""
        return np.maximum.reduceat(values, self._starts())

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat per-group values for each of the group's months."""
        return np.repeat(values, self.sizes, axis=0)

    def _starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


class ObjectiveEvaluation(NamedTuple):
    """The value, gradient and Hessian of an objective function at a point.

    For a sum of independent objectives, the gradient and Hessian have a leading batch axis.
    """

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def pack_groups(monthly_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Collect each key's rows into a `months` array. Expects at most one row per key and month."""
    fields = F.struct(*(F.col(name).cast("double").alias(name) for name in columns))
    return monthly_df.groupBy(F.col(key).alias("key")).agg(
        F.collect_list(fields).alias("months")
    )


def map_blocks(
    packed_df: DataFrame, block_fn: Callable[[Block], Sequence], schema: str
) -> DataFrame:
    """Apply `block_fn` to each block. It must return one array per column of `schema`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            arrays = list(block_fn(block))
            yield pa.record_batch(arrays, names=[str(i) for i in range(len(arrays))])

    return packed_df.mapInArrow(map_partition, schema)


def aggregate_objective(
    packed_df: DataFrame,
    evaluate_block: Callable[[Block], ObjectiveEvaluation],
    *shape: int,
) -> ObjectiveEvaluation:
    """Sum an objective and its derivatives over all blocks, for parameters of the given `shape`."""

    def evaluate_and_flatten(block: Block) -> Sequence:
        values = np.concatenate([np.ravel(part) for part in evaluate_block(block)])
        return np.arange(len(values)), values

    partials_df = map_blocks(
        packed_df, evaluate_and_flatten, "slot bigint, value double"
    )
    sums = np.array(
        [
            value
            for _, value in sorted(partials_df.groupBy("slot").sum("value").collect())
        ]
    )
    gradient, hessian = np.split(sums[1:], [math.prod(shape)])
    return ObjectiveEvaluation(
        sums[0], gradient.reshape(shape), hessian.reshape(*shape, -1)
    )


def minimise(
    objective_fn: Callable[[np.ndarray], ObjectiveEvaluation],
    initial_params: np.ndarray,
    tolerance: float,
    max_iterations: int = _MAX_PASSES,
) -> tuple[np.ndarray, ObjectiveEvaluation]:
    """Minimise a convex objective using Newton's method with step halving.

    Each evaluation is one pass over the data. Stops when the predicted decrease is below
    `tolerance`, and returns the parameters and the last accepted evaluation. Directions with zero
    curvature are not updated. On reaching `max_iterations`, logs a warning and returns the current
    result.
    """
    params = initial_params
    current = objective_fn(initial_params)
    step_size = 1.0
    for _ in range(max_iterations):
        inverse_hessian = np.linalg.pinv(current.hessian, 1e-12, hermitian=True)
        step = np.einsum("...ij,...j->...i", inverse_hessian, current.gradient)
        if np.vdot(current.gradient, step) < 2 * max(
            tolerance, 1e-14 * abs(current.value)
        ):
            return params - step, current
        candidate = objective_fn(params - step_size * step)
        if candidate.value <= current.value:
            params = params - step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    log.warning("the fit had not converged after %d iterations", max_iterations)
    return params, current


def bounded_iterations(max_iterations: int) -> Iterator[int]:
    """Yield iteration indices for a loop inside a task, raising if the limit is exhausted."""
    yield from range(max_iterations)
    raise ArithmeticError(f"the fit had not converged after {max_iterations} steps")


def expit(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def safe_step_size(max_change: np.ndarray) -> np.ndarray:
    """Return a Newton step size that is guaranteed to decrease a logistic loss.

    `max_change` is the largest change in any row's log odds under the full step. See Bach,
    "Self-concordant analysis for logistic regression" (2010). This avoids a per-group line search,
    so all groups can be updated together.
    """
    return np.divide(
        np.log1p(max_change),
        max_change,
        out=np.ones_like(max_change),
        where=max_change > 0,
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for start in range(0, batch.num_rows, _GROUPS_PER_BLOCK):
            groups = batch.slice(start, _GROUPS_PER_BLOCK)
            months = groups["months"].flatten()
            columns = {
                field.name: months.field(field.name).to_numpy() for field in months.type
            }
            yield Block(
                groups["key"], groups["months"].value_lengths().to_numpy(), columns
            )
