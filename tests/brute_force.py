"""Brute-force, in-memory reference implementations of the models and metrics."""

from collections import Counter
from collections.abc import Sequence

import numpy as np


def state(area: str) -> str:
    return area.split("-")[0]


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def objective(features, labels, intercept, weights, penalty=0.01) -> float:
    """Compute the mean log loss plus the ridge penalty on standardised weights."""
    margin = intercept + features @ weights
    loss = np.mean(np.logaddexp(0, margin) - labels * margin)
    return loss + penalty / 2 * np.sum((weights * features.std(axis=0, ddof=1)) ** 2)


def logistic_optimum(features, labels, penalty=0.01):
    """Return the intercept and weights that minimise `objective`, by damped dense Newton steps."""
    means = features.mean(axis=0)
    stddevs = features.std(axis=0, ddof=1)
    stddevs = np.where(stddevs > 0, stddevs, np.inf)
    design = np.column_stack([np.ones(len(labels)), (features - means) / stddevs])
    ridge = np.diag([0, *[penalty * len(labels)] * features.shape[1]])
    coefs = np.zeros(design.shape[1])
    for _ in range(500):
        probs = sigmoid(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + ridge
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + ridge @ coefs)
        coefs -= step / max(1, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-11:
            break
    weights = coefs[1:] / stddevs
    return coefs[0] - weights @ means, weights


class ReferenceRiskModel:
    """Exact risk model fitted to `(level, year, month, label)` rows."""

    def __init__(self, rows: Sequence[tuple], penalty: float = 0.01):
        level_counts = Counter(level for level, *_ in rows)
        self.levels = sorted(
            level_counts, key=lambda level: (-level_counts[level], level)
        )
        self.labels = np.array([label == 1 for *_, label in rows], dtype=float)
        self.features = self.encode(rows)
        self.intercept, self.weights = logistic_optimum(
            self.features, self.labels, penalty
        )

    def encode(self, rows: Sequence[tuple]):
        return np.array(
            [
                [
                    *(level == known_level for known_level in self.levels[:-1]),
                    month,
                    year,
                ]
                for level, year, month, *_ in rows
            ],
            dtype=float,
        )

    def predict(self, rows: Sequence[tuple]):
        return sigmoid(self.intercept + self.encode(rows) @ self.weights)


def auc(scores, labels) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    if is_positive.all() or not is_positive.any():
        return None
    return float(
        np.mean(np.sign(scores[is_positive, None] - scores[~is_positive]) + 1) / 2
    )


def isotonic(points: Sequence[tuple[float, int]]):
    """Fit isotonic regression to `(x, y)` points; return the distinct x and their fitted values."""
    counts, sums = Counter(), Counter()
    for x, y in points:
        counts[x] += 1
        sums[x] += y
    pools = []
    for x in sorted(counts):
        pools.append(np.array([sums[x], counts[x], 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    return sorted(counts), [
        total / count for total, count, width in pools for _ in range(width)
    ]


def poisson_forecast(rows: Sequence[tuple]) -> dict[tuple, float]:
    """Forecast next year's counts from `(area, year, month, count)` rows by Poisson regression."""
    areas = sorted({area for area, _, _, count in rows if count})
    months = sorted({month for _, _, month, count in rows if count})
    next_year = max(year for _, year, _, _ in rows) + 1

    def encode(area, year, month):
        return [
            *(area == a for a in areas),
            *(month == m for m in months[1:]),
            year - next_year,
        ]

    training_rows = [row for row in rows if row[0] in areas and row[2] in months]
    design = np.array([encode(*row[:3]) for row in training_rows], dtype=float)
    counts = np.array([row[3] for row in training_rows], dtype=float)
    coefs = np.zeros(design.shape[1])
    for _ in range(60):
        mean = np.exp(design @ coefs)
        step = np.linalg.solve(
            design.T @ (design * mean[:, None]), design.T @ (mean - counts)
        )
        coefs -= step / max(1, np.abs(design @ step).max())
    return {
        (area, next_year, month): (area in areas and month in months)
        * float(np.exp(np.dot(encode(area, next_year, month), coefs)))
        for area in {row[0] for row in rows}
        for month in {row[2] for row in rows}
    }
