"""Training set summary statistics that fitting needs in addition to the label counts."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.models.coding import NUMERIC_FEATURES, total_row_count


@dataclass(frozen=True)
class Moments:
    """Counts, the rarest level, and each numeric feature's mean and sample standard deviation."""

    levels: int = 0
    baseline: str | None = None
    rows: int = 0
    positives: int = 0
    means: tuple[float, ...] = (0.0, 0.0)
    deviations: tuple[float, ...] = (0.0, 0.0)

    @property
    def has_both_classes(self) -> bool:
        """Whether the training set has both positive and negative labels."""
        return 0 < self.positives < self.rows

    @classmethod
    def per_fit(cls, counts_df: DataFrame, num_fits: int) -> list["Moments"]:
        """Compute moments per `fit`, using exact sums so constant features have zero variance."""
        weight = total_row_count().cast("decimal(38, 0)")
        terms = [weight, F.col("positives")]
        for name in NUMERIC_FEATURES:
            terms += [weight * F.col(name), weight * F.col(name) * F.col(name)]
        sum_cols = [f"sum_{i}" for i in range(len(terms))]
        rarest_level = F.max(F.struct(-F.col(sum_cols[0]), "level"))["level"]
        totals_df = (
            counts_df.groupBy("fit", "level")
            .agg(*(F.sum(term).alias(name) for term, name in zip(terms, sum_cols)))
            .groupBy("fit")
            .agg(F.count("*"), rarest_level, *map(F.sum, sum_cols))
        )
        moments_by_fit = {
            fit_id: cls._from_sums(*sums) for fit_id, *sums in totals_df.collect()
        }
        return [moments_by_fit.get(fit_id, cls()) for fit_id in range(num_fits)]

    @classmethod
    def _from_sums(cls, num_levels: int, baseline: str, *totals) -> "Moments":
        num_rows, positives, *power_sums = map(int, totals)
        sums, sums_sq = power_sums[::2], power_sums[1::2]
        denominator = max(num_rows * (num_rows - 1), 1)
        variances = (
            (num_rows * sum_sq - total**2) / denominator
            for total, sum_sq in zip(sums, sums_sq)
        )
        means = tuple(total / num_rows for total in sums)
        return cls(
            num_levels,
            baseline,
            num_rows,
            positives,
            means,
            tuple(map(math.sqrt, variances)),
        )
