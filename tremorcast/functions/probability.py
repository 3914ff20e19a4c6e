"""Column expressions and aggregates for probabilities."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorcast.schema import LABEL, PROB

# Clip probabilities to this minimum so that a fully confident wrong forecast has a finite log loss.
_MIN_PROBABILITY = 1e-15


def is_positive() -> Column:
    """Return whether the row's label is 1. Any other label is negative."""
    return F.col(LABEL) == 1


def has_probability() -> Column:
    """Return whether the row's probability is in [0, 1], which excludes null and NaN."""
    return F.col(PROB).between(0, 1)


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log odds."""
    return F.log(probability) - F.log1p(-probability)


def surprise(probability: Column) -> Column:
    """Return the log loss, given the predicted probability of the observed outcome."""
    clipped = F.when(probability < _MIN_PROBABILITY, _MIN_PROBABILITY).otherwise(
        probability
    )
    return -F.log(clipped)


def log_probability_of_none(probability: Column) -> Column:
    """Aggregate independent event probabilities into the log probability that none occurs.

    Summing in log space avoids the precision loss of multiplying millions of factors near 1.
    """
    return F.sum(
        F.when(probability == 1, float("-inf")).otherwise(F.log1p(-probability))
    )


def probability_of_any(log_prob_none: Column) -> Column:
    """Return the probability of at least one event, given `log_probability_of_none`."""
    return 0.0 - F.expm1(log_prob_none)


def positive_probability(vector: Column) -> Column:
    """Extract the positive-class probability from an MLlib vector, or 0 if it is missing."""
    positive_prob = F.when(vector.isNotNull(), F.get(vector_to_array(vector), 1))
    return F.coalesce(positive_prob, F.lit(0.0))
