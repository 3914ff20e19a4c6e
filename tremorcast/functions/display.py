"""Format values for display on the result page.

Numbers are rounded from their exact binary value, so 2.675 (stored just below the tie) shows as
`2.67`. Spark's `round` and `format_string` start from the shortest decimal representation instead
and would show `2.68`.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles at or above this threshold are all integers, and approach or exceed the bigint limit.
_LARGE_DOUBLE_THRESHOLD = 2.0**62
# Enough bigint limbs, at this many digits each, to hold the 309 digits of the largest double.
_NUM_LIMBS = 18
_LIMB_DIGITS = 18


class RoundingMode(Enum):
    """Tie-breaking rule for a value exactly halfway between two rounded results."""

    HALF_UP = "away from zero"
    HALF_EVEN = "to the even digit"


def two_decimals(number: Column, ties: RoundingMode = RoundingMode.HALF_UP) -> Column:
    """Format a double with two decimal places and no thousands separators, such as `1234.50`."""
    abs_value = F.abs(number)
    digits = (
        F.when(abs_value < _LARGE_DOUBLE_THRESHOLD, _format_rounded(abs_value, ties))
        .when(
            abs_value < float("inf"),
            F.concat(_format_large_double(abs_value), F.lit(".00")),
        )
        .otherwise(abs_value.cast("string"))
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), digits)


def percent(probability: Column, ties: RoundingMode = RoundingMode.HALF_UP) -> Column:
    """Format a probability as a percentage, such as `87.50 %`."""
    return F.concat(two_decimals(probability * 100, ties), F.lit(" %"))


def yes_no(label: Column) -> Column:
    """Return `Yes` for a label of exactly 1 and `No` for anything else."""
    return F.when(label == 1, "Yes").otherwise("No")


def _format_rounded(abs_value: Column, ties: RoundingMode) -> Column:
    integer_part = F.floor(abs_value)
    fraction = abs_value - integer_part
    hundredths = F.floor(fraction * 100)
    # The fraction's high and low bits each multiply by 100 exactly, so `delta` has the exact sign.
    high = F.floor(fraction * 2.0**26) / 2.0**26
    delta = (high * 100 - (hundredths + 0.5)) + (fraction - high) * 100
    round_up_on_tie = (
        F.lit(True) if ties is RoundingMode.HALF_UP else hundredths % 2 == 1
    )
    hundredths += F.when(delta == 0, round_up_on_tie).otherwise(delta > 0).cast("int")
    return F.concat(
        (integer_part + F.floor(hundredths / 100)).cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
    )


def _format_large_double(abs_value: Column) -> Column:
    """Format all digits of a double that may exceed the bigint range.

    Scale the value down by a power of two, then restore it by repeated multi-precision doubling.
    """
    base = 10**_LIMB_DIGITS
    num_doublings = F.floor(F.log2(abs_value)) - 55
    scaled = F.floor(abs_value * F.pow(2.0, -num_doublings))

    def double_limbs(limbs: Column, _: Column) -> Column:
        # A doubled limb is even, so adding a carry never triggers a further carry.
        return F.zip_with(
            limbs,
            F.slice(limbs, 2, _NUM_LIMBS),
            lambda limb, lower: limb * 2 % base
            + F.when(lower * 2 >= base, 1).otherwise(0),
        )

    initial_limbs = F.array_append(
        F.array_repeat(F.lit(0).cast("bigint"), _NUM_LIMBS - 1), scaled
    )
    limbs = F.aggregate(
        F.sequence(F.lit(1), num_doublings), initial_limbs, double_limbs
    )
    padded = F.transform(
        limbs, lambda limb: F.lpad(limb.cast("string"), _LIMB_DIGITS, "0")
    )
    return F.regexp_replace(F.array_join(padded, ""), "^0+", "")
