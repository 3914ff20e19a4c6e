"""Trimming and strict number parsing.

Spark's casts accept values that are invalid in a feed or form (`NaN`, `1d`, `0x1p3`) and build an
exception for every value they reject, so values are validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = "\t\n\v\f\r "
# The characters with the Unicode White_Space property.
UNICODE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column | str, characters: str = UNICODE_SPACE) -> Column:
    """Remove `characters` from both ends of the text."""
    return F.btrim(text, F.lit(characters))


def is_empty(text: Column) -> Column:
    """Return whether the text is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_decimal(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse the text as a double, returning null if it is not a decimal number."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as `data_type`, or null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
