"""Encode and decode numbers stored as bytes in key-value cells.

There are two decoding modes. *Declared* decoding follows the declared layout: the count is eight
big-endian bytes and everything else is decimal text. *Lenient* decoding supports stores with mixed
writers and infers the encoding from the length: a cell that matches its type's byte width is
binary, and any other is text. The encoders write cells that decode identically in both modes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorcast.functions.text import (
    UNICODE_SPACE,
    is_empty,
    parse_decimal,
    parse_integer,
    strip,
)

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
_BYTE_WIDTHS = {"int": 4, "bigint": 8, "double": 8}

# Bit layout of an IEEE 754 double.
_MANTISSA_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023


def declared_count(cell: Column) -> Column:
    """Decode the first eight bytes as a signed integer: 0 for a null cell, null if too short."""
    return F.when(cell.isNull(), 0).when(
        F.length(cell) >= _BYTE_WIDTHS["bigint"], _decode_big_endian(cell, "bigint")
    )


def declared_number(cell: Column) -> Column:
    """Parse decimal text as a double: 0 if the cell is null or blank, NaN if it is unparseable."""
    fallback = F.when(is_empty(strip(_decode_latin1(cell))), 0.0).otherwise(
        float("nan")
    )
    return F.coalesce(try_parse_double(cell), fallback)


def try_parse_double(cell: Column) -> Column:
    """Parse decimal text as a double, returning null for anything else."""
    return _parse(cell, parse_decimal, UNICODE_SPACE)


def decode_integer_lenient(cell: Column, data_type: str) -> Column:
    """Decode a binary or text cell as a non-null `int` or `bigint`.

    Fractions are truncated, out-of-range values saturate, and unparseable values become 0.
    """
    return F.coalesce(
        F.when(
            F.length(cell) == _BYTE_WIDTHS[data_type],
            _decode_big_endian(cell, data_type),
        ),
        _parse(cell, partial(parse_integer, data_type=data_type), _CONTROLS_AND_SPACE),
        _saturating_cast(
            parse_decimal(strip(_decode_latin1(cell), _CONTROLS_AND_SPACE)), data_type
        ),
        F.lit(0),
    )


def lenient_double(cell: Column) -> Column:
    """Decode a binary or text cell (including `NaN`) as a double; unparseable values become 0."""
    return F.coalesce(
        F.when(
            F.length(cell) == _BYTE_WIDTHS["double"],
            _double_from_bits(_decode_big_endian(cell, "bigint")),
        ),
        _parse(cell, parse_decimal, _CONTROLS_AND_SPACE),
        F.when(
            strip(_decode_latin1(cell), _CONTROLS_AND_SPACE) == "NaN", float("nan")
        ).otherwise(0.0),
    )


def encode_count(count: Column) -> Column:
    """Encode a signed integer as eight big-endian bytes."""
    return F.unhex(F.lpad(F.hex(count.cast("bigint")), 2 * _BYTE_WIDTHS["bigint"], "0"))


def encode_number(number: Column, data_type: str) -> Column:
    """Encode an `int` or `double` as decimal text that round-trips exactly.

    Text that matches the type's byte width gets a leading zero so that lenient decoding does not
    treat it as binary. Infinity has no decimal form, so it is written as a number that overflows.
    """
    text = F.replace(
        number.cast(data_type).cast("string"), F.lit("Infinity"), F.lit("1e999")
    )
    padded = F.regexp_replace(text, "^-?", r"$0\0")
    return (
        F.when(F.length(text) == _BYTE_WIDTHS[data_type], padded)
        .otherwise(text)
        .cast("binary")
    )


def _decode_latin1(cell: Column) -> Column:
    # Latin-1 maps every byte to a character, so decoding cannot fail the job.
    return F.decode(cell, "ISO-8859-1")


def _parse(cell: Column, parser: Callable[[Column], Column], trim_chars: str) -> Column:
    # Fast path: most cells are unpadded ASCII and need neither transcoding nor trimming.
    return F.coalesce(
        parser(cell.cast("string")), parser(strip(_decode_latin1(cell), trim_chars))
    )


def _decode_big_endian(cell: Column, data_type: str) -> Column:
    # Left-align the bytes in a 64-bit word, then shift right to sign-extend.
    word = F.conv(
        F.rpad(F.hex(F.substring(cell, 1, _BYTE_WIDTHS[data_type])), 16, "0"), 16, -10
    )
    return F.shiftright(word.try_cast("bigint"), 64 - 8 * _BYTE_WIDTHS[data_type]).cast(
        data_type
    )


def _saturating_cast(number: Column, data_type: str) -> Column:
    max_value = 2 ** (8 * _BYTE_WIDTHS[data_type] - 1) - 1
    return (
        F.when(number >= float(max_value), max_value)
        .when(number <= float(-max_value - 1), -max_value - 1)
        .otherwise(number.try_cast(data_type))
    )


def _double_from_bits(bits: Column) -> Column:
    exponent = F.shiftrightunsigned(bits, _MANTISSA_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND(2**_MANTISSA_BITS - 1) / 2.0**_MANTISSA_BITS
    non_finite_value = F.when(fraction == 0, float("inf")).otherwise(float("nan"))
    abs_value = (
        F.when(exponent == _EXPONENT_MASK, non_finite_value)
        .when(exponent == 0, fraction * 2.0 ** (1 - _EXPONENT_BIAS))
        .otherwise((1 + fraction) * F.pow(2.0, exponent - _EXPONENT_BIAS))
    )
    return F.when(bits < 0, -1.0).otherwise(1.0) * abs_value
