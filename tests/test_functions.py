"""Unit tests for column expressions. The malformed text and bytes are synthetic test data."""

import math
import random
import struct
import sys
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.helpers import evaluate
from tremorcast.functions import codecs
from tremorcast.functions.display import RoundingMode, percent, two_decimals, yes_no
from tremorcast.functions.keys import row_key, state_of
from tremorcast.functions.months import explode_range
from tremorcast.functions.probability import (
    probability_of_any,
    log_probability_of_none,
    positive_probability,
)
from tremorcast.functions.text import parse_decimal, parse_integer, strip

NAN = float("nan")


def assert_cases(spark, expression, data_type, cases):
    results = evaluate(spark, expression, [value for value, _ in cases], data_type)
    assert list(map(repr, results)) == [repr(expected) for _, expected in cases]


def random_doubles(count):
    rng = random.Random(1)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        sys.float_info.min,
        sys.float_info.max,
        math.inf,
        -math.inf,
        NAN,
    ]
    return edge_cases + [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(count)]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = [("\u3000\t a b\xa0\n", "a b"), ("\x00a", "\x00a"), (" ", ""), (None, None)]
    assert_cases(spark, strip, "string", cases)


def test_parse_decimal(spark):
    valid_cases = [("4.5", 4.5), ("+4.", 4.0), ("-.5e1", -5.0), ("1e999", math.inf)]
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "Infinity",
        "4,5",
        "1d",
        "0x10",
        "4.5\n",
        "\uff14",
        "1e",
        None,
    ]
    assert_cases(
        spark,
        parse_decimal,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_integer(spark):
    valid_cases = [
        ("003", 3),
        ("+3", 3),
        ("-2147483648", -(2**31)),
        ("0" * 50 + "7", 7),
    ]
    invalid_inputs = ["", "+", "3.0", "2e3", "2147483648", "\uff13", " 3", "3\n", None]
    assert_cases(
        spark,
        parse_integer,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_state_of_returns_text_before_first_hyphen(spark):
    assert_cases(
        spark, state_of, "string", [("CA", "CA"), ("ca-1-2", "ca"), ("-1", "")]
    )


def test_row_key_pads_month_without_truncating(spark):
    cases = [
        (3, "CA#15#03"),
        (12, "CA#15#12"),
        (123, "CA#15#123"),
        (-1, "CA#15#-1"),
        (None, None),
    ]
    assert_cases(
        spark, lambda month: row_key(F.lit("CA"), F.lit(15), month), "int", cases
    )


def test_explode_range_is_empty_for_reversed_or_null_bounds(table):
    bounds = table([(2039, 2040), (2041, 2040), (None, 2040)], "first int, last int")
    years = bounds.select(explode_range(F.col("first"), F.col("last")))
    assert [year for (year,) in years.collect()] == [2039, 2040]


def test_probability_of_any_is_accurate_near_zero_and_at_one(table):
    probabilities = [("tiny", 1e-20), ("tiny", 2e-20), ("sure", 1.0), ("sure", 0.1)]
    df = table(probabilities, "g string, p double")
    result = dict(
        df.groupBy("g")
        .agg(probability_of_any(log_probability_of_none(F.col("p"))))
        .collect()
    )
    assert result == {"tiny": pytest.approx(3e-20, rel=1e-12, abs=0), "sure": 1.0}


def test_positive_probability_is_zero_for_short_and_null_vectors(spark):
    def get_positive_probability(values):
        return positive_probability(F.when(values.isNotNull(), array_to_vector(values)))

    assert_cases(
        spark,
        get_positive_probability,
        "array<double>",
        [([0.3, 0.7], 0.7), ([1.0], 0.0), (None, 0.0)],
    )


@pytest.mark.parametrize(
    "ties, mode",
    [(RoundingMode.HALF_UP, ROUND_HALF_UP), (RoundingMode.HALF_EVEN, ROUND_HALF_EVEN)],
)
def test_two_decimals_matches_exact_decimal_arithmetic(spark, ties, mode):
    near_ties = [n / 1000 for n in range(-3000, 3000, 5)] + [
        n / 8 + 2.0**40 for n in range(16)
    ]
    values = near_ties + [
        math.nextafter(v, direction) for v in near_ties for direction in (-9e99, 9e99)
    ]
    values += [0.995, 99.999, 2.0**62, 2.0**63, math.nextafter(2.0**70, 0), 1e23]
    values += [value for value in random_doubles(300) if math.isfinite(value) and value]
    expected = [
        str(Decimal(v).quantize(Decimal("0.01"), mode, Context(prec=400)))
        for v in values
    ]
    assert (
        evaluate(spark, lambda value: two_decimals(value, ties), values, "double")
        == expected
    )


def test_display_formatting(spark):
    edge_cases = [(NAN, "NaN"), (-math.inf, "-Infinity"), (-0.0, "0.00"), (None, None)]
    assert_cases(
        spark,
        two_decimals,
        "double",
        [(1234.5, "1234.50"), (2.675, "2.67"), *edge_cases],
    )
    assert_cases(spark, percent, "double", [(0.875, "87.50 %"), (0.123456, "12.35 %")])
    assert_cases(
        spark, yes_no, "double", [(1.0, "Yes"), (2.0, "No"), (NAN, "No"), (None, "No")]
    )


def test_decodes_cells_by_declared_type(spark):
    count_cases = [
        (None, 0),
        (bytes(7) + b"\x2a\xff", 42),
        (b"\xff" * 8, -1),
        (b"42", None),
    ]
    assert_cases(spark, codecs.declared_count, "binary", count_cases)
    number_cases = [
        (b"0.123456", 0.123456),
        (b"\xa01e1\n", 10.0),
        (None, 0.0),
        (b" \t", 0.0),
    ]
    malformed_cases = [
        (cell, NAN) for cell in (b"abc", b"1\x00", b"\xff\xfe", b"Infinity")
    ]
    assert_cases(
        spark, codecs.declared_number, "binary", number_cases + malformed_cases
    )


def test_lenient_integer_decoding(spark):
    text_cases = [
        (None, 0),
        (b" 42 \x00", 42),
        (b"-3.75", -3),
        (b"NaN", 0),
        (b"\xff\xfe", 0),
    ]
    bigint_cases = [
        (b"\xff" * 8, -1),
        (b"12345678", 3544952156018063160),
        (b"9007199254740993", 2**53 + 1),
        (b"1e30", 2**63 - 1),
        (b"-9223372036854775809", -(2**63)),
    ]
    int_cases = [
        (b"\xff" * 4, -1),
        (b"1.00", 825110576),
        (b"1.0", 1),
        (b"-1e10", -(2**31)),
    ]
    assert_cases(
        spark,
        lambda cell: codecs.decode_integer_lenient(cell, "bigint"),
        "binary",
        text_cases + bigint_cases,
    )
    assert_cases(
        spark,
        lambda cell: codecs.decode_integer_lenient(cell, "int"),
        "binary",
        text_cases + int_cases,
    )


def test_lenient_double_decoding(spark):
    text_cases = [(b"4.5", 4.5), (b"", 0.0), (None, 0.0), (b"NaN", NAN), (b"4,5", 0.0)]
    eight_byte_text_case = (b"0.123456", 1.3037234426078391e-76)
    binary_cases = [(struct.pack(">d", value), value) for value in random_doubles(3000)]
    assert_cases(
        spark,
        codecs.lenient_double,
        "binary",
        [*text_cases, eight_byte_text_case, *binary_cases],
    )


@pytest.mark.parametrize("decode", [codecs.declared_number, codecs.lenient_double])
def test_doubles_round_trip_exactly(spark, decode):
    values = [0.123456, -0.12345, 1.234e-5, -1.23e-5, 1234.567, *random_doubles(2000)]
    cases = [(value, value) for value in values]
    assert_cases(
        spark, lambda v: decode(codecs.encode_number(v, "double")), "double", cases
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=50))
def test_integers_round_trip_exactly(spark, numbers):
    label_cases = [(number, number) for number in [1000, -100, *numbers]]
    count_cases = [(number << 32, number << 32) for number in numbers]

    def round_trip_label(label):
        return codecs.decode_integer_lenient(codecs.encode_number(label, "int"), "int")

    assert_cases(spark, round_trip_label, "int", label_cases)
    assert_cases(
        spark,
        lambda n: codecs.declared_count(codecs.encode_count(n)),
        "bigint",
        count_cases,
    )
