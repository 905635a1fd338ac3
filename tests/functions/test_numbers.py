import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martflow.functions import numbers
from tests.helpers import assert_maps, evaluate

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "+",
    ".",
    "np",
    "1d",
    "1f",
    "NaN",
    "Infinity",
    "0x10",
    "1e",
    "1 2",
    "1.2.3",
    "١٢",
]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_digits_as_long_strips_non_digits_and_defaults_to_zero(spark, either_ansi_mode):
    expected = {
        "60": 60,
        "<40": 40,
        "-9": 9,
        "110 km/h": 110,
        "60.0": 600,
        "Unspecified": 0,
        "": 0,
        None: 0,
        "$1.2m": 12,
        "$500,000 - $550,000": 500000550000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): 0,
        "0" * 30 + "7": 7,
    }
    assert_maps(spark, numbers.digits_as_long, expected)


def test_to_long_truncates_toward_zero_within_int64_range(spark, either_ansi_mode):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "+5": 5,
        " 7\t": 7,
        ".9": 0,
        "5.": 5,
        "1.5e3": 1500,
        "15e-1": 1,
        "9007199254740993.9": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "9.3e18": None,
        "1e999999999": None,
        "1e-999999999": 0,
    }
    assert_maps(
        spark,
        lambda col: numbers.to_long(col, default=None),
        expected | dict.fromkeys(INVALID_NUMBERS),
    )
    assert_maps(
        spark, numbers.to_long, dict.fromkeys([*INVALID_NUMBERS, str(2**63)], 0)
    )


def test_to_double_accepts_only_decimal_numbers(spark, either_ansi_mode):
    assert_maps(
        spark,
        numbers.to_double,
        {"1000.25": 1000.25, " -5 ": -5.0, "2E2": 200.0}
        | dict.fromkeys(INVALID_NUMBERS, 0.0),
    )
    assert_maps(spark, numbers.to_number, dict.fromkeys(INVALID_NUMBERS))


def test_has_fraction_avoids_floating_point_rounding(spark):
    expected = {
        "12.5": True,
        "12.0": False,
        "120": False,
        "1.25e1": True,
        "1.25e2": False,
        "10e-1": False,
        "1e-400": True,
        "0e-5": False,
        "0.0": False,
        "9007199254740992.5": True,
        "np": False,
    }
    assert_maps(spark, numbers.has_fraction, expected)


NUMBER_PATTERN = re.compile(
    r"[+-]?([0-9]{1,19}\.?[0-9]{0,6}|\.[0-9]{1,6})([eE][+-]?[0-9])?"
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.from_regex(NUMBER_PATTERN, fullmatch=True), min_size=60, max_size=60)
)
def test_parsing_matches_exact_arithmetic(spark, raw_values):
    actual = evaluate(
        spark,
        lambda col: F.struct(numbers.to_long(col), numbers.has_fraction(col)),
        raw_values,
    )
    for raw_value, (integer_part, has_fraction) in zip(raw_values, actual):
        value = Fraction(raw_value)
        assert integer_part == (int(value) if -(2**63) <= int(value) < 2**63 else 0)
        assert has_fraction == (value.denominator != 1)
