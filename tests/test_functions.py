"""Edge-case tests for column expressions."""

from __future__ import annotations

import csv
import math
import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, substring

from tierscope.functions.csv_text import header_names, is_integer, is_well_quoted
from tierscope.functions.geoids import in_state
from tierscope.functions.numbers import lenient_float, percentage, whole_number
from tierscope.functions.positions import (
    great_circle_m,
    to_grid_index,
    is_valid_position,
)
from tierscope.sources.literals import create_local_dataframe

TEXT = "text"


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on the ``TEXT`` column and maps each input to its result."""
    return lambda expr, texts: dict(
        create_local_dataframe(spark, zip(texts), f"{TEXT} string")
        .select(TEXT, expr)
        .collect()
    )


def test_parsing_matches_csv_module_for_all_short_lines(evaluate):
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('a,"', repeat=length)
    ]
    field_pattern = r'([^",]*|"([^"]|"")*")'
    is_valid = {
        line: bool(re.fullmatch(f"{field_pattern}(,{field_pattern})*", line))
        for line in lines
    }
    assert evaluate(is_well_quoted(col(TEXT)), lines) == is_valid

    fields = {
        line: [value or None for value in next(csv.reader([line]))]
        for line in lines
        if is_valid[line]
    }
    assert evaluate(header_names(col(TEXT)), fields) == fields


def test_is_integer_accepts_only_signed_32_bit_ascii_integers(evaluate):
    valid = ["0", "+5", "007", "-2147483648", "2147483647", "0" * 30 + "1"]
    invalid = [
        " 5",
        "5 ",
        "5\n",
        "\t5",
        "5\x7f",
        "5.0",
        "5.",
        "2147483648",
        "-",
        "+-1",
        "1e3",
        "١٢",
        "1_000",
        "5L",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(is_integer(col(TEXT)), expected) == expected


@pytest.mark.parametrize(
    ("read", "numbers", "others"),
    [
        (
            whole_number,
            {"0": 0, "007": 7, "999999999": 999_999_999},
            ["-999999", "250,000+", "1234567890", "+1", " 1"],
        ),
        (
            percentage,
            {"0": 0, "12.5": 12.5, "100.0": 100, "0099": 99},
            ["-", "100.1", "7.", ".5", "-1", "1e1"],
        ),
        (
            lenient_float,
            {" -087.5 ": -87.5, "1e2": 100, ".5": 0.5, "400.": 400},
            ["12,5", "12.5°", "1d", "NaN", "0x1p3"],
        ),
    ],
    ids=["whole_number", "percentage", "lenient_float"],
)
def test_numeric_parsers_return_null_for_invalid_input(evaluate, read, numbers, others):
    expected = numbers | dict.fromkeys([None, "", "N/A", "1\n", *others])
    assert evaluate(read(TEXT), expected) == expected


def test_in_state_matches_integer_cast_of_first_two_characters(evaluate):
    geoids = [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product("016 +-.x", repeat=length)
    ]
    for state in (1, 6, 11, 60):
        cast_predicate = substring(TEXT, 1, 2).try_cast("int").eqNullSafe(state)
        assert evaluate(in_state(state, TEXT), geoids) == evaluate(
            cast_predicate, geoids
        )


def test_valid_coordinates_are_plain_decimals_in_range_and_not_both_zero(spark):
    valid = [
        ("90", "-180.000"),
        ("+040.7", "-0077"),
        ("0", "0.0001"),
        ("-89.999", "179.999"),
    ]
    invalid = [
        ("0.0", "-0"),
        ("90.0000000000000000001", "1"),
        ("1", "180.1"),
        ("1.", "1"),
        ("1 ", "1"),
        (None, "1"),
    ]
    positions_df = create_local_dataframe(
        spark, valid + invalid, "latitude string, longitude string"
    )
    assert positions_df.filter(is_valid_position()).collect() == valid
    assert positions_df.filter(~is_valid_position()).collect() == invalid


def test_grid_index_matches_exact_decimal_arithmetic(evaluate):
    fractions = [
        "",
        ".0",
        ".7",
        ".73",
        ".730",
        ".7299999999999999999999",
        ".7300000000000000000001",
        ".001",
    ]
    texts = [
        "".join(parts)
        for parts in product(["", "+", "-"], ["0", "40", "0179"], fractions)
    ]
    assert evaluate(to_grid_index(TEXT), texts) == {
        text: math.floor(Decimal(text) * 100) for text in texts
    }


def test_great_circle_distances_match_known_values(spark):
    pairs = [
        (0, 0, 90, 0),
        (10, 20, -10, -160),
        (0, 179.5, 0, -179.5),
        (40.7, -77, 40.7, -77),
    ]
    distances = (
        spark.range(1)
        .select(*(great_circle_m(*map(lit, pair)) for pair in pairs))
        .first()
    )
    half_circumference = math.pi * 6_371_000
    assert list(distances) == pytest.approx(
        [half_circumference / 2, half_circumference, half_circumference / 180, 0]
    )
