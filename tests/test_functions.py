"""Tests for column expressions against plain Python reference results."""

import csv
import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from holdfast.functions import sql_text
from holdfast.functions.csv_fields import split_fields
from holdfast.functions.draws import uniform
from holdfast.functions.numbers import parse_number, rounded_ratio, bucket_label
from holdfast.functions.vectors import (
    project,
    scaled_difference,
    squared_distance,
    vector_add,
)
from holdfast.sources.tables import create_small_table


def evaluate(spark, expression, values, data_type):
    df = create_small_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_only_decimal_numbers_are_parsed(spark):
    valid = {
        " 2.5 ": 2.5,
        "+7": 7.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "1e999": math.inf,
    }
    invalid = [
        "",
        " ",
        "n/a",
        "$8",
        "8,1",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "\t5",
        "5\n",
        ".",
        None,
    ]
    parsed = evaluate(
        spark, parse_number(col("value"), padded=True), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_integers_must_be_unpadded_and_in_range(spark):
    raw_values = ["007", "-2147483648", "2147483648", " 1", "1.0"]
    parsed = evaluate(spark, parse_number(col("value"), "int"), raw_values, "string")
    assert parsed == [7, -(2**31), None, None, None]


def test_ratios_are_rounded_exactly_with_halves_away_from_zero(spark):
    numerators = range(-401, 402)
    expected = [
        (Decimal(n) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP) for n in numerators
    ]
    ratio = rounded_ratio(col("value"), lit(200), 2)
    assert evaluate(spark, ratio, numerators, "bigint") == [
        float(value) for value in expected
    ]
    assert evaluate(spark, rounded_ratio(lit(1), col("value"), 2), [0], "bigint") == [
        None
    ]


def test_bucket_bounds_are_inclusive(spark):
    labels = evaluate(
        spark, bucket_label(col("value"), [0, 10, 20]), [-1, 0, 10, 11, 20, 21], "int"
    )
    assert labels == [None, "0-10", "0-10", "11-20", "11-20", None]


def test_split_fields_matches_csv_module_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a ",', repeat=length)
    ]
    expected = [[field or None for field in next(csv.reader([line]))] for line in lines]
    assert evaluate(spark, split_fields(col("value")), lines, "string") == expected


def test_split_fields_preserves_very_long_quoted_field(spark):
    text = 'a "b", ' * 200_000
    line = '"' + text.replace('"', '""') + '",end'
    assert evaluate(spark, split_fields(col("value")), [line], "string") == [
        [text, "end"]
    ]


def test_random_draws_are_uniform_and_independent_across_purposes_and_seeds(spark):
    random_cols = [
        uniform(seed, purpose, "id") for seed, purpose in [(1, "a"), (1, "b"), (2, "a")]
    ]
    values = np.array(spark.range(20_000).select(*random_cols).collect())
    assert 0 <= values.min() and values.max() < 1
    assert (
        np.abs(np.sort(values, axis=0) - np.linspace(0, 1, len(values))[:, None]).max()
        < 0.015
    )
    assert np.abs(np.corrcoef(values.T) - np.eye(3)).max() < 0.03


def test_vector_arithmetic(spark):
    a, b = col("value"), lit([2.0, 4.0])
    results = struct(
        vector_add(a, scaled_difference(b, a, lit(0.25))),
        squared_distance(a, b),
        project("value", [-0.5, 1e-3]),
    )
    (row,) = evaluate(spark, results, [[-2.0, 1.0]], "array<double>")
    assert tuple(row) == ([-1.0, 1.75], 25.0, pytest.approx(1.001))


@pytest.mark.parametrize(
    "value", ["", "it's", "\\n", "${spark.master}", "') OR 1=1 --", "📶\0"]
)
def test_strings_round_trip_as_sql_literals(spark, value):
    assert spark.sql(f"SELECT {sql_text.text(value)}").first()[0] == value


def test_finite_numbers_round_trip_as_sql_literals(spark):
    values = [0.1, -5e-324, 1.7976931348623157e308, 1e22, 2**53 + 2.0]
    assert (
        list(spark.range(1).selectExpr(*map(sql_text.number, values)).first()) == values
    )
