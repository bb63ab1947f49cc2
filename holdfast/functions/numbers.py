"""Column expressions for numeric parsing, validation, ratios and bucketing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, nullifzero, when

# Spark's casts also accept "NaN", "1d", tabs and hexadecimal, so validate strings before casting.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def parse_number(
    text: Column, data_type: str = "double", padded: bool = False
) -> Column:
    """Parse ``text`` as a number, or null if invalid. ``padded`` allows surrounding spaces."""
    pattern = INTEGER_PATTERN if data_type in _INTEGER_TYPES else DECIMAL_PATTERN
    padding = " *+" if padded else ""
    return when(
        text.rlike(rf"\A{padding}{pattern}{padding}\z"), text.try_cast(data_type)
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two counts, rounding half away from zero. Return null if the denominator is zero.

    Rounding uses integer arithmetic because a double cannot represent fractions such as 29/200
    exactly.
    """
    scale = 10**digits
    shifted = 2 * scale * F.abs(numerator) + denominator
    quotient = call_function("div", shifted, nullifzero(2 * denominator))
    return when(numerator < 0, -quotient).otherwise(quotient) / scale


def bucket_label(value: Column, edges: Sequence[int]) -> Column:
    """Label an integer's bucket: edges 0, 10, 20 give "0-10", "11-20", or null if out of range."""
    starts = [edges[0], *(edge + 1 for edge in edges[1:-1])]
    buckets = zip(starts, edges[1:])
    return coalesce(
        *(when(value.between(low, high), f"{low}-{high}") for low, high in buckets)
    )
