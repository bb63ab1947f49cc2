"""Arithmetic on ``array<double>`` vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, zip_with

from holdfast.functions import sql_text


def vector_add(a: Column, b: Column) -> Column:
    """Return the element-wise sum ``a + b``."""
    return zip_with(a, b, lambda x, y: x + y)


def scaled_difference(a: Column, b: Column, factor: Column) -> Column:
    """Return ``factor * (a - b)``, where ``factor`` is a scalar."""
    return zip_with(a, b, lambda x, y: factor * (x - y))


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    squares = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return aggregate(squares, lit(0.0), lambda acc, x: acc + x)


def project(vector_col: str, direction: Sequence[float]) -> Column:
    """Return the dot product of a vector column and a constant direction vector.

    The sum is unrolled because Spark generates code for arithmetic but interprets array lambdas.
    """
    terms = (
        f"{sql_text.quoted(vector_col)}[{axis}] * {sql_text.number(weight)}"
        for axis, weight in enumerate(direction)
    )
    return expr(sql_text.balanced_sum(terms))
