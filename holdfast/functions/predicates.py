"""Helpers for combining predicates and converting the source systems' Yes/No flags."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def to_yes_no(condition: Column) -> Column:
    """Convert a boolean to "Yes" or "No", preserving nulls."""
    return when(condition, "Yes").when(~condition, "No")


def parse_yes_no(flag: Column) -> Column:
    """Return 1 for exactly "Yes", 0 for exactly "No", and null for any other value."""
    return when(flag == "Yes", 1).when(flag == "No", 0)
