"""Deterministic, hash-based random numbers.

Each value is a hash of a seed, a namespace and the row's key. Unlike ``rand``, it does not depend
on partitioning or row order, so reruns and task retries after executor loss give the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def uniform(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) per key. Different namespaces give independent values."""
    hashed = xxhash64(lit(f"{seed}:{namespace}"), *keys)
    return shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def uniform_index(
    count: Column | int, seed: int, namespace: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``count - 1`` per key."""
    return floor(uniform(seed, namespace, *keys) * count).cast("int")
