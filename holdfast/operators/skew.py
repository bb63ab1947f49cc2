"""Skew mitigation for shuffles that, unlike aggregations, have no map-side combine."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, xxhash64

# Deduplication needs an extra shuffle, so it is only worthwhile if it removes half of the rows.
SKEW_THRESHOLD_ROWS_PER_KEY = 2


def reduce_crowded(
    df: DataFrame,
    partition: Column,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``reducer``, which returns one row per key, to the skewed partitions of ``df``.

    ``partition`` assigns partition IDs, roughly one per task. It must be derived from the keys and
    never be null. Hot keys are reduced before they can overload a task, while other duplicates are
    left for the caller to reduce after its shuffle. Skew detection requires an extra scan of the
    keys, so ``df`` should be materialized or cheap to recompute.
    """
    stats = (
        df.select(partition.alias("part"), xxhash64(*keys).alias("key"))
        .groupBy("part")
        .agg(
            count("*").alias("rows"),
            approx_count_distinct("key", rsd=0.1).alias("keys"),
        )
    )
    skewed = stats.filter(
        col("rows") > SKEW_THRESHOLD_ROWS_PER_KEY * col("keys")
    ).collect()
    if not skewed:
        return df
    is_skewed = partition.isin([row.part for row in skewed])
    return df.filter(~is_skewed).unionByName(reducer(df.filter(is_skewed)))
