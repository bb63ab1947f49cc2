"""Exact and approximate quantiles. Nulls, NaN and infinities are skipped throughout."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from holdfast.functions.numbers import is_finite
from holdfast.functions.sql_text import finite_or_null, number, quoted, text
from holdfast.operators.ranking import running_totals
from holdfast.sources.tables import create_small_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
RANK_ERROR = 0.001

# The first histogram is log-scaled, so it needs no value range and its size is bounded.
_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_RANGE = 8192

# A single task merges a group's sketches, one per partition, so cap the partition count.
_SKETCHES_PER_GROUP = 8192


class _RankTarget(NamedTuple):
    """A 1-based ``rank`` to locate among the values of ``column`` from ``low`` to ``high``."""

    column: str
    rank: int
    low: float
    high: float


def exact_splits(
    df: DataFrame, columns: Sequence[str], bins: int = 4
) -> dict[str, list[float]]:
    """Return each column's values at ranks ``ceil(n / bins)``, ``ceil(2n / bins)`` and so on.

    The data is never sorted. Each scan builds a histogram, and the next refines only the bucket
    containing the target rank, until that bucket has one distinct value. Only histograms are
    shuffled and collected. Monetary amounts take two scans regardless of row count.
    """
    values = _finite_values(df, columns)
    coarse_histograms = _compute_histograms(
        values, [(name, _log_bucket(name)) for name in columns]
    )
    targets = []
    for name, histogram in zip(columns, coarse_histograms):
        n = sum(bucket.rows for bucket in histogram)
        ranks = [-(-step * n // bins) for step in range(1, bins)] if n else []
        targets += [_narrow_rank_range(name, rank, histogram) for rank in ranks]

    while pending := [
        index for index, target in enumerate(targets) if target.low < target.high
    ]:
        bucket_specs = [
            (targets[index].column, _range_bucket(targets[index])) for index in pending
        ]
        for index, histogram in zip(pending, _compute_histograms(values, bucket_specs)):
            targets[index] = _narrow_rank_range(
                targets[index].column, targets[index].rank, histogram
            )
    return {
        name: [target.low for target in targets if target.column == name]
        for name in columns
    }


def _finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(f"{finite_or_null(name)} AS {quoted(name)}" for name in columns)
    )


def _log_bucket(column: str) -> str:
    value = quoted(column)
    return f"floor(signum({value}) * log1p(abs({value})) * {_BUCKETS_PER_LOG_UNIT})"


def _range_bucket(target: _RankTarget) -> str:
    value = quoted(target.column)
    low = number(target.low)
    high = number(target.high)
    bucket = f"floor(({value} - {low}) / ({high} - {low}) * {_BUCKETS_PER_RANGE})"
    return f"if({value} >= {low} AND {value} <= {high}, {bucket}, NULL)"


def _compute_histograms(
    df: DataFrame, bucket_specs: Sequence[tuple[str, str]]
) -> list[list[Row]]:
    """Compute a sorted histogram for each (column, bucket expression) pair in one scan."""
    if not bucket_specs:
        return []
    entries = ", ".join(
        f"struct({index} AS histogram, {bucket} AS bucket, {quoted(name)} AS value)"
        for index, (name, bucket) in enumerate(bucket_specs)
    )
    buckets = (
        df.selectExpr(f"inline(array({entries}))")
        .filter("bucket IS NOT NULL")
        .groupBy("histogram", "bucket")
        .agg(
            count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    histograms = defaultdict(list)
    for bucket in sorted(buckets.collect()):
        histograms[bucket.histogram].append(bucket)
    return [histograms[index] for index in range(len(bucket_specs))]


def _narrow_rank_range(column: str, rank: int, histogram: Sequence[Row]) -> _RankTarget:
    for bucket in histogram:
        if rank <= bucket.rows:
            return _RankTarget(column, rank, bucket.low, bucket.high)
        rank -= bucket.rows
    raise RuntimeError(f"The values of {column} changed between two scans.")


def approximate_splits(
    df: DataFrame, columns: Sequence[str], bins: int = 4, rank_error: float = RANK_ERROR
) -> dict[str, list[float]]:
    """Approximate :func:`exact_splits` in one scan, to within ``rank_error * n`` ranks."""
    values = _finite_values(df, columns)
    fractions = [step / bins for step in range(1, bins)]
    splits = values.approxQuantile(list(columns), fractions, _sketch_error(rank_error))
    return dict(zip(columns, splits))


def describe_splits(df: DataFrame, splits: dict[str, list[float]]) -> DataFrame:
    """Return one row per column and split, with exact counts of all values and those below it."""
    entries = []
    for name, column_splits in splits.items():
        value = finite_or_null(name)
        for split_no, split in enumerate(map(number, column_splits), start=1):
            counts = f"count({value}), {split}, count_if({value} < {split})"
            entries.append(f"struct({text(name)}, {split_no}, {counts})")
    rows = df.selectExpr(*entries).first() if entries else []
    schema = (
        "feature string, split_no int, n bigint, split_value double, rows_below bigint"
    )
    return create_small_table(df.sparkSession, rows, schema)


def approximate_quartiles(
    df: DataFrame, by: Sequence[str], column: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return each group's count ``n`` and sketch-based quartiles, which are observed values."""
    accuracy = math.ceil(1 / _sketch_error(rank_error))
    estimates = percentile_approx(column, list(QUARTILES.values()), accuracy)
    quartiles = [estimates[index].alias(name) for index, name in enumerate(QUARTILES)]
    values = df.filter(is_finite(col(column))).coalesce(_SKETCHES_PER_GROUP)
    return values.groupBy(*by).agg(count("*").alias("n"), *quartiles)


def _sketch_error(rank_error: float) -> float:
    """Reserve half of the allowed error for rank rounding when sketches are merged."""
    return rank_error / 2


def interpolated_quartiles(
    counts: DataFrame, by: Sequence[str], column: str, weight_col: str
) -> DataFrame:
    """Return each group's count ``n`` and exact quartiles, interpolated at ``(n - 1) * p``.

    ``counts`` has one row per group and distinct value, with its frequency in ``weight_col``.
    """
    ranked = running_totals(counts, by, [column], [weight_col])
    start_position = col(f"{weight_col}_before")
    n = col(f"{weight_col}_total")

    def value_at(position: Column) -> Column:
        return F.max(when(start_position <= position, col(column)))

    def interpolate_quantile(fraction: float) -> Column:
        position = (n - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    quartiles = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in QUARTILES.items()
    ]
    return ranked.groupBy(*by).agg(F.max(n).alias("n"), *quartiles)
