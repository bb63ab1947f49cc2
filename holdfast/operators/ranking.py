"""Global and per-group ranking that never sorts an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from holdfast.functions.draws import uniform
from holdfast.functions.sql_text import quoted
from holdfast.operators.joins import null_safe_join
from holdfast.schema import SEED
from holdfast.sources.scratch import materialize

Ordering = Sequence[Column | str]


def top_n(df: DataFrame, order: Ordering, n: int, rank_col: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each partition emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Ordering, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so a skewed group
    shuffles at most ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``version`` columns."""
    non_keys = [name for name in df.columns if name not in keys]
    latest = expr(
        f"max_by(struct({quoted(*non_keys)}), struct({quoted(*version)})) AS _latest"
    )
    exprs = (
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    )
    return df.groupBy(*keys).agg(latest).selectExpr(*exprs)


def sample_one_per_group(
    df: DataFrame, by: Sequence[str], id_col: str, seed: int = SEED
) -> DataFrame:
    """Sample one id uniformly per group, and count the group's distinct ids in ``choices``."""
    sort_key = struct(uniform(seed, "pick", *by, id_col), id_col)
    distinct_ids = df.select(*by, id_col).distinct()
    return distinct_ids.groupBy(*by).agg(
        count("*").alias("choices"), min_by(id_col, sort_key).alias(id_col)
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order: Ordering, value_cols: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum ``<col>_before`` and its total ``<col>_total``.

    ``order`` must be unique within a group. A plain window would sort each group in a single task.
    Instead, rows are range-partitioned into evenly sized slices that are summed independently. If
    there are several slices, only their subtotals are accumulated across the group.
    """
    # Range boundaries are resampled on every evaluation, so materialize to keep the slices stable.
    sliced = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(window: WindowSpec, suffix: str) -> dict[str, Column]:
        sums = {name: F.sum(name).over(window) for name in value_cols}
        return {
            f"{name}_{suffix}": coalesce(total, lit(0)) for name, total in sums.items()
        }

    local_sums = sum_over(preceding_rows, "before")
    totals = sum_over(group_window, "total")
    if len(sliced.inputFiles()) == 1:
        return sliced.withColumns(local_sums | totals).drop("_slice")

    offsets = (
        sliced.groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns(sum_over(preceding_slices, "before") | totals)
        .drop(*value_cols)
    )
    prefix_sums = {name: col(name) + value for name, value in local_sums.items()}
    return (
        null_safe_join(sliced, offsets, [*by, "_slice"])
        .withColumns(prefix_sums)
        .drop("_slice")
    )
