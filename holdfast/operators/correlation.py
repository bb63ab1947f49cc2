"""Pearson correlation among features and with the label, for tables without missing values."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg

from holdfast.functions.sql_text import number, quoted
from holdfast.schema import CHURNER, STAYER
from holdfast.sources.tables import create_small_table

CORRELATION_THRESHOLD = 0.7

Correlations = dict[tuple[str, str], float | None]


class PruningResult(NamedTuple):
    """The pruned table, the ``kept`` features, and diagnostics explaining the selection.

    ``report`` has one row per feature, and ``matrix`` is the :func:`correlation_matrix`.
    """

    table: DataFrame
    kept: list[str]
    report: DataFrame
    matrix: DataFrame


class _ColumnScale(NamedTuple):
    """A power-of-two factor that scales a column into [-1, 1], and its approximate scaled mean."""

    factor: float
    centre: float
    varies: bool

    def applied_to(self, name: str) -> str:
        return f"double({quoted(name)}) * {number(self.factor)}"


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute the correlation of every ordered column pair, or None if either is constant.

    The first scan computes scaling and centring parameters to avoid overflow and catastrophic
    cancellation on extreme values. The second sums cross products with one matrix multiplication
    per batch.
    """
    scales = {
        name: scale
        for name, scale in _compute_scales(df, columns).items()
        if scale.varies
    }
    correlations = {(a, b): None for a in columns for b in columns}
    if not scales:
        return correlations
    num_cols = len(scales) + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_cols, num_cols))
        for batch in batches:
            matrix = np.array([column.to_numpy() for column in batch.columns])
            gram += matrix @ matrix.T
        yield pa.record_batch([np.arange(gram.size), gram.ravel()], ["cell", "total"])

    centred_exprs = (
        f"{scale.applied_to(name)} - {number(scale.centre)}"
        for name, scale in scales.items()
    )
    centred_df = df.selectExpr("1D", *centred_exprs).toDF(*map(str, range(num_cols)))
    gram_df = (
        centred_df.mapInArrow(sum_products, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    sums = np.array([total for _, total in sorted(gram_df.collect())]).reshape(
        num_cols, num_cols
    )
    moments = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0]
    matrix = (moments / np.sqrt(np.outer(moments.diagonal(), moments.diagonal()))).clip(
        -1, 1
    )
    for a, row in zip(scales, matrix.tolist()):
        correlations |= {(a, b): value for b, value in zip(scales, row)}
    return correlations


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], selected_cols: Sequence[str]
) -> DataFrame:
    """Return one row per ordered column pair. ``after_pruning`` flags pairs with both selected."""
    return _matrix_to_df(
        df.sparkSession, compute_correlations(df, columns), selected_cols
    )


def _matrix_to_df(
    spark: SparkSession, matrix: Correlations, selected_cols: Sequence[str]
) -> DataFrame:
    rows = [
        (a, b, value, a in selected_cols and b in selected_cols)
        for (a, b), value in matrix.items()
    ]
    schema = (
        "feature_a string, feature_b string, correlation double, after_pruning boolean"
    )
    return create_small_table(spark, rows, schema)


def prune_correlated(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = CORRELATION_THRESHOLD,
    prefer: Sequence[str] = (),
) -> PruningResult:
    """Keep one feature from each highly correlated group.

    Features are considered in the order of ``prefer``, then ``columns``. A feature is dropped if
    its absolute correlation with an already selected feature exceeds ``threshold``.
    """
    matrix = compute_correlations(df, columns)
    selected_cols, report_rows = [], []
    for order, name in enumerate(dict.fromkeys([*prefer, *columns]), start=1):
        correlated_col = next(
            (
                other
                for other in selected_cols
                if abs(matrix[name, other] or 0) > threshold
            ),
            None,
        )
        if correlated_col is None:
            selected_cols.append(name)
        report_rows.append(
            (
                name,
                order,
                correlated_col is None,
                correlated_col,
                matrix.get((name, correlated_col)),
            )
        )
    schema = "feature string, walk_order int, kept boolean, covered_by string, correlation double"
    pruned_df = df.drop(*(name for name in columns if name not in selected_cols))
    report_df = create_small_table(df.sparkSession, report_rows, schema)
    return PruningResult(
        pruned_df,
        selected_cols,
        report_df,
        _matrix_to_df(df.sparkSession, matrix, selected_cols),
    )


def label_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's correlation with a 0/1 label and its per-class means, in two scans."""
    scales = _compute_scales(df, [*columns, label])
    label_sql = quoted(label)

    def build_stats_expr(name: str) -> str:
        scaled = scales[name].applied_to(name)
        factor = number(scales[name].factor)
        both_vary = scales[name].varies and scales[label].varies
        means = (
            f"avg(if({label_sql} = {c}, {scaled}, NULL)) / {factor}"
            for c in (STAYER, CHURNER)
        )
        return f"array({f'corr({scaled}, {label_sql})' if both_vary else 'NULL'}, {', '.join(means)})"

    stats_row = df.selectExpr(*map(build_stats_expr, columns)).first()
    schema = (
        "feature string, correlation double, stayer_mean double, churner_mean double"
    )
    return create_small_table(
        df.sparkSession,
        [(name, *stats) for name, stats in zip(columns, stats_row)],
        schema,
    )


def _compute_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, _ColumnScale]:
    double_cols = (F.col(quoted(name)).cast("double") for name in columns)
    summary = array(*(array(F.min(col), F.max(col), avg(col)) for col in double_cols))
    scales = {}
    for name, (min_value, max_value, mean) in zip(columns, df.agg(summary).first()[0]):
        exponent = math.frexp(max(abs(min_value or 0), abs(max_value or 0)))[1]
        factor = math.ldexp(1, -max(exponent, -1000))
        centre = mean * factor if mean and math.isfinite(mean) else 0.0
        scales[name] = _ColumnScale(factor, centre, min_value != max_value)
    return scales
