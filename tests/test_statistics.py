"""Test quantiles, box plot statistics, profiling and correlations against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from holdfast.operators import profiling
from holdfast.operators.boxes import box_stats
from holdfast.operators.correlation import (
    compute_correlations,
    label_correlation,
    prune_correlated,
)
from holdfast.operators.quantiles import exact_splits
from holdfast.operators.rates import raw_churn_rate_of_top_groups
from holdfast.plans import exploration, features, quality
from holdfast.schema import PREFERRED_COLUMNS
from holdfast.sources.tables import create_small_table
from tests.support import rows


def is_within_rank_error(values, estimate, quantile):
    """Return whether ``estimate`` occurs in ``values`` within the rank error bound for ``quantile``."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


@pytest.mark.parametrize("bins", [4, 7])
def test_exact_splits_handle_edge_case_distributions(spark, bins):
    rng, n = np.random.default_rng(0), 3001
    columns = {
        "both_signs": rng.normal(size=n),
        "all_magnitudes": rng.choice([-1, 1], n) * 10 ** rng.uniform(-320, 308, n),
        "adjacent_doubles": 1e15 + rng.integers(100_000, size=n) / 8,
        "mostly_zero": np.where(rng.random(n) < 0.6, -0.0, rng.random(n)),
        "partly_missing": rng.choice([1.0, 2.0, 3.5, math.nan, math.inf, -math.inf], n),
        "missing": np.full(n, math.nan),
    }
    splits = exact_splits(spark.createDataFrame(pa.table(columns)), list(columns), bins)
    for name, values in columns.items():
        sorted_values = np.sort(values[np.isfinite(values)])
        ranks = [
            math.ceil(step * len(sorted_values) / bins)
            for step in range(1, bins)
            if len(sorted_values)
        ]
        assert splits[name] == [sorted_values[rank - 1] for rank in ranks], name


def test_approximate_splits_are_within_rank_error(result, medium_dir):
    cleaned = result(quality.clean_customers, medium_dir)
    splits = result(features.quartile_splits_approx, medium_dir)
    assert len(splits) == 15 and (splits.n == len(cleaned)).all()
    for split in splits.itertuples():
        assert is_within_rank_error(
            cleaned[split.feature], split.split_value, split.quartile / 4
        )
        assert split.rows_below == (cleaned[split.feature] < split.split_value).sum()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_city_quartiles_are_within_rank_error(result, request, tables):
    data_dir = request.getfixturevalue(tables)
    extract = pd.read_parquet(f"{data_dir}/churn_extract.parquet")
    charges = extract[np.isfinite(extract.monthly_charges)]
    groups = charges.groupby(["city", "churn_value"], dropna=False).monthly_charges.agg(
        list
    )
    estimates = result(exploration.charge_quartiles_by_city_approx, data_dir)
    matched = estimates.merge(groups.reset_index(), validate="one_to_one")
    assert len(matched) == len(groups) == len(estimates)
    for group in matched.itertuples():
        values = np.array(group.monthly_charges)
        assert group.n == len(values)
        for estimate, quantile in [
            (group.q1, 0.25),
            (group.median, 0.5),
            (group.q3, 0.75),
        ]:
            assert is_within_rank_error(values, estimate, quantile)


def test_value_on_iqr_fence_is_whisker_not_outlier(spark):
    values = [-50.0, 0.1, 0.1, 0.2, 0.2, 0.3, 0.3, 0.6, 9.0, math.nan, None]
    df = create_small_table(
        spark, [("all", value) for value in values], "box string, value double"
    )
    (stats,) = rows(box_stats(df, ["box"], "value"))
    assert stats == pytest.approx(("all", 9, 0.1, 0.2, 0.3, 0.1, 0.6, 2))


def test_duplicate_churner_inflates_raw_churn_rate_above_one(spark):
    df = create_small_table(spark, [("a", 1, 1)] * 2, "city string, id int, left int")
    assert rows(raw_churn_rate_of_top_groups(df, "city", "left", "id")) == [
        (1, "a", 1, 2, 2.0)
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_cardinality_estimates_are_within_tolerance(result, request, tables):
    data_dir = request.getfixturevalue(tables)
    extract = pq.read_table(f"{data_dir}/churn_extract.parquet")
    estimates = result(quality.column_cardinality_approx, data_dir)
    assert sorted(estimates.column_name) == sorted(extract.column_names)
    for name, estimate in zip(estimates.column_name, estimates.distinct_values):
        exact = pc.count_distinct(extract[name]).as_py()
        assert abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
            exact == 0
        )


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr("id", "id % 3000 AS few")
    duplicated_df = df.union(df).repartition(7)
    assert rows(profiling.column_cardinality(duplicated_df)) == rows(
        profiling.column_cardinality(df)
    )


def test_correlation_is_null_for_constants_and_scale_invariant(spark):
    df = spark.range(1, 5).selectExpr(
        "id * 1e-30 AS tiny", "-id * 1e200 AS huge", "0.1 AS flat"
    )
    matrix = compute_correlations(df, df.columns)
    assert matrix["tiny", "huge"] == pytest.approx(-1) and matrix["tiny", "tiny"] == 1
    assert matrix["flat", "flat"] is None and matrix["tiny", "flat"] is None


def test_correlation_is_numerically_stable_for_extreme_values(spark):
    values = [(1e308, 1e200, 1e9 + 1, 1), (-1e308, 2.0, 1e9, 0), (0.0, 4.0, 1e9, 0)]
    df = create_small_table(
        spark, values, "wide double, spike double, offset double, label int"
    )
    matrix = compute_correlations(df, df.columns)
    assert matrix["wide", "label"] == pytest.approx(math.sqrt(0.75))
    assert matrix["spike", "offset"] == pytest.approx(1)
    (spike_row,) = label_correlation(df, ["spike"], "label").collect()
    assert spike_row[1:] == pytest.approx((1, 3, 1e200))


def test_pruning_ignores_correlation_with_dropped_features(spark):
    df = spark.range(4).selectExpr(
        "id % 2 AS a", "-(id % 2 + id div 2) AS b", "id div 2 AS c"
    )
    pruning = prune_correlated(df, df.columns)
    assert pruning.table.columns == ["a", "c"]
    assert rows(pruning.report)[1] == (
        "b",
        2,
        False,
        "a",
        pytest.approx(-math.sqrt(0.5)),
    )
    assert prune_correlated(df, df.columns, prefer=["b"]).table.columns == ["b"]


def test_pruning_removes_correlated_customer_features(
    spark, result, small_dir, tmp_path
):
    encoded = result(features.encode_categories, small_dir)
    matrix = encoded.drop(columns=["customer_id", "churn_value"]).corr()
    report_df = features.prune_correlated(spark, small_dir, str(tmp_path)).orderBy(
        "walk_order"
    )
    selected_features, feature_order = [], dict.fromkeys([*PREFERRED_COLUMNS, *matrix])
    for row, name in zip(report_df.collect(), feature_order, strict=True):
        correlated_with = next(
            (other for other in selected_features if abs(matrix[name][other]) > 0.7),
            None,
        )
        assert (row.feature, row.kept, row.covered_by) == (
            name,
            correlated_with is None,
            correlated_with,
        )
        selected_features += [name] * row.kept
    output_df = spark.read.parquet(str(tmp_path / "customers"))
    assert set(output_df.columns) == {
        "customer_id",
        "churn_value",
        *selected_features,
    } and len(selected_features) < len(matrix)
