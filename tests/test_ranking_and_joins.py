"""Test ranking and joins on data with skewed keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from holdfast.operators import joins
from holdfast.operators.ranking import running_totals, top_k_per_group, top_n
from holdfast.sources.tables import create_small_table
from tests.support import assert_same_table, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a null key in half the rows and 50 keys across the rest."""
    key_expr = "if(id % 2 = 0, NULL, id % 100) AS key"
    return spark.range(4000, numPartitions=16).selectExpr(
        "id", key_expr, "id % 7 AS amount"
    )


def test_running_totals_match_window_function(skewed, as_if_huge, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    window = Window.partitionBy("key")
    cumulative_sum = F.sum("amount").over(window.orderBy(desc("id")))
    expected_df = skewed.withColumns(
        {
            "amount_before": cumulative_sum - col("amount"),
            "amount_total": F.sum("amount").over(window),
        }
    )
    totals_df = running_totals(skewed, ["key"], [desc("id")], ["amount"])
    assert_same_table(totals_df, expected_df)
    rows_with_partition_id = totals_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key is None}) > 3


def test_top_rows_are_limited_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, ["key"], [desc("amount"), "id"], 2)
    assert rows(top_k_df.filter("key IS NULL")) == [(6, None, 6, 1), (20, None, 6, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)

    top_n_df = top_n(skewed, [desc("amount"), "id"], 2)
    assert rows(top_n_df) == [(1, 6, None, 6), (2, 13, 13, 6)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_n_df)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("frequency", [None, "count"])
def test_large_lookup_join_is_salted_and_matches_unsalted_join(
    skewed, as_if_huge, how, frequency
):
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key < 50")
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how, frequency)
    assert_same_table(joined_df, joins.null_safe_join(skewed, lookup_df, ["key"], how))
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    rows_with_partition_id = joined_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key is None}) > 2


def test_lookup_is_broadcast_only_within_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_in_broadcast(
        create_small_table(spark, [("short",)], "text string")
    )
    assert not joins.fits_in_broadcast(
        create_small_table(spark, [("long" * 500,)], "text string")
    )
