"""Tests for merging batches into the cleaned customer table. All customers are synthetic."""

import math
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, input_file_name

from holdfast.operators.cleaning import drop_duplicate_rows
from holdfast.operators.skew import reduce_crowded
from holdfast.plans import quality_sql, streams
from holdfast.schema import SEGMENT_COLUMNS
from holdfast.sources.merged_table import SLICES_PER_BUCKET, MergedTable
from holdfast.sources.tables import create_small_table
from tests.support import assert_same_table, query_duckdb, rows, shuffled_columns

SCHEMA = "id string, city string, bill double"
DEDUPLICATE_KEEP_LOWEST_ID = partial(drop_duplicate_rows, id_col="id")


@pytest.fixture
def table(spark, tmp_path):
    schema = create_small_table(spark, [], SCHEMA).schema
    keys = ["city", "bill"]
    return MergedTable(
        spark,
        str(tmp_path),
        schema,
        keys,
        DEDUPLICATE_KEEP_LOWEST_ID,
        single_shuffle=True,
    )


def make_customers(spark, num_rows, bill="id"):
    columns = ["string(id) AS id", "'Ash' AS city", f"double({bill}) AS bill"]
    return spark.range(num_rows, numPartitions=2).selectExpr(*columns)


def test_customer_batch_is_shuffled_once(spark, small_dir, written):
    cleaned_df = streams.stream_clean_customers(spark, small_dir)
    assert sum(len(shuffled_columns(df)) for df in written) == 1
    assert_same_table(cleaned_df, query_duckdb(quality_sql.CLEAN_CUSTOMERS, small_dir))


def test_batch_is_sorted_by_categorical_columns_before_shuffle(
    spark, odd_dir, monkeypatch
):
    staged_rows = []

    def reduce_spy(batch_df, *args):
        staged_rows.extend(
            batch_df.select(input_file_name(), *SEGMENT_COLUMNS).collect()
        )
        return reduce_crowded(batch_df, *args)

    monkeypatch.setattr("holdfast.sources.merged_table.reduce_crowded", reduce_spy)
    cleaned_df = streams.stream_clean_customers(spark, odd_dir)
    assert staged_rows and staged_rows == sorted(staged_rows)
    assert_same_table(cleaned_df, query_duckdb(quality_sql.CLEAN_CUSTOMERS, odd_dir))


def test_merge_handles_nulls_duplicates_and_empty_batches_across_shuffle_modes(
    spark, table
):
    first = [
        ("b", None, None),
        ("d", "", math.nan),
        ("f", "Ash", 0.0),
        (None, "Elm", 1.0),
    ]
    second = [
        ("a", None, None),
        ("c", "", math.nan),
        ("e", "Ash", -0.0),
        ("a", " ", None),
    ] * 2
    table.merge(create_small_table(spark, [], SCHEMA), "nothing")
    assert rows(table.read()) == []
    replace(table, single_shuffle=False).merge(
        create_small_table(spark, first, SCHEMA), "first"
    )
    table.merge(create_small_table(spark, second, SCHEMA), "second")
    assert_same_table(
        table.read(), create_small_table(spark, [*second[:4], first[3]], SCHEMA)
    )


def test_late_duplicate_merges_into_correct_bucket_across_shuffle_modes(spark, table):
    table = replace(table, bucket_bytes=20_000)
    replace(table, single_shuffle=False).merge(make_customers(spark, 5000), "large")
    num_buckets = len(table.read().inputFiles())
    duplicate_df = create_small_table(spark, [("!", "Ash", 7.0)], SCHEMA)
    table.merge(duplicate_df, "late")
    table.merge(create_small_table(spark, [], SCHEMA), "nothing")
    assert num_buckets > 1 and len(table.superseded_folders()) == 1
    assert len(table.read_around(duplicate_df).inputFiles()) == SLICES_PER_BUCKET
    assert_same_table(
        table.read(),
        make_customers(spark, 5000).filter("bill != 7").union(duplicate_df),
    )

    table.merge(make_customers(spark, 10_000), "doubling")
    assert len(table.read().inputFiles()) > num_buckets * SLICES_PER_BUCKET
    assert_same_table(
        table.read(),
        make_customers(spark, 10_000).filter("bill != 7").union(duplicate_df),
    )


def test_hot_key_is_deduplicated_early_to_avoid_partition_skew(spark, table, written):
    skewed_df = make_customers(spark, 5000, bill="if(id % 5 = 0, NULL, id)")
    table.merge(skewed_df, "skewed")
    assert len(shuffled_columns(written[-1])) == 2
    assert_same_table(table.read(), skewed_df.filter("bill IS NOT NULL OR id = '0'"))


def test_only_skewed_partitions_are_deduplicated(spark):
    skewed_df = make_customers(spark, 200, bill="if(id < 100, -1, least(id, 198))")
    partition_id = (col("bill") < 0).cast("int")
    reduced_df = reduce_crowded(
        skewed_df, partition_id, ["city", "bill"], DEDUPLICATE_KEEP_LOWEST_ID
    )
    assert_same_table(reduced_df, skewed_df.filter("bill > 0 OR id = '0'"))
