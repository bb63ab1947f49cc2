"""Tests for shuffle key ordering during deduplication. All customers are synthetic."""

import math

import pytest

from holdfast.operators.cleaning import categories_first, drop_duplicate_rows
from holdfast.plans.inputs import cleaned_extract
from holdfast.plans.streams import stream_daily_request_quality
from holdfast.schema import SEGMENT_COLUMNS
from holdfast.sources.tables import create_small_table
from tests.support import assert_same_table, get_physical_plan, rows, shuffled_columns

SCHEMA = "id string, bill double, city string, contract string"


def test_request_quality_shuffles_categorical_columns_first_without_hash(
    spark, small_dir, written
):
    stream_daily_request_quality(spark, small_dir)
    (shuffle_cols,) = shuffled_columns(written[0])
    assert shuffle_cols[: len(SEGMENT_COLUMNS)] == list(SEGMENT_COLUMNS)
    assert len(shuffle_cols) == len(cleaned_extract(spark, small_dir).columns)


def test_categories_first_resets_on_exit_and_preserves_results(spark, odd_dir):
    with categories_first():
        scoped_df = cleaned_extract(spark, odd_dir)
    default_df = cleaned_extract(spark, odd_dir)
    assert "xxhash64" in get_physical_plan(
        default_df
    ) and "xxhash64" not in get_physical_plan(scoped_df)
    assert_same_table(scoped_df, default_df)


@pytest.mark.parametrize(
    "categories", [[], ["contract"], ["absent"], ["id", "contract", "city"]]
)
def test_specifying_categorical_columns_does_not_change_results(spark, categories):
    unique_rows = [
        ("a", None, None, None),
        ("a", None, None, ""),
        ("b", math.nan, "Ash", " "),
        ("c", 0.0, "Ash", " "),
        (None, 0.0, "Elm", " "),
    ]
    duplicates = [
        ("x", None, None, None),
        ("y", math.nan, "Ash", " "),
        (None, -0.0, "Ash", " "),
    ]
    df = create_small_table(spark, duplicates + unique_rows * 2, SCHEMA)
    deduped_df = drop_duplicate_rows(df, "id", categories)
    assert_same_table(deduped_df, create_small_table(spark, unique_rows, SCHEMA))
    assert rows(drop_duplicate_rows(df.limit(0), "id", categories)) == []
