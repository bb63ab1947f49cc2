"""Test cleaning and encoding on tables other than the customer extract."""

import math

import pytest
from pyspark.ml.feature import QuantileDiscretizer, StringIndexer

from holdfast.operators.categories import CategoryCodes
from holdfast.operators.cleaning import (
    CleaningRules,
    blank_to_null,
    clean_table,
    audit_cleaning,
)
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.profiling import missing_profile
from holdfast.plans.inputs import materialize_customers
from holdfast.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES, MODEL_FEATURES
from holdfast.sources.tables import create_small_table
from tests.support import assert_same_table, get_physical_plan, rows


def test_cleaning_supports_custom_column_roles(spark):
    df = create_small_table(
        spark,
        [
            (7, "2.5", 1, "a"),
            (3, " 2.50", 1, None),
            (3, " 2.50", 1, None),
            (4, " ", 0, "b"),
        ],
        "`Account No` int, `Total Paid` string, `Has Left` int, Note string",
    )
    rules = CleaningRules("Account No", "Has Left", ["Note"], ["Total Paid"])
    assert rows(clean_table(df, rules)) == [(3, 2.5, 1)]
    assert rows(audit_cleaning(df, rules)) == [(4, 1, 1, 1, 1)]


def test_only_configured_markers_count_as_blank(spark):
    df = create_small_table(
        spark, enumerate([" ", None, "", "n/a"]), "id int, text string"
    )
    assert rows(missing_profile(df)) == [("id", 4, 0, 0, 0), ("text", 4, 1, 1, 2)]
    assert rows(missing_profile(df, ["", "n/a"]))[1] == ("text", 4, 1, 2, 3)
    assert rows(blank_to_null(df, ["text"])) == [
        (0, None),
        (1, None),
        (2, ""),
        (3, "n/a"),
    ]


@pytest.fixture
def encoder(spark):
    df = create_small_table(
        spark, zip("baccbacc", range(1, 9)), "plan string, amount int"
    )
    return FeatureEncoder.fit(df, ["plan"], ["amount"])


def test_codes_are_ordered_by_frequency_and_bins_are_left_inclusive(spark, encoder):
    assert encoder.codes.narrow == {"plan": ["c", "a", "b"]}
    assert encoder.splits == {"amount": [2.0, 4.0, 6.0]}
    encoded_df = encoder.encode(
        spark.range(1, 9).selectExpr("id", "'a' AS plan", "id AS amount")
    )
    assert [row[-1] for row in rows(encoded_df)] == [
        [1, code] for code in (0, 1, 1, 2, 2, 3, 3, 3)
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_unseen_and_missing_values_get_next_code_or_are_flagged(spark, encoder):
    values = [(1, "b", 99.0), (2, "new", 1.0), (3, "new", math.nan), (4, None, 1.0)]
    df = create_small_table(spark, values, "id int, plan string, amount double")
    assert [row[-1] for row in rows(encoder.encode(df))] == [
        [2, 3],
        [3, 0],
        [3, 4],
        [3, 0],
    ]
    assert rows(encoder.encode_checked(df)) == [
        (1, "ok", [2, 3]),
        (2, "unseen_category", None),
        (3, "incomplete", None),
        (4, "incomplete", None),
    ]


def test_encoder_save_load_round_trip_with_high_cardinality_column(
    spark, as_if_huge, tmp_path
):
    df = spark.range(600).selectExpr(
        "id",
        "string(id % 3) AS narrow",
        "string(greatest(id, 200)) AS wide",
        "id AS amount",
    )
    encoder = FeatureEncoder.fit(df, ["wide", "narrow"], ["amount"])
    assert encoder.codes.sizes == {"wide": 400, "narrow": 3}
    encoder.save(spark, str(tmp_path / "encoder"))
    reloaded = FeatureEncoder.load(spark, str(tmp_path / "encoder"))
    assert_same_table(reloaded.encode(df), encoder.encode(df))


def test_encoding_matches_mllib(spark, small_dir):
    customers_df = materialize_customers(spark, small_dir)

    def build_column_params(names):
        return {
            "inputCols": list(names),
            "outputCols": [f"{name}_code" for name in names],
        }

    indexed_df = (
        StringIndexer(**build_column_params(CATEGORICAL_FEATURES))
        .fit(customers_df)
        .transform(customers_df)
    )
    discretizer = QuantileDiscretizer(
        numBuckets=4, relativeError=0, **build_column_params(CONTINUOUS_FEATURES)
    )
    code_exprs = [f"{name}_code AS {name}" for name in MODEL_FEATURES]
    assert_same_table(
        FeatureEncoder.fit(customers_df)
        .encode(customers_df)
        .select("customer_id", *MODEL_FEATURES),
        discretizer.fit(indexed_df)
        .transform(indexed_df)
        .selectExpr("customer_id", *code_exprs),
    )


def test_numeric_inputs_match_fitted_string_categories(spark):
    train_df = spark.range(100).selectExpr(
        "if(id = 0, 'n/a', string(id)) AS wide", "'1' AS narrow"
    )
    numeric_df = spark.range(1, 2).selectExpr("id AS wide", "id AS narrow")
    assert rows(CategoryCodes.fit(train_df, train_df.columns).encode(numeric_df)) == [
        (0, 0)
    ]
