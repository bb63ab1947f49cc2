"""Tests for joining the section tables into a wide customer table. All customers are synthetic."""

import re
from dataclasses import replace

import pytest

from holdfast.operators.sections import Sections, assemble_customers
from holdfast.plans.inputs import source_sections
from holdfast.sources.tables import create_small_table
from tests.support import get_physical_plan, rows, shuffled_columns

QUARTERLY_SCHEMA = "customer_id string, fiscal_quarter string, loaded_at int"
STATUS_ROWS = [
    ("ann", "Q1", 1, 10),
    ("ann", "Q1", 2, None),
    ("ann", "Q2", None, 20),
    ("ann", None, 1, 30),
    ("bob", "Q1", 5, 40),
    (None, "Q1", 1, 50),
]
SERVICE_ROWS = [
    ("ann", "Q1", None, "undated"),
    ("ann", "Q1", 9, "A"),
    ("ann", "Q2", 1, "withdrawn"),
    ("ann", "Q2", 2, None),
    ("ann", None, 1, "no quarter"),
    ("bob", "Q1", 1, "B"),
    ("bob", "Q2", 1, "no status"),
    (None, "Q1", 1, "no customer"),
]
EXPECTED_ASSEMBLED_ROWS = [
    (None, "Q1", 50, None, None, None, None),
    ("ann", None, 30, 65, 1, 500, None),
    ("ann", "Q1", None, 65, 1, 500, "A"),
    ("ann", "Q2", 20, 65, 1, 500, None),
    ("bob", "Q1", 40, None, None, None, "B"),
]


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def sections(spark):
    locations = [("ann", 1), ("bob", None), (None, 1)]
    return Sections(
        create_small_table(
            spark, [("ann", 65), (None, 1)] * 2, "customer_id string, age int"
        ),
        create_small_table(spark, locations * 2, "customer_id string, zip_code int"),
        create_small_table(
            spark, [(1, 1, 500)], "population_id int, zip_code int, population int"
        ),
        create_small_table(
            spark, SERVICE_ROWS + SERVICE_ROWS[:2], f"{QUARTERLY_SCHEMA}, offer string"
        ),
        create_small_table(
            spark, STATUS_ROWS + STATUS_ROWS[:2], f"{QUARTERLY_SCHEMA}, cltv int"
        ),
    )


def test_sections_are_shuffled_once_and_joined_rows_are_not_reshuffled(
    spark, small_dir
):
    wide_df = assemble_customers(source_sections(spark, small_dir))
    shuffles = [
        set(columns)
        for columns in shuffled_columns(wide_df)
        if "customer_id" in columns
    ]
    assert len(shuffles) == 3
    assert not any({"churn_score", "offer"} <= columns for columns in shuffles)


def test_partition_count_follows_session_config(spark, small_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "7"})
    plan = get_physical_plan(assemble_customers(source_sections(spark, small_dir)))
    assert set(re.findall(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan)) == {
        "14"
    }


def test_null_join_keys_do_not_match_and_latest_record_keeps_its_nulls(sections):
    assert rows(assemble_customers(sections)) == EXPECTED_ASSEMBLED_ROWS


def test_empty_services_yield_nulls_and_empty_status_yields_no_rows(sections):
    no_services = replace(sections, services=sections.services.limit(0))
    assert rows(assemble_customers(no_services)) == [
        (*row[:-1], None) for row in EXPECTED_ASSEMBLED_ROWS
    ]
    assert (
        rows(assemble_customers(replace(sections, status=sections.status.limit(0))))
        == []
    )


def test_hot_key_is_deduplicated_before_join(spark, sections):
    def add_duplicates(df):
        duplicates_df = (
            df.filter("customer_id = 'ann'").crossJoin(spark.range(500)).drop("id")
        )
        return df.union(duplicates_df)

    names = ("demographics", "locations", "services", "status")
    skewed = replace(
        sections, **{name: add_duplicates(getattr(sections, name)) for name in names}
    )
    wide_df = assemble_customers(skewed)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(customer_id.*ENSURE_REQ", get_physical_plan(wide_df)
            )
        )
        == 3
    )
    assert rows(wide_df) == EXPECTED_ASSEMBLED_ROWS


def test_customer_with_many_quarters_is_not_split_across_partitions(
    spark, sections, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    key_exprs = [
        "'ann' AS customer_id",
        "string(id) AS fiscal_quarter",
        "1 AS loaded_at",
    ]
    status_df = spark.range(3000, numPartitions=4).selectExpr(*key_exprs, "id AS cltv")
    services_df = spark.range(3000, numPartitions=4).selectExpr(
        *key_exprs, "string(id) AS offer"
    )
    wide_df = assemble_customers(
        replace(sections, status=status_df, services=services_df)
    )
    assert rows(wide_df) == sorted(
        ("ann", str(n), n, 65, 1, 500, str(n)) for n in range(3000)
    )
