"""Tests for reports on a small synthetic dataset with hand-computed expected values."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.plans import exploration, inputs, quality, subscribers
from tests.odd_tables import customer
from tests.support import rows

Q1, Q2 = "2025-Q1", "2025-Q2"
EARLY = datetime(2025, 7, 1)
LATE = datetime(2025, 8, 1)

# Ann is retained. Bob churns in Q2, according to a later correction. Cy has no demographics, and
# a ZIP code with no population record. Dee appears only in the status table.
SOURCE_TABLES = {
    inputs.DEMOGRAPHICS: ("customer_id age", [("ann", 65), ("ann", 65), ("bob", 64)]),
    inputs.LOCATIONS: (
        "customer_id city zip_code",
        [("ann", "Ash", 1), ("bob", "Ash", 1), ("cy", "Ash", 2)],
    ),
    inputs.POPULATION: (
        "population_id zip_code population",
        [(8, 1, 500), (7, 1, 100)],
    ),
    inputs.SERVICES: (
        "customer_id fiscal_quarter loaded_at offer contract monthly_charge",
        [
            ("ann", Q1, EARLY, "None", "One Year", 10.0),
            ("ann", Q2, EARLY, "None", "One Year", 20.0),
            ("bob", Q2, LATE, "None", "One Year", 50.0),
            ("bob", Q2, EARLY, "Offer A", "One Year", 99.0),
            ("cy", Q2, EARLY, "None", "One Year", float("nan")),
        ],
    ),
    inputs.STATUS: (
        "customer_id fiscal_quarter loaded_at churn_label churn_score cltv churn_category "
        "churn_reason",
        [
            ("ann", Q1, EARLY, "No", 10, 3000, None, None),
            ("ann", Q2, EARLY, "No", 51, 3000, None, None),
            ("bob", Q2, LATE, "Yes", 90, 6000, "Price", "Too dear"),
            ("bob", Q2, EARLY, "No", 90, 6000, None, None),
            ("cy", Q2, EARLY, "No", 100, 4000, None, None),
            ("dee", Q1, EARLY, "Yes", 70, None, "Price", "Fees"),
        ],
    ),
}

CHURNED_FIELDS = {"contract": "A", "churn_label": "Yes", "churn_value": 1}
RETAINED_FIELDS = CHURNED_FIELDS | {"churn_label": "No", "churn_value": 0}
EXTRACT = [
    customer(1, **CHURNED_FIELDS, tenure_months=1),
    customer(1, **CHURNED_FIELDS, tenure_months=1),
    customer(
        2,
        **CHURNED_FIELDS | {"churn_label": "No"},
        tenure_months=3,
        total_charges=" ",
        cltv=None,
    ),
    customer(
        3,
        **RETAINED_FIELDS,
        tenure_months=1,
        latitude=1.0,
        longitude=2.0,
        lat_long="2, 1",
    ),
    customer(4, **RETAINED_FIELDS, tenure_months=5),
    customer(5, tenure_months=-1, total_charges="7.0"),
    customer(
        5,
        tenure_months=-1,
        total_charges=" 7 ",
        customer_id="twin",
        churn_reason="other",
    ),
]

EXPECTED = {
    subscribers.assemble_customers: (
        "customer_id fiscal_quarter churn_label age population monthly_charge",
        [
            ("ann", Q1, "No", 65, 500, 10.0),
            ("ann", Q2, "No", 65, 500, 20.0),
            ("bob", Q2, "Yes", 64, 500, 50.0),
            ("cy", Q2, "No", None, None, pytest.approx(float("nan"), nan_ok=True)),
            ("dee", Q1, "Yes", None, None, None),
        ],
    ),
    subscribers.derive_flags: (
        "customer_id senior_citizen churn_value",
        [
            ("ann", "Yes", 0),
            ("ann", "Yes", 0),
            ("bob", "No", 1),
            ("cy", None, 0),
            ("dee", None, 1),
        ],
    ),
    subscribers.section_key_audit: (
        "customer_id has_demographics has_location has_population quarters_without_services",
        [("cy", False, True, False, 0), ("dee", False, False, False, 1)],
    ),
    subscribers.zip_penetration: (
        "fiscal_quarter zip_code customers churned population customers_per_1000",
        [
            (Q1, None, 1, 1, None, None),
            (Q1, 1, 1, 0, 500, 2.0),
            (Q2, 1, 2, 1, 500, 4.0),
            (Q2, 2, 1, 0, None, None),
        ],
    ),
    subscribers.churn_reasons: (
        "churn_reason departures lost_cltv category_percentage overall_percentage",
        [("Fees", 1, 0, 50.0, 50.0), ("Too dear", 1, 6000, 50.0, 50.0)],
    ),
    subscribers.high_value_watchlist: (
        "city_rank customer_id fiscal_quarter cltv",
        [(1, "cy", Q2, 4000), (2, "ann", Q2, 3000)],
    ),
    subscribers.lost_revenue_by_offer: (
        "fiscal_quarter offer customers churned monthly_revenue lost_revenue",
        [(Q1, "None", 1, 0, 10.0, 0.0), (Q2, "None", 3, 1, 70.0, 50.0)],
    ),
    quality.redundant_column_check: (
        "customer_id column_name found_text",
        [("C0002", "churn_label", "No"), ("C0003", "lat_long", "2, 1")],
    ),
    quality.dropped_customers: (
        "customer_id reason merged_into bad_columns",
        [
            ("C0002", "incomplete", None, "cltv,total_charges"),
            ("twin", "merged", "C0005", None),
        ],
    ),
    exploration.retention_by_tenure: (
        "tenure_months at_risk churned censored retention",
        [(1, 4, 1, 1, 0.75), (3, 2, 1, 0, 0.375), (5, 1, 0, 1, 0.375)],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {
        name: [dict(zip(columns.split(), row, strict=True)) for row in values]
        for name, (columns, values) in SOURCE_TABLES.items()
    }
    for name, records in (tables | {inputs.EXTRACT: EXTRACT}).items():
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_computed_values(spark, worked_dir, job):
    columns, expected = EXPECTED[job]
    assert rows(job(spark, worked_dir).select(*columns.split())) == expected
