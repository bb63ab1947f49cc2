"""Test that every job expressible in SQL matches its reference query in DuckDB."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.plans import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    resampling,
    resampling_sql,
    scores,
    scores_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
    subscribers,
    subscribers_sql,
)
from holdfast.session import map_concurrently
from tests.support import assert_same_table, get_physical_plan, query_duckdb

REFERENCE_SQL_BY_JOB = {
    ingest.load_customer_csv: ingest_sql.LOADED_CUSTOMERS,
    ingest.infer_csv_schema: ingest_sql.INFERRED_SCHEMA,
    ingest.csv_load_audit: ingest_sql.LOAD_AUDIT,
    ingest.csv_rejected_lines: ingest_sql.REJECTED_LINES,
    exploration.exploration_report: exploration_sql.EXPLORATION_REPORT,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.top_cities: exploration_sql.TOP_CITIES,
    exploration.churn_rate_top_cities: exploration_sql.CHURN_RATE_OF_TOP_CITIES,
    exploration.churn_rate_by_location: exploration_sql.CHURN_RATE_BY_LOCATION,
    exploration.charge_box_stats: exploration_sql.CHARGE_BOXPLOT_STATS,
    exploration.charge_outliers: exploration_sql.CHARGE_OUTLIERS,
    exploration.churn_rate_by_segment: exploration_sql.CHURN_RATE_BY_SEGMENT,
    exploration.churn_rate_by_quartile: exploration_sql.CHURN_RATE_BY_QUARTILE,
    exploration.retention_by_tenure: exploration_sql.RETENTION_BY_TENURE,
    quality.missing_profile: quality_sql.MISSING_PROFILE,
    quality.constant_columns: quality_sql.CONSTANT_COLUMNS,
    quality.redundant_column_check: quality_sql.CONTRADICTIONS,
    quality.clean_customers: quality_sql.CLEAN_CUSTOMERS,
    quality.cleaning_audit: quality_sql.CLEANING_AUDIT,
    quality.dropped_customers: quality_sql.DROPPED_CUSTOMERS,
    features.category_index: features_sql.CATEGORY_INDEX,
    features.encode_categories: features_sql.CODED_CUSTOMERS,
    features.prepare_features: features_sql.PREPARED_FEATURES,
    features.correlation_matrix: features_sql.CORRELATION_MATRIX,
    features.label_correlation: features_sql.LABEL_CORRELATION,
    features.quartile_splits: features_sql.QUARTILE_SPLITS,
    features.encode_scoring_requests: features_sql.ENCODED_REQUESTS,
    features.request_feature_drift: features_sql.DAILY_FEATURE_DRIFT,
    resampling.oversample_churners: resampling_sql.OVERSAMPLED_CUSTOMERS,
    similarity.churner_similarity_join: similarity_sql.CLOSE_PROFILE_PAIRS,
    similarity.churner_neighbors: similarity_sql.NEAREST_PROFILES,
    similarity.embedding_neighbors: similarity_sql.NEAREST_EMBEDDINGS,
    similarity.stayers_near_churners: similarity_sql.STAYERS_NEAR_CHURNERS,
    scores.churn_score_metrics: scores_sql.SCORE_METRICS,
    scores.churn_score_metrics_by_city: scores_sql.SCORE_METRICS_BY_CITY,
    scores.churn_score_roc_curve: scores_sql.SCORE_ROC_CURVE,
    scores.ranking_auc_by_score: scores_sql.RANKING_AUC_BY_SCORE,
    scores.churn_rate_by_score_band: scores_sql.CHURN_RATE_BY_SCORE_BAND,
    subscribers.assemble_customers: subscribers_sql.ASSEMBLED_CUSTOMERS,
    subscribers.upsert_status: subscribers_sql.CURRENT_STATUS,
    subscribers.score_and_cltv_bands: subscribers_sql.SCORE_AND_CLTV_BANDS,
    subscribers.derive_flags: subscribers_sql.DERIVED_FLAGS,
    subscribers.section_key_audit: subscribers_sql.SECTION_GAPS,
    subscribers.section_value_audit: subscribers_sql.SECTION_VALUE_AUDIT,
    subscribers.zip_penetration: subscribers_sql.ZIP_PENETRATION,
    subscribers.churn_reasons: subscribers_sql.CHURN_REASONS,
    subscribers.quarterly_movement: subscribers_sql.QUARTERLY_MOVEMENT,
    subscribers.high_value_watchlist: subscribers_sql.HIGH_VALUE_WATCHLIST,
    subscribers.lost_revenue_by_offer: subscribers_sql.LOST_REVENUE_BY_OFFER,
    streams.stream_csv_ingest: ingest_sql.ACCEPTED_LINES,
    streams.stream_clean_customers: quality_sql.CLEAN_CUSTOMERS,
    streams.stream_churn_rate_by_city: streams_sql.CHURN_RATE_BY_CITY,
    streams.stream_quarterly_movement: subscribers_sql.QUARTERLY_MOVEMENT,
    streams.stream_daily_request_quality: streams_sql.DAILY_REQUEST_QUALITY,
}

# Jobs that choose between two execution strategies based on input size.
SIZE_DEPENDENT_JOBS = [
    exploration.charge_box_stats,
    exploration.charge_outliers,
    quality.dropped_customers,
    features.encode_categories,
    resampling.oversample_churners,
    similarity.churner_neighbors,
    similarity.embedding_neighbors,
    similarity.stayers_near_churners,
    scores.churn_score_metrics_by_city,
    scores.churn_score_roc_curve,
    scores.ranking_auc_by_score,
    subscribers.assemble_customers,
    subscribers.section_key_audit,
    subscribers.zip_penetration,
    subscribers.churn_reasons,
    streams.stream_daily_request_quality,
]


def assert_scalable_plan(df):
    """Assert that the plan has no Cartesian products, nested loop joins or row-wise Python UDFs."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@pytest.fixture(autouse=True)
def check_the_plans_of_stored_tables(monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


def collect_as_arrow(df):
    assert_scalable_plan(df)
    return df.toArrow()


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, job):
    data_dirs = [small_dir, odd_dir, empty_dir]
    results = map_concurrently(
        spark, lambda data_dir: collect_as_arrow(job(spark, data_dir)), data_dirs
    )
    for data_dir, result in results.items():
        assert_same_table(result, query_duckdb(REFERENCE_SQL_BY_JOB[job], data_dir))


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_table_strategy_matches_reference_sql(spark, odd_dir, as_if_huge, job):
    assert_same_table(
        collect_as_arrow(job(spark, odd_dir)),
        query_duckdb(REFERENCE_SQL_BY_JOB[job], odd_dir),
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (exploration.churn_rate_top_cities, {"customer_id", "city", "churn_value"}),
        (scores.churn_score_metrics, {"customer_id", "churn_value", "churn_score"}),
        (
            subscribers.quarterly_movement,
            {"customer_id", "fiscal_quarter", "loaded_at", "customer_status"},
        ),
    ],
)
def test_report_scans_only_required_columns(spark, small_dir, job, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(job(spark, small_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns
