"""Jobs over the five source tables, which contain multiple quarters, corrections and late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when, zeroifnull

from holdfast.functions.numbers import finite_or_null, bucket_label
from holdfast.functions.predicates import to_yes_no, parse_yes_no
from holdfast.operators import sections
from holdfast.operators.joins import join_lookup
from holdfast.operators.profiling import value_audit
from holdfast.operators.ranking import latest_per_key, top_k_per_group
from holdfast.operators.rates import churn_measures
from holdfast.operators.reshape import union_all
from holdfast.operators.sections import LOADED_AT, QUARTER, QUARTER_KEY
from holdfast.plans.inputs import (
    DEMOGRAPHICS,
    LOCATIONS,
    POPULATION,
    SERVICES,
    STATUS,
    current_section,
    output_folder,
    source_sections,
)
from holdfast.schema import CUSTOMER_ID, LABEL
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_table, write_table

HIGH_SCORE_RANGE = (51, 100)
WATCHLIST_SIZE_PER_CITY = 4
STATUS_LOADS = 3


def assemble_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the five source tables and write a wide table with one row per customer and quarter."""
    wide_df = sections.assemble_customers(source_sections(spark, data_dir))
    return write_table(wide_df, f"{output_folder(spark, output)}/customer_quarters")


def upsert_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the status history into the current status table, one batch at a time.

    Rerunning with the same ``output`` skips batches that have already been merged.
    """
    status_df = read_table(spark, data_dir, STATUS).drop("customer_count")
    path = f"{output_folder(spark, output)}/current_status"
    target_table = sections.current_rows_table(spark, path, status_df.schema)
    for batch_name, batch_df in sections.split_into_loads(
        status_df, STATUS_LOADS
    ).items():
        target_table.merge(batch_df, batch_name)
    return target_table.read().drop(LOADED_AT)


def score_and_cltv_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket churn score and CLTV into the documented categories per customer and quarter."""
    return current_section(spark, data_dir, STATUS, "churn_score", "cltv").select(
        *QUARTER_KEY,
        "churn_score",
        bucket_label(col("churn_score"), sections.SCORE_EDGES).alias(
            "churn_score_category"
        ),
        "cltv",
        bucket_label(col("cltv"), sections.CLTV_EDGES).alias("cltv_category"),
    )


def derive_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the senior citizen flag from age and the numeric label from ``churn_label``."""
    status_df = current_section(spark, data_dir, STATUS, "churn_label")
    return _with_customer_column(
        spark, data_dir, status_df, DEMOGRAPHICS, "age"
    ).select(
        *QUARTER_KEY,
        "age",
        to_yes_no(col("age") >= sections.SENIOR_AGE).alias("senior_citizen"),
        parse_yes_no(col("churn_label")).alias(LABEL),
    )


def section_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers with unmatched join keys and which source records are missing."""
    return sections.key_audit(source_sections(spark, data_dir))


def section_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all source table rows against the documented allowed values and ranges."""
    audit_dfs = [
        value_audit(read_table(spark, data_dir, table_name), allowed_values).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, allowed_values in sections.ALLOWED_VALUES.items()
    ]
    return union_all(*audit_dfs)


def zip_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn metrics and customers per 1,000 residents by quarter and zip code."""
    status_df = current_section(spark, data_dir, STATUS, "churn_label")
    zip_churn_df = (
        _with_customer_column(spark, data_dir, status_df, LOCATIONS, "zip_code")
        .groupBy(QUARTER, "zip_code")
        .agg(*churn_measures(_is_churned()))
    )
    population = col("population")
    per_1000 = when(population > 0, 1000 * col("customers") / population)
    joined_df = sections.with_population(
        zip_churn_df, read_table(spark, data_dir, POPULATION)
    )
    return joined_df.select(
        *zip_churn_df.columns, population, per_1000.alias("customers_per_1000")
    )


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn counts and lost lifetime value by churn category and reason."""
    group_cols = ["churn_category", "churn_reason"]
    reasons_df = materialize(
        current_section(spark, data_dir, STATUS, "churn_label", "cltv", *group_cols)
        .filter(_is_churned())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("departures"), zeroifnull(F.sum("cltv")).alias("lost_cltv")
        )
    )
    # Reasons are free text, so a category can have too many rows for a single window partition.
    totals_df = reasons_df.groupBy("churn_category").agg(
        F.sum("departures").alias("in_category")
    )
    grand_total = reasons_df.agg(F.sum("departures")).scalar()
    return join_lookup(reasons_df, totals_df, ["churn_category"]).select(
        *reasons_df.columns,
        (100 * col("departures") / col("in_category")).alias("category_percentage"),
        (100 * col("departures") / grand_total).alias("overall_percentage"),
    )


def quarterly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and churned customers per quarter."""
    status_df = current_section(spark, data_dir, STATUS, "customer_status")
    return sections.with_movement_rates(sections.movement_counts(status_df))


def high_value_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active customers with a high churn score by CLTV and return the top four per city."""
    history_df = read_table(spark, data_dir, STATUS).select(
        *QUARTER_KEY, LOADED_AT, "churn_label", "churn_score", "cltv"
    )
    at_risk_df = latest_per_key(history_df, [CUSTOMER_ID], [QUARTER, LOADED_AT]).filter(
        (col("churn_label") == "No")
        & col("churn_score").between(*HIGH_SCORE_RANGE)
        & col("cltv").isNotNull()
    )
    with_city_df = _with_customer_column(spark, data_dir, at_risk_df, LOCATIONS, "city")
    order_by = [desc("cltv"), CUSTOMER_ID]
    top_df = top_k_per_group(
        with_city_df, ["city"], order_by, WATCHLIST_SIZE_PER_CITY, "city_rank"
    )
    return top_df.select(
        CUSTOMER_ID, "city", "city_rank", QUARTER, "churn_score", "cltv"
    )


def lost_revenue_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lost monthly revenue by quarter, offer and contract type."""
    status_df = current_section(spark, data_dir, STATUS, "churn_label")
    services_df = current_section(
        spark, data_dir, SERVICES, "offer", "contract", "monthly_charge"
    )
    charge = finite_or_null(col("monthly_charge"))
    return (
        status_df.join(services_df, QUARTER_KEY)
        .groupBy(QUARTER, "offer", "contract")
        .agg(
            *churn_measures(_is_churned()),
            zeroifnull(F.sum(charge)).alias("monthly_revenue"),
            zeroifnull(F.sum(when(_is_churned(), charge))).alias("lost_revenue"),
        )
    )


def _is_churned() -> Column:
    return col("churn_label") == "Yes"


def _with_customer_column(
    spark: SparkSession, data_dir: str, df: DataFrame, table: str, column: str
) -> DataFrame:
    lookup_df = read_table(spark, data_dir, table).select(CUSTOMER_ID, column)
    return sections.with_customer_columns(df, lookup_df)
