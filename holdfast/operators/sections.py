"""Operators for the five source tables: demographics, locations, population, services, status."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    first,
    lit,
    pmod,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from holdfast.operators.joins import join_lookup
from holdfast.operators.ranking import latest_per_key
from holdfast.operators.reshape import union_all
from holdfast.operators.skew import reduce_crowded
from holdfast.schema import CUSTOMER_ID
from holdfast.sources.merged_table import MergedTable

QUARTER = "fiscal_quarter"
LOADED_AT = "loaded_at"
QUARTER_KEY = [CUSTOMER_ID, QUARTER]

# Load and reporting metadata, as opposed to customer attributes.
METADATA_COLUMNS = ("customer_count", LOADED_AT)

SENIOR_AGE = 65
SCORE_EDGES = range(0, 101, 10)
CLTV_EDGES = range(2000, 7001, 500)

# Documented allowed values and ranges for each source table.
ALLOWED_VALUES = {
    "subscriber_demographics": {
        "gender": ("Female", "Male"),
        "married": ("Yes", "No"),
        "dependents": ("Yes", "No"),
    },
    "subscriber_services": {
        "offer": ("None", "Offer A", "Offer B", "Offer C", "Offer D", "Offer E"),
        "internet_service": ("No", "DSL", "Fiber Optic", "Cable"),
        "contract": ("Month-to-Month", "One Year", "Two Year"),
        "payment_method": ("Bank Withdrawal", "Credit Card", "Mailed Check"),
    },
    "subscriber_status": {
        "satisfaction_score": range(1, 6),
        "customer_status": ("Churned", "Stayed", "Joined"),
        "churn_label": ("Yes", "No"),
        "churn_score": range(0, 101),
        "cltv": range(2000, 7001),
        "churn_category": (
            "Attitude",
            "Competitor",
            "Dissatisfaction",
            "Other",
            "Price",
        ),
    },
}


@dataclass(frozen=True)
class Sections:
    """The five raw source tables, which may have duplicates, corrections and missing data."""

    demographics: DataFrame
    locations: DataFrame
    population: DataFrame
    services: DataFrame
    status: DataFrame


def current_rows(section: DataFrame, keys: Sequence[str] = QUARTER_KEY) -> DataFrame:
    """Return the most recently loaded row per key. Select the required columns before calling."""
    return latest_per_key(section, keys, [LOADED_AT])


def current_rows_table(
    spark: SparkSession, path: str, schema: StructType
) -> MergedTable:
    """Return a persisted :func:`current_rows` table for upserting status or services batches."""
    return MergedTable(spark, path, schema, QUARTER_KEY, current_rows)


def split_into_loads(history: DataFrame, num_batches: int) -> dict[str, DataFrame]:
    """Split a source table's history into named batches covering equal ``loaded_at`` intervals.

    A backfill merges the batches sequentially, so an interruption loses at most one batch of work.
    Batch names include a fingerprint of the history, so adding any row, even a late-arriving one,
    causes all batches to be treated as new.
    """
    load_ts = unix_micros(col(LOADED_AT).cast("timestamp"))
    checksum = F.sum(xxhash64(*QUARTER_KEY, LOADED_AT).cast("decimal(28)"))
    fingerprint = F.hex(xxhash64(checksum))
    min_ts, max_ts, digest = history.agg(
        F.min(load_ts), F.max(load_ts), fingerprint
    ).first()
    if min_ts is None:
        return {}
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return {
        f"{digest}-{i}-of-{num_batches}": history.filter(
            (load_ts >= start) & (load_ts < end)
        )
        for i, (start, end) in enumerate(pairwise(bounds), start=1)
    }


def with_customer_columns(df: DataFrame, section: DataFrame) -> DataFrame:
    """Deduplicate and left join a table with one row per customer, apart from exact duplicates."""
    return df.join(section.dropDuplicates([CUSTOMER_ID]), CUSTOMER_ID, "left")


def with_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Add ``population_id`` and ``population`` from the latest estimate for each ``zip_code``."""
    valid_df = population.filter(col("zip_code").isNotNull())
    return join_lookup(
        df, latest_per_key(valid_df, ["zip_code"], ["population_id"]), ["zip_code"]
    )


def assemble_customers(sections: Sections) -> DataFrame:
    """Build one denormalized row per current status row, with nulls where a table has no match.

    All inputs are partitioned by customer ID only, so the wide rows need no further shuffle.
    """
    demographics = sections.demographics.drop(*METADATA_COLUMNS)
    locations = with_population(sections.locations, sections.population)
    locations = locations.drop("population_id", *METADATA_COLUMNS)

    wide_df = _status_with_services(sections.status, sections.services)
    for section in (demographics, locations):
        partitioned = _repartition_by_customer(
            section, [CUSTOMER_ID], DataFrame.dropDuplicates
        )
        wide_df = with_customer_columns(wide_df, partitioned)
    tables = (sections.status, demographics, locations, sections.services)
    columns = [
        name
        for table in tables
        for name in table.columns
        if name not in METADATA_COLUMNS
    ]
    return wide_df.select(*dict.fromkeys(columns))


def _status_with_services(status: DataFrame, services: DataFrame) -> DataFrame:
    """Enrich each current status row with the current services row for its customer and quarter.

    Uses a union and an aggregation, because a join would shuffle the data again on both keys.
    """

    def pack_rows(section: DataFrame, name: str) -> DataFrame:
        payload = struct(*section.drop(*QUARTER_KEY, *METADATA_COLUMNS).columns).alias(
            name
        )
        is_status = lit(name == "status").alias("is_status")
        return section.select(*QUARTER_KEY, is_status, LOADED_AT, payload)

    # Drop null keys to preserve join semantics: groupBy would treat nulls as equal.
    valid_services = pack_rows(services.dropna(subset=QUARTER_KEY), "services")
    unioned = pack_rows(status, "status").unionByName(
        valid_services, allowMissingColumns=True
    )
    keys = [*QUARTER_KEY, "is_status"]
    return (
        current_rows(_repartition_by_customer(unioned, keys, current_rows), keys)
        .groupBy(*QUARTER_KEY)
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("status", "services")
            )
        )
        .filter(col("status").isNotNull())
        .select(*QUARTER_KEY, "status.*", "services.*")
    )


def _repartition_by_customer(
    df: DataFrame,
    keys: list[str],
    deduplicate: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Repartition by customer ID, first deduplicating partitions skewed by duplicate ``keys``."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    # Each task sorts all tables at once, so halve the partition size. AQE coalesces small ones.
    num_partitions = 2 * int(
        initial_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = pmod(F.hash(CUSTOMER_ID), lit(num_partitions))
    balanced = reduce_crowded(
        df, partition_id, keys, lambda skewed: deduplicate(skewed, keys)
    )
    return balanced.hint("rebalance", num_partitions, CUSTOMER_ID)


def key_audit(sections: Sections) -> DataFrame:
    """Return customers that fail referential integrity checks and the data each is missing.

    Unions and aggregates the keys of all source tables to avoid three full outer joins.
    """

    def tag_keys(section: DataFrame, source: Column | str) -> DataFrame:
        quarter = col(QUARTER) if QUARTER in section.columns else lit(None)
        return section.select(
            CUSTOMER_ID, quarter.alias(QUARTER), lit(source).alias("source")
        )

    locations = with_population(sections.locations, sections.population)
    zip_status = when(col("population_id").isNotNull(), "known_zip").otherwise(
        "unknown_zip"
    )
    source = col("source")
    quarter_coverage = (
        union_all(
            tag_keys(sections.demographics, "demographics"),
            tag_keys(locations, zip_status),
            tag_keys(sections.services, "services"),
            tag_keys(sections.status, "status"),
        )
        .groupBy(*QUARTER_KEY)
        .agg(
            bool_or(source == "demographics").alias("demographics"),
            bool_or(source.isin("known_zip", "unknown_zip")).alias("location"),
            bool_or(source == "known_zip").alias("population"),
            bool_or(source == "services").alias("services"),
            bool_or(source == "status").alias("status"),
        )
    )
    customer_coverage = quarter_coverage.groupBy(CUSTOMER_ID).agg(
        bool_or("demographics").alias("has_demographics"),
        bool_or("location").alias("has_location"),
        bool_or("population").alias("has_population"),
        count_if(col("status") & ~col("services")).alias("quarters_without_services"),
        count_if(col("services") & ~col("status")).alias("quarters_without_status"),
    )
    return customer_coverage.filter(
        ~(col("has_demographics") & col("has_location") & col("has_population"))
        | (col("quarters_without_services") + col("quarters_without_status") > 0)
    )


def movement_counts(status: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count total, joined, stayed and churned rows per quarter, optionally weighted by a column."""
    weight = col(weight_col) if weight_col else lit(1)
    counts = [
        F.sum(when(col("customer_status") == name, weight).otherwise(0)).alias(
            name.lower()
        )
        for name in ("Joined", "Stayed", "Churned")
    ]
    return status.groupBy(QUARTER).agg(F.sum(weight).alias("customers"), *counts)


def with_movement_rates(counts: DataFrame) -> DataFrame:
    """Add ``unknown_status`` and ``churn_rate`` to the output of :func:`movement_counts`."""
    unknown_count = col("customers") - col("joined") - col("stayed") - col("churned")
    churn_rate = try_divide("churned", "customers")
    return counts.withColumns(
        {"unknown_status": unknown_count, "churn_rate": churn_rate}
    )
