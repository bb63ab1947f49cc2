"""Streaming jobs for scoring requests, deduplicated by ID no matter how late they arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from holdfast.models.scorer import ChurnScorer
from holdfast.operators.categories import CategoryCodes
from holdfast.operators.cleaning import blank_to_null
from holdfast.operators.reshape import unpivot_columns
from holdfast.schema import CUSTOMER_ID, REQUEST_ID
from holdfast.streaming.job import StreamJob, append_rows, upsert_changes


def score_requests(
    requests_df: DataFrame, scorer: ChurnScorer, folder: str
) -> StreamJob:
    """Score each new request and append the prediction to a table."""
    features_df = requests_df.select(
        REQUEST_ID, CUSTOMER_ID, *scorer.encoder.feature_names
    )
    return append_rows(scorer.score(features_df.dropDuplicates([REQUEST_ID])), folder)


def track_request_quality(
    requests_df: DataFrame, codes: CategoryCodes, folder: str
) -> StreamJob:
    """Count requests, missing values and unseen categories per day and fitted column."""
    columns = list(codes.sizes)
    request_day = col("requested_at").cast("date").alias("request_day")
    # Flags are smaller than raw text, so flag the columns that need no join before the shuffle.
    flagged_df = _flag_missing_and_unseen(
        requests_df.select(REQUEST_ID, request_day, *columns), codes, list(codes.narrow)
    )
    lookup_cols = [name for name in columns if name not in codes.narrow]
    deduplicated_df = _flag_missing_and_unseen(
        flagged_df.dropDuplicates([REQUEST_ID]), codes, lookup_cols
    )

    flags = {name: col(name) for name in columns}
    keys = ["request_day", "column_name"]
    counts_df = (
        unpivot_columns(
            deduplicated_df, ["request_day"], flags, "column_name", "finding"
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("requests"),
            count_if(col("finding") == "missing").alias("missing_rows"),
            count_if(col("finding") == "unseen").alias("unseen_rows"),
        )
    )
    return upsert_changes(counts_df, keys, folder)


def _flag_missing_and_unseen(
    requests_df: DataFrame, codes: CategoryCodes, columns: list[str]
) -> DataFrame:
    """Replace each value in ``columns`` with "missing", "unseen", or null for a known category."""
    selected_codes = replace(codes, sizes={name: codes.sizes[name] for name in columns})
    null_flags = struct(*(col(name).isNull().alias(name) for name in columns))
    encoded_df = selected_codes.encode(
        blank_to_null(requests_df, columns).withColumn("missing", null_flags)
    )
    flags = {
        name: when(col("missing")[name], "missing").when(col(name).isNull(), "unseen")
        for name in columns
    }
    return encoded_df.withColumns(flags).drop("missing")
