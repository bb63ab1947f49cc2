"""End-to-end churn study pipeline: CSV ingestion, profiling, model comparison and tuning."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.models.comparison import MODEL_KEY, compare_models, tune_models
from holdfast.models.scorer import ChurnScorer
from holdfast.operators.categories import CategoryCodes
from holdfast.operators.charts import write_charts
from holdfast.operators.cleaning import CleaningRules, cast_columns, clean_table
from holdfast.operators.correlation import correlation_matrix, prune_correlated
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.evaluation import CONFUSION, METRICS
from holdfast.operators.profiling import missing_profile, schema_profile, text_columns
from holdfast.operators.rebalancing import class_balance
from holdfast.operators.reshape import feature_names, union_all
from holdfast.operators.sampling import Split
from holdfast.plans.inputs import csv_location, output_folder, study_split
from holdfast.schema import (
    CUSTOMER_ID,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from holdfast.session import run_concurrently
from holdfast.sources.csv_exports import (
    EXTRACT_LAYOUT,
    CsvLayout,
    load_files,
    unexpected_headers,
)
from holdfast.sources.csv_headers import load_by_header, with_inferred_types
from holdfast.sources.scratch import scratch_scope
from holdfast.sources.tables import create_small_table, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles for a CSV export, by header name. All other columns are features.

    ``numeric_text`` columns are parsed as numbers even if they contain non-numeric values.
    ``preferred`` columns take priority when correlated features are pruned.
    """

    id: str
    label: str
    dropped: Sequence[str] = ()
    numeric_text: Sequence[str] = ()
    preferred: Sequence[str] = ()


EXTRACT_ROLES = ColumnRoles(
    "CustomerID",
    "Churn Value",
    ("Count", "Country", "State", "City", "Lat Long", "Churn Label", "Churn Reason"),
    ("Total Charges",),
    (
        "Zip Code",
        "Monthly Charges",
        "Total Charges",
        "Streaming Movies",
        "Online Security",
    ),
)


@scratch_scope()
def churn_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study on the CSV exports: profile data, compare twelve models and tune two."""
    return run_study(spark, csv_location(spark, data_dir), output_folder(spark, output))


@scratch_scope()
def study_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study with header-based column mapping and automatic feature selection."""
    csv_path = csv_location(spark, data_dir)
    return run_study_by_header(
        spark, csv_path, output_folder(spark, output), EXTRACT_ROLES
    )


@scratch_scope()
def run_study(
    spark: SparkSession, csv_files: str, output: str, layout: CsvLayout = EXTRACT_LAYOUT
) -> DataFrame:
    """Run the study on customer CSV extracts and return holdout metrics for fourteen models.

    Fields are mapped to ``layout`` by position. All results are written under ``output``:

    - ``load``: typed rows and quarantined lines; ``customers``: cleaned rows
    - ``unexpected_headers``: files whose first line does not match the layout's header
    - ``charts``, ``missing_values``, ``schema`` and ``correlation``: data profiles
    - ``comparison``: class balance of the four training sets and predictions of the twelve models
    - ``tuning``: candidates from both searches, the best models, their scorers and predictions
    - ``summary``: the returned table
    """
    loaded_df = load_files(spark, csv_files, f"{output}/load", layout).accepted.drop(
        "file_name"
    )
    clean_df = write_table(clean_table(loaded_df), f"{output}/customers")

    def check_headers() -> None:
        mismatched_df = unexpected_headers(spark, csv_files, layout)
        if file_count := write_table(
            mismatched_df, f"{output}/unexpected_headers"
        ).count():
            logger.warning(
                "%d files do not start with the expected header.", file_count
            )

    scores_df, *_ = run_concurrently(
        spark,
        lambda: _fit_models(
            clean_df, ChurnScorer(FeatureEncoder.fit(clean_df)), output
        ),
        lambda: write_charts(loaded_df, f"{output}/charts"),
        lambda: write_table(missing_profile(loaded_df), f"{output}/missing_values"),
        lambda: write_table(schema_profile(clean_df), f"{output}/schema"),
        lambda: write_table(_compute_correlations(clean_df), f"{output}/correlation"),
        check_headers,
    )
    return _write_summary(scores_df, _row_count_columns(loaded_df, clean_df), output)


@scratch_scope()
def run_study_by_header(
    spark: SparkSession, csv_files: str, output: str, roles: ColumnRoles
) -> DataFrame:
    """Run the same study as :func:`run_study` on CSV files of any layout, without charts.

    Only columns common to all accepted files are used. Types are inferred, and one feature is
    kept from each correlated group. ``load`` reports rejected files, rejected lines and header
    mismatches. ``columns`` maps each header to the normalized column name used in storage. The
    profiles report the original header names, and the saved scorers expect them as input.
    """
    load_result = load_by_header(
        spark, csv_files, f"{output}/load", [roles.id, roles.label]
    )
    header_to_col = {
        header: f"c{index}_{re.sub('[^a-z0-9]+', '_', header.lower())}"
        for index, header in enumerate(load_result.names)
    } | {roles.id: CUSTOMER_ID, roles.label: LABEL}
    col_to_header = {name: header for header, name in header_to_col.items()}

    def resolve(headers: Sequence[str]) -> list[str]:
        return [header_to_col[header] for header in headers if header in header_to_col]

    raw_df = load_result.table(header_to_col)
    numeric = [LABEL, *resolve(roles.numeric_text)]
    feature_cols = feature_names(raw_df, LABEL, [CUSTOMER_ID, *resolve(roles.dropped)])
    df = with_inferred_types(
        raw_df, [name for name in feature_cols if name not in numeric]
    )
    clean_df = clean_table(
        df, CleaningRules(CUSTOMER_ID, LABEL, resolve(roles.dropped), numeric)
    )
    clean_df = write_table(
        cast_columns(clean_df, {LABEL: "int"}), f"{output}/customers"
    )

    string_cols = text_columns(clean_df, [CUSTOMER_ID])
    encoded_df = CategoryCodes.fit(clean_df, string_cols).encode(clean_df)
    pruning = prune_correlated(
        encoded_df, feature_cols, prefer=resolve(roles.preferred)
    )
    categorical_cols = [name for name in pruning.kept if name in string_cols]
    continuous_cols = [name for name in pruning.kept if name not in string_cols]
    encoder = FeatureEncoder.fit(clean_df, categorical_cols, continuous_cols)
    scorer = ChurnScorer(
        encoder, renames={col_to_header[name]: name for name in pruning.kept}
    )

    reports = {
        "columns": create_small_table(
            spark, header_to_col.items(), "header string, column_name string"
        ),
        "missing_values": missing_profile(raw_df).replace(col_to_header),
        "correlation": pruning.matrix.replace(col_to_header),
    }
    scores_df, *_ = run_concurrently(
        spark,
        lambda: _fit_models(clean_df, scorer, output),
        *(
            partial(write_table, report, f"{output}/{name}")
            for name, report in reports.items()
        ),
    )
    selected_features = {
        "feature_names": pruning.kept,
        "categorical_names": categorical_cols,
    }
    feature_lists = [
        lit([col_to_header[name] for name in columns])
        .cast("array<string>")
        .alias(alias)
        for alias, columns in selected_features.items()
    ]
    return _write_summary(
        scores_df, [*_row_count_columns(raw_df, clean_df), *feature_lists], output
    )


def _row_count_columns(loaded_df: DataFrame, clean_df: DataFrame) -> list[Column]:
    counts = {"loaded_rows": loaded_df.count(), "clean_rows": clean_df.count()}
    logger.info(
        "Loaded %(loaded_rows)d rows, of which cleaning left %(clean_rows)d.", counts
    )
    return [lit(count).cast("bigint").alias(name) for name, count in counts.items()]


def _write_summary(
    scores_df: DataFrame, metadata: Sequence[Column], output: str
) -> DataFrame:
    summary = scores_df.select(
        *MODEL_KEY, "tuned", *metadata, "train_rows", *CONFUSION, *METRICS
    )
    return write_table(summary, f"{output}/summary")


def _compute_correlations(clean_df: DataFrame) -> DataFrame:
    encoded_df = CategoryCodes.fit(clean_df, TEXT_COLUMNS).encode(clean_df)
    return correlation_matrix(
        encoded_df, [*NUMERIC_COLUMNS, *TEXT_COLUMNS], MODEL_FEATURES
    )


def _fit_models(clean_df: DataFrame, scorer: ChurnScorer, output: str) -> DataFrame:
    split = study_split(scorer.encoder, clean_df)
    comparison_df, tuned_df = run_concurrently(
        clean_df.sparkSession,
        lambda: _compare(split, f"{output}/comparison"),
        lambda: _tune_models(split, scorer, f"{output}/tuning"),
    )
    return union_all(
        comparison_df.withColumn("tuned", lit(False)),
        tuned_df.select(*comparison_df.columns, lit(True).alias("tuned")),
    )


def _compare(split: Split, output_dir: str) -> DataFrame:
    result = compare_models(split, output_dir)
    balance_df = class_balance(result.counted_sets, result.ratio, col("copies"))
    write_table(balance_df, f"{output_dir}/class_balance")
    return result.scores


def _tune_models(split: Split, scorer: ChurnScorer, output_dir: str) -> DataFrame:
    result = tune_models(split, scorer, output_dir)
    for family, search in result.searches.items():
        logger.info("The best %s is %s.", family, search.best)
    return write_table(result.scores, f"{output_dir}/winners")
