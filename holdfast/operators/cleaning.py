"""Clean a customer table for modelling and audit the rows that are dropped."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from holdfast import schema
from holdfast.functions.numbers import parse_number
from holdfast.functions.sql_text import has_value, quoted, text
from holdfast.operators.joins import join_lookup
from holdfast.operators.reshape import with_optimization_barrier
from holdfast.sources.scratch import materialize

_HIGH_DUPLICATE_COUNT = 100
_CATEGORIES_FIRST = ContextVar("categories first", default=False)


@dataclass(frozen=True)
class CleaningRules:
    """Column configuration for cleaning. The defaults match the customer extract.

    ``categories`` lists the low-cardinality string columns and only affects sort order.
    """

    id_col: str = schema.CUSTOMER_ID
    label: str = schema.LABEL
    unusable: Sequence[str] = schema.UNUSABLE_COLUMNS
    numeric_text: Sequence[str] = schema.NUMERIC_TEXT_COLUMNS
    categories: Sequence[str] = schema.SEGMENT_COLUMNS


EXTRACT_RULES = CleaningRules()


def blank_to_null(
    df: DataFrame, columns: Sequence[str], null_values: Sequence[str] = schema.BLANKS
) -> DataFrame:
    """Replace missing-value markers with null in the given string columns."""
    return df.replace(list(null_values), None, list(columns))


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to numeric types. Blanks, invalid strings and integer overflows become null."""
    source_types = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        if source_types[name] == "string":
            return parse_number(col(name), target_types[name], padded=True)
        return col(name).try_cast(target_types[name])

    return df.withColumns({name: cast_column(name) for name in target_types})


def drop_duplicate_rows(
    df: DataFrame, id_col: str, categories: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows on all non-ID columns, keeping the lowest ID."""
    return (
        _group_duplicates(df, id_col, categories)
        .agg(F.min(id_col).alias(id_col))
        .select(*df.columns)
    )


def drop_incomplete_rows(df: DataFrame, label: str | None = None) -> DataFrame:
    """Drop rows that contain a null, NaN or infinity, or a label other than 0 or 1."""
    return df.filter(_is_complete(df, label))


def complete_rows(df: DataFrame, rules: CleaningRules = EXTRACT_RULES) -> DataFrame:
    """Apply the row-level steps of :func:`clean_table`. Supports streaming DataFrames."""
    parsed_df = with_optimization_barrier(
        _prepare_columns(df, rules), rules.numeric_text
    )
    return drop_incomplete_rows(parsed_df, rules.label)


def clean_table(df: DataFrame, rules: CleaningRules = EXTRACT_RULES) -> DataFrame:
    """Drop unusable columns, parse numeric strings, drop incomplete rows and deduplicate.

    Duplicates are either all complete or all incomplete, so the filter runs before the shuffle.
    """
    leading_cols = rules.categories if _CATEGORIES_FIRST.get() else ()
    return drop_duplicate_rows(complete_rows(df, rules), rules.id_col, leading_cols)


@contextmanager
def categories_first() -> Iterator[None]:
    """Make :func:`clean_table` sort by ``rules.categories`` within a block or decorated function.

    This reduces shuffle size. The rows are unchanged but partitioned differently, which would
    affect approximate quantiles, so use it only in jobs that compute exact results.
    """
    token = _CATEGORIES_FIRST.set(True)
    try:
        yield
    finally:
        _CATEGORIES_FIRST.reset(token)


def audit_cleaning(df: DataFrame, rules: CleaningRules = EXTRACT_RULES) -> DataFrame:
    """Return a single row of counts: input rows, rows dropped by each step, and output rows."""
    prepared_df = _prepare_columns(df, rules)
    row_counts_df = prepared_df.groupBy(*prepared_df.columns).agg(
        count("*").alias("_rows")
    )
    groups_df = row_counts_df.groupBy(*_non_id_columns(prepared_df, rules.id_col)).agg(
        F.sum("_rows").alias("_rows"),
        count("*").alias("_customers"),
        bool_or(_is_complete(prepared_df, rules.label)).alias("_complete"),
    )
    audit_df = groups_df.agg(
        F.sum("_rows").alias("rows_before"),
        F.sum(col("_rows") - col("_customers")).alias("repeated_rows"),
        F.sum(col("_customers") - 1).alias("merged_customers"),
        count_if(~col("_complete")).alias("incomplete_rows"),
        count_if("_complete").alias("rows_after"),
    )
    return audit_df.fillna(0)


def dropped_rows(df: DataFrame, rules: CleaningRules = EXTRACT_RULES) -> DataFrame:
    """Return each ID dropped by cleaning, with the ID it was merged into or its invalid columns."""
    prepared_df = _prepare_columns(df, rules)
    dedup_cols = _non_id_columns(prepared_df, rules.id_col)
    checks = _column_checks(prepared_df, rules.label)
    bad_columns_sql = ", ".join(
        f"if({checks[name]}, NULL, {text(name)})" for name in sorted(dedup_cols)
    )
    join_keys = {
        "_hash": f"xxhash64({quoted(*dedup_cols)})",
        "_values": f"struct({quoted(*dedup_cols)})",
    }
    key_exprs = [f"{expr} AS {name}" for name, expr in join_keys.items()]

    # Aggregate and join, since a window would send the largest duplicate group to a single task.
    groups_df = _group_duplicates(prepared_df, rules.id_col).agg(
        F.min(rules.id_col).alias("_lowest"),
        F.max(rules.id_col).alias("_highest"),
        count("*").alias("_rows"),
    )
    # Include a single-ID group in the lookup only if it has enough rows to need skew handling.
    duplicates_df = groups_df.filter(
        f"_lowest != _highest OR _rows > {_HIGH_DUPLICATE_COUNT}"
    )
    lookup_df = materialize(duplicates_df.selectExpr(*key_exprs, "_lowest", "_rows"))
    is_merged = col(rules.id_col) != col("_lowest")
    return (
        join_lookup(
            prepared_df.selectExpr("*", *key_exprs),
            lookup_df,
            list(join_keys),
            frequency="_rows",
        )
        .filter(is_merged | ~_is_complete(prepared_df, rules.label))
        .select(
            rules.id_col,
            when(is_merged, "merged").otherwise("incomplete").alias("reason"),
            when(is_merged, col("_lowest")).alias("merged_into"),
            F.expr(f"nullif(concat_ws(',', {bad_columns_sql}), '') AS bad_columns"),
        )
        .distinct()
    )


def _prepare_columns(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return cast_columns(
        df.drop(*rules.unusable), dict.fromkeys(rules.numeric_text, "double")
    )


def _non_id_columns(df: DataFrame, id_col: str) -> list[str]:
    return [name for name in df.columns if name != id_col]


def _group_duplicates(
    df: DataFrame, id_col: str, categories: Sequence[str] = ()
) -> GroupedData:
    """Group by all non-ID columns.

    ``min`` on a string column uses sort-based aggregation, so rows enter the shuffle sorted.
    With ``categories`` first, adjacent rows share most of their strings and compress well.
    Otherwise, a leading hash lets the sort compare one number per row instead of many strings;
    the remaining grouping keys guard against hash collisions.
    """
    dedup_cols = _non_id_columns(df, id_col)
    if leading_cols := [name for name in dedup_cols if name in categories]:
        return df.groupBy(
            *leading_cols, *(name for name in dedup_cols if name not in leading_cols)
        )
    return df.groupBy(F.expr(f"xxhash64({quoted(*dedup_cols)})"), *dedup_cols)


def _is_complete(df: DataFrame, label: str | None) -> Column:
    return F.expr(" AND ".join(_column_checks(df, label).values()))


def _column_checks(df: DataFrame, label: str | None) -> dict[str, str]:
    checks = {name: has_value(name, data_type) for name, data_type in df.dtypes}
    if label:
        checks[label] += f" AND {quoted(label)} IN ({schema.STAYER}, {schema.CHURNER})"
    return checks
