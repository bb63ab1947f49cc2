"""Column profiling. Each profile returns one row per column and scans the table at most once."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from holdfast.functions.sql_text import number, quoted, text
from holdfast.operators.reshape import summarize_columns
from holdfast.schema import BLANKS
from holdfast.sources.tables import create_small_table

# Log2 of the number of registers per HyperLogLog sketch, giving a standard error of 0.8%.
SKETCH_BITS = 14
# Pre-merge the per-partition sketches in this many groups so that no single task merges them all.
MERGE_GROUPS = 256


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, which models treat as categorical."""
    return [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in exclude
    ]


def schema_profile(df: DataFrame) -> DataFrame:
    """Return the position, name and type of each column, and whether it is categorical."""
    rows = [
        (position, name, data_type, data_type == "string")
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "column_position int, column_name string, data_type string, is_categorical boolean"
    return create_small_table(df.sparkSession, rows, schema)


def missing_profile(df: DataFrame, blanks: Sequence[str] = BLANKS) -> DataFrame:
    """Count each column's nulls and, for strings, values that exactly match one of ``blanks``."""

    def agg_exprs(column: str, data_type: str) -> list[str]:
        is_blank = _is_in_sql(column, blanks) if data_type == "string" else "false"
        return [*_row_count_exprs(column), f"count_if({is_blank}) AS blank_rows"]

    counts = summarize_columns(
        df, {col: agg_exprs(quoted(col), dtype) for col, dtype in df.dtypes}
    )
    return counts.withColumn("missing_rows", F.col("null_rows") + F.col("blank_rows"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Count each column's non-null values and flag whether they are all equal.

    Comparing the minimum with the maximum avoids shuffling distinct values.
    """

    def agg_exprs(column: str) -> list[str]:
        is_constant = f"(min({column}) = max({column})) IS TRUE"
        return [f"count({column}) AS filled_rows", f"{is_constant} AS is_constant"]

    return summarize_columns(df, {col: agg_exprs(quoted(col)) for col in df.columns})


def column_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each column's number of distinct non-null values with a HyperLogLog sketch."""

    def build_sketch(column: str) -> Column:
        hashed = f"nvl2({column}, xxhash64({column}), NULL)"
        return expr(f"hll_sketch_agg({hashed}, {SKETCH_BITS}) AS {column}")

    def agg_exprs(column: str, data_type: str) -> list[str]:
        merged = f"hll_union_agg({column})"
        # Force a union so that the estimate depends only on the registers, not on row order.
        estimate = f"hll_sketch_estimate(hll_union({merged}, {merged}))"
        return [f"{text(data_type)} AS data_type", f"{estimate} AS distinct_values"]

    sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        *(build_sketch(quoted(col)) for col in df.columns)
    )
    estimates = {col: agg_exprs(quoted(col), dtype) for col, dtype in df.dtypes}
    return summarize_columns(sketches, estimates)


def value_audit(df: DataFrame, allowed: Mapping[str, Collection]) -> DataFrame:
    """Count each listed column's nulls, and its values outside the allowed list or ``range``."""

    def agg_exprs(column: str, values: Collection) -> list[str]:
        return [
            *_row_count_exprs(column),
            f"count_if(NOT {_is_in_sql(column, values)}) AS invalid_rows",
        ]

    return summarize_columns(
        df, {col: agg_exprs(quoted(col), allowed[col]) for col in allowed}
    )


def _row_count_exprs(column: str) -> list[str]:
    return ["count(*) AS total_rows", f"count(*) - count({column}) AS null_rows"]


def _is_in_sql(column: str, values: Collection) -> str:
    if isinstance(values, range) and values.step == 1:
        return f"({column} >= {values.start} AND {column} < {values.stop})"
    literals = ", ".join(
        text(item) if isinstance(item, str) else number(item) for item in values
    )
    return f"array_contains(array({literals}), {column})"
