"""Helpers to select, replace and unpivot columns and to union DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline

from holdfast.functions import sql_text
from holdfast.sources.tables import create_small_table


def feature_names(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> list[str]:
    """Return all column names except ``label`` and those in ``exclude``, in schema order."""
    return [name for name in df.columns if name != label and name not in exclude]


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace columns by name and move them after the unchanged columns."""
    unchanged_cols = [name for name in df.columns if name not in replacements]
    return df.withColumns(dict(replacements)).select(*unchanged_cols, *replacements)


def with_optimization_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass ``columns`` through a no-op generator so downstream filters do not recompute them."""
    if not columns:
        return df
    fields = sql_text.quoted(*dict.fromkeys(columns))
    packed = df.withColumn("_once", expr(f"explode(array(struct({fields})))"))
    return packed.withColumns({name: col("_once")[name] for name in columns}).drop(
        "_once"
    )


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``values`` to long format, with keys in ``name_col`` and values in ``value_col``."""
    return df.withColumns(dict(values)).unpivot(
        list(ids), list(values), name_col, value_col
    )


def summarize_columns(
    df: DataFrame, agg_exprs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Evaluate aliased SQL aggregates in one scan, with one row per key in ``column_name``."""
    structs = (
        f"struct({sql_text.text(name)} AS column_name, {', '.join(aggregates)})"
        for name, aggregates in agg_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS summary").select(
        inline("summary")
    )


def add_missing_keys(df: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Reindex a summary to one row per key in ``names``, with null values for missing keys."""
    all_keys = create_small_table(
        df.sparkSession, [(name,) for name in names], f"{key} string"
    )
    return all_keys.join(df, key, "left")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
