"""Encode categorical string columns as indices ordered by descending frequency."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, desc, expr, lit

from holdfast.functions.sql_text import category_code
from holdfast.operators.joins import join_lookup
from holdfast.operators.ranking import running_totals
from holdfast.operators.reshape import replace_columns
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_table

# Columns up to this cardinality are encoded with an inline expression; the rest use a join.
INLINE_CATEGORIES = 64
# An index with up to this many entries is built on the driver; a larger one is built in Spark.
COLLECTED_CATEGORIES = 20_000

_INDEX_SCHEMA = "column_name string, category string, customers bigint, code double"


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and non-null category, with its ``customers`` count and ``code``.

    Codes start at 0 in descending frequency order, with ties broken by code point. Categories are
    ranked in partitions and never collected, so columns may have any cardinality.
    """
    counts_df = _category_counts(df, columns).withColumn("categories", lit(1))
    order_by = [desc("customers"), "category"]
    ranked_df = running_totals(counts_df, ["column_name"], order_by, ["categories"])
    code = col("categories_before").cast("double").alias("code")
    return ranked_df.select("column_name", "category", "customers", code)


@dataclass(frozen=True)
class CategoryCodes:
    """A fitted :func:`build_category_index` encoding for batch or streaming DataFrames.

    ``sizes`` holds each column's cardinality. ``narrow`` lists the categories of low-cardinality
    columns in code order, and ``wide`` is the index table for high-cardinality columns, if any.
    """

    sizes: dict[str, int]
    narrow: dict[str, list[str]]
    wide: DataFrame | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        """Fit all columns in one scan, or two if there are too many categories to collect."""
        limit = COLLECTED_CATEGORIES
        counts = (
            _category_counts(df, columns).limit(limit + 1).collect() if columns else []
        )
        if len(counts) <= limit:
            return cls._from_counts(df.sparkSession, counts, columns)
        return cls._from_index(materialize(build_category_index(df, columns)), columns)

    @classmethod
    def _from_counts(
        cls, spark: SparkSession, counts: Sequence[Row], columns: Sequence[str]
    ) -> "CategoryCodes":
        rows_by_column = {name: [] for name in columns}
        for row in sorted(counts, key=lambda row: (-row.customers, row.category)):
            rows_by_column[row.column_name].append(row)
        inline_categories, index_rows = {}, []
        for name, rows in rows_by_column.items():
            if len(rows) <= INLINE_CATEGORIES:
                inline_categories[name] = [row.category for row in rows]
            else:
                index_rows += [(*row, float(code)) for code, row in enumerate(rows)]
        cardinalities = {name: len(rows) for name, rows in rows_by_column.items()}
        return cls(
            cardinalities,
            inline_categories,
            (
                create_small_table(spark, index_rows, _INDEX_SCHEMA)
                if index_rows
                else None
            ),
        )

    @classmethod
    def _from_index(
        cls, index_df: DataFrame, columns: Sequence[str]
    ) -> "CategoryCodes":
        cardinalities = dict.fromkeys(columns, 0) | dict(
            index_df.groupBy("column_name").count().collect()
        )
        inline_categories = {
            name: [] for name in columns if cardinalities[name] <= INLINE_CATEGORIES
        }
        is_inline = col("column_name").isin(*inline_categories)
        for row in sorted(
            index_df.filter(is_inline).collect(), key=lambda row: row.code
        ):
            inline_categories[row.column_name].append(row.category)
        return cls(
            cardinalities,
            inline_categories,
            (
                index_df.filter(~is_inline)
                if len(inline_categories) < len(cardinalities)
                else None
            ),
        )

    def categories(self, name: str) -> list[str] | None:
        """Return a column's categories in code order, with no size limit, or None if not fitted."""
        if name in self.narrow or name not in self.sizes:
            return self.narrow.get(name)
        index_df = self.wide.filter(col("column_name") == name).select(
            "code", "category"
        )
        return [row.category for row in sorted(index_df.collect())]

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode the fitted columns and move them to the end. Unseen categories become null."""
        # A column that was a string at fit time may be entirely numeric in new data.
        numeric_cols = [
            name
            for name, dtype in df.dtypes
            if name in self.sizes and dtype != "string"
        ]
        df, code_exprs = (
            df.withColumns({name: col(name).cast("string") for name in numeric_cols}),
            {},
        )
        for name in self.sizes:
            if name in self.narrow:
                code_exprs[name] = expr(category_code(name, self.narrow[name]))
            else:
                df = self._join_codes(df, name)
                code_exprs[name] = col(name)
        return replace_columns(df, code_exprs)

    def _join_codes(self, df: DataFrame, name: str) -> DataFrame:
        index_df = self.wide.filter(col("column_name") == name)
        lookup_df = index_df.select("category", "customers", "code").toDF(
            name, "_frequency", "_code"
        )
        joined_df = join_lookup(df, lookup_df, [name], frequency="_frequency")
        return joined_df.withColumn(name, col("_code")).drop("_frequency", "_code")


def _category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.unpivot([], list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("customers"))
    )
