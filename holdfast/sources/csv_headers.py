"""Load CSV exports of any layout, resolving columns by each file's header."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from holdfast.functions.csv_fields import split_fields
from holdfast.functions.numbers import parse_number
from holdfast.operators.joins import join_lookup
from holdfast.operators.reshape import with_optimization_barrier
from holdfast.sources import csv_exports
from holdfast.sources.csv_exports import (
    ACCEPTED,
    EMPTY,
    HEADER,
    INFERRED_TYPES,
    WRONG_FIELD_COUNT,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import write_table

MISSING_COLUMN = "missing_column"
REPEATED_NAME = "repeated_name"
REJECTED_FILE = "rejected_file"

# Sample size for type inference. One non-numeric value implies a string, and usually appears early.
LEADING_ROWS = 1000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HeaderLoad:
    """Result of a header-based CSV load: the common column names and two persisted tables.

    ``names`` lists the columns common to all accepted files, sorted by code point.

    ``files`` holds each file's ``header``, its ``verdict``, the ``unused_names`` missing from other
    files, and whether it ``differs`` from the most common header.

    ``lines`` holds each line's ``verdict``, plus the common ``fields`` if accepted or the raw text
    otherwise. ``fields`` is a struct ordered by ``names``, so Parquet stores and reads each field
    as a separate column.
    """

    names: list[str]
    files: DataFrame
    lines: DataFrame

    def table(self, renames: dict[str, str]) -> DataFrame:
        """Return accepted rows as strings, selecting and renaming the headers in ``renames``."""
        fields = (col("fields")[f"_{self.names.index(header)}"] for header in renames)
        accepted_df = self.lines.filter(col("verdict") == ACCEPTED)
        return accepted_df.select(*fields).toDF(*renames.values())


def load_by_header(
    spark: SparkSession, path: str, output: str, required: Sequence[str]
) -> HeaderLoad:
    """Load CSV files into a new directory, matching columns by name regardless of order.

    A file is rejected if its header lacks a ``required`` column or has duplicate names. A line is
    accepted if it has the header's field count and is not a repeated header. Empty fields are null.
    """
    header = col("header")
    verdict = (
        when(size(array_except(lit(list(required)), header)) > 0, MISSING_COLUMN)
        .when(size(array_distinct(header)) < size(header), REPEATED_NAME)
        .otherwise(ACCEPTED)
    )
    fields = _to_column_names(split_fields(col("line_text")))
    headers_df = csv_exports.first_lines(spark, path).select(
        "file_name", fields.alias("header")
    )
    headers_df = materialize(headers_df.withColumn("verdict", verdict))
    accepted_df = headers_df.filter(col("verdict") == ACCEPTED)

    name_counts_df = (
        accepted_df.select(explode(header).alias("name")).groupBy("name").count()
    )
    common_name_rows = name_counts_df.filter(
        col("count") == accepted_df.count()
    ).collect()
    names = sorted({*required, *(row.name for row in common_name_rows)})
    header_counts_df = headers_df.groupBy(header).count()
    most_common_header = header_counts_df.agg(
        F.max(struct("count", header))["header"]
    ).scalar()
    unused_names = array_except(header, lit(names))
    audit_cols = {"unused_names": unused_names, "differs": header != most_common_header}
    files_df = write_table(headers_df.withColumns(audit_cols), f"{output}/files")
    if count := files_df.filter(col("differs") | (col("verdict") != ACCEPTED)).count():
        logger.warning(
            "%d files are rejected or have another header; see %s/files.", count, output
        )

    indices = transform(
        lit(names), lambda name: array_position(header, name).cast("int") - 1
    )
    lookup_df = accepted_df.select("file_name", header, indices.alias("places"))
    lines_df = csv_exports.read_lines(spark, path, by_path=True)
    validated_df = _validate_lines(
        join_lookup(lines_df, lookup_df, ["file_name"]), len(names)
    )
    return HeaderLoad(
        names, files_df, write_table(validated_df, f"{output}/lines", ["verdict"])
    )


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that fits all its values."""
    sample_types = _infer_column_types(df.limit(LEADING_ROWS), columns)
    numeric_candidates = [
        name for name in columns if sample_types.get(name) != "string"
    ]
    inferred_types = (
        _infer_column_types(df, numeric_candidates) if numeric_candidates else {}
    )
    numeric_types = {
        name: dtype for name, dtype in inferred_types.items() if dtype != "string"
    }
    parsed_cols = {
        name: parse_number(col(name), dtype) for name, dtype in numeric_types.items()
    }
    return with_optimization_barrier(df.withColumns(parsed_cols), list(parsed_cols))


def _infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    values_df = df.select(posexplode(array(*columns).cast("array<string>"))).distinct()
    max_type_index = F.max(csv_exports.infer_type_index(col("col"))).alias("level")
    types_df = values_df.groupBy("pos").agg(max_type_index).dropna()
    return {
        columns[pos]: INFERRED_TYPES[type_index]
        for pos, type_index in types_df.collect()
    }


def _to_column_names(fields: Column) -> Column:
    return transform(fields, lambda name: coalesce(name, lit("")))


def _validate_lines(lines_df: DataFrame, num_cols: int) -> DataFrame:
    fields = col("_fields")
    header = col("header")
    is_accepted = col("verdict") == ACCEPTED
    first_field_matches = coalesce(fields[0], lit("")) == header[0]
    # Keep at least one field because Parquet cannot store an empty struct.
    exprs = ", ".join(
        f"get(_fields, get(places, {i})) AS _{i}" for i in range(max(num_cols, 1))
    )
    verdict = (
        when(header.isNull(), REJECTED_FILE)
        .when(col("line_text") == "", EMPTY)
        .when(size(fields) != size(header), WRONG_FIELD_COUNT)
        .when(first_field_matches & (_to_column_names(fields) == header), HEADER)
        .otherwise(ACCEPTED)
    )
    validated_df = csv_exports.with_fields(lines_df).withColumn("verdict", verdict)
    return validated_df.select(
        "file_name",
        when(is_accepted, expr(f"struct({exprs})")).alias("fields"),
        when(~is_accepted, col("line_text")).alias("line_text"),
        "verdict",
    )
