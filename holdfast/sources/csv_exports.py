"""Read, validate and load customer CSV exports, and infer their schema.

These functions operate on a DataFrame of lines with ``file_name`` and ``line_text`` columns, read
from files, an archive table or a stream. Each line is validated independently, so files of any size
can be split across tasks and a malformed line never affects other lines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    rtrim,
    size,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from holdfast.functions.csv_fields import split_fields
from holdfast.functions.numbers import parse_number
from holdfast.functions.sql_text import has_value
from holdfast.schema import EXTRACT_COLUMNS, EXTRACT_HEADER
from holdfast.sources.tables import file_stream, write_table

EMPTY, HEADER = "empty", "header"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"
ACCEPTED = "accepted"

# Ordered from narrowest to widest; a column is widened until it fits all of its values.
INFERRED_TYPES = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class CsvLayout:
    """Column names and types in field order, with the expected header names.

    Any line whose first field matches the first header name is treated as a header.
    """

    columns: Mapping[str, str]
    header: Sequence[str]


EXTRACT_LAYOUT = CsvLayout(EXTRACT_COLUMNS, EXTRACT_HEADER)


@dataclass(frozen=True)
class CsvLoad:
    """Validated lines, partitioned by ``verdict`` on write so each view can prune partitions."""

    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows, with source metadata columns followed by the typed columns."""
        return self.lines.filter(col("verdict") == ACCEPTED).drop(
            "verdict", "line_text"
        )

    @property
    def quarantine(self) -> DataFrame:
        """Rejected lines, with their source metadata, raw text and rejection reason."""
        source_cols = [
            name for name in ("file_name", "line_no") if name in self.lines.columns
        ]
        rejected_df = self.lines.filter(
            col("verdict").isin(WRONG_FIELD_COUNT, BAD_NUMBER)
        )
        return rejected_df.select(*source_cols, "line_text", "verdict")


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files of any layout. Inferring an omitted schema takes an extra scan."""
    return spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, escape='"'
    )


def read_lines(spark: SparkSession, path: str, by_path: bool = False) -> DataFrame:
    """Read raw CSV lines from a file, directory or glob pattern.

    With ``by_path``, ``file_name`` holds the full path to distinguish files with the same name.
    """
    text_df = _read_text(spark, path)
    return text_df.select(*_file_name_and_line(text_df, by_path))


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's first line, with ``file_name`` as in ``read_lines(by_path=True)``."""
    df = _read_text(spark, path)
    sort_key = struct("_metadata.file_path", monotonically_increasing_id()).alias(
        "place"
    )
    head_df = df.filter("_metadata.file_block_start = 0").select(
        *_file_name_and_line(df, True), sort_key
    )
    return head_df.groupBy("file_name").agg(
        min_by("line_text", "place").alias("line_text")
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw lines from existing and newly arriving CSV files in a directory."""
    text_df = file_stream(spark).text(input_dir, lineSep="\n")
    return text_df.select(*_file_name_and_line(text_df))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path, lineSep="\n")
    if dict(text_df.dtypes).get("file_name", "string") == "string":
        return text_df
    # Partition type inference would otherwise read a restored export's name "007" as the number 7.
    return spark.read.schema("value string, file_name string").text(path, lineSep="\n")


def _file_name_and_line(
    text_df: DataFrame, by_path: bool = False
) -> tuple[Column, Column]:
    """Build the ``file_name`` and ``line_text`` columns, stripping the CR of CRLF line endings."""
    if "file_name" in text_df.columns:
        file_name = col("file_name").cast("string")
        line = col("value")
    else:
        # Spark reports URI-encoded names. Escape "+" so that it is not decoded as a space.
        encoded_name = col("_metadata.file_path" if by_path else "_metadata.file_name")
        file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
        line = rtrim(col("value"), lit("\r"))
    return file_name.alias("file_name"), line.alias("line_text")


def restore_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write archived lines as text files, with one ``file_name=<name>`` partition per export.

    Large exports span multiple part files. Concatenating them in name order gives the original.
    """
    sort_cols = "file_name", "line_no"
    sorted_df = lines_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        output_dir
    )


def unexpected_headers(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Return files whose first line is not the expected header; they may be parsed incorrectly."""
    header_matches = split_fields(col("line_text")).eqNullSafe(lit(list(layout.header)))
    return first_lines(spark, path).filter(~header_matches)


def validate_lines(
    lines_df: DataFrame, layout: CsvLayout = EXTRACT_LAYOUT
) -> DataFrame:
    """Parse each line into typed columns and add its validation result as ``verdict``.

    The first matching result applies: empty, header, wrong field count, bad number (a non-null
    numeric field that is not an unpadded, finite number of its type), accepted.
    ``line_text`` is set to null for accepted lines.
    """
    typed_cols, error_conditions = {}, ["false"]
    for position, (name, data_type) in enumerate(layout.columns.items()):
        field = f"get(_fields, {position})"
        typed_cols[name] = expr(field)
        if data_type != "string":
            typed_cols[name] = parse_number(typed_cols[name], data_type)
            error_conditions.append(
                f"({field} IS NOT NULL AND NOT {has_value(name, data_type)})"
            )
    verdict = (
        when(col("line_text") == "", EMPTY)
        .when(_is_header(layout), HEADER)
        .when(size("_fields") != len(layout.columns), WRONG_FIELD_COUNT)
        .when(expr(" OR ".join(error_conditions)), BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    return (
        with_fields(lines_df)
        .withColumns(typed_cols)
        .withColumn("verdict", verdict)
        .withColumn("line_text", when(col("verdict") != ACCEPTED, col("line_text")))
        .drop("_fields")
    )


def load_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    layout: CsvLayout = EXTRACT_LAYOUT,
) -> CsvLoad:
    """Load CSV files into a new table, committing accepted and quarantined rows in one write."""
    validated_df = validate_lines(read_lines(spark, input_path), layout)
    return CsvLoad(write_table(validated_df, table_path, partition_by=["verdict"]))


def audit_lines(lines_df: DataFrame, layout: CsvLayout = EXTRACT_LAYOUT) -> DataFrame:
    """Count the lines in each file, in total and by validation result."""
    verdicts = {
        "empty_lines": EMPTY,
        "header_lines": HEADER,
        "wrong_field_count": WRONG_FIELD_COUNT,
        "bad_number": BAD_NUMBER,
        "accepted": ACCEPTED,
    }
    counts = [
        count_if(col("verdict") == value).alias(name)
        for name, value in verdicts.items()
    ]
    grouped_by_file = validate_lines(lines_df, layout).groupBy("file_name")
    return grouped_by_file.agg(count("*").alias("total_lines"), *counts)


def infer_schema(lines_df: DataFrame, layout: CsvLayout = EXTRACT_LAYOUT) -> DataFrame:
    """Return each column's header name and the narrowest type that fits all its non-null values.

    Uses only the layout's field count and first header name. Lines with other counts are ignored.
    """
    num_fields = len(layout.columns)
    fields_df = (
        with_fields(lines_df)
        .filter(size("_fields") == num_fields)
        .select(
            _is_header(layout).alias("in_header"),
            posexplode("_fields").alias("id", "text"),
        )
    )
    text = col("text")
    in_header = col("in_header")
    # Grouping by header name keeps the first aggregation a hash aggregate over integers.
    types_df = (
        fields_df.groupBy("id", when(in_header, text).alias("name"))
        .agg(F.max(when(~in_header, infer_type_index(text))).alias("level"))
        .groupBy("id")
        .agg(F.min("name").alias("column_name"), F.max("level").alias("level"))
    )
    inferred_type = coalesce(get(lit(list(INFERRED_TYPES)), "level"), lit("string"))
    return (
        lines_df.sparkSession.range(num_fields, numPartitions=1)
        .join(types_df, "id", "left")
        .select(
            (col("id") + 1).cast("int").alias("column_position"),
            "column_name",
            inferred_type.alias("inferred_type"),
            (inferred_type == "string").alias("is_categorical"),
        )
    )


def infer_type_index(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest matching type (null for null input)."""
    values = (
        text if dtype == "string" else parse_number(text, dtype)
        for dtype in INFERRED_TYPES
    )
    return coalesce(
        *(when(value.isNotNull(), index) for index, value in enumerate(values))
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into ``_fields``. ``explode`` stops later filters from re-parsing it."""
    return lines_df.withColumn(
        "_fields", explode(array(split_fields(col("line_text"))))
    )


def _is_header(layout: CsvLayout) -> Column:
    return get("_fields", 0).eqNullSafe(layout.header[0])
