"""Reading and writing Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from holdfast.sources.folders import is_file, escape_glob, size_in_bytes

FILES_PER_BATCH = 1000
SPREAD_BELOW_BYTES_PER_CORE = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is too small to split."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        size_in_bytes(spark, table_path(data_dir, name))
        < num_cores * SPREAD_BELOW_BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return df


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits the files per micro-batch and accepts files of any age.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{name}}}")
    return file_stream(spark).schema(schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if ``path`` already exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so reads need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
