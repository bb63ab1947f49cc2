"""Shared building blocks for streaming jobs: a restartable query with append and upsert sinks."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.operators.ranking import latest_per_key
from holdfast.sources.merged_table import MergedTable

BATCH_ID = "batch_id"

# Duplicates can arrive arbitrarily late, so state has no watermark and may outgrow the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. ``folder`` holds the checkpoint and output; reuse it to resume."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        settings = dict(_STATE_SETTINGS)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # State partitions are never coalesced, and the default of 200 overloads one machine.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _default_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def drain(self) -> DataFrame:
        """Process all available data and return the persisted result."""
        self.start().awaitTermination()
        return self.result()


def append_rows(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to ``<folder>/table``. The file sink's log ensures exactly-once writes."""
    spark = df.sparkSession
    output_path = f"{folder}/table"
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", output_path)
    )
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(df.schema).parquet(output_path)
    )


def published_table(
    spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
) -> MergedTable:
    """Return the table at ``<folder>/table``, which keeps each key's latest row by ``batch_id``."""
    versioned_schema = StructType([*schema, StructField(BATCH_ID, LongType())])
    keep_latest = partial(latest_per_key, keys=keys, version=[BATCH_ID])
    return MergedTable(spark, f"{folder}/table", versioned_schema, keys, keep_latest)


def upsert_changes(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregation into a table after each micro-batch."""
    spark = aggregate_df.sparkSession
    table = published_table(spark, folder, aggregate_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(
            batch_df.withColumn(BATCH_ID, lit(batch_id)), f"batch-{batch_id}"
        ):
            # A replayed batch is already merged, but must still be evaluated to commit its state.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(spark, folder, writer, lambda: table.read().drop(BATCH_ID))


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
