"""Quarterly customer movement from a stream of status records that may include corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from holdfast.operators.sections import (
    LOADED_AT,
    QUARTER,
    QUARTER_KEY,
    current_rows,
    current_rows_table,
    movement_counts,
    with_movement_rates,
)
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.streaming.job import BATCH_ID, StreamJob, published_table

_STATUS = "customer_status"


def track_quarterly_movement(status_df: DataFrame, folder: str) -> StreamJob:
    """Maintain the joined, stayed and churned counts for each quarter.

    A streaming aggregation cannot retract an earlier version of a record, so the job stores the
    latest status per customer and quarter and applies only each batch's net deltas to the counts.
    Counts are committed before statuses: a batch replayed after a restart recomputes the same
    deltas and applies them only to the quarters it has not already updated.
    """
    spark = status_df.sparkSession
    versions_df = status_df.select(*QUARTER_KEY, LOADED_AT, _STATUS)
    status_table = current_rows_table(spark, f"{folder}/statuses", versions_df.schema)
    schema = with_movement_rates(movement_counts(versions_df)).schema
    movement_table = published_table(spark, folder, schema, [QUARTER])

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(current_rows(batch_df))
        load_id = f"batch-{batch_id}"
        deltas_df = _compute_net_deltas(
            updates_df, status_table.read_around(updates_df)
        )
        movement_table.merge(
            _apply_quarter_deltas(movement_table.read(), deltas_df, batch_id), load_id
        )
        status_table.merge(updates_df, load_id)

    writer = versions_df.writeStream.foreachBatch(process_batch)
    return StreamJob(
        spark, folder, writer, lambda: movement_table.read().drop(BATCH_ID)
    )


def _compute_net_deltas(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute count deltas per quarter: add new or newer records and retract those they replace."""
    previous_df = existing_df.withColumnsRenamed(
        {LOADED_AT: "old_loaded_at", _STATUS: "old_status"}
    )
    is_new = col("old_loaded_at").isNull()
    signed_entries = array(
        struct(col(_STATUS), lit(1).alias("sign")),
        struct(
            col("old_status").alias(_STATUS),
            when(is_new, 0).otherwise(-1).alias("sign"),
        ),
    )
    changes_df = (
        updates_df.join(previous_df, QUARTER_KEY, "left")
        .filter(is_new | (col(LOADED_AT) > col("old_loaded_at")))
        .select(QUARTER, inline(signed_entries))
    )
    return movement_counts(changes_df, "sign")


def _apply_quarter_deltas(
    published_df: DataFrame, deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    count_cols = [name for name in deltas_df.columns if name != QUARTER]
    previous_df = published_df.select(
        QUARTER, struct(BATCH_ID, *count_cols).alias("before")
    )
    totals = {
        name: col(name) + coalesce(f"before.{name}", lit(0)) for name in count_cols
    }
    updated_df = (
        deltas_df.join(previous_df, QUARTER, "left")
        .filter(col("before").isNull() | (col(f"before.{BATCH_ID}") < batch_id))
        .withColumns(totals)
    )
    return with_movement_rates(updated_df.drop("before")).withColumn(
        BATCH_ID, lit(batch_id)
    )
