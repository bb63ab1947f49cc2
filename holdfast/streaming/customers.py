"""Streaming jobs for CSV ingestion, customer extract cleaning and churn rates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.operators.cleaning import (
    EXTRACT_RULES,
    CleaningRules,
    complete_rows,
    drop_duplicate_rows,
)
from holdfast.operators.rates import churn_measures
from holdfast.schema import CHURNER, CUSTOMER_ID, LABEL
from holdfast.sources.csv_exports import EXTRACT_LAYOUT, CsvLayout, validate_lines
from holdfast.sources.merged_table import MergedTable
from holdfast.streaming.job import StreamJob, append_rows, upsert_changes


def ingest_lines(
    lines_df: DataFrame, folder: str, layout: CsvLayout = EXTRACT_LAYOUT
) -> StreamJob:
    """Append validated CSV lines to a table. ``CsvLoad`` exposes its typed and quarantined rows.

    Both are partitions of the same sink, so each micro-batch commits them atomically.
    """
    return append_rows(
        validate_lines(lines_df, layout), folder, partition_by=["verdict"]
    )


def maintain_clean_table(
    df: DataFrame, folder: str, rules: CleaningRules = EXTRACT_RULES
) -> StreamJob:
    """Maintain a cleaned, deduplicated table of all rows received so far.

    The table is the only state. Merging each batch into it keeps the lowest ID no matter how late
    a duplicate arrives, without holding a second copy of every customer in a state store.
    """
    spark = df.sparkSession
    complete_df = complete_rows(df, rules)
    attribute_cols = complete_df.drop(rules.id_col).columns
    category_cols = [name for name in attribute_cols if name in rules.categories]
    deduplicate = partial(
        drop_duplicate_rows, id_col=rules.id_col, categories=category_cols
    )
    table = MergedTable(
        spark,
        f"{folder}/table",
        complete_df.schema,
        attribute_cols,
        deduplicate,
        single_shuffle=True,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sorting by the categorical columns improves shuffle compression during the merge.
        sorted_df = (
            batch_df.sortWithinPartitions(*category_cols) if category_cols else batch_df
        )
        table.merge(sorted_df, f"batch-{batch_id}")

    return StreamJob(
        spark, folder, complete_df.writeStream.foreachBatch(merge_batch), table.read
    )


def track_churn_rate(
    df: DataFrame,
    folder: str,
    group_col: str = "city",
    label_col: str = LABEL,
    id_col: str = CUSTOMER_ID,
) -> StreamJob:
    """Maintain the churn rate per group, deduplicating customers by ``id_col``."""
    customers_df = df.select(id_col, group_col, label_col).dropDuplicates([id_col])
    rates_df = customers_df.groupBy(group_col).agg(
        *churn_measures(col(label_col) == CHURNER)
    )
    return upsert_changes(rates_df, [group_col], folder)
