"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a sample with ``doc_id``, ``text``, ``label`` and a deterministic hash ``draw``.

    Selects the ``max_examples`` ids with the lowest ``draw``, which also bounds the broadcast size.
    Labels other than 0 and 1 are ignored, and an id that has both counts as 1. Duplicate documents
    are preserved so that callers can deduplicate once the rows are narrow.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id", lit(label_col)))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    text = make_valid_utf8(coalesce("text", lit("")))
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sample.withColumn("text", text)
