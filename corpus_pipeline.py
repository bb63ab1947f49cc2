"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve
the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.jobs import load_word_tokenizer
from holdfast.llm.near_duplicates import JaccardJoin
from holdfast.llm.pii import fit_tagger, redact
from holdfast.llm.pii_examples import build_synthetic_examples
from holdfast.llm.quality import filter_by_quality, learn_quality_rules
from holdfast.sources.scratch import create_application_folder, scratch_scope
from holdfast.sources.tables import read_repartitioned, read_table, write_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the fixed thresholds or learned quality rules."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).representatives()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Nulls are preserved."""
    redacted = docs.withColumn(
        "text", redact("text", fit_tagger(build_synthetic_examples(spark)))
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``token_ids``, token count and decoded text length of each document."""
    round_trip = load_word_tokenizer().round_trip("text")
    return docs.select(
        "doc_id",
        round_trip["ids"].alias("token_ids"),
        size(round_trip["ids"]).cast("long").alias("n_tokens"),
        length(round_trip["decoded"]).cast("long").alias("n_decoded_chars"),
    )


PIPELINE_STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``output`` or scratch space."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    output = output or create_application_folder(spark)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
