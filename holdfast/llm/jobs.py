"""Predefined corpus reports. Each applies one operator to a full table in a data directory.

Texts, token lists and spans are reported as counts and SHA-256 digests, so that two runs over a
large corpus can be compared without storing it twice.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from holdfast.llm.archive import ContentArchive
from holdfast.llm.bpe import BpeTokenizer
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.html_text import extract_main_text
from holdfast.llm.near_duplicates import JaccardJoin
from holdfast.llm.pii import PATTERN_KINDS, fit_tagger, find_pii_spans
from holdfast.llm.pii_examples import build_synthetic_examples
from holdfast.llm.quality import evaluate_quality, learn_quality_rules
from holdfast.llm.repeats import remove_duplicate_substrings
from holdfast.llm.toxicity import fit_toxicity
from holdfast.llm.warc import parse_page_id, build_page_records
from holdfast.sources.scratch import create_scratch_folder
from holdfast.sources.tables import read_repartitioned, read_table

VOCABULARY_FILE = "word_bpe_49k.json"
HOLDOUT_MODULUS = 5


def load_word_tokenizer(folder: str | None = None) -> BpeTokenizer:
    """Load the lowercase BPE tokenizer with word-end markers from ``folder`` or ``TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, reporting the token count and digests of both forms."""
    round_trip = load_word_tokenizer(folder).round_trip("text", packed=True)
    return read_repartitioned(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(round_trip["ids"]) / 4).cast("long").alias("n_tokens"),
        sha2(round_trip["ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)
    scored = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    pages = read_repartitioned(spark, data_dir, "pages")
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept and which learned rule it fails."""
    documents = read_repartitioned(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and maximum containment."""
    documents = read_repartitioned(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    aggregations = count("*").alias("n_items"), F.max("containment").alias(
        "containment"
    )
    match_stats = matches.distinct().groupBy("doc_id").agg(*aggregations)
    report = documents.select("doc_id").join(match_stats, "doc_id", "left")
    return report.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(zeroifnull(name).alias(name) for name in ("n_items", "containment")),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a WARC record for every page in a content-addressed archive, and read it back."""
    records = build_page_records(read_table(spark, data_dir, "pages"))
    archive = ContentArchive.write(records, output or create_scratch_folder(spark))
    return archive.index().select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document and count the pattern matches by kind."""
    tagger = fit_tagger(build_synthetic_examples(spark))
    documents = read_repartitioned(spark, data_dir, "documents")
    detections = documents.select(
        "doc_id", find_pii_spans("text", tagger).alias("found")
    )
    pattern_spans = F.filter("found", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count, using 5-word shingles and Jaccard >= 0.8."""
    return JaccardJoin(read_repartitioned(spark, data_dir, "documents")).classes()
