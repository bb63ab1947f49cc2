"""Tests for each corpus pipeline stage and for running the jobs on empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from holdfast.llm import jobs
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_filters_or_redacts_injected_documents(spark, medium_dir):
    source_df = read_table(spark, medium_dir, "documents")
    high_quality_df = source_df.join(
        read_table(spark, medium_dir, "labels").filter("quality = 1"), "doc_id"
    )
    originals = high_quality_df.filter("n_chars > 2000").orderBy("doc_id").take(3)
    first, second, third = (
        " ".join(reversed(row.text.split(" "))) for row in originals
    )
    benchmark_text = read_table(spark, medium_dir, "benchmark").first().text
    # The email address is synthetic.
    texts = [
        first,
        first,
        f"{first} end",
        f"{second} {benchmark_text}",
        f"{third} jo@x.example",
    ]
    texts += [first.replace(" ", "### "), *EDGE_CASE_TEXTS]
    injected_df = create_documents(spark, texts, range(10**6, 10**6 + len(texts)))
    docs_df = source_df.unionByName(
        injected_df.union(injected_df), allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("kept", "class_id", "token_ids")}
    )

    schema, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        assert docs_df.dtypes == schema
        remaining = docs_df.filter("doc_id >= 1e6").orderBy("doc_id").collect()
        ids_by_stage.append([row.doc_id - 10**6 for row in remaining])
    assert ids_by_stage == [sorted([*range(5)] * 2), [0, 3, 4], [0, 4], [0, 4]]
    assert remaining[1].text.endswith(" [EMAIL]") and remaining[1].n_chars == len(
        remaining[1].text
    )

    tokens_df = corpus_pipeline.encode_tokens(spark, docs_df, medium_dir)
    assert (
        tokens_df.filter("n_tokens >= 50 AND n_decoded_chars > 0").count()
        == docs_df.count()
        > 600
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.token_round_trip,
        jobs.repeated_passages,
        jobs.toxicity_scores,
        jobs.page_articles,
        jobs.quality_verdicts,
        jobs.benchmark_leaks,
        jobs.archive_pages,
        jobs.personal_data,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
