"""Test the containment search against a brute-force comparison of all pairs."""

import re

import pandas as pd
import pytest

from holdfast.llm import jobs
from holdfast.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_contamination,
)
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents, prose
from tests.support import rows


def contained_pairs(texts, items, threshold):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    benchmark_shingles = [get_shingles(item) for item in items]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(get_shingles, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(5, 0.5, 3_000)]
)
def test_partial_overlaps_match_brute_force_across_item_sizes(spark, search):
    items = [prose(size, size) for size in (5, 6, 9, 14, 20, 21, 24, 54, 104, 700)]
    texts = [
        f"{prose(-1, 300)} {' '.join(item.split()[: len(item.split()) * twentieths // 20])}"
        for item in items
        for twentieths in range(9, 21)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(2, 60_000) + " « " + items[3].upper().replace(" ", ",\n") + "»",
    ]
    items += [None, "", "too short an item", "again " * 9, items[3]]
    docs_df = create_documents(spark, texts).selectExpr(
        "*", "1 AS item_id", "2 AS containment"
    )
    benchmark_df = create_documents(spark, items).toDF("item_id", "text")
    benchmark_df = benchmark_df.union(benchmark_df)

    expected = contained_pairs(texts, items, search.threshold)
    assert rows(find_contamination(docs_df, benchmark_df, search)) == expected
    clean_df = docs_df.where(~docs_df.doc_id.isin({pair[0] for pair in expected}))
    assert rows(drop_contaminated(docs_df, benchmark_df, search)) == rows(clean_df)


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = create_documents(spark, []).toDF("item_id", "text")
    assert drop_contaminated(
        create_documents(spark, EDGE_CASE_TEXTS), benchmark_df
    ).count() == len(EDGE_CASE_TEXTS)


def test_report_flags_contaminated_sample_documents(result, small_dir, sample_texts):
    items = pd.read_parquet(f"{small_dir}/benchmark.parquet").text
    expected = {pair[0] for pair in contained_pairs(sample_texts, items, 0.8)}
    report = result(jobs.benchmark_leaks, small_dir)
    assert len(report) == len(sample_texts)
    assert expected and set(report.doc_id[report.contaminated]) == expected
