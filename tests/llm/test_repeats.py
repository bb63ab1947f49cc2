"""Test suffix array construction and substring deduplication against brute force."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.repeats import remove_duplicate_substrings
from holdfast.llm.suffix_array import build_suffix_array
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents, prose


def remove_repeats_brute_force(ids, texts, length):
    """Yield ``(doc_id, n_bytes, spans, kept)`` by indexing every substring of ``length`` bytes."""
    ranks = [math.inf if doc_id is None else doc_id for doc_id in ids]
    contents = [(text or "").encode() for text in texts]
    min_ranks = {}
    for rank, data in sorted(zip(ranks, contents)):
        for start in range(len(data) - length + 1):
            min_ranks.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in zip(ids, ranks, contents):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_ranks[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, drop in zip(data, removal_mask) if not drop
        )


def assert_matches_brute_force(spark, ids, texts, length, **options):
    docs_df = create_documents(spark, texts, ids).selectExpr(
        "*", "1 AS block", "'x' AS data", "2 AS kept"
    )
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in remove_duplicate_substrings(docs_df, length, **options).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        remove_repeats_brute_force(ids, texts, length), key=repr
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.sampled_from([0, 2**40, 2**61]))
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("layout", [{}, {"block_bytes": 20_000, "hot_snippets": 2}])
def test_handles_edge_cases_duplicates_and_shared_passages(spark, layout):
    passage = prose(1, 70)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{prose(seed, 20)} {passage} {prose(-seed - 50, 20)}"
            for seed in range(2, 30)
        ),
        *(f"<{passage[:size]}>" for size in (49, 50, 51)),
        *(prose(99, 20_000) + suffix for suffix in "ab"),
        passage[100:130],
        passage[130:160],
    ]
    ids = random.Random(0).sample(range(-(2**62), 2**62, 2**40), len(texts))
    ids += [None, None, ids[25], ids[26]]
    texts += [passage, "é" * 40, texts[25], passage]
    assert_matches_brute_force(spark, ids, texts, 50, **layout)


@pytest.mark.parametrize("length", [8, 17])
def test_handles_overlapping_matches_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(200))) for _ in range(80)]
    assert_matches_brute_force(spark, range(80), texts, length, hot_snippets=30)


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = remove_duplicate_substrings(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_report_matches_brute_force(result, small_dir, sample_texts):
    report = result(jobs.repeated_passages, small_dir).sort_values("doc_id")
    assert list(report.itertuples(index=False, name=None)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in remove_repeats_brute_force(
            report.doc_id, sample_texts, 50
        )
    ]
