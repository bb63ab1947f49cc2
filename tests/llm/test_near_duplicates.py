"""Test the Jaccard join and its duplicate classes against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from holdfast.llm import jobs
from holdfast.llm.components import connected_components
from holdfast.llm.lsh_forest import LshForest, find_bucket_representatives
from holdfast.llm.near_duplicates import JaccardJoin
from holdfast.sources.tables import create_small_table
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column, create_documents, prose
from tests.support import rows


def similar_pairs(texts):
    def get_shingles(text):
        words = (text or "").lower().encode().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    pairs = combinations(enumerate(map(get_shingles, texts)), 2)
    scored = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b)
    )
    return [pair for pair in scored if pair[2] >= 0.8]


def compute_duplicate_classes(texts):
    class_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b, _ in similar_pairs(texts):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        merged = {class_ids[a], class_ids[b]}
        class_ids = [
            min(merged) if class_id in merged else class_id for class_id in class_ids
        ]
    return list(zip(range(len(texts)), class_ids, degrees))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base_words = prose(1, 150).split()
    chain_words = prose(2, 400).split()

    def make_variant():
        positions = rng.sample(range(len(base_words)), rng.randrange(4))
        return " ".join(
            f"new{i}" if i in positions else word for i, word in enumerate(base_words)
        )

    corpus = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        *(make_variant() for _ in range(90)),
        *(" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)),
        *(f"{prose(3, 60)} {prose(seed, 25)}" for seed in range(10, 50)),
    ]
    return rng.sample(corpus, len(corpus))


def test_links_classes_and_representatives_match_brute_force(spark, texts):
    docs_df = create_documents(
        spark, [*texts, *texts[:30], "no id"], [*range(len(texts)), *range(30), None]
    )
    docs_df = docs_df.selectExpr(
        "*", "1 AS copies", "2 AS labels", "3 AS class_id", "4 AS `a.b`"
    )
    join = JaccardJoin(docs_df)
    expected = compute_duplicate_classes(texts)
    assert rows(join.classes()) == expected

    original_ids = {original_id for _, original_id in rows(join.copies())}
    assert rows(join.links()) == [
        pair for pair in similar_pairs(texts) if {*pair[:2]} <= original_ids
    ]
    deduplicated_df = join.representatives()
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in rows(deduplicated_df)] == [
        None,
        *sorted({row[1] for row in expected}),
    ]


def test_small_tiles_and_salted_joins_preserve_results(spark, texts, as_if_huge):
    join = JaccardJoin(create_documents(spark, texts[:80]), tile_bytes=15_000)
    assert rows(join.classes()) == compute_duplicate_classes(texts[:80])


def test_minhash_collision_rate_approximates_jaccard_similarity(spark):
    words = prose(0, 204, 10**9).split()
    forest = LshForest(trees=400)
    pair = [" ".join(words[:184]), " ".join(words[20:])]
    labels_a, labels_b = evaluate_column(spark, pair, forest.labels("text"))
    offsets = range(2, len(labels_a[0]), 2)
    matches = [
        x[i : i + 2] == y[i : i + 2]
        for x, y in zip(labels_a, labels_b)
        for i in offsets
    ]
    assert sum(matches) / len(matches) == pytest.approx(0.8, abs=0.025)


def test_only_documents_in_large_buckets_use_shorter_prefixes(spark):
    def encode_label(tree, digits):
        return f"{tree}{digits}".encode("utf-16-be")

    large_group = [
        (n, [encode_label(0, "aaaaaaa"), encode_label(1, f"bbbbb{n:02}")])
        for n in range(10, 60)
    ]
    large_group += [(1, [encode_label(1, "bbbbbzz")])]
    small_group = [
        (n, [encode_label(0, "ccccccc"), encode_label(1, f"ddddd{n}")])
        for n in (70, 80)
    ]
    small_group += [(2, [encode_label(1, "dddddzz")])]
    labels_df = create_small_table(
        spark, large_group + small_group, "doc_id long, labels array<binary>"
    )
    representatives = dict(
        find_bucket_representatives(labels_df, LshForest()).collect()
    )
    assert sorted(representatives[59]) == [1, 10, 50] and representatives[80] == [70]


def test_shuffled_path_and_star_graph_form_two_components(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    assert rows(
        connected_components(create_small_table(spark, edges, "a long, b long"))
    ) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 140), 999]),
    ]


def test_report_matches_brute_force(result, small_dir, sample_texts):
    report = result(jobs.near_duplicate_classes, small_dir)
    assert sorted(
        report.itertuples(index=False, name=None)
    ) == compute_duplicate_classes(sample_texts)
