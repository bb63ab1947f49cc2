"""Test nearest-neighbor search and similarity joins against brute-force results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.operators.neighbors import blocks, cells, kernels, search
from holdfast.operators.neighbors.grid import Grid
from holdfast.operators.neighbors.pivots import Pivots
from holdfast.operators.neighbors.projections import lsh_buckets
from holdfast.plans import features, similarity
from holdfast.sources.tables import create_small_table
from tests.support import distance_matrix, get_physical_plan, rows


def make_random_vectors(kind, size=300, seed=0):
    """Generate distinct vectors in random order."""
    rng = np.random.default_rng(seed)
    if kind == "grid":
        vectors = rng.integers(-1, 3, (size, 5)).astype(float)
    elif kind == "long":
        vectors = rng.normal(size=(size, 24))
    elif kind == "clustered":
        # The last few points are outliers, far from every cluster.
        centers = rng.normal(size=(20, 24))[rng.integers(20, size=size)] * 3
        vectors = centers + rng.normal(size=(size, 24))
        vectors[-3:] *= 100
    else:
        # Cluster a third of the points far from the origin, so tightly that distances
        # computed by matrix multiplication lack the precision to distinguish them.
        vectors = rng.normal(size=(size, 3)) * [1, 10, 100]
        vectors[::3] = 1e6 + vectors[::3] * 1e-6
    return rng.permutation(np.unique(vectors, axis=0))


def make_features_df(spark, vectors):
    return create_small_table(
        spark, enumerate(vectors.tolist()), "id bigint, features array<double>"
    )


def brute_force_neighbors(vectors, k, groups=None):
    distances = distance_matrix(vectors, vectors)
    groups = np.zeros(len(vectors)) if groups is None else groups
    edges = []
    for anchor, row in enumerate(distances):
        candidates = sorted(
            (d, n) for n, d in enumerate(row) if d > 0 and groups[n] == groups[anchor]
        )
        edges += [
            (anchor, n, d, rank) for rank, (d, n) in enumerate(candidates[:k], start=1)
        ]
    return sorted(edges)


def brute_force_pairs(left, right, radius):
    distances = distance_matrix(left, right)
    return [(a, b, distances[a, b]) for a, b in zip(*np.nonzero(distances <= radius))]


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    kind=st.sampled_from(["grid", "long", "crowded"]),
    size=st.integers(1, 700),
    group_count=st.sampled_from([1, 3, 200]),
    k=st.integers(1, 6),
)
def test_nearest_pairs_kernel_matches_brute_force(kind, size, group_count, k):
    vectors = make_random_vectors(kind, size, seed=size)
    groups = np.arange(len(vectors)) % group_count
    points = np.column_stack([groups, vectors])
    limits = np.full(len(vectors), np.inf)
    query_indices, point_indices, _ = kernels.nearest_pairs(
        points, points, limits, k + 1
    )
    actual = sorted((a, b) for a, b in zip(query_indices, point_indices) if a != b)
    assert actual == [edge[:2] for edge in brute_force_neighbors(vectors, k, groups)]


@pytest.mark.parametrize("kind", ["grid", "long", "crowded"])
@pytest.mark.parametrize("method", [search.CELLS, search.BLOCKS])
def test_search_across_tiles_matches_brute_force(spark, as_if_huge, kind, method):
    vectors = make_random_vectors(kind)
    edges_df = search.nearest_neighbors(
        make_features_df(spark, vectors), "id", method=method
    )
    assert rows(edges_df) == brute_force_neighbors(vectors, 4)


@pytest.mark.parametrize("size", [0, 1, 2])
@pytest.mark.parametrize("method", [search.CELLS, search.BLOCKS, search.PIVOTS])
def test_search_returns_all_neighbors_when_fewer_than_k(spark, size, method):
    vectors = make_random_vectors("long")[:size]
    edges_df = search.nearest_neighbors(
        make_features_df(spark, vectors), "id", method=method
    )
    assert rows(edges_df) == brute_force_neighbors(vectors, 4)


def test_each_tile_pair_is_generated_once(spark, as_if_huge):
    points_df = cells.as_points(
        make_features_df(spark, make_random_vectors("long", 200)), "id", "features"
    )
    pair_counts = rows(blocks.tile_pairs(points_df).groupBy("low", "high").count())
    assert pair_counts == [
        (low, high, 1 + (low < high)) for low in range(5) for high in range(low, 5)
    ]


@pytest.mark.parametrize("radius", [0, 1, math.sqrt(2), 1.7])
def test_similarity_join_uses_grid_for_integer_vectors(spark, radius):
    left = make_random_vectors("grid")
    right = make_random_vectors("grid", seed=1) + 1
    edges_df = search.similarity_join(
        make_features_df(spark, left), make_features_df(spark, right), radius, "id"
    )
    assert rows(edges_df) == brute_force_pairs(left, right, radius)
    assert "Arrow" not in get_physical_plan(edges_df)


@pytest.mark.parametrize("vectors", [[[0.5, 1.0]], [[0.0] * 8, [1e6] * 8]])
def test_grid_is_none_for_fractional_or_wide_range_vectors(spark, vectors):
    assert Grid.around(make_features_df(spark, np.array(vectors)), "features") is None


@pytest.mark.parametrize(
    "kind, radius", [("grid", math.sqrt(3)), ("crowded", 2e-5), ("long", 5)]
)
def test_cell_based_similarity_join_matches_brute_force(
    spark, as_if_huge, kind, radius
):
    left = make_random_vectors(kind)
    right = make_random_vectors(kind, seed=1)
    edges_df = search.similarity_join(
        make_features_df(spark, left), make_features_df(spark, right), radius, "id"
    )
    assert rows(edges_df) == brute_force_pairs(left, right, radius) != []


@pytest.mark.parametrize(
    "kind, threshold", [("grid", 1.2), ("grid", 1.5), ("clustered", 6)]
)
def test_approximate_join_has_high_recall_and_no_false_positives(
    spark, kind, threshold
):
    vectors = make_random_vectors(kind, 600)
    exact = {
        pair
        for pair in brute_force_pairs(vectors, vectors, threshold)
        if pair[0] < pair[1]
    }
    approximate = rows(
        search.close_pairs(
            make_features_df(spark, vectors), threshold, "id", recall=0.9
        )
    )
    assert (
        set(approximate) < exact
        and len(set(approximate)) == len(approximate) >= 0.85 * len(exact) > 100
    )


@pytest.mark.parametrize("kind", ["long", "clustered"])
def test_pivot_search_has_high_recall_and_is_independent_of_partitioning(
    spark, monkeypatch, kind
):
    vectors = make_random_vectors(kind, 1200)
    df = make_features_df(spark, vectors)
    edges = rows(search.nearest_neighbors(df, "id", method=search.PIVOTS))
    distances = distance_matrix(vectors, vectors)
    assert len({edge[:2] for edge in edges}) == len(edges) == 4 * len(vectors)
    assert all(
        0 < distance == distances[anchor, neighbor]
        for anchor, neighbor, distance, _ in edges
    )
    kth_distances = np.sort(distances, axis=1)[:, 4]
    assert (
        0.85
        <= np.mean(
            [distance <= kth_distances[anchor] for anchor, _, distance, _ in edges]
        )
        < 1
    )

    monkeypatch.setattr(cells, "LARGEST_CELL", 300)
    assert edges == rows(
        search.nearest_neighbors(df.repartition(5), "id", method=search.PIVOTS)
    )


def test_pivot_comparisons_scale_subquadratically(spark):
    def count_comparisons(size):
        vectors = np.random.default_rng(size).normal(size=(size, 64))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        points_df = cells.as_points(
            make_features_df(spark, unit_vectors), "id", "features"
        )
        pivots = Pivots.plan(points_df, k=4, recall=0.9, seed=42)
        buckets = (
            pivots.memberships(points_df, k=4)
            .toArrow()["buckets"]
            .combine_chunks()
            .flatten()
        )
        return (np.bincount(buckets.to_numpy()) ** 2).sum() + size * len(pivots.table)

    assert count_comparisons(16_000) < 8**1.8 * count_comparisons(2_000)


def test_approximate_churner_join_has_high_recall_and_no_false_positives(
    result, medium_dir
):
    exact = result(similarity.churner_similarity_join, medium_dir)
    approximate = result(similarity.churner_similarity_join_approx, medium_dir)
    assert (
        len(approximate.merge(exact, validate="one_to_one"))
        == len(approximate)
        >= 0.8 * len(exact)
        > 100
    )


def test_recall_report_matches_exact_and_approximate_results(result, medium_dir):
    exact = result(similarity.churner_neighbors, medium_dir)
    approximate = result(similarity.churner_neighbors_approx, medium_dir)
    kth_distances = exact.groupby("anchor_id").distance.max()
    hits = (approximate.distance <= approximate.anchor_id.map(kth_distances)).sum()
    (report,) = result(similarity.neighbor_search_recall, medium_dir).to_dict("records")
    assert report == {
        "anchors": len(kth_distances),
        "exact_pairs": 4 * len(kth_distances),
        "approx_pairs": len(approximate),
        "hits": hits,
        "anchors_without_neighbor": 0,
        "recall": pytest.approx(hits / len(exact)),
        "exact_mean_distance": pytest.approx(exact.distance.mean()),
        "approx_mean_distance": pytest.approx(approximate.distance.mean()),
    }
    assert report["recall"] >= 0.8


def test_reports_anchor_without_neighbors(spark):
    single_row_df = make_features_df(spark, make_random_vectors("grid")[:1])
    edges_df = search.nearest_neighbors(single_row_df, "id")
    assert rows(search.anchors_without_neighbor(single_row_df, edges_df, "id")) == [
        (0,)
    ]
    report_df = search.search_recall(single_row_df, edges_df, edges_df, "id")
    assert rows(report_df) == [(1, 0, 0, 0, 1, None, None, None)]


def test_churners_are_bucketed_by_projection_onto_one_unit_vector(result, small_dir):
    encoded = result(features.encode_categories, small_dir).set_index("customer_id")
    buckets = result(similarity.projection_buckets, small_dir)
    (direction,) = np.unique(np.stack(buckets.direction), axis=0)
    vectors = encoded.loc[buckets.customer_id].drop(columns="churn_value").to_numpy()
    assert sorted(buckets.customer_id) == sorted(
        encoded.index[encoded.churn_value == 1]
    )
    assert np.linalg.norm(direction) == pytest.approx(1)
    assert np.allclose(buckets.projection, vectors @ direction)
    assert (buckets.bucket == np.floor(buckets.projection / 100)).all()


def test_lsh_uses_distinct_direction_per_table_and_floors_buckets(spark):
    hashed_df = lsh_buckets(
        make_features_df(spark, np.array([[1.0, 2.0], [-1.0, -2.0]])), 2, tables=3
    )
    expected = [(table, bucket) for table in (1, 2, 3) for bucket in (-1, 0)]
    assert rows(hashed_df.select("hash_table", "bucket")) == expected
    assert hashed_df.select("direction").distinct().count() == 3
