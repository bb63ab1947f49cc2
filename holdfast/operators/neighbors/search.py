"""Nearest neighbour search and similarity joins over finite vectors of equal dimension.

Searches run on *anchors*, the deduplicated vectors of a table, so duplicates add no search cost.
They return edges with ``anchor_id``, ``neighbor_id`` and the exact ``distance``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from holdfast.operators.joins import join_lookup
from holdfast.operators.neighbors import blocks, cells
from holdfast.operators.neighbors.grid import MAX_RADIUS, Grid
from holdfast.operators.neighbors.pivots import Pivots
from holdfast.operators.neighbors.projections import HashTables
from holdfast.operators.ranking import top_k_per_group
from holdfast.schema import CUSTOMER_ID, FEATURES, SEED
from holdfast.sources.scratch import materialize

NEIGHBORS = 4
RECALL = 0.9

CELLS = "cells"
BLOCKS = "blocks"
PIVOTS = "pivots"
_EXACT_SEARCHES = {CELLS: cells.nearest_candidates, BLOCKS: blocks.nearest_candidates}


def distinct_vectors(
    df: DataFrame,
    id_col: str = CUSTOMER_ID,
    vector: str = FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Materialize the anchors: the lowest-id row per vector, with the row count in ``copies``."""
    keys = [*by, vector]
    payload = struct(*(name for name in df.columns if name not in keys))
    # Spark uses a sort-based aggregate here; leading with a hash avoids comparing vectors.
    anchors = df.groupBy(xxhash64(*keys), *keys).agg(
        min_by(payload, id_col).alias("_lowest"), count("*").alias("copies")
    )
    return materialize(
        anchors.select(*keys, "_lowest.*", "copies").select(*df.columns, "copies")
    )


def nearest_neighbors(
    anchors: DataFrame,
    id_col: str = CUSTOMER_ID,
    vector: str = FEATURES,
    k: int = NEIGHBORS,
    method: str = CELLS,
    group: str | None = None,
    recall: float = RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Return each anchor's ``k`` nearest neighbours, ranked in ``neighbor_rank``.

    - ``"cells"`` is exact, and fast for low-dimensional or clustered vectors.
    - ``"blocks"`` is exact, and better for high-dimensional vectors without structure.
    - ``"pivots"`` finds about ``recall`` of the true neighbours and pads to ``k`` with nearby ones.

    Ties are broken by the lower id. For the exact methods, ``group`` may name a non-null integer
    column, which restricts neighbours to the same group.
    """
    points = cells.as_points(anchors, id_col, vector, group)
    if method in _EXACT_SEARCHES:
        return _top_k_edges(_EXACT_SEARCHES[method](points, k), k)
    if method != PIVOTS or group:
        raise ValueError(
            f"No method {method!r} searches {'by group' if group else 'neighbours'}."
        )
    return _top_k_edges(
        Pivots.plan(points, k, recall, seed).nearest_candidates(points, k), k
    )


def nearest_rows(
    df: DataFrame,
    id_col: str,
    vector: str,
    k: int = NEIGHBORS,
    method: str = CELLS,
    group: str | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest rows with a different vector. The input may have duplicates.

    The search runs once per anchor. Only the ``k`` lowest ids of a neighbouring anchor can be among
    the nearest rows, so even a vector shared by a third of all rows adds at most ``k`` candidates.
    """
    by = [group] if group else []
    rows = df.select(id_col, *by, vector)
    anchors = distinct_vectors(rows, id_col, vector, by)
    edges = materialize(nearest_neighbors(anchors, id_col, vector, k, method, group))

    lookup = anchors.withColumnRenamed(id_col, "anchor_id")
    members = materialize(
        join_lookup(rows, lookup, [*by, vector], "inner", "copies").drop(vector)
    )
    lowest_ids = top_k_per_group(members, ["anchor_id"], [id_col], k)
    candidates = materialize(
        lowest_ids.select(col("anchor_id").alias("neighbor_id"), id_col)
    )
    row_edges = join_lookup(edges, candidates, ["neighbor_id"], "inner").select(
        "anchor_id", col(id_col).alias("neighbor_id"), "distance"
    )
    joined = join_lookup(
        members, materialize(_top_k_edges(row_edges, k)), ["anchor_id"], "inner"
    )
    return joined.select(id_col, "neighbor_rank", *by, "neighbor_id", "distance")


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    id_col: str = CUSTOMER_ID,
    vector: str = FEATURES,
) -> DataFrame:
    """Return an edge from each left anchor to every right anchor within ``radius`` (exact)."""
    if radius < MAX_RADIUS:
        combined = (
            left if left is right else left.select(vector).union(right.select(vector))
        )
        if grid := Grid.around(combined, vector):
            return grid.pairs_within(left, right, id_col, vector, radius)
    return cells.pairs_within(
        cells.as_points(left, id_col, vector),
        cells.as_points(right, id_col, vector),
        radius,
    )


def close_pairs(
    anchors: DataFrame,
    threshold: float,
    id_col: str = CUSTOMER_ID,
    vector: str = FEATURES,
    recall: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Return the distinct pairs of anchors closer than ``threshold``, with the lower id first.

    A ``recall`` below 1 is cheaper and finds each pair with at least that probability. Vectors on
    a grid are then joined on fewer keys, and other vectors are compared only within LSH buckets.
    """
    is_close = col("distance") < threshold
    is_match = is_close & (col("anchor_id") < col("neighbor_id"))
    if recall >= 1:
        return similarity_join(anchors, anchors, threshold, id_col, vector).filter(
            is_match
        )
    if threshold < MAX_RADIUS and (grid := Grid.around(anchors, vector)):
        return grid.most_pairs(anchors, id_col, vector, recall, seed).filter(is_close)
    tables = HashTables.for_recall(threshold, recall)
    members = tables.memberships(anchors.select(id_col, vector), vector, seed)
    points = materialize(cells.as_points(members, id_col, vector, "bucket"))
    return cells.pairs_within(points, points, threshold).filter(is_match).distinct()


def anchors_without_neighbor(
    anchors: DataFrame, edges: DataFrame, id_col: str = CUSTOMER_ID
) -> DataFrame:
    """Return the ids of anchors with no outgoing edge."""
    return anchors.select(col(id_col).alias("anchor_id")).join(
        edges, "anchor_id", "left_anti"
    )


def search_recall(
    anchors: DataFrame,
    exact: DataFrame,
    approximate: DataFrame,
    id_col: str = CUSTOMER_ID,
) -> DataFrame:
    """Return one row of metrics comparing an approximate search with an exact one.

    An approximate edge is a hit if it is no longer than its anchor's longest exact edge.
    """
    ground_truth = exact.groupBy("anchor_id").agg(
        count("*").alias("pairs"),
        F.sum("distance").alias("length"),
        F.max("distance").alias("farthest"),
    )
    joined = (
        anchors.select(col(id_col).alias("anchor_id"))
        .join(ground_truth, "anchor_id", "left")
        .join(approximate, "anchor_id", "left")
    )
    is_first_row = coalesce("neighbor_rank", lit(1)) == 1
    exact_pairs = coalesce(F.sum(when(is_first_row, col("pairs"))), lit(0))
    exact_distance_sum = F.sum(when(is_first_row, col("length")))
    hits = count_if(col("distance") <= col("farthest"))
    return joined.agg(
        count_if(is_first_row).alias("anchors"),
        exact_pairs.alias("exact_pairs"),
        count("distance").alias("approx_pairs"),
        hits.alias("hits"),
        count_if(col("distance").isNull()).alias("anchors_without_neighbor"),
        try_divide(hits, exact_pairs).alias("recall"),
        try_divide(exact_distance_sum, exact_pairs).alias("exact_mean_distance"),
        avg("distance").alias("approx_mean_distance"),
    )


def _top_k_edges(edges: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        edges, ["anchor_id"], ["distance", "neighbor_id"], k, "neighbor_rank"
    )
