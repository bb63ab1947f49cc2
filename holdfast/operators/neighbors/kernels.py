"""NumPy kernels for the neighbor search that each task runs on a single cell.

Each point is a matrix row whose first element is its group ID. Points in different groups are
never neighbors. All distances are squared.
"""

import copy
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are computed in blocks of this many points by this many queries to fit in CPU cache.
BLOCK_POINTS, BLOCK_QUERIES = 384, 256

# Relative tolerance added to bounds so that floating-point error never prunes a true neighbor.
_TOLERANCE = 1e-11

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_lists(
    row_idx: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_idx`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)), values
    )


class BoxTree:
    """A k-d tree (Bentley, 1975) that recursively splits nodes with more than ``leaf_size`` points.

    ``splits`` maps each internal node to its axis, split value and two children. ``leaves`` maps
    each leaf node to its zero-based leaf index.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.width = points.shape[1]
        self.splits: dict[int, tuple[int, float, int, int]] = {}
        self.leaves: dict[int, int] = {}
        self.boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) > leaf_size and (split := _find_balanced_split(points[rows])):
                self.splits[node] = (
                    *split,
                    2 * len(self.splits) + 1,
                    2 * len(self.splits) + 2,
                )
                stack += self._divide(node, points, rows)
            else:
                self.leaves[node] = len(self.leaves)

    def _divide(self, node: int, points: np.ndarray, rows: np.ndarray) -> list:
        axis, split_value, left, right = self.splits[node]
        left_mask = points[rows, axis] < split_value
        return [(left, rows[left_mask]), (right, rows[~left_mask])]

    def members(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that contains any of the points, along with their row indices."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.splits:
                stack += self._divide(node, points, rows)
            elif len(rows):
                yield self.leaves[node], rows

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        leaves = np.empty(len(points), np.int32)
        for leaf, rows in self.members(points):
            leaves[rows] = leaf
        return leaves

    def with_boxes(
        self, low: Sequence[np.ndarray], high: Sequence[np.ndarray]
    ) -> "BoxTree":
        """Return a copy with a bounding box for every node, built from the given leaf bounds."""
        tree = copy.copy(self)
        tree.boxes = {
            node: (low[leaf], high[leaf]) for node, leaf in self.leaves.items()
        }
        for node, (_, _, left, right) in sorted(self.splits.items(), reverse=True):
            lows, highs = zip(tree.boxes[left], tree.boxes[right])
            tree.boxes[node] = np.minimum(*lows), np.maximum(*highs)
        return tree

    def near(
        self, queries: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries within range of its bounding box.

        The caller may tighten ``limits`` in place during iteration.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            deltas = queries[rows]
            deltas -= np.clip(deltas, *self.boxes[node])
            rows = rows[
                (deltas[:, 0] == 0)
                & (_squared_norms(deltas) <= limits[rows] * (1 + _TOLERANCE))
            ]
            if len(rows) and node in self.splits:
                stack += [(child, rows) for child in self.splits[node][2:]]
            elif len(rows):
                yield self.leaves[node], rows


def nearest_pairs(
    points: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int
) -> Pairs:
    """Find each query's ``k`` nearest points within its distance limit.

    Return query indices, point indices and distances. Ties are broken by the lower point index.
    Blocks beyond a query's current k-th best distance are pruned.
    """
    tree, blocks = _build_blocks(points)
    top_k = np.repeat(limits[:, None], k, axis=1)
    bounds = limits.copy()
    candidates = []

    # Search each query's own block first, since that prunes most of the others.
    own_leaf = tree.locate(queries)
    others = (
        (leaf, rows[own_leaf[rows] != leaf])
        for leaf, rows in tree.near(queries, bounds)
    )
    for leaf, rows in _batch_queries(chain(tree.members(queries), others)):
        estimates, error = _estimate_distances(queries[rows], points[blocks[leaf]])
        can_improve = (estimates <= top_k[rows, -1:] + error).any(axis=1)
        rows, estimates, error = (
            rows[can_improve],
            estimates[can_improve],
            error[can_improve],
        )
        top_k[rows] = np.partition(np.hstack([top_k[rows], estimates + error]), k - 1)[
            :, :k
        ]
        bounds[rows] = top_k[rows, -1]
        candidates.append(
            _select_pairs(estimates <= top_k[rows, -1:] + error, rows, blocks[leaf])
        )

    return _top_k_per_query(*_compute_exact_distances(candidates, queries, points), k)


def bidirectional_knn(tiles: Sequence[np.ndarray], k: int) -> Pairs:
    """Find each point's ``k`` nearest neighbors in the other tile.

    Given a single tile, search within it and exclude self-matches. Row indices refer to the
    concatenated tiles. Each distance is estimated once and reused for both directions.
    """
    points, candidates = np.vstack(tiles), []
    top_k = np.full((len(points), k), np.inf)
    tile_rows = np.split(np.arange(len(points)), [len(tiles[0])] * (len(tiles) - 1))
    blocks = [np.array_split(rows, len(rows) // BLOCK_POINTS + 1) for rows in tile_rows]
    block_pairs = (
        product(*blocks)
        if len(tiles) > 1
        else combinations_with_replacement(*blocks, 2)
    )
    for left, right in block_pairs:
        estimates, errors = _estimate_distances(points[left], points[right])
        directions = [(left, right, estimates), (right, left, estimates.T)]
        error = errors.max()
        if left is right:
            np.fill_diagonal(estimates, np.nan)
            directions.pop()
        for rows, other_rows, dists in directions:
            can_improve = (dists <= top_k[rows, -1:] + error).any(axis=1)
            rows, dists = rows[can_improve], dists[can_improve]
            top_k[rows] = np.partition(np.hstack([top_k[rows], dists + error]), k - 1)[
                :, :k
            ]
            candidates.append(
                _select_pairs(dists <= top_k[rows, -1:] + error, rows, other_rows)
            )
    return _top_k_per_query(*_compute_exact_distances(candidates, points, points), k)


def ranks_by_distance(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of every point by distance from each query."""
    ranks = np.empty((len(queries), len(points)), np.int32)
    for row, query in zip(ranks, queries):
        row[np.argsort(_squared_norms(points - query), kind="stable")] = np.arange(
            len(points)
        )
    return ranks


def _top_k_per_query(
    query: np.ndarray, point: np.ndarray, sq_dist: np.ndarray, k: int
) -> Pairs:
    order = np.lexsort((point, np.sqrt(sq_dist), query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    top_k_idx = order[rank < k]
    return query[top_k_idx], point[top_k_idx], sq_dist[top_k_idx]


def pairs_within(points: np.ndarray, queries: np.ndarray, limits: np.ndarray) -> Pairs:
    """Return query indices, point indices and distances for all pairs within each query's limit.

    Pairs slightly beyond the limit may be included because of the floating-point tolerance.
    """
    tree, blocks = _build_blocks(points)
    pairs = []
    for leaf, rows in _batch_queries(tree.near(queries, limits)):
        estimates, error = _estimate_distances(queries[rows], points[blocks[leaf]])
        pairs.append(
            _select_pairs(estimates <= limits[rows, None] + error, rows, blocks[leaf])
        )
    return _compute_exact_distances(pairs, queries, points)


def concatenate_pairs(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Concatenate zero or more pairs of equal-length integer arrays into a two-row array."""
    return np.hstack([np.empty((2, 0), int), *pairs])


def _find_balanced_split(points: np.ndarray) -> tuple[int, float] | None:
    """Split on group ID if there are multiple groups, otherwise on the highest-variance axis."""
    varies = points.min(axis=0) < points.max(axis=0)
    if not varies.any():
        return None
    axis = 0 if varies[0] else int(np.where(varies, points.var(axis=0), -1).argmax())
    values, counts = np.unique(points[:, axis], return_counts=True)
    imbalance = np.abs(2 * np.cumsum(counts[:-1]) - len(points))
    return axis, float(values[imbalance.argmin() + 1])


def _build_blocks(points: np.ndarray) -> tuple[BoxTree, list[np.ndarray]]:
    """Build a k-d tree over the points and return it with the row indices in each leaf."""
    tree = BoxTree(points, BLOCK_POINTS)
    rows_by_leaf = dict(tree.members(points))
    blocks = [rows_by_leaf[leaf] for leaf in range(len(rows_by_leaf))]
    low = [points[rows].min(axis=0) for rows in blocks]
    high = [points[rows].max(axis=0) for rows in blocks]
    return tree.with_boxes(low, high), blocks


def _batch_queries(
    leaf_rows: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    for leaf, rows in leaf_rows:
        for start in range(0, len(rows), BLOCK_QUERIES):
            yield leaf, rows[start : start + BLOCK_QUERIES]


def _select_pairs(mask: np.ndarray, rows: np.ndarray, block: np.ndarray) -> tuple:
    query_idx, point_idx = np.divmod(np.flatnonzero(mask), len(block))
    return rows[query_idx], block[point_idx]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _estimate_distances(
    queries: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate pairwise distances with a single matrix multiplication.

    Return the estimates, which are NaN for cross-group pairs, and an error bound for each query.
    """
    a = queries[:, 1:] - block[0, 1:]
    b = block[:, 1:] - block[0, 1:]
    a_norms = _squared_norms(a)[:, None]
    b_norms = _squared_norms(b)[:, None]
    left = np.hstack([a, a_norms, np.ones_like(a_norms)])
    right = np.hstack([-2 * b, np.ones_like(b_norms), b_norms])
    estimates = left @ right.T
    if np.ptp(np.concatenate([queries[:, 0], block[:, 0]])):
        estimates[queries[:, :1] != block[:, 0]] = np.nan
    return estimates, _TOLERANCE * (a_norms + b_norms.max())


def _compute_exact_distances(
    candidates: list, queries: np.ndarray, points: np.ndarray
) -> Pairs:
    """Compute exact distances for the candidate pairs, accumulating one axis at a time."""
    query_idx, point_idx = concatenate_pairs(candidates)
    sq_dist = np.zeros(len(query_idx))
    for axis in range(1, points.shape[1]):
        sq_dist += (queries[query_idx, axis] - points[point_idx, axis]) ** 2
    return query_idx, point_idx, sq_dist
