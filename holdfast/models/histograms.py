"""NumPy kernels for histogram-based tree training, run by a task on one partition or one tree.

The last axis of any ``counts`` holds stayers, then churners. Binned ``rows`` are columnar: one
array of bin indices per feature, followed by an array of labels.
"""

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1

# One level of a tree: each open node's split feature, and for each bin its child index or LEAF.
Level = tuple[np.ndarray, np.ndarray]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's vectors, labels, folds and weights into one ``block``.

    Features are dictionary-encoded, which reduces binning to a lookup.
    """
    if batches := [batch for batch in batches if len(batch)]:
        vectors, *other_columns = pa.Table.from_batches(batches).columns
        matrix = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
        labels, folds, weights = (column.to_numpy() for column in other_columns)
        encoded = (
            pa.array(column).dictionary_encode() for column in (*matrix.T, labels)
        )
        columns = [
            (c.dictionary.to_numpy(), _downcast_counts(c.indices.to_numpy()))
            for c in encoded
        ]
        yield pa.record_batch(
            {"block": [pickle.dumps((columns, folds, _downcast_counts(weights)))]}
        )


def binned_rows(
    block: bytes, folds: Sequence[int], thresholds: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's binned rows and their weights, filtered to the given folds.

    If there are twice as many ``thresholds`` as features, the vector is duplicated before binning.
    """
    encoded, row_folds, weights = pickle.loads(block)
    columns = [*(2 * encoded[:-1])[: len(thresholds)], encoded[-1]]
    *features, labels = (values for values, _ in columns)
    if not (
        np.isin(labels, (0, 1)).all() and np.isfinite(np.concatenate(features)).all()
    ):
        raise ValueError("Trees need finite features, and labels that are 0 or 1.")
    selected = np.flatnonzero(np.isin(row_folds, folds))
    dtype = np.min_scalar_type(max(map(len, thresholds)))
    bins = [*map(np.searchsorted, thresholds, features), labels]
    rows = [
        lookup.astype(dtype).take(idx.take(selected))
        for lookup, (_, idx) in zip(bins, columns)
    ]
    return np.stack(rows), weights[selected]


def distinct_rows(
    rows: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate binned rows and return them sorted, with their summed weights."""
    row_keys = np.ascontiguousarray(rows.T).view(f"V{rows[:, 0].nbytes}").ravel()
    _, first_indices, inverse = np.unique(row_keys, True, True)
    return rows.take(first_indices, axis=1), np.bincount(inverse, copies)


def bootstrap(
    copies: np.ndarray, num_trees: int, part: int, seed: int
) -> list[np.ndarray]:
    """Return each tree's bootstrap sample count for each row.

    Every training row is sampled Poisson(1) times, so ``n`` duplicates sum to Poisson(n).
    """
    samples = (
        _seeded_rng(0, tree, part, seed).poisson(copies) for tree in range(num_trees)
    )
    return [_downcast_counts(sample) for sample in samples]


def features_to_try(
    num_nodes: int, num_features: int, tree: int, depth: int, seed: int
) -> np.ndarray:
    """Sample ``ceil(sqrt(num_features))`` candidate features for each open node."""
    shuffled = (
        _seeded_rng(1, tree, depth, seed)
        .random((num_nodes, num_features))
        .argsort(axis=1)
    )
    return shuffled[:, : int(np.ceil(np.sqrt(num_features)))].astype(np.int32)


def descend(
    rows: np.ndarray, active: np.ndarray, levels: Sequence[Level]
) -> np.ndarray:
    """Route each ``active`` row through ``levels`` and return the node it reaches, or LEAF."""
    values = rows.ravel()
    node = np.zeros(len(active), np.intp)
    for features, children in levels:
        # LEAF (-1) indexes an appended sentinel node, which maps back to LEAF.
        offsets = (np.append(features, 0) * rows.shape[1]).take(node)
        offsets += active
        node *= children.shape[1]
        node += values.take(offsets)
        node = np.append(children, np.full(children.shape[1], LEAF)).take(node)
    return node


def count_classes(
    rows: np.ndarray,
    row_weights: np.ndarray,
    levels: Sequence[Level],
    candidates: np.ndarray,
    bins: int,
) -> np.ndarray:
    """Sum the row weights by open node below ``levels``, candidate feature, bin and class."""
    values, active = rows.ravel(), np.flatnonzero(row_weights > 0)
    node = descend(rows, active, levels)
    if not (is_open := node != LEAF).all():
        active, node = active[is_open], node[is_open]

    def get_bin_indices(features: np.ndarray) -> np.ndarray:
        if (features == features[0]).all():
            return rows[features[0]].take(active)
        return values.take((features * rows.shape[1]).take(node) + active)

    weights = row_weights.take(active).astype(float)
    offsets = (2 * node + rows[-1].take(active)) * bins
    bin_indices = map(get_bin_indices, candidates.T.astype(np.intp))
    counts = [
        np.bincount(offsets + idx, weights, len(candidates) * 2 * bins)
        for idx in bin_indices
    ]
    return np.stack(
        [count.reshape(-1, 2, bins).swapaxes(1, 2) for count in counts], axis=1
    )


def find_best_splits(
    counts: np.ndarray, candidates: np.ndarray, nominal: np.ndarray, gain_fn: Callable
) -> tuple:
    """Return the gain, feature, left-bin mask and child class counts of each node's best split.

    As in MLlib, the codes of a nominal feature are sorted by churner count.
    """
    churners = np.where(counts.any(axis=3), counts[..., 1], np.inf)
    order = np.where(nominal[candidates][..., None], churners, 0).argsort(
        axis=2, kind="stable"
    )
    left = np.take_along_axis(counts, order[..., None], axis=2).cumsum(axis=2)
    right = left[:, :, -1:] - left
    gains = np.where(
        left.any(axis=3) & right.any(axis=3), gain_fn(left, right), -np.inf
    )

    node = np.arange(len(counts))
    slot, split_index = np.divmod(
        gains.reshape(len(node), -1).argmax(axis=1), counts.shape[2]
    )
    goes_left = order[node, slot].argsort(axis=1) <= split_index[:, None]
    child_counts = np.stack(
        [left[node, slot, split_index], right[node, slot, split_index]], axis=1
    )
    return (
        gains[node, slot, split_index],
        candidates[node, slot],
        goes_left,
        child_counts,
    )


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity from binary class counts."""
    return 2 * counts.prod(axis=-1) / np.maximum(counts.sum(axis=-1), 1) ** 2


def gini_fall(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a split's decrease in Gini impurity, weighting each child by its row count."""
    weighted_impurity = left.sum(axis=-1) * gini(left) + right.sum(axis=-1) * gini(
        right
    )
    return gini(left + right) - weighted_impurity / np.maximum(
        (left + right).sum(axis=-1), 1
    )


def stepwise_gini_fall(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute :func:`gini_fall` with MLlib's floating-point rounding, so ties break identically."""
    counts = np.stack([left + right, left, right])
    sizes = np.maximum(counts.sum(axis=-1), 1)
    impurities = 1 - (counts[..., 0] / sizes) ** 2 - (counts[..., 1] / sizes) ** 2
    parent_impurity, weighted_left, weighted_right = sizes / sizes[0] * impurities
    return parent_impurity - weighted_left - weighted_right


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _seeded_rng(*keys: int) -> np.random.Generator:
    return np.random.default_rng([key % 2**64 for key in keys])
