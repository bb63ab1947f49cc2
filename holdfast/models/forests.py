"""Decision tree and random forest training on merged (weighted) examples.

MLlib samples a weighted example as a unit, which is not a valid bootstrap of the underlying rows.
This module samples each row independently. All trees grow one level per Spark job: partitions
build histograms, a shuffle sums them by tree, and only the splits are collected.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark import RDD, StorageLevel

from holdfast.models import histograms
from holdfast.models.examples import Examples
from holdfast.models.thresholds import forest_thresholds, tree_thresholds
from holdfast.models.trees import Node

# Launching a task and shuffling its histograms costs more than aggregating one block. Assign
# FEWEST_BLOCKS blocks per task until every core has a task, then up to MOST_BLOCKS.
FEWEST_BLOCKS, MOST_BLOCKS = 3, 16


def fit_forest(
    examples: Examples, num_trees: int, max_depth: int, max_bins: int, seed: int
) -> list[Node]:
    """Fit bootstrapped Gini trees and return their roots. No tree depends on ``num_trees``."""
    code_counts = examples.nominal_codes(max_bins)
    thresholds = with_nominal_thresholds(
        forest_thresholds(examples, max_bins, seed), code_counts
    )

    def bootstrap_block(block: tuple) -> tuple:
        partition_id, rows, weights = block
        rows, weights = histograms.distinct_rows(rows, weights)
        return rows, histograms.bootstrap(weights, num_trees, partition_id, seed)

    def sample_features(num_nodes: int, tree: int, depth: int) -> np.ndarray:
        return histograms.features_to_try(num_nodes, len(thresholds), tree, depth, seed)

    blocks = examples.binned(thresholds).map(bootstrap_block)
    gain_fn = histograms.gini_fall
    return _grow_trees(
        blocks, thresholds, code_counts, num_trees, max_depth, sample_features, gain_fn
    )


def fit_tree(examples: Examples, max_depth: int, max_bins: int, seed: int) -> Node:
    """Fit the same Gini tree as MLlib would on ``Examples.for_trees`` and return its root."""
    ordered = tree_thresholds(examples, max_bins, seed)
    code_counts = examples.nominal_codes(max_bins, 1)
    thresholds = with_nominal_thresholds(
        ordered * (2 if code_counts else 1), code_counts
    )

    def select_all_features(num_nodes: int, tree: int, depth: int) -> np.ndarray:
        return np.tile([*range(len(ordered)), *code_counts], (num_nodes, 1))

    blocks = examples.binned(thresholds).map(lambda block: (block[1], [block[2]]))
    gain_fn = histograms.stepwise_gini_fall
    return _grow_trees(
        blocks, thresholds, code_counts, 1, max_depth, select_all_features, gain_fn
    )[0]


def with_nominal_thresholds(
    thresholds: Sequence[np.ndarray], code_counts: dict[int, int]
) -> list[np.ndarray]:
    """Replace each nominal feature's thresholds with the midpoints between consecutive codes."""
    return [
        (
            np.arange(code_counts[slot] - 1) + 0.5
            if slot in code_counts
            else feature_thresholds
        )
        for slot, feature_thresholds in enumerate(thresholds)
    ]


def _grow_trees(
    blocks: RDD,
    thresholds: Sequence[np.ndarray],
    code_counts: dict[int, int],
    num_trees: int,
    max_depth: int,
    select_features: Callable[[int, int, int], np.ndarray],
    fall: Callable,
) -> list[Node]:
    """Grow trees level by level from blocks of binned rows and their per-tree sample weights.

    ``fall`` computes the impurity decrease of a split.
    """
    nominal = np.isin(np.arange(len(thresholds)), list(code_counts))
    bins = max(map(len, thresholds)) + 1

    splits = [[] for _ in range(num_trees)]
    levels = [[] for _ in range(num_trees)]
    open_node_counts = dict.fromkeys(range(num_trees), 1)
    blocks = blocks.coalesce(_task_count(blocks))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for depth in range(max(max_depth, 1)):
            candidates = {
                tree: select_features(num_nodes, tree, depth)
                for tree, num_nodes in open_node_counts.items()
                if num_nodes
            }
            if not candidates:
                break
            for tree, best in _split_level(
                blocks, levels, candidates, nominal, bins, fall
            ):
                gains, features, goes_left, child_counts = best
                is_open = (
                    (gains > 0)[:, None]
                    & child_counts.all(axis=2)
                    & (depth + 1 < max_depth)
                )
                child = np.where(
                    is_open, is_open.cumsum().reshape(-1, 2) - 1, histograms.LEAF
                )
                levels[tree].append(
                    (features, np.where(goes_left, child[:, :1], child[:, 1:]))
                )
                splits[tree].append(
                    list(zip(*(column.tolist() for column in (*best, child))))
                )
                open_node_counts[tree] = int(is_open.sum())
    finally:
        blocks.unpersist()

    def build_node(tree: int, depth: int, node_index: int) -> Node:
        gain, feature, goes_left, child_counts, child_indices = splits[tree][depth][
            node_index
        ]
        totals = [left + right for left, right in zip(*child_counts)]
        children = tuple(
            (
                Node(*counts)
                if index == histograms.LEAF
                else build_node(tree, depth + 1, index)
            )
            for counts, index in zip(child_counts, child_indices)
        )
        if gain <= 0 or depth == max_depth or _are_same_class_leaves(*children):
            return Node(*totals)
        left_bins = np.flatnonzero(goes_left)
        split = (
            left_bins if feature in code_counts else thresholds[feature][left_bins[-1:]]
        )
        return Node(
            *totals, feature, feature in code_counts, tuple(map(float, split)), children
        )

    return [build_node(tree, 0, 0) for tree in range(num_trees)]


def _task_count(blocks: RDD) -> int:
    count = blocks.getNumPartitions()
    cores = blocks.context.defaultParallelism
    return max(
        min(math.ceil(count / FEWEST_BLOCKS), cores), math.ceil(count / MOST_BLOCKS)
    )


def _split_level(
    blocks: RDD,
    levels: Sequence[Sequence[histograms.Level]],
    tried: dict[int, np.ndarray],
    nominal: np.ndarray,
    bins: int,
    fall: Callable,
) -> list[tuple[int, tuple]]:
    """Return each unfinished tree's index and the best splits for its open nodes.

    ``tried`` maps each of those trees to the candidate features of its open nodes.
    """

    def build_histograms(block: tuple) -> Iterator[tuple[int, np.ndarray]]:
        rows, weights = block
        for tree, features in tried.items():
            yield tree, histograms.count_classes(
                rows, weights[tree], levels[tree], features, bins
            )

    def select_splits(tree_histogram: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        tree, counts = tree_histogram
        return tree, histograms.find_best_splits(counts, tried[tree], nominal, fall)

    # Summing histograms is far cheaper than building them, so few reduce tasks are needed.
    tasks = min(len(tried), blocks.getNumPartitions() // 8 + 2)
    return (
        blocks.flatMap(build_histograms)
        .reduceByKey(np.add, tasks, int)
        .map(select_splits)
        .collect()
    )


def _are_same_class_leaves(left: Node, right: Node) -> bool:
    same_class = (left.churn_share > 0.5) == (right.churn_share > 0.5)
    return same_class and not left.children and not right.children
