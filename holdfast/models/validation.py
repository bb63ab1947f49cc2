"""Evaluate tree models truncated to several sizes on a held-out fold of merged examples."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from holdfast.models import histograms
from holdfast.models.examples import COPIES, TARGET, Examples
from holdfast.models.forests import with_nominal_thresholds
from holdfast.models.learners import TreeClassifier
from holdfast.models.trees import Node


def truncated_leaf_votes(
    roots: Sequence[Node], sizes: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Return a vote matrix per tree: a row per leaf, a column per ``(num_trees, max_depth)``."""
    tree_counts, depths = np.array(sizes).T
    leaf_votes = []
    for tree_id, root in enumerate(roots):
        probs_by_depth = {
            depth: root.leaf_shares(depth) for depth in set(depths.tolist())
        }
        leaf_votes.append(
            np.column_stack([probs_by_depth[depth] for depth in depths])
            * (tree_id < tree_counts)
        )
    return leaf_votes


def count_predictions(
    model: TreeClassifier,
    examples: Examples,
    fold: int,
    cardinalities: dict[int, int],
    sizes: Sequence[tuple[int, int]],
) -> DataFrame:
    """Count the fold's rows per partition by label, prediction and index ``pos`` into ``sizes``.

    ``cardinalities`` maps each of the model's nominal features to its number of categories.
    """
    splits = defaultdict(list)
    for root in model.roots:
        for _, node in root.walk():
            splits[node.feature] += node.split
    unique_splits = [
        np.unique(splits[feature]) for feature in range(model.fitted.numFeatures)
    ]
    thresholds = with_nominal_thresholds(unique_splits, cardinalities)
    routes = [_build_routing_levels(root, thresholds) for root in model.roots]
    leaf_votes = truncated_leaf_votes(model.roots, sizes)
    tree_counts = np.array(sizes)[:, 0]

    def compute_confusion_counts(block: tuple) -> Iterator[tuple]:
        _, rows, weights = block
        leaves_by_tree = (
            histograms.descend(rows, np.arange(len(weights)), levels)
            for levels in routes
        )
        is_churn = (
            sum(
                votes.take(ids, axis=0)
                for votes, ids in zip(leaf_votes, leaves_by_tree)
            )
            > tree_counts / 2
        )
        for pos, predictions in enumerate(is_churn.T):
            for cell, total in enumerate(
                np.bincount(2 * rows[-1] + predictions, weights)
            ):
                yield pos, *divmod(cell, 2), int(total)

    schema = f"pos int, {TARGET} int, prediction int, {COPIES} bigint"
    counts_rdd = examples.binned(thresholds, fold).flatMap(compute_confusion_counts)
    return examples.table.sparkSession.createDataFrame(counts_rdd, schema)


def _build_routing_levels(
    root: Node, thresholds: Sequence[np.ndarray]
) -> list[histograms.Level]:
    """Build per-level lookup tables that route binned rows to their left-to-right leaf index."""
    nodes = dict(sorted(root.walk(), key=lambda entry: bool(entry[1].children)))
    node_ids = {heap_index: node_id for node_id, heap_index in enumerate(nodes)}
    num_bins = max(map(len, thresholds)) + 1
    transitions = np.empty((len(nodes), num_bins), np.min_scalar_type(len(nodes)))
    for next_ids, (heap_index, node) in zip(transitions, nodes.items()):
        next_ids[:] = node_ids[2 * heap_index + 1 if node.children else heap_index]
        if node.nominal:
            next_ids[list(map(int, node.split))] = node_ids[2 * heap_index]
        elif node.children:
            next_ids[: thresholds[node.feature].searchsorted(node.split[0]) + 1] = (
                node_ids[2 * heap_index]
            )
    features = np.array([node.feature or 0 for node in nodes.values()])
    # Leaves are numbered first, so the root needs its own level as the entry point.
    root_level = features[[node_ids[1]]], transitions[[node_ids[1]]]
    return [root_level] + [(features, transitions)] * (max(nodes).bit_length() - 2)
