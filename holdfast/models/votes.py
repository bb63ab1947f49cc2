"""Batch inference for multiple decision trees and random forests on a feature vector column."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from holdfast.models.learners import TreeClassifier
from holdfast.models.trees import Node


def churn_probabilities(models: Sequence[TreeClassifier], features_col: str) -> Column:
    """Return an array column of each model's ``predict`` probability, or null for a null vector.

    Every model must have ``roots`` set. This converts each vector once, whereas MLlib would convert
    it once per model.
    """
    flat_models = [_flatten_model(model) for model in models]

    def bin_values(
        values: np.ndarray, thresholds: np.ndarray, cardinality: int | None
    ) -> np.ndarray:
        if cardinality is None:
            return thresholds.searchsorted(values)
        is_known = (values >= 0) & (values < cardinality) & (values == np.floor(values))
        return np.where(is_known, values, cardinality).astype(np.intp)

    def predict_proba(
        columns: np.ndarray, thresholds: dict, cardinalities: dict, trees: list
    ) -> np.ndarray:
        num_features, num_rows = columns.shape
        # Wrap the index: a single tree with nominal features is trained on duplicated features.
        bins = np.hstack(
            [
                bin_values(
                    columns[i % num_features], thresholds[i], cardinalities.get(i)
                )
                for i in thresholds
            ]
        )
        row_indices = np.arange(num_rows)
        votes = np.zeros((num_rows, 2))
        for depth, feature_positions, transitions, node_votes in trees:
            node_ids = np.zeros(num_rows, np.intp)
            feature_offsets = feature_positions * num_rows
            for _ in range(depth):
                row_bins = bins.take(feature_offsets.take(node_ids) + row_indices)
                node_ids = transitions.take(node_ids * transitions.shape[1] + row_bins)
            votes += node_votes.take(node_ids, axis=0)
        return votes[:, 1] / votes.sum(axis=1)

    @arrow_udf("array<double>")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        non_null = vectors.drop_null()
        null_mask = vectors.is_null()
        probs = np.empty(0)
        if len(non_null):
            matrix = (
                non_null.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(non_null), -1)
            )
            columns = np.ascontiguousarray(matrix.T, float)
            probs = np.column_stack(
                [predict_proba(columns, *flat_model) for flat_model in flat_models]
            ).ravel()
        end_offsets = np.cumsum(~null_mask.to_numpy(zero_copy_only=False)) * len(
            flat_models
        )
        offsets = pa.array(np.append(0, end_offsets), pa.int32())
        return pa.ListArray.from_arrays(offsets, probs, mask=null_mask)

    return predict_batch(features_col)


def _flatten_model(model: TreeClassifier) -> tuple:
    """Return the used features' thresholds, the nominal cardinalities and the flattened trees."""
    splits = defaultdict(list, {0: []})
    for root in model.roots:
        for _, node in root.walk():
            splits[node.feature or 0] += node.split
    thresholds = {feature: np.unique(values) for feature, values in splits.items()}
    trees = [
        _flatten_tree(root, thresholds, model.codes, len(model.roots) > 1)
        for root in model.roots
    ]
    return thresholds, model.codes, trees


def _flatten_tree(
    root: Node,
    thresholds: dict[int, np.ndarray],
    cardinalities: dict[int, int],
    in_forest: bool,
) -> tuple:
    """Return the tree's depth and three arrays indexed by node.

    The arrays hold the feature's position in ``thresholds``, the next node per bin, and the votes.
    """
    nodes = dict(root.walk())
    node_ids = {heap_index: node_id for node_id, heap_index in enumerate(nodes)}
    num_bins = (
        max(
            cardinalities.get(feature, len(values))
            for feature, values in thresholds.items()
        )
        + 1
    )
    transitions = np.empty((len(nodes), num_bins), np.int32)
    for next_ids, (heap_index, node) in zip(transitions, nodes.items()):
        next_ids[:] = node_ids[2 * heap_index + 1 if node.children else heap_index]
        if node.nominal:
            # As in MLlib, an unseen category goes left only if most known categories do.
            unseen_codes = (
                [cardinalities[node.feature]]
                if 2 * len(node.split) > cardinalities[node.feature]
                else []
            )
            next_ids[[*map(int, node.split), *unseen_codes]] = node_ids[2 * heap_index]
        elif node.children:
            next_ids[: thresholds[node.feature].searchsorted(node.split[0]) + 1] = (
                node_ids[2 * heap_index]
            )

    position_by_feature = {
        feature: position for position, feature in enumerate(thresholds)
    }
    feature_positions = np.array(
        [position_by_feature[node.feature or 0] for node in nodes.values()]
    )
    node_votes = np.array(
        [(node.stayers, node.churners) for node in nodes.values()], float
    )
    if in_forest:
        node_votes /= np.maximum(node_votes.sum(axis=1, keepdims=True), 1)
    return max(nodes).bit_length() - 1, feature_positions, transitions, node_votes
