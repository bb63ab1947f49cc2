"""Read and write decision tree nodes in MLlib's model persistence format."""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from holdfast.models.histograms import gini, gini_fall
from holdfast.sources.folders import write_text
from holdfast.sources.scratch import create_scratch_folder, scratch_scope
from holdfast.sources.tables import create_small_table

TreeModel = DecisionTreeClassificationModel | RandomForestClassificationModel

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass(frozen=True)
class Node:
    """A decision tree node with its training class counts and split condition.

    ``split`` holds the left child's category codes for a ``nominal`` feature, or else a threshold.
    """

    stayers: float
    churners: float
    feature: int | None = None
    nominal: bool = False
    split: tuple[float, ...] = ()
    children: tuple["Node", ...] = ()

    @property
    def churn_share(self) -> float:
        """The churn probability this node predicts when treated as a leaf."""
        row_count = self.stayers + self.churners
        return self.churners / row_count if row_count else 0.0

    @property
    def left_codes(self) -> list[float]:
        """The sorted codes routed to the left child, assuming zero-based integer feature values."""
        if self.nominal:
            return sorted(self.split)
        return [float(code) for code in range(math.floor(self.split[0]) + 1)]

    def walk(self, heap_index: int = 1) -> Iterator[tuple[int, "Node"]]:
        """Yield ``(heap_index, node)`` in preorder. Node ``i`` has children ``2i``, ``2i + 1``."""
        yield heap_index, self
        for side, child in enumerate(self.children):
            yield from child.walk(2 * heap_index + side)

    def leaf_shares(self, depth: int) -> list[float]:
        """Return each leaf's churn probability, left to right, after truncating to ``depth``.

        Training is greedy, so a shallower tree equals the top levels of a deeper one. As in MLlib,
        any subtree whose leaves all predict the same class is then collapsed.
        """
        if not self.children:
            return [self.churn_share]
        probs = [
            prob for child in self.children for prob in child.leaf_shares(depth - 1)
        ]
        if depth > 0 and min(probs) <= 0.5 < max(probs):
            return probs
        return [self.churn_share] * len(probs)


def read_trees(
    spark: SparkSession, model: TreeModel, width: int | None = None
) -> list[Node]:
    """Return the root node of each tree. The model's parameters bound the data collected.

    ``width`` is the original feature count, as a model may be trained on duplicated features.
    """
    width = width or model.numFeatures
    path = f"{create_scratch_folder(spark)}/model"
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data")
    if "treeID" in nodes_df.columns:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.withColumn("treeID", lit(0))
    rows_by_id = {
        (row["treeID"], row["id"]): row for row in nodes_df.toArrow().to_pylist()
    }

    def build_node(tree_id: int, node_id: int) -> Node:
        row = rows_by_id[tree_id, node_id]
        if row["leftChild"] < 0:
            return Node(*row["impurityStats"])
        children = (
            build_node(tree_id, row["leftChild"]),
            build_node(tree_id, row["rightChild"]),
        )
        feature = row["split"]["featureIndex"]
        nominal = row["split"]["numCategories"] > 0
        split = tuple(row["split"]["leftCategoriesOrThreshold"])
        return Node(*row["impurityStats"], feature % width, nominal, split, children)

    return [
        build_node(tree_id, node_id)
        for tree_id, node_id in sorted(rows_by_id)
        if node_id == 0
    ]


@scratch_scope()
def mllib_model(
    spark: SparkSession,
    roots: Sequence[Node],
    estimator: DecisionTreeClassifier | RandomForestClassifier,
    width: int,
    codes: dict[int, int],
) -> TreeModel:
    """Build an MLlib model from the given trees, using the parameters of ``estimator``.

    ``width`` is the feature count, and ``codes`` maps each nominal feature to its cardinality.
    """
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata(cls: type) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{cls.__name__}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": {
                name: value for name, value in params.items() if hasattr(cls, name)
            },
            "defaultParamMap": {},
        }
        dimensions = {"numFeatures": width, "numClasses": 2, "numTrees": len(roots)}
        return json.dumps(metadata | dimensions)

    path = f"{create_scratch_folder(spark)}/model"
    tree_metadata = build_metadata(DecisionTreeClassificationModel)
    node_rows = [
        (tree_id, row)
        for tree_id, root in enumerate(roots)
        for row in _serialize_nodes(root, codes)
    ]
    nodes_df = create_small_table(spark, node_rows, _NODE_DATA_SCHEMA).coalesce(1)
    if isinstance(estimator, DecisionTreeClassifier):
        nodes_df.select("nodeData.*").write.parquet(f"{path}/data")
        write_text(spark, f"{path}/metadata", tree_metadata)
        return DecisionTreeClassificationModel.load(path)

    tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(len(roots))]
    create_small_table(spark, tree_rows, _TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/treesMetadata")
    nodes_df.write.parquet(f"{path}/data")
    write_text(
        spark, f"{path}/metadata", build_metadata(RandomForestClassificationModel)
    )
    return RandomForestClassificationModel.load(path)


def _serialize_nodes(root: Node, codes: dict[int, int]) -> Iterator[tuple]:
    nodes = dict(root.walk())
    node_ids = {heap_index: node_id for node_id, heap_index in enumerate(nodes)}
    counts = np.array([(node.stayers, node.churners) for node in nodes.values()], float)
    left, right = (
        [node_ids.get(2 * heap_index + side, -1) for heap_index in nodes]
        for side in (0, 1)
    )
    impurities = gini(counts)
    gains = gini_fall(counts[left], counts[right])
    for i, node in enumerate(nodes.values()):
        gain, split = -1.0, (-1, [], -1)
        if node.children:
            gain = gains[i]
            split = (node.feature, node.split, codes.get(node.feature, -1))
        stats = impurities[i], counts[i].tolist(), round(node.stayers + node.churners)
        yield i, float(node.churn_share > 0.5), *stats, gain, left[i], right[i], split
