"""Summary tables that explain fitted models to analysts."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, when

from holdfast.functions.vectors import squared_distance
from holdfast.models.learners import ClusterClassifier, TreeClassifier
from holdfast.models.trees import Node, read_trees
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.rates import churn_measures
from holdfast.schema import CHURNER, FEATURES, LABEL
from holdfast.sources.tables import create_small_table


def tree_nodes(
    spark: SparkSession, tree: TreeClassifier, features: Sequence[str]
) -> DataFrame:
    """Return one row per node, with customer counts, for a tree fitted on integer codes."""

    def to_row(node_id: int, node: Node) -> tuple:
        feature = left_codes = None
        if node.children:
            feature = features[node.feature]
            left_codes = node.left_codes
        customers = round(node.stayers + node.churners)
        churned = round(node.churners)
        depth = node_id.bit_length() - 1
        return (
            node_id,
            depth,
            feature,
            left_codes,
            customers,
            churned,
            int(node.churn_share > 0.5),
        )

    nodes = (
        read_trees(spark, tree.fitted, len(features))[0].walk() if tree.fitted else []
    )
    schema = (
        "node_id int, depth int, feature string, left_codes array<double>, "
        "customers bigint, churned bigint, prediction int"
    )
    return create_small_table(spark, sorted(to_row(*item) for item in nodes), schema)


def segment_rules(
    customers: DataFrame, tree: TreeClassifier, encoder: FeatureEncoder
) -> DataFrame:
    """Return one row per step of each root-to-leaf path in a tree fitted on ``customers``.

    Each step lists the codes and category names of the customers who follow that branch.
    """
    spark = customers.sparkSession
    features = encoder.feature_names
    root = (
        read_trees(spark, tree.fitted, len(features))[0] if tree.fitted else Node(0, 0)
    )
    nodes = dict(root.walk())
    slots = {node.feature for node in nodes.values() if node.children}
    names = {slot: encoder.codes.categories(features[slot]) for slot in slots}

    # Safe to collect: at most one row per leaf and code, and the tree's bin count bounds the codes.
    leaf_codes_df = customers.select(
        _leaf_id(root, 1).alias("leaf"), posexplode(FEATURES)
    )
    observed_codes = defaultdict(set)
    for leaf_id, slot, code in (
        leaf_codes_df.filter(col("pos").isin(slots)).distinct().collect()
    ):
        for levels_up in range(leaf_id.bit_length()):
            observed_codes[leaf_id >> levels_up, slot].add(code)

    rows = []
    for leaf_id, node in sorted(item for item in nodes.items() if not item[1].children):
        leaf_stats = (
            round(node.stayers + node.churners),
            round(node.churners),
            node.churn_share,
        )
        for step in range(1, leaf_id.bit_length()):
            node_id = leaf_id >> (leaf_id.bit_length() - 1 - step)
            slot = nodes[node_id // 2].feature
            codes = sorted(observed_codes[node_id, slot])
            categories = names[slot] and [names[slot][int(code)] for code in codes]
            rows.append((leaf_id, step, features[slot], codes, categories, *leaf_stats))
    schema = (
        "segment_id int, step int, feature string, codes array<double>, categories array<string>, "
        "customers bigint, churned bigint, churn_rate double"
    )
    return create_small_table(spark, rows, schema)


def _leaf_id(node: Node, node_id: int) -> Column:
    if not node.children:
        return lit(node_id)
    left, right = (
        _leaf_id(child, 2 * node_id + side) for side, child in enumerate(node.children)
    )
    return when(col(FEATURES)[node.feature].isin(node.left_codes), left).otherwise(
        right
    )


def feature_importance(
    spark: SparkSession, model: TreeClassifier, features: Sequence[str]
) -> DataFrame:
    """Rank the features by mean decrease in Gini impurity, normalized per tree."""
    scores = (
        model.fitted.featureImportances.toArray()
        if model.fitted
        else [0.0] * len(features)
    )
    scores = np.reshape(scores, (-1, len(features))).sum(axis=0)
    ranked = sorted(
        zip(features, map(float, scores)), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
    return create_small_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def cluster_profile(
    df: DataFrame, model: ClusterClassifier, label: str = LABEL, vector: str = FEATURES
) -> DataFrame:
    """Return the centre, size, churn rate and squared error of each cluster present in ``df``."""
    centers = lit(model.centers).cast("array<array<double>>")
    center = centers[col("cluster")]
    return (
        model.predict(df, vector)
        .groupBy("cluster")
        .agg(
            center.alias("center"),
            *churn_measures(col(label) == CHURNER),
            F.sum(squared_distance(col(vector), center)).alias("squared_error"),
        )
    )
