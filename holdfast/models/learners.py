"""The three model families of the study: k-means, a decision tree and a random forest.

Trees may split nominal features by subsets of their codes; see ``Examples.for_trees``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, concat, lit, when

from holdfast.functions.vectors import project
from holdfast.models.examples import TARGET, VECTOR, Examples
from holdfast.models.forests import fit_forest, fit_tree
from holdfast.models.trees import Node, TreeModel, mllib_model
from holdfast.schema import CHURNER, FEATURES, SEED
from holdfast.sources.folders import exists

KMEANS = "kmeans"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"

MAX_DEPTH = 5
MAX_BINS = 32
NUM_TREES = 20
KMEANS_ITERATIONS = 20

_SAVED_MODEL_CLASSES = {
    "tree": DecisionTreeClassificationModel,
    "forest": RandomForestClassificationModel,
}

logger = logging.getLogger(__name__)


class ChurnModel(Protocol):
    """A fitted model. Predicts null if its training set was empty."""

    def predict(self, df: DataFrame, vector: str = FEATURES) -> DataFrame:
        """Add a 0/1 ``prediction`` to a batch or streaming DataFrame of vectors."""


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted tree or forest.

    If trained on merged examples, it also stores its tree ``roots`` and, in ``codes``, the
    cardinality of each nominal feature.
    """

    fitted: TreeModel | None
    roots: Sequence[Node] = field(default=(), repr=False, compare=False)
    codes: dict[int, int] = field(default_factory=dict, repr=False, compare=False)

    def predict(self, df: DataFrame, vector: str = FEATURES) -> DataFrame:
        """Add the churn ``probability`` and the ``prediction``; both are null for a null vector."""
        scored_df = df
        probability = lit(None).cast("double")
        if self.fitted is not None:
            # A single tree with nominal features expects the vector concatenated with itself.
            num_features = self.fitted.numFeatures
            model_input = F.slice(concat(vector, vector), 1, num_features)
            filled_input = coalesce(model_input, array_repeat(lit(0.0), num_features))
            vectors_df = df.withColumn(VECTOR, array_to_vector(filled_input))
            scored_df = self.fitted.transform(
                vectors_df, {self.fitted.rawPredictionCol: ""}
            )
            churn_probability = vector_to_array(self.fitted.getProbabilityCol())[
                CHURNER
            ]
            probability = when(col(vector).isNotNull(), churn_probability)
        scored_df = scored_df.select(*df.columns, probability.alias("probability"))
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("int")
        )

    def save(self, path: str) -> None:
        """Save the MLlib model, if there is one, under ``path`` as ``tree`` or ``forest``."""
        for name, model_class in _SAVED_MODEL_CLASSES.items():
            if isinstance(self.fitted, model_class):
                self.fitted.save(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeClassifier":
        """Load a model written by :meth:`save`."""
        for name, model_class in _SAVED_MODEL_CLASSES.items():
            if exists(spark, f"{path}/{name}"):
                return cls(model_class.load(f"{path}/{name}"))
        return cls(None)


@dataclass(frozen=True)
class ClusterClassifier:
    """Up to two cluster centres whose indices are the class labels, inverted if ``swapped``."""

    centers: list[list[float]]
    swapped: bool = False

    def predict(self, df: DataFrame, vector: str = FEATURES) -> DataFrame:
        """Add the nearest ``cluster`` and its class as ``prediction``. Ties go to cluster 0."""
        cluster = lit(0 if self.centers else None)
        if len(self.centers) == 2:
            first, second = np.array(self.centers)
            threshold = float((second - first) @ (second + first) / 2)
            cluster = project(vector, second - first) > threshold
        prediction = 1 - col("cluster") if self.swapped else col("cluster")
        return df.withColumn("cluster", cluster.cast("int")).withColumn(
            "prediction", prediction
        )


def build_tree_estimator(
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    num_trees: int = 1,
    seed: int = SEED,
) -> DecisionTreeClassifier | RandomForestClassifier:
    """Build an estimator for a Gini tree, or a random forest with ``sqrt`` feature subsampling."""
    settings = {
        "featuresCol": VECTOR,
        "labelCol": TARGET,
        "rawPredictionCol": "_votes",
        "probabilityCol": "_shares",
        "predictionCol": "_class",
        "maxDepth": max_depth,
        "maxBins": max_bins,
        "seed": seed,
    }
    if num_trees == 1:
        return DecisionTreeClassifier(**settings)
    return RandomForestClassifier(
        numTrees=num_trees, featureSubsetStrategy="sqrt", **settings
    )


def fit_trees(
    examples: Examples, num_trees: int = 1, max_bins: int = MAX_BINS, **settings: int
) -> TreeClassifier:
    """Fit a tree or forest with the given :func:`build_tree_estimator` settings."""
    if _is_empty(examples):
        return TreeClassifier(None)
    estimator = build_tree_estimator(num_trees=num_trees, max_bins=max_bins, **settings)
    table = examples.for_trees(max_bins, num_trees)
    if not examples.merged:
        return TreeClassifier(estimator.fit(table))

    tree_params = estimator.getMaxDepth(), max_bins, estimator.getSeed()
    if num_trees == 1:
        roots = [fit_tree(examples, *tree_params)]
    else:
        roots = fit_forest(examples, num_trees, *tree_params)
    num_features = len(table.first()[VECTOR])
    code_counts = examples.nominal_codes(max_bins, num_trees)
    fitted = mllib_model(
        table.sparkSession, roots, estimator, num_features, code_counts
    )
    return TreeClassifier(fitted, roots, code_counts)


def fit_decision_tree(
    examples: Examples,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
) -> TreeClassifier:
    """Fit one Gini tree."""
    return fit_trees(examples, max_depth=max_depth, max_bins=max_bins, seed=seed)


def fit_random_forest(
    examples: Examples,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
) -> TreeClassifier:
    """Fit a forest of bootstrapped Gini trees."""
    return fit_trees(
        examples, num_trees=num_trees, max_depth=max_depth, max_bins=max_bins, seed=seed
    )


def fit_kmeans(
    examples: Examples, align: bool = True, seed: int = SEED
) -> ClusterClassifier:
    """Fit unsupervised k-means with two clusters.

    Cluster indices are arbitrary. With ``align`` they are mapped to the classes so as to maximize
    training accuracy; otherwise the index itself is the prediction.
    """
    if _is_empty(examples):
        return ClusterClassifier([])
    table = examples.table
    # MLlib fails if all vectors are identical, so in that case use the vector as the only centre.
    centers = [table.first()[VECTOR].toArray()]
    if not table.filter(vector_to_array(VECTOR) != lit(centers[0].tolist())).isEmpty():
        kmeans = KMeans(featuresCol=VECTOR, k=2, maxIter=KMEANS_ITERATIONS, seed=seed)
        centers = kmeans.setParams(**examples.weighting).fit(table).clusterCenters()
    model = ClusterClassifier([center.tolist() for center in centers])
    if not align:
        return model

    scored_df = model.predict(table.withColumn(FEATURES, vector_to_array(VECTOR)))
    correct_df = scored_df.filter(col("prediction") == col(TARGET))
    num_correct = correct_df.agg(F.sum(examples.copies)).first()[0] or 0
    return ClusterClassifier(model.centers, swapped=2 * num_correct < examples.rows)


def _is_empty(examples: Examples) -> bool:
    if not examples.rows:
        logger.warning("There are no training rows, so the model will predict null.")
    return not examples.rows
