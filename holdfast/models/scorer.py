"""The deployable churn model: category codes, quartile splits and trees, saved together."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.examples import Examples
from holdfast.models.learners import TreeClassifier, fit_random_forest
from holdfast.operators.encoding import FeatureEncoder
from holdfast.schema import FEATURES, LABEL
from holdfast.session import run_concurrently
from holdfast.sources.folders import read_text, write_text


@dataclass(frozen=True)
class ChurnScorer:
    """Scores raw customer rows, batch or streaming, with the same preprocessing as in training.

    ``renames`` maps raw column names to feature names, where they differ.
    """

    encoder: FeatureEncoder
    model: TreeClassifier = TreeClassifier(None)
    renames: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        cleaned_df: DataFrame,
        encoder: FeatureEncoder | None = None,
        label: str = LABEL,
    ) -> "ChurnScorer":
        """Fit a forest on cleaned, materialized customers, by default with the study's features."""
        encoder = encoder or FeatureEncoder.fit(cleaned_df)
        examples = Examples.compact(encoder.encode(cleaned_df), label, nominal=True)
        return cls(encoder, fit_random_forest(examples))

    def score(self, customers: DataFrame) -> DataFrame:
        """Replace the feature columns with ``outcome``, ``probability`` and ``prediction``.

        Rows that cannot be encoded are kept with null scores, and ``outcome`` gives the reason.
        """
        renamed_df = customers.toDF(
            *(self.renames.get(name, name) for name in customers.columns)
        )
        return self.model.predict(self.encoder.encode_checked(renamed_df)).drop(
            FEATURES
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorer to a new directory."""
        run_concurrently(
            spark,
            lambda: self.encoder.save(spark, f"{path}/encoder"),
            lambda: self.model.save(path),
            lambda: write_text(
                spark, f"{path}/renames.json", json.dumps(dict(self.renames))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnScorer":
        """Load a scorer written by :meth:`save`."""
        encoder = FeatureEncoder.load(spark, f"{path}/encoder")
        renames = json.loads(read_text(spark, f"{path}/renames.json"))
        return cls(encoder, TreeClassifier.load(spark, path), renames)
