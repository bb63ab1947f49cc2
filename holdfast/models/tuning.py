"""Tune tree hyperparameters by cross-validation on weighted F1.

Trees grow level by level, so a shallow model is a truncation of a deep one with the same seed. For
candidates that differ only in depth, each fold fits the deepest and truncates it to score the rest.
This gives the same scores as fitting each candidate separately, with a third of the fits.

On merged examples, a small forest is also a prefix of a larger one, so one fit covers all sizes.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, posexplode

from holdfast.models.examples import FOLD, TARGET, Examples
from holdfast.models.learners import MAX_BINS, TreeClassifier, TreeModel, fit_trees
from holdfast.models.scorer import ChurnScorer
from holdfast.models.trees import read_trees
from holdfast.models.validation import count_predictions, truncated_leaf_votes
from holdfast.operators.evaluation import evaluate
from holdfast.operators.sampling import FOLDS, assign_fold
from holdfast.schema import CUSTOMER_ID, FEATURES, LABEL
from holdfast.session import map_concurrently, run_concurrently
from holdfast.sources.scratch import scratch_scope
from holdfast.sources.tables import create_small_table, write_table


class Candidate(NamedTuple):
    """A hyperparameter combination, ordered by complexity. ``num_trees=1`` is a decision tree."""

    num_trees: int
    max_depth: int
    max_bins: int


def parameter_grid(
    max_depth: Sequence[int],
    num_trees: Sequence[int] = (1,),
    max_bins: Sequence[int] = (MAX_BINS,),
) -> tuple[Candidate, ...]:
    """Return every combination of the given hyperparameter values."""
    return tuple(
        Candidate(*values) for values in product(num_trees, max_depth, max_bins)
    )


DECISION_TREE_GRID = parameter_grid(max_depth=(2, 5, 10), max_bins=(10, 20, 30))
RANDOM_FOREST_GRID = parameter_grid(max_depth=(2, 5, 10), num_trees=(10, 20, 30))


@dataclass(frozen=True)
class TuningResult:
    """The mean F1 per candidate, the best candidate, and its model refitted on all rows."""

    mean_f1: dict[Candidate, float | None]
    best: Candidate
    model: TreeClassifier
    train_rows: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate."""
        rows = [
            (*candidate, self.train_rows, score, candidate == self.best)
            for candidate, score in self.mean_f1.items()
        ]
        schema = (
            "num_trees int, max_depth int, max_bins int, "
            "train_rows bigint, mean_f1 double, is_best boolean"
        )
        return create_small_table(spark, rows, schema)

    def save(self, spark: SparkSession, folder: str, scorer: ChurnScorer) -> None:
        """Save the scores to ``candidates`` and the scorer, with the best model, to ``scorer``."""
        run_concurrently(
            spark,
            lambda: replace(scorer, model=self.model).save(spark, f"{folder}/scorer"),
            lambda: write_table(self.to_table(spark), f"{folder}/candidates"),
        )


def build_cv_examples(
    train_df: DataFrame,
    folds: int = FOLDS,
    id_col: str = CUSTOMER_ID,
    label: str = LABEL,
    features_col: str = FEATURES,
    nominal: bool = False,
) -> Examples:
    """Build training examples with fold assignments, reusable across grid searches."""
    return Examples.compact(
        train_df, label, features_col, nominal, assign_fold(id_col, folds)
    )


def tune(examples: Examples, grid: Sequence[Candidate]) -> TuningResult:
    """Cross-validate a grid on the output of :func:`build_cv_examples` and refit the best model.

    Ties go to the simplest candidate. With fewer than two non-empty folds, validation is not
    possible and all scores are None.
    """
    spark = examples.table.sparkSession
    folds = sorted(examples.fold_rows)
    trials = product(_group_candidates(examples, grid), folds if len(folds) > 1 else [])
    results = map_concurrently(
        spark, lambda trial: _evaluate_fold(examples, *trial), trials
    )

    mean_f1 = {}
    for candidate in grid:
        scores = [
            fold_f1[candidate] for fold_f1 in results.values() if candidate in fold_f1
        ]
        mean_f1[candidate] = fmean(scores) if scores else None
    best = min(grid, key=lambda candidate: (-(mean_f1[candidate] or 0), candidate))
    return TuningResult(
        mean_f1, best, fit_trees(examples, **best._asdict()), examples.rows
    )


def _group_candidates(
    examples: Examples, grid: Sequence[Candidate]
) -> list[tuple[Candidate, ...]]:
    """Group candidates that can share a fit. Bins beyond the highest cardinality have no effect."""
    max_cardinality = max(examples.code_counts, default=math.inf)
    families = defaultdict(list)
    for candidate in grid:
        ensemble_key = (
            candidate.num_trees > 1 if examples.merged else candidate.num_trees
        )
        families[ensemble_key, min(candidate.max_bins, max_cardinality)].append(
            candidate
        )
    return [tuple(family) for family in families.values()]


@scratch_scope()
def _evaluate_fold(
    examples: Examples, family: Sequence[Candidate], fold: int
) -> dict[Candidate, float]:
    """Return each candidate's F1 on the held-out fold, using a single fit on the other folds."""
    largest = Candidate(*map(max, zip(*family)))
    model = fit_trees(examples.without_fold(fold), **largest._asdict())
    sizes = sorted({(candidate.num_trees, candidate.max_depth) for candidate in family})
    encoding_params = largest.max_bins, largest.num_trees
    if examples.merged:
        cardinalities = examples.nominal_codes(*encoding_params)
        predictions_df = count_predictions(model, examples, fold, cardinalities, sizes)
    else:
        validation_df = examples.for_trees(*encoding_params).filter(col(FOLD) == fold)
        predictions_df = predict_truncated(model.fitted, validation_df, sizes)
    metrics_df = evaluate(predictions_df, ["pos"], TARGET, copies=examples.copies)
    f1_by_size = {sizes[row.pos]: row.f1 for row in metrics_df.collect()}
    return {
        candidate: f1_by_size[candidate.num_trees, candidate.max_depth]
        for candidate in family
    }


def predict_truncated(
    model: TreeModel, table: DataFrame, sizes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Predict with the model truncated to each ``(num_trees, max_depth)`` pair in ``sizes``.

    The result has one row per example and size, where ``pos`` is the index into ``sizes``.
    """
    tree_counts = np.array(sizes)[:, 0]
    leaf_votes = truncated_leaf_votes(read_trees(table.sparkSession, model), sizes)

    @arrow_udf("array<int>")
    def predict_from_leaves(leaves: pa.Array) -> pa.Array:
        leaves_by_tree = (
            leaves.flatten().to_numpy().reshape(len(leaves), -1).astype(int).T
        )
        is_churn = (
            sum(votes[ids] for votes, ids in zip(leaf_votes, leaves_by_tree))
            > tree_counts / 2
        )
        offsets = np.arange(len(leaves) + 1) * len(sizes)
        return pa.ListArray.from_arrays(offsets, is_churn.astype(np.int32).ravel())

    leaves_df = model.transform(table, {model.leafCol: "_leaves"})
    is_forest = isinstance(model, RandomForestClassificationModel)
    leaves = vector_to_array("_leaves") if is_forest else array("_leaves")
    predictions = posexplode(predict_from_leaves(leaves)).alias("pos", "prediction")
    return leaves_df.select(*table.columns, predictions)
