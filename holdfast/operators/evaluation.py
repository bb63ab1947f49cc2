"""Binary classification metrics for a 0/1 label, with churn as the positive class.

All metrics are derived from counts, so a single scan evaluates any number of models or groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from holdfast.operators.ranking import running_totals
from holdfast.schema import CHURNER, LABEL, STAYER

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION = {
    "tp": (CHURNER, CHURNER),
    "fp": (STAYER, CHURNER),
    "fn": (CHURNER, STAYER),
    "tn": (STAYER, STAYER),
}
METRICS = ("auc", "accuracy", "f1")


def evaluate(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = "prediction",
    copies: Column | int = 1,
) -> DataFrame:
    """Compute confusion counts and metrics per group, weighting each row by ``copies``.

    See :func:`with_metrics` for the metric definitions.
    """

    def count_matches(actual: int, predicted: int) -> Column:
        is_match = (col(label) == actual) & (col(prediction) == predicted)
        return coalesce(F.sum(when(is_match, copies)), lit(0))

    counts = [
        count_matches(*classes).alias(name) for name, classes in CONFUSION.items()
    ]
    return with_metrics(df.groupBy(*by).agg(*counts))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``auc``, ``accuracy`` and ``f1`` to confusion counts.

    Hard predictions give a single ROC operating point, so the AUC is the mean of the two per-class
    recalls, or null if a class is absent. ``f1`` is the per-class F1 weighted by support.
    """
    tp, fp, fn, tn = (col(name) for name in CONFUSION)
    positives, negatives = tp + fn, tn + fp

    def compute_class_f1(correct: Column) -> Column:
        return coalesce(try_divide(2 * correct, 2 * correct + fp + fn), lit(0.0))

    weighted_f1 = compute_class_f1(tp) * positives + compute_class_f1(tn) * negatives
    return counts.withColumns(
        {
            "auc": (try_divide(tp, positives) + try_divide(tn, negatives)) / 2,
            "accuracy": try_divide(tp + tn, positives + negatives),
            "f1": try_divide(weighted_f1, positives + negatives),
        }
    )


def roc_curve(
    df: DataFrame, score: str, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute ROC points and metrics per group, using each distinct score as a ``threshold``.

    Scores at or above the threshold are predicted as churn.
    """
    counts = _cumulative_class_counts(
        df.filter(col(score).isNotNull()), score, by, label
    ).select(
        *by,
        col(score).alias("threshold"),
        (col("churners_total") - col("churners_before")).alias("tp"),
        (col("stayers_total") - col("stayers_before")).alias("fp"),
        col("churners_before").alias("fn"),
        col("stayers_before").alias("tn"),
    )
    rates = {
        "true_positive_rate": try_divide("tp", col("tp") + col("fn")),
        "false_positive_rate": try_divide("fp", col("fp") + col("tn")),
    }
    return with_metrics(counts.withColumns(rates)).drop("auc")


def ranking_auc(
    df: DataFrame, score: str, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute the exact ROC AUC per group: the probability that a positive outranks a negative.

    Ties count as one half. Rows with a null score are not counted, but their group still appears
    in the output.
    """
    negatives_below = col("stayers_before") + col("stayers") / 2
    n_pos, n_neg = F.sum("churners"), F.sum("stayers")
    auc = try_divide(
        F.sum(col("churners") * negatives_below), n_pos.cast("double") * n_neg
    )
    return (
        _cumulative_class_counts(df, score, by, label)
        .groupBy(*by)
        .agg(n_pos.alias("churners"), n_neg.alias("stayers"), auc.alias("auc"))
    )


def _cumulative_class_counts(
    df: DataFrame, score: str, by: Sequence[str], label: str
) -> DataFrame:
    """Count each class's rows at each distinct score, below that score and in total, per group."""
    has_score = col(score).isNotNull()
    score_counts = df.groupBy(*by, score).agg(
        count_if(has_score & (col(label) == CHURNER)).alias("churners"),
        count_if(has_score & (col(label) == STAYER)).alias("stayers"),
    )
    return running_totals(score_counts, by, [score], ["churners", "stayers"])
