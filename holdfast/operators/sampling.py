"""Deterministic splits, folds, oversampling and undersampling. Churners are the minority class."""

from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from holdfast.functions.draws import uniform, uniform_index
from holdfast.schema import CHURNER, CUSTOMER_ID, LABEL, SEED, STAYER

TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.7
FOLDS = 3
COPIES_AT_ONCE = 10_000


class Split(NamedTuple):
    """A training set and its held-out test set."""

    train: DataFrame
    test: DataFrame


class ClassSizes(NamedTuple):
    """Row counts per class."""

    stayers: int
    churners: int

    @property
    def has_both(self) -> bool:
        """Whether both classes have at least one row."""
        return self.stayers > 0 and self.churners > 0

    @property
    def imbalance_ratio(self) -> int:
        """Stayers per churner, rounded half to even, and at least 1."""
        return (
            max(1, round(Fraction(self.stayers, self.churners))) if self.churners else 1
        )


def assign_split(
    id_col: str = CUSTOMER_ID, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Assign each id to "train" or "test" independently, without stratification."""
    return when(uniform(seed, "split", id_col) < train_share, TRAIN).otherwise(TEST)


def train_test_split(
    df: DataFrame,
    id_col: str = CUSTOMER_ID,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> Split:
    """Split a DataFrame by filtering on :func:`assign_split`, with no sort or shuffle."""
    split = assign_split(id_col, train_share, seed)
    return Split(df.filter(split == TRAIN), df.filter(split == TEST))


def assign_fold(
    id_col: str = CUSTOMER_ID, folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Assign each id a 1-based cross-validation fold, independent of the train/test split."""
    return uniform_index(folds, seed, "fold", id_col) + 1


def filter_class(df: DataFrame, value: Any, label: str = LABEL) -> DataFrame:
    """Return the rows whose label equals ``value``."""
    return df.filter(col(label) == value)


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count the rows per label value as ``n_rows``."""
    return df.groupBy(label).agg(count("*").alias("n_rows"))


def class_sizes(df: DataFrame, label: str = LABEL) -> ClassSizes:
    """Count stayers and churners in one scan."""
    counts = [count_if(col(label) == value) for value in (STAYER, CHURNER)]
    return ClassSizes(*df.agg(*counts).first())


def find_minority_class(df: DataFrame, label: str) -> Any:
    """Return the least frequent non-null label (the lowest on ties), or None if there is none."""
    counts = class_counts(df.filter(col(label).isNotNull()), label)
    return counts.agg(min_by(label, struct("n_rows", label))).first()[0]


def oversample(
    df: DataFrame, ratio: int | None = None, label: str = LABEL
) -> DataFrame:
    """Return ``ratio`` copies of each churner and one of each stayer, numbered in ``copy_no``.

    If ``ratio`` exceeds ``COPIES_AT_ONCE``, the remaining copies are generated in chunks of
    that size, which are repartitioned to spread the work across all tasks.
    """
    ratio = ratio or class_sizes(df, label).imbalance_ratio
    chunks = df.withColumn("_first", lit(1).cast("bigint"))
    if ratio > COPIES_AT_ONCE:
        starts = sequence(lit(COPIES_AT_ONCE + 1), lit(ratio), lit(COPIES_AT_ONCE))
        extra_chunks = filter_class(df, CHURNER, label).withColumn(
            "_first", explode(starts)
        )
        n_partitions = df.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.unionByName(
            extra_chunks.repartition(n_partitions, *extra_chunks.columns)
        )
    chunk_end = least(col("_first") + COPIES_AT_ONCE - 1, lit(ratio))
    copy_numbers = sequence(
        "_first", when(col(label) == CHURNER, chunk_end).otherwise(1)
    )
    return chunks.withColumn("copy_no", explode(copy_numbers)).drop("_first")


def undersample(
    df: DataFrame,
    ratio: int | None = None,
    label: str = LABEL,
    id_col: str = CUSTOMER_ID,
    seed: int = SEED,
) -> DataFrame:
    """Keep every churner and sample each stayer with probability ``1 / ratio``."""
    ratio = ratio or class_sizes(df, label).imbalance_ratio
    return df.filter(
        (col(label) == CHURNER) | (uniform(seed, "undersample", id_col) < 1 / ratio)
    )
