"""Labelled training vectors for MLlib, partitioned and sorted so that fits are reproducible."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType

from holdfast.models import histograms
from holdfast.schema import FEATURES, LABEL
from holdfast.sources.scratch import checkpoint, materialize, scratch_scope

VECTOR = "_vector"
TARGET = "_target"
FOLD = "_fold"
COPIES = "_copies"

# Target PARTITION_EXAMPLES examples per partition. At MANY_PARTITIONS, partitions grow instead.
PARTITION_EXAMPLES, MANY_PARTITIONS = 25_000, 512
MAX_PARTITION_ROWS = 1_000_000

# Merging duplicates only pays off above MERGE_ABOVE rows. MERGED_PARTITION is the target number
# of distinct rows per partition after merging.
MERGE_ABOVE, MERGED_PARTITION = 250_000, 100_000

# Cap an example's weight at 1 / LEAST_MERGED of all rows, splitting larger groups of duplicates.
# MLlib samples examples for its thresholds and initial centres, which a large weight would skew.
LEAST_MERGED = 100_000

# Declaring both classes saves MLlib a scan, and works even if the data lacks one of them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Examples:
    """A training set backed by a checkpointed ``table`` of examples.

    ``fold_rows`` holds the row count of each fold. ``code_counts`` holds each feature's cardinality
    if the features are nominal, and is empty if they are ordered. Each example is one training row
    unless ``merged``, in which case its ``COPIES`` column counts the duplicate rows it represents
    and ``blocks`` also stores each partition as a single serialized row for tree training.
    """

    table: DataFrame
    fold_rows: dict[int, int]
    code_counts: tuple[int, ...]
    blocks: DataFrame | None = None
    fold_examples: dict[int, int] | None = None

    @classmethod
    def of(
        cls,
        train: DataFrame,
        label: str = LABEL,
        vector: str = FEATURES,
        nominal: bool = False,
        fold: Column | int = 1,
    ) -> "Examples":
        """Prepare a training set that can be reused across fits.

        With ``nominal``, the features are unordered, zero-based category codes, and a tree may
        split on subsets of them.

        Seeded fits still depend on partitioning and row order, so both are derived from a hash of
        the whole row. Include the key columns so that identical vectors are distributed evenly. The
        checkpoint lets a fit recover from executor loss without rereading ``train``.
        """
        examples_df = train.select(
            array_to_vector(vector).alias(VECTOR),
            col(label).cast("double").alias(TARGET, metadata=_BINARY_LABEL_METADATA),
            lit(fold).alias(FOLD),
            xxhash64("*").alias("_place"),
        )
        max_aggs = [Summarizer.max(col(VECTOR))] if nominal else []
        stats = examples_df.groupBy(FOLD).agg(F.count("*"), *max_aggs).collect()
        fold_rows = {row[0]: row[1] for row in stats}
        max_codes = (
            np.max([row[2].toArray() for row in stats], axis=0)
            if nominal and stats
            else []
        )

        partitioned_df = examples_df.repartition(
            _partition_count(sum(fold_rows.values())), "_place"
        )
        table = checkpoint(partitioned_df.sortWithinPartitions("_place").drop("_place"))
        return cls(table, fold_rows, tuple(int(code) + 1 for code in max_codes))

    @classmethod
    def compact(
        cls,
        train: DataFrame,
        label: str = LABEL,
        vector: str = FEATURES,
        nominal: bool = False,
        fold: Column | int = 1,
        merge_above: int | None = None,
    ) -> "Examples":
        """Like :meth:`of`, but above ``merge_above`` rows, merge duplicates into weighted examples.

        Encoded features have a bounded number of distinct vectors, so training cost levels off as
        customers are added. Every row still counts in every fit and is sampled independently by a
        forest, though the same seed gives a different sample than it does for unmerged rows.
        ``merge_above`` defaults to ``MERGE_ABOVE``.
        """
        row_count = train.count()
        if row_count <= (MERGE_ABOVE if merge_above is None else merge_above):
            return cls.of(train, label, vector, nominal, fold)

        # Spark groups by scalar columns several times faster than by an array.
        slots = [
            f"_slot{slot}" for slot in range(train.select(F.size(vector)).first()[0])
        ]
        values = [
            col(vector)[slot].cast("double").alias(name)
            for slot, name in enumerate(slots)
        ]
        keys = [*values, col(label).cast("double").alias(TARGET), lit(fold).alias(FOLD)]
        grouped = train.select(*keys).groupBy(*slots, TARGET, FOLD)
        with scratch_scope():
            counts_df = materialize(grouped.agg(F.count("*").alias(COPIES)))
            max_weight = math.ceil(row_count / LEAST_MERGED)
            maxima = array(*map(F.max, slots))
            aggs = (
                F.sum(COPIES),
                F.count("*"),
                maxima,
                F.sum(ceil(col(COPIES) / max_weight)),
            )
            stats = counts_df.groupBy(FOLD).agg(*aggs).collect()
            num_partitions = math.ceil(sum(row[2] for row in stats) / MERGED_PARTITION)
            remaining_weight = explode(sequence(COPIES, lit(1), lit(-max_weight)))
            partitioned_df = (
                counts_df.repartition(num_partitions, xxhash64(*slots, TARGET))
                .sortWithinPartitions(xxhash64(*counts_df.columns))
                .withColumn(COPIES, remaining_weight)
            )
            table = checkpoint(
                partitioned_df.select(
                    array_to_vector(array(*slots)).alias(VECTOR),
                    col(TARGET).alias(TARGET, metadata=_BINARY_LABEL_METADATA),
                    FOLD,
                    least(COPIES, lit(max_weight)).alias(COPIES),
                )
            )
        max_codes = np.max([row[3] for row in stats], axis=0) if nominal else []
        fold_rows, fold_examples = ({row[0]: row[i] for row in stats} for i in (1, 4))
        code_counts = tuple(int(code) + 1 for code in max_codes)
        return cls(table, fold_rows, code_counts, _pack_blocks(table), fold_examples)

    @property
    def merged(self) -> bool:
        """Whether duplicate rows were merged into weighted examples."""
        return self.blocks is not None

    @property
    def rows(self) -> int:
        """The number of training rows."""
        return sum(self.fold_rows.values())

    @property
    def size(self) -> int:
        """The number of examples."""
        return sum(
            (self.fold_examples or self.fold_rows)[fold] for fold in self.fold_rows
        )

    @property
    def copies(self) -> Column:
        """Each example's weight: the number of training rows it represents."""
        return col(COPIES) if self.merged else lit(1)

    @property
    def weighting(self) -> dict[str, str]:
        """The MLlib estimator params that weight each example by its row count."""
        return {"weightCol": COPIES} if self.merged else {}

    def counted_rows(self, label_type: DataType) -> DataFrame:
        """Return each example's feature array, label and weight (``copies``)."""
        vector = vector_to_array(VECTOR)
        label = col(TARGET).cast(label_type)
        return self.table.select(vector, label, self.copies).toDF(
            FEATURES, LABEL, "copies"
        )

    def without_fold(self, fold: int) -> "Examples":
        """Return the examples with ``fold`` held out."""
        other_folds = {
            key: count for key, count in self.fold_rows.items() if key != fold
        }
        return replace(
            self, table=self.table.filter(col(FOLD) != fold), fold_rows=other_folds
        )

    def binned(self, thresholds: Sequence[np.ndarray], fold: int | None = None) -> RDD:
        """Return each partition's index and :func:`histograms.binned_rows` for one or all folds."""
        folds = list(self.fold_rows) if fold is None else [fold]

        def bin_partition(
            partition_id: int, packed_rows: Iterator[Row]
        ) -> Iterator[tuple]:
            for row in packed_rows:
                rows, weights = histograms.binned_rows(row.block, folds, thresholds)
                if len(weights):
                    yield partition_id, rows, weights

        return self.blocks.rdd.mapPartitionsWithIndex(bin_partition)

    def nominal_codes(
        self, max_bins: int, num_trees: int | None = None
    ) -> dict[int, int]:
        """Map each nominal feature's vector slot in :meth:`for_trees` to its cardinality."""
        max_cardinality = min(max_bins, self.rows)
        slots = enumerate(
            self.code_counts, len(self.code_counts) if num_trees == 1 else 0
        )
        return {slot: count for slot, count in slots if 2 <= count <= max_cardinality}

    def for_trees(self, max_bins: int, num_trees: int) -> DataFrame:
        """Return the table with its nominal features declared in the ML attribute metadata.

        MLlib needs at least as many bins and examples as codes, so higher-cardinality features stay
        ordered. It also tries only the subsets of codes with the most churners, and so can miss a
        simple threshold split. A single tree therefore gets the vector twice: ordered, then nominal.
        """
        num_features = len(self.code_counts)
        offset = num_features if num_trees == 1 else 0
        nominal_attrs = [
            {"idx": slot, "num_vals": cardinality}
            for slot, cardinality in self.nominal_codes(max_bins, num_trees).items()
        ]
        table = self.table
        values = vector_to_array(col(VECTOR))
        if offset:
            table = table.withColumn(VECTOR, array_to_vector(concat(values, values)))
        if not nominal_attrs:
            return table
        attributes = {
            "attrs": {"nominal": nominal_attrs},
            "num_attrs": offset + num_features,
        }
        return table.withMetadata(VECTOR, {"ml_attr": attributes})


def _pack_blocks(table: DataFrame) -> DataFrame:
    arrays_df = table.select(
        vector_to_array(VECTOR).alias(VECTOR), TARGET, FOLD, COPIES
    )
    return checkpoint(arrays_df.mapInArrow(histograms.pack, "block binary"))


def _partition_count(num_examples: int) -> int:
    capped_count = min(math.ceil(num_examples / PARTITION_EXAMPLES), MANY_PARTITIONS)
    return max(1, capped_count, math.ceil(num_examples / MAX_PARTITION_ROWS))
