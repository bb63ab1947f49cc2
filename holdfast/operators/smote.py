"""Synthetic minority oversampling (Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, when

from holdfast.functions.draws import uniform, uniform_index
from holdfast.functions.vectors import scaled_difference, vector_add
from holdfast.operators.joins import join_lookup
from holdfast.operators.neighbors import search
from holdfast.operators.sampling import filter_class, find_minority_class
from holdfast.schema import CUSTOMER_ID, FEATURES, LABEL, SEED
from holdfast.sources.scratch import materialize

TOWARD, AWAY = "toward", "away"


@dataclass(frozen=True)
class Smote:
    """Generates one synthetic row per batch from each distinct minority vector (the anchor ``a``).

    Each row uses a random neighbour ``b`` from the ``k`` nearest other anchors and a random ``gap``
    in [0, 1). Direction "toward" interpolates within the class as ``a + gap * (b - a)``, and "away"
    extrapolates as ``a + gap * (a - b)``. Random values are keyed by anchor and batch, so the
    output is deterministic. ``method`` selects the nearest neighbour search algorithm.
    """

    id_col: str = CUSTOMER_ID
    vector: str = FEATURES
    direction: str = TOWARD
    k: int = search.NEIGHBORS
    batches: int = 2
    method: str = search.CELLS
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.direction not in (TOWARD, AWAY):
            raise ValueError(
                f"The direction must be {TOWARD!r} or {AWAY!r}: {self.direction!r}"
            )
        if self.k < 1 or self.batches < 1:
            raise ValueError("SMOTE needs at least one neighbour and one batch.")

    def enlarge(
        self, df: DataFrame, label_col: str = LABEL, minority: Any = None
    ) -> DataFrame:
        """Oversample ``minority`` (default: the rarest class), keeping input rows as batch 0."""
        minority = find_minority_class(df, label_col) if minority is None else minority
        synthetic = self.synthesize(filter_class(df, minority, label_col))
        originals = df.withColumn("batch", lit(0))
        return synthetic.unionByName(originals, allowMissingColumns=True)

    def synthesize(
        self, minority: DataFrame, categories: Sequence[str] = ()
    ) -> DataFrame:
        """Return only the synthetic rows, with anchor ID, ``batch``, ``neighbor_id`` and ``gap``.

        Each column in ``categories`` is copied from the anchor or the neighbour with equal
        probability, independently per row and column. Other columns are copied from the anchor.
        """
        anchors = search.distinct_vectors(minority, self.id_col, self.vector)
        pairs = self._pair_up(anchors, [self.vector, *categories])

        anchor = col(self.vector)
        neighbor = col("_neighbor")[self.vector]
        operands = (
            (neighbor, anchor) if self.direction == TOWARD else (anchor, neighbor)
        )
        synthetic_cols = {name: self._inherit(name) for name in categories}
        synthetic_cols[self.vector] = vector_add(
            anchor, scaled_difference(*operands, col("gap"))
        )
        non_id_cols = [name for name in minority.columns if name != self.id_col]
        return (
            pairs.withColumn("gap", self._draw("gap"))
            .withColumns(synthetic_cols)
            .select(self.id_col, "batch", "neighbor_id", "gap", *non_id_cols)
        )

    def _pair_up(self, anchors: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return a row per anchor and batch, with a sampled neighbour's ``columns`` as a struct."""
        edges = search.nearest_neighbors(
            anchors, self.id_col, self.vector, self.k, self.method
        )
        edges = edges.withColumn(
            "choices", count("*").over(Window.partitionBy("anchor_id"))
        )
        sample_index = uniform_index(
            col("choices"), self.seed, "neighbor", "anchor_id", "batch"
        )
        pairs = materialize(
            edges.withColumn("batch", explode(sequence(lit(1), lit(self.batches))))
            .filter(col("neighbor_rank") == sample_index + 1)
            .select(col("anchor_id").alias(self.id_col), "batch", "neighbor_id")
        )
        neighbors = anchors.select(
            col(self.id_col).alias("neighbor_id"), struct(*columns).alias("_neighbor")
        )
        # The join key may be skewed: in high dimensions, one anchor can neighbour many others.
        return join_lookup(pairs, neighbors, ["neighbor_id"], "inner").join(
            anchors, self.id_col
        )

    def _draw(self, salt: str) -> Column:
        return uniform(self.seed, salt, self.id_col, "batch")

    def _inherit(self, name: str) -> Column:
        use_anchor = self._draw(f"inherit {name}") < 0.5
        return when(use_anchor, col(name)).otherwise(col("_neighbor")[name])
