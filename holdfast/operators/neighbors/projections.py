"""Locality-sensitive hashing by random projection (Datar, Immorlica, Indyk and Mirrokni, 2004)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    floor,
    inline,
    lit,
    struct,
)

from holdfast.functions.vectors import project
from holdfast.operators.neighbors import kernels
from holdfast.schema import FEATURES, SEED

BUCKET_LENGTH = 100.0

# Bucket length of each projection, as a multiple of the search radius.
BUCKET_RADII = 4.0

# Limit bucket ids to this many bits so that a double can represent them exactly.
_BUCKET_BITS = 52


def lsh_buckets(
    df: DataFrame,
    dim: int,
    vector: str = FEATURES,
    bucket_length: float = BUCKET_LENGTH,
    tables: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Hash vectors of dimension ``dim`` along one random unit ``direction`` per table.

    Returns one row per input row and ``hash_table``, with its ``projection`` and ``bucket``.
    """
    directions = np.random.default_rng(seed).standard_normal((tables, dim))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    hashes = [
        struct(
            lit(table_no).alias("hash_table"),
            lit(direction).alias("direction"),
            project(vector, direction).alias("projection"),
        )
        for table_no, direction in enumerate(directions.tolist(), start=1)
    ]
    projected = df.select("*", inline(array(*hashes)))
    return projected.withColumn("bucket", floor(col("projection") / bucket_length))


@dataclass(frozen=True)
class HashTables:
    """A set of LSH tables. Vectors share a table's bucket if all their projection hashes match."""

    tables: int
    projections: int
    bucket_length: float

    @classmethod
    def for_recall(
        cls, radius: float, recall: float, projections: int = 10
    ) -> "HashTables":
        """Size the tables so that vectors within ``radius`` collide with probability ``recall``.

        More ``projections`` give smaller buckets but require more tables.
        """
        collision_prob = _collision_probability(BUCKET_RADII) ** projections
        tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        return cls(tables, projections, BUCKET_RADII * radius)

    def memberships(self, df: DataFrame, vector: str, seed: int = SEED) -> DataFrame:
        """Explode each row into one row per hash table, with its ``bucket`` in that table."""
        shape = (self.tables, self.projections)
        bucket_length = self.bucket_length
        dropped_bits = np.uint64(64 - _BUCKET_BITS)

        @arrow_udf("array<bigint>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            matrix = kernels.to_matrix(vectors)
            rng = np.random.default_rng(seed)
            bucket_ids = np.empty((len(matrix), shape[0]), np.int64)
            for table in range(shape[0]):
                directions = rng.standard_normal((matrix.shape[1], shape[1]))
                bins = np.floor(
                    matrix @ directions / bucket_length + rng.random(shape[1])
                )
                factors, offsets = rng.integers(
                    2**64, size=(2, shape[1]), dtype=np.uint64
                )
                hashes = bins.astype(np.int64).view(np.uint64) * factors + offsets
                bucket_ids[:, table] = hashes.sum(axis=1) >> dropped_bits
            row_indices = np.repeat(np.arange(len(matrix)), shape[0])
            return kernels.to_lists(row_indices, bucket_ids.ravel(), len(matrix))

        return df.withColumn("bucket", explode(hash_vectors(vector)))


def _collision_probability(ratio: float) -> float:
    """Return one projection's collision probability for a bucket length to distance ``ratio``."""
    erf_term = math.erf(ratio / math.sqrt(2))
    return erf_term + math.sqrt(2 / math.pi) / ratio * math.expm1(-ratio * ratio / 2)
