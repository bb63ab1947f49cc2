"""Approximate nearest neighbour search that buckets points by their nearest pivots.

The pivots are a deterministic sample, sized as a multiple of the square root of the point count.
Each point is assigned to the buckets of its nearest pivots and compared with the points in them.
The number of buckets to probe is calibrated on the exact neighbours of a second sample. Results
depend only on the points and the seed, and the cost is subquadratic, even for uniform vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, size

from holdfast.functions.draws import uniform
from holdfast.operators.neighbors import cells, kernels
from holdfast.operators.ranking import top_k_per_group
from holdfast.sources.scratch import materialize

PIVOTS_PER_ROOT = 8
CALIBRATION_POINTS = 256
# The pivots are sent to every task, so cap their total number of coordinates.
PIVOT_NUMBERS = 2**22


@dataclass(frozen=True)
class Pivots:
    """A pivot table sorted by ``id``, and the number of buckets each point ``probes``."""

    table: pa.Table
    probes: int

    @classmethod
    def plan(cls, points: DataFrame, k: int, recall: float, seed: int) -> "Pivots":
        """Sample pivots and estimate the fewest probes needed to reach ``recall`` at ``k``."""
        n_points, dim = cells.get_points_shape(points)
        n_pivots = max(
            k + 1, min(PIVOTS_PER_ROOT * math.isqrt(n_points), PIVOT_NUMBERS // dim)
        )
        shuffled = points.orderBy(uniform(seed, "pivot", "id"), "id")
        sampled = shuffled.limit(n_pivots + CALIBRATION_POINTS).toArrow()
        table = sampled[:n_pivots].sort_by("id")
        if n_points <= n_pivots:
            return cls(table, 1)
        queries = kernels.to_matrix(sampled["point"])[-CALIBRATION_POINTS:]
        pivots = kernels.to_matrix(table["point"])
        pairs = _find_exact_neighbors(queries, points, k)
        ranks = (kernels.ranks_by_distance(pivots, vectors) for vectors in pairs)
        required_ranks = np.maximum(*ranks).min(axis=1)
        return cls(table, int(np.quantile(required_ranks, recall, method="higher")) + 1)

    def memberships(self, points: DataFrame, k: int) -> DataFrame:
        """Add each point's ``buckets``, and the ids and distances of its nearest ``pivots``."""
        table, probes = self.table, self.probes
        n_nearest = min(max(probes, k + 1), len(table))

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrices = kernels.to_matrix(table["point"]), kernels.to_matrix(
                    batch["point"]
                )
                limits = np.full(len(batch), np.inf)
                query, pivot, sq_dists = kernels.nearest_pairs(
                    *matrices, limits, n_nearest
                )
                probed, near = (
                    np.arange(len(query)) % n_nearest < n for n in (probes, k + 1)
                )
                fields = [
                    table["id"].take(pivot[near]).combine_chunks(),
                    np.sqrt(sq_dists[near]),
                ]
                edges = pa.StructArray.from_arrays(fields, ["neighbor_id", "distance"])
                buckets = kernels.to_lists(query[probed], pivot[probed], len(batch))
                pivots = kernels.to_lists(query[near], edges, len(batch))
                columns = [*batch.columns, buckets, pivots]
                yield pa.record_batch(columns, ["id", "point", "buckets", "pivots"])

        id_type = points.schema["id"].dataType.simpleString()
        schema = (
            f"id {id_type}, point array<double>, buckets array<bigint>, "
            f"pivots array<struct<neighbor_id: {id_type}, distance: double>>"
        )
        n_partitions = points.sparkSession.sparkContext.defaultParallelism
        return points.repartition(n_partitions, "id").mapInArrow(assign_buckets, schema)

    def nearest_candidates(self, points: DataFrame, k: int) -> DataFrame:
        """Return edges to each point's nearest in-bucket neighbours and its nearest pivots.

        The pivot edges ensure ``k`` candidates per point. Each bucket is a group in an exact cell
        search, which splits oversized buckets as it does any other group.
        """
        members = materialize(self.memberships(points, k))
        vector = F.slice("point", 2, size("point")).alias("vector")
        bucketed = members.select("id", vector, explode("buckets").alias("bucket"))
        edges = cells.nearest_candidates(
            cells.as_points(bucketed, "id", "vector", "bucket"), k
        )
        pivot_edges = members.select(col("id").alias("anchor_id"), inline("pivots"))
        return edges.unionByName(
            pivot_edges.filter("anchor_id != neighbor_id")
        ).distinct()


def _find_exact_neighbors(
    queries: np.ndarray, points: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned matrices of queries and their ``k`` nearest neighbours, in one scan."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            limits = np.full(len(queries), np.inf)
            matrix = kernels.to_matrix(batch["point"])
            query, point, sq_dists = kernels.nearest_pairs(
                matrix, queries, limits, k + 1
            )
            matches = batch.take(point).append_column("query", pa.array(query))
            yield matches.append_column("distance", pa.array(np.sqrt(sq_dists)))

    id_type = points.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, point array<double>, query bigint, distance double"
    candidates = points.mapInArrow(search_batches, schema)
    nearest = top_k_per_group(candidates, ["query"], ["distance", "id"], k + 1)
    neighbors = nearest.filter("rank > 1").toArrow()
    return queries[neighbors["query"].to_numpy()], kernels.to_matrix(neighbors["point"])
