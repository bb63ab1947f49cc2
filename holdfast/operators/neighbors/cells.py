"""Neighbor search by spatial partitioning into cells with roughly equal point counts.

Each point is assigned to one cell. A query is routed only to cells whose bounding box is within its
search radius, and one task compares a cell's queries with its points. Cells are split at sample
medians, so a dense region or a skewed group gets more cells rather than larger ones.
The search is exact, so the layout affects only performance.

Inputs must be DataFrames produced by :func:`as_points` and must not contain duplicate points.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sequence,
)

from holdfast.functions.draws import uniform, uniform_index
from holdfast.operators.joins import join_lookup
from holdfast.operators.neighbors import kernels
from holdfast.schema import SEED
from holdfast.sources.scratch import materialize

# Minimum number of cells per table, subject to the cell size bounds below.
MIN_CELLS = 6
SMALLEST_CELL, LARGEST_CELL = 4096, 65_536
SAMPLES_PER_CELL = 64

# Maximum number of coordinates in the sample, and in a task's points or queries. The sample limit
# also bounds the number of cells, and therefore the size of the tree sent to every task.
SAMPLE_NUMBERS = 2**24
TASK_NUMBERS = 2**22

Search = Callable[[np.ndarray, np.ndarray, np.ndarray], kernels.Pairs]


def as_points(
    df: DataFrame, id_col: str, vector: str, group: str | None = None
) -> DataFrame:
    """Select an ``id`` and a ``point``: the row's vector prefixed with its numeric group ID."""
    group_id = col(group).cast("double") if group else lit(0.0)
    point = concat(array(group_id), col(vector).cast("array<double>"))
    return df.select(col(id_col).alias("id"), point.alias("point"))


def nearest_candidates(points: DataFrame, k: int) -> DataFrame:
    """Return candidate edges that include each point's ``k`` nearest neighbors, excluding itself.

    Each point has at most ``k`` candidates per tile. The first pass searches within each tile to
    get an upper bound on each point's neighbor distances. The second pass routes the point only to
    the other tiles within that bound.
    """
    layout = _CellLayout.plan(points)

    def search_local_tile(tile: pa.Table) -> pa.Table:
        tile = tile.select(["id", "point", "tile"]).sort_by("id")
        matrix = kernels.to_matrix(tile["point"])
        num_points = len(tile)
        limits = np.full(num_points, np.inf)
        query, point, sq_dist = kernels.nearest_pairs(matrix, matrix, limits, k + 1)
        match_counts = np.bincount(query)
        limits = np.where(match_counts > k, sq_dist[match_counts.cumsum() - 1], np.inf)
        query, point, sq_dist = (
            values[query != point] for values in (query, point, sq_dist)
        )
        neighbor_ids = tile["id"].take(point).combine_chunks()
        return (
            tile.append_column("limit", pa.array(limits))
            .append_column(
                "neighbor_id", kernels.to_lists(query, neighbor_ids, num_points)
            )
            .append_column(
                "distance", kernels.to_lists(query, np.sqrt(sq_dist), num_points)
            )
        )

    local_schema = (
        f"id {_id_type(points)}, point array<double>, tile int, limit double, "
        f"neighbor_id array<{_id_type(points)}>, distance array<double>"
    )
    tiles = _partition_and_group(layout.settle(points), "tile", layout.tiles)
    local_knn = tiles.applyInArrow(search_local_tile, local_schema)
    edges = [
        col("id").alias("anchor_id"),
        inline(arrays_zip("neighbor_id", "distance")),
    ]
    if layout.tiles == 1:
        return local_knn.select(*edges)

    local_knn = materialize(local_knn)
    queries = local_knn.select("id", "point", "limit", col("tile").alias("home"))
    routed = layout.route(queries, local_knn).filter(col("tile") != col("home"))
    search_fn = partial(kernels.nearest_pairs, k=k)
    return local_knn.select(*edges).unionByName(
        layout.meet(local_knn, routed, layout.size, search_fn)
    )


def pairs_within(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Return edges from each left point to all right points in its group within ``radius``."""
    layout = _CellLayout.plan(right)
    points = layout.settle(right)
    queries = layout.route(left.withColumn("limit", lit(float(radius) ** 2)), points)
    edges = layout.meet(points, queries, left.count(), kernels.pairs_within)
    return edges.filter(col("distance") <= radius)


def get_points_shape(points: DataFrame) -> tuple[int, int]:
    """Return the number of points and the length of each point array."""
    return tuple(points.agg(F.count("*"), F.max(F.size("point"))).fillna(1).first())


def edge_schema(points: DataFrame, neighbors: DataFrame | None = None) -> str:
    """Return the DDL schema for edges from ``points`` to ``neighbors`` (default: ``points``)."""
    neighbor_type = _id_type(points if neighbors is None else neighbors)
    return f"anchor_id {_id_type(points)}, neighbor_id {neighbor_type}, distance double"


@dataclass(frozen=True)
class _CellLayout:
    """A partitioning of ``size`` points into tiles that each fit in one task.

    The leaves of ``tree`` are the cells, normally with one tile each. Cells are randomly split into
    multiple tiles only when the table is too large even at the maximum cell count.
    """

    tree: kernels.BoxTree
    tiles_per_cell: int
    size: int
    task_points: int

    @classmethod
    def plan(cls, points: DataFrame) -> "_CellLayout":
        """Build the layout from a deterministic sample, so it depends only on the points."""
        num_points, width = get_points_shape(points)
        task_points = TASK_NUMBERS // width
        cell_size = min(
            max(num_points / MIN_CELLS, SMALLEST_CELL), LARGEST_CELL, task_points
        )
        cell_size = max(
            cell_size, num_points * width * SAMPLES_PER_CELL / SAMPLE_NUMBERS
        )

        sample = np.empty((0, width))
        if num_points > cell_size:
            is_sampled = (
                uniform(SEED, "cell sample", "id", "point")
                < SAMPLES_PER_CELL / cell_size
            )
            sample = kernels.to_matrix(
                points.filter(is_sampled).select("point").toArrow()["point"]
            )
        tree = kernels.BoxTree(np.unique(sample, axis=0), SAMPLES_PER_CELL)
        return cls(tree, math.ceil(cell_size / task_points), num_points, task_points)

    @property
    def tiles(self) -> int:
        """The number of tiles. Tile IDs start at 0 and are contiguous within each cell."""
        return len(self.tree.leaves) * self.tiles_per_cell

    def settle(self, points: DataFrame) -> DataFrame:
        """Add a ``tile`` column with each point's assigned tile."""
        tree = self.tree

        @arrow_udf("int")
        def find_cell(point: pa.Array) -> pa.Array:
            return pa.array(tree.locate(kernels.to_matrix(point)))

        tile_offset = uniform_index(self.tiles_per_cell, SEED, "tile", "id")
        return points.withColumn(
            "tile", find_cell("point") * self.tiles_per_cell + tile_offset
        )

    def route(self, queries: DataFrame, points: DataFrame) -> DataFrame:
        """Replicate each query to every ``tile`` within its squared distance ``limit``."""
        tree = self._tree_around(points)

        @arrow_udf("array<int>")
        def find_cells_in_range(point: pa.Array, limit: pa.Array) -> pa.Array:
            nearby_leaves = tree.near(kernels.to_matrix(point), limit.to_numpy())
            query_idx, cell_idx = kernels.concatenate_pairs(
                [(rows, np.full(len(rows), leaf)) for leaf, rows in nearby_leaves]
            )
            order = np.argsort(query_idx)
            return kernels.to_lists(
                query_idx[order], cell_idx[order].astype(np.int32), len(point)
            )

        routed = queries.withColumn(
            "cell", explode(find_cells_in_range("point", "limit"))
        )
        tiles = _explode_range(col("cell") * self.tiles_per_cell, self.tiles_per_cell)
        return routed.withColumn("tile", tiles)

    def _tree_around(self, points: DataFrame) -> kernels.BoxTree:
        """Return the tree with bounding boxes fitted to each cell's points.

        Tight bounding boxes prune far more than the split boundaries between cells.
        """
        cell = expr(f"tile div {self.tiles_per_cell} AS cell")
        extents = (
            points.select(cell, posexplode("point").alias("axis", "value"))
            .groupBy("cell", "axis")
            .agg(F.min("value"), F.max("value"))
        )
        cells, axes, mins, maxes = (
            column.to_numpy() for column in extents.toArrow().columns
        )
        shape = (len(self.tree.leaves), self.tree.width)
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        low[cells, axes], high[cells, axes] = mins, maxes
        return self.tree.with_boxes(low, high)

    def meet(
        self, points: DataFrame, queries: DataFrame, num_queries: int, search_fn: Search
    ) -> DataFrame:
        """Run ``search_fn(points, queries, limits)`` on each tile and return the edges.

        If a tile has more queries than fit in one task, they are split into batches, identified by
        the ``shift`` column.
        """

        def search_tile(tile: pa.Table, batch: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            query_idx = np.empty(0, int)
            point_idx = np.empty(0, int)
            sq_dist = np.empty(0)
            if len(tile) and len(batch):
                matrices = kernels.to_matrix(tile["point"]), kernels.to_matrix(
                    batch["point"]
                )
                query_idx, point_idx, sq_dist = search_fn(
                    *matrices, batch["limit"].to_numpy()
                )
            edges = [
                batch["id"].take(query_idx),
                tile["id"].take(point_idx),
                np.sqrt(sq_dist),
            ]
            return pa.table(edges, ["anchor_id", "neighbor_id", "distance"])

        num_batches = ceil(F.count("*") / self.task_points).cast("int").alias("shifts")
        if num_queries > self.task_points:
            batch_counts = materialize(queries.groupBy("tile").agg(num_batches))
            sides = (
                join_lookup(df, batch_counts, ["tile"], "inner")
                for df in (points, queries)
            )
        else:
            sides = (df.withColumn("shifts", lit(1)) for df in (points, queries))
        points, queries = sides
        all_batch_ids = _explode_range(lit(0), col("shifts")).alias("shift")
        batch_id = uniform_index(col("shifts"), SEED, "shift", "id").alias("shift")
        replicated_points = points.select("tile", all_batch_ids, "id", "point")
        batched_queries = queries.select("tile", batch_id, "id", "point", "limit")

        def group_by_batch(df: DataFrame) -> GroupedData:
            num_tasks = self.tiles + num_queries // self.task_points
            batch_key = col("tile") + col("shift").cast("long") * (num_tasks + 1)
            return _partition_and_group(
                df.withColumn("shift", batch_key), "shift", num_tasks
            )

        cogrouped = group_by_batch(replicated_points).cogroup(
            group_by_batch(batched_queries)
        )
        return cogrouped.applyInArrow(
            search_tile, edge_schema(batched_queries, replicated_points)
        )


def _partition_and_group(df: DataFrame, key_col: str, num_tasks: int) -> GroupedData:
    """Group by an integer key, assigning each group to partition ``key % num_tasks``.

    These rows are small but expensive to process, so Spark's size-based partitioning would create
    too few tasks. Re-aliasing the columns disambiguates the two sides of a cogroup when both
    derive from the same DataFrame.
    """
    partitioned = df.withColumn("_task", (col(key_col) % num_tasks).cast("int"))
    partitioned = partitioned.toDF(*partitioned.columns).repartitionById(
        num_tasks, col("_task")
    )
    return partitioned.groupBy("_task", key_col)


def _explode_range(start: Column, count: Column | int) -> Column:
    return explode(sequence(start, start + count - 1))


def _id_type(points: DataFrame) -> str:
    return points.schema["id"].dataType.simpleString()
