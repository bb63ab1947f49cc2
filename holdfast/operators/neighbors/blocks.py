"""Exact brute-force search for high-dimensional vectors, where spatial pruning is ineffective.

Each group is randomly partitioned into tiles, and each tile is packed into one row. Every unordered
pair of tiles in a group is compared once, yielding nearest neighbors for both sides. Computation is
still quadratic in group size, but a task holds only two tiles and returns ``k`` edges per point.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
)

from holdfast.functions.draws import uniform_index
from holdfast.operators.joins import join_lookup
from holdfast.operators.neighbors import kernels
from holdfast.operators.neighbors.cells import edge_schema
from holdfast.schema import SEED
from holdfast.sources.scratch import materialize

# Target coordinates per tile. At this size, comparing two tiles costs far more than fetching them.
TILE_NUMBERS = 2**23


def nearest_candidates(points: DataFrame, k: int) -> DataFrame:
    """Return candidate edges that include each point's ``k`` nearest neighbors, excluding itself.

    Each point has at most ``k`` candidates per tile.
    """

    def search_tile_pair(pair: pa.Table) -> pa.Table:
        tiles = [
            pa.Table.from_struct_array(row.values).sort_by("id")
            for row in pair["members"]
        ]
        matrices = [kernels.to_matrix(tile["point"]) for tile in tiles]
        query_idx, point_idx, sq_dist = kernels.bidirectional_knn(matrices, k)
        ids = pa.concat_tables(tiles)["id"]
        edges = [ids.take(query_idx), ids.take(point_idx), np.sqrt(sq_dist)]
        return pa.table(edges, ["anchor_id", "neighbor_id", "distance"])

    pairs = tile_pairs(points)
    num_tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = pairs.repartition(num_tasks, "group", "low", "high").groupBy(
        "group", "low", "high"
    )
    return groups.applyInArrow(search_tile_pair, edge_schema(points))


def tile_pairs(points: DataFrame) -> DataFrame:
    """Return each tile's ``members`` array once per tile pair (``low``, ``high``) it belongs to."""
    points = points.withColumn("group", col("point")[0])
    count = ceil(F.sum(size("point")) / TILE_NUMBERS).cast("int").alias("tiles")
    tiled = join_lookup(
        points, materialize(points.groupBy("group").agg(count)), ["group"], "inner"
    )
    tile = uniform_index(col("tiles"), SEED, "tile", "id").alias("tile")
    members = collect_list(struct("id", "point")).alias("members")
    packed = tiled.groupBy("group", "tiles", tile).agg(members)
    paired = packed.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    pair_key = least("tile", "other").alias("low"), greatest("tile", "other").alias(
        "high"
    )
    return paired.select("group", *pair_key, "members")
