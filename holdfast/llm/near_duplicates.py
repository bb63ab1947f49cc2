"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

Exact duplicates are collapsed first. The LSH forest then assigns the remaining texts to candidate
buckets (the ``place`` column), where their shingle sets are compared exactly. To handle skew, large
buckets are split into tiles and each tile pair is processed as a separate group, so task size does
not grow with the size of a near-duplicate cluster. A pair that shares several buckets is counted
only in the one with the lowest ID.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.components import connected_components
from holdfast.llm.lsh_forest import LshForest, find_bucket_representatives
from holdfast.llm.text import shingles, tokenize_whitespace
from holdfast.operators.joins import join_lookup, anti_join
from holdfast.sources.scratch import materialize

_MATRIX_COLUMNS = 2048
_SMALL_GROUP_SIZE = 8
# Minimum size counted per text when sizing tiles. This bounds the pairwise comparison matrix.
_MIN_TEXT_BYTES = 2048


class JaccardJoin:
    """Similarity self-join of a document table. The constructor runs candidate search eagerly.

    Texts are lowercased and split on whitespace; a text shorter than the shingle width yields one
    shingle. Null and blank texts never match. Each ID identifies one document: duplicate rows count
    once, rows with a null ID are excluded, and other columns are ignored.
    ``tile_bytes`` limits the amount of text per comparison and does not affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        forest: LshForest = LshForest(),
        tile_bytes: int = 2**21,
    ):
        text = make_valid_utf8("text").alias("text")
        texts = documents.select(col("doc_id").cast("long"), text).where(
            "doc_id IS NOT NULL"
        )
        self._documents, self._texts = documents, texts
        self._check = _TileVerifier(forest.width, forest.threshold)
        sketches = materialize(
            texts.select(
                "doc_id",
                unhex(sha2("text", 256)).alias("digest"),
                greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("bytes"),
                forest.labels("text").alias("labels"),
            ).withColumn("digest", when(size("labels") > 0, col("digest")))
        )
        self._members = _group_exact_duplicates(sketches.drop("labels"))
        duplicates = self._members.where("doc_id != original").select(
            "doc_id", "original"
        )
        originals = join_lookup(sketches, duplicates, ["doc_id"]).where(
            "original IS NULL"
        )
        self._visitors = _assign_comparison_groups(
            find_bucket_representatives(originals, forest), self._members, tile_bytes
        )

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` to its ``original``, the lowest ID with identical text."""
        return self._members.select("doc_id", "original")

    def links(self) -> DataFrame:
        """Return similar pairs of originals (``doc_a`` < ``doc_b``) with their ``similarity``."""
        return self._compare(
            self._check.pairs, "doc_a long, doc_b long, similarity double"
        )

    def classes(self) -> DataFrame:
        """Return ``class_id`` and ``n_links`` per ``doc_id`` without materializing all pairs.

        ``n_links`` is the number of other similar documents, including exact duplicates.
        ``class_id`` is the lowest ID in the document's connected component.
        """
        summaries = materialize(
            self._compare(self._check.summary, "original long, root long, n long")
        )
        roots = connected_components(summaries.select("original", "root")).toDF(
            "original", "root"
        )
        link_counts = materialize(
            summaries.groupBy("original").agg(F.sum("n").alias("n"))
        )
        members = join_lookup(
            join_lookup(self._members, roots, ["original"]), link_counts, ["original"]
        )
        return members.select(
            "doc_id",
            coalesce("root", "original").alias("class_id"),
            (zeroifnull("n") + col("copies") - 1).alias("n_links"),
        )

    def representatives(self) -> DataFrame:
        """Return the input row with the lowest ID per cluster, plus all rows with a null ID."""
        ids_to_drop = self.classes().where("doc_id != class_id").select("doc_id")
        retained_docs = anti_join(self._documents, materialize(ids_to_drop))
        duplicate_ids = self._members.where("rows > 1").select("doc_id")
        if duplicate_ids.isEmpty():
            return retained_docs
        deduplicated_docs = retained_docs.join(
            duplicate_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        return anti_join(retained_docs, duplicate_ids).unionByName(deduplicated_docs)

    def _compare(
        self, compare_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        candidates = join_lookup(self._texts, self._visitors, ["doc_id"], "inner")
        bucket_ids = col("meetings.place").alias("places")
        assignments = candidates.select(
            "doc_id", "text", "copies", bucket_ids, inline("meetings")
        )
        tile = pmod(xxhash64("doc_id"), "tiles").alias("tile")
        other_tile = explode(sequence(lit(0), col("tiles") - 1)).alias("other")
        tile_pair = {"low": least("tile", "other"), "high": greatest("tile", "other")}
        tiled = (
            assignments.select("*", tile, other_tile)
            .withColumns(tile_pair)
            .drop("tiles", "other")
        )
        # Set the partition count explicitly: near-duplicates compress so well that Spark would
        # otherwise coalesce the shuffle into too few tasks.
        num_partitions = int(
            tiled.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        group_keys = "place", "low", "high"
        groups = tiled.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        return groups.applyInArrow(lambda rows: compare_fn(rows), schema)


def _group_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Group by digest and return ``rows``, ``bytes``, ``original`` and ``copies`` per ``doc_id``."""
    doc_aggs = (
        F.min("digest").alias("digest"),
        F.max("bytes").alias("bytes"),
        count("*").alias("rows"),
    )
    digests = digests.groupBy("doc_id").agg(*doc_aggs)
    digest_aggs = F.min("doc_id").alias("first"), count("*").alias("copies")
    duplicate_groups = materialize(
        digests.dropna().groupBy("digest").agg(*digest_aggs).where("copies > 1")
    )
    members = join_lookup(digests, duplicate_groups, ["digest"]).fillna(1, "copies")
    original = coalesce("first", "doc_id").alias("original")
    return materialize(members.select("doc_id", "rows", "bytes", original, "copies"))


def _assign_comparison_groups(
    representatives: DataFrame, members: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign documents to buckets, returning ``doc_id``, ``copies`` and ``meetings``.

    ``meetings`` lists the ID (``place``) and tile count (``tiles``) of each assigned bucket.
    Documents that share a representative go to that representative's own lowest representative.
    This consolidates a near-duplicate cluster into one or two buckets instead of comparing it again
    in every tree.
    """
    representatives = materialize(
        representatives.join(members, "doc_id").drop("rows", "original")
    )
    parents = representatives.select(
        col("doc_id").alias("leader"), array_min("leaders").alias("home")
    )
    edges = representatives.withColumn("leader", explode("leaders")).drop("leaders")
    bucket_id = coalesce("home", "leader").alias("place")
    assignments = join_lookup(edges, parents, ["leader"]).select(
        "doc_id", "copies", "bytes", bucket_id
    )
    assignments = materialize(assignments.distinct())

    # Comparison cost is quadratic in bucket size, so split buckets well before they fill a task.
    num_tiles = greatest(
        F.sum("bytes") / tile_bytes, sqrt(count("*") / _SMALL_GROUP_SIZE)
    )
    bucket_aggs = count("*").alias("visitors"), ceil(num_tiles).alias("tiles")
    buckets = materialize(
        assignments.groupBy("place").agg(*bucket_aggs).where("visitors > 1")
    )
    assignments = join_lookup(
        assignments, buckets, ["place"], "inner", frequency="visitors"
    )
    bucket_list = collect_list(
        struct("place", least("tiles", "visitors").alias("tiles"))
    )
    return materialize(
        assignments.groupBy("doc_id", "copies").agg(bucket_list.alias("meetings"))
    )


@dataclass(frozen=True)
class _TileVerifier:
    """Exact Jaccard verification of candidate pairs across two tiles or within one tile."""

    width: int
    threshold: float

    def pairs(self, rows: pa.Table) -> pa.Table:
        rows = _deduplicate_by_id(rows)
        ids = rows["doc_id"].to_numpy()
        left, right, similarity = self._similar(rows)
        pair_ids = np.sort([ids[left], ids[right]], axis=0)
        return pa.table(
            {"doc_a": pair_ids[0], "doc_b": pair_ids[1], "similarity": similarity}
        )

    def summary(self, rows: pa.Table) -> pa.Table:
        """Return each matched text's link count and lowest connected ID within this tile pair."""
        rows = _deduplicate_by_id(rows)
        ids = rows["doc_id"].to_numpy()
        copy_counts = rows["copies"].to_numpy()
        left, right, _ = self._similar(rows)
        sources = np.concatenate([left, right])
        targets = np.concatenate([right, left])
        roots = np.arange(len(ids))
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, sources, roots[targets])
            roots = roots[roots]
        link_counts = np.bincount(sources, copy_counts[targets], len(ids)).astype(
            np.int64
        )
        has_links = link_counts > 0
        return pa.table(
            {
                "original": ids[has_links],
                "root": ids[roots[has_links]],
                "n": link_counts[has_links],
            }
        )

    def _similar(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bucket_id, low_tile, high_tile = (
            rows[name][0].as_py() for name in ("place", "low", "high")
        )
        terms = shingles(
            tokenize_whitespace(rows["text"].combine_chunks()), self.width, pad=True
        )
        is_first = ~terms.keys().duplicated()
        row_indices, (codes, _) = terms.rows[is_first], pd.factorize(
            terms.hashes[is_first]
        )
        set_sizes = np.bincount(row_indices, minlength=len(rows))

        # Prune texts with too few shared shingles to reach the threshold, such as those that only
        # have one passage in common.
        shared_counts = np.bincount(
            row_indices, np.bincount(codes)[codes] > 1, len(rows)
        )
        is_candidate = self._reaches(shared_counts, set_sizes)
        tiles = rows["tile"].to_numpy()
        left, right = (
            np.flatnonzero(is_candidate & (tiles == tile))
            for tile in (low_tile, high_tile)
        )
        intersection = _intersection_sizes(row_indices, codes, left, right)
        union = set_sizes[left, None] + set_sizes[right] - intersection
        is_similar = self._reaches(intersection, union)
        if low_tile == high_tile:
            is_similar = np.triu(is_similar, 1)

        bucket_lists = rows["places"].combine_chunks()
        bucket_rows = bucket_lists.value_parent_indices().to_numpy()
        bucket_ids = bucket_lists.flatten().to_numpy()
        is_earlier = bucket_ids < bucket_id
        is_similar &= (
            _intersection_sizes(
                bucket_rows[is_earlier],
                pd.factorize(bucket_ids[is_earlier])[0],
                left,
                right,
            )
            == 0
        )
        i, j = np.nonzero(is_similar)
        return left[i], right[j], intersection[i, j] / union[i, j]

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (numerator > 0) & (numerator >= self.threshold * denominator - 1e-9)


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Return one row per ``doc_id``, sorted by ID."""
    return rows.take(np.unique(rows["doc_id"].to_numpy(), return_index=True)[1])


def _intersection_sizes(
    row_indices: np.ndarray, codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the codes shared by each pair of ``left`` and ``right`` rows."""
    counts = np.zeros((len(left), len(right)), np.int32)
    if not (counts.size and len(codes)):
        return counts
    side_masks = [np.isin(row_indices, side) for side in (left, right)]
    in_left, in_right = (np.bincount(codes, mask) > 0 for mask in side_masks)
    is_shared = in_left & in_right & (np.bincount(codes) > 1)
    column_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
    num_columns = is_shared.sum()
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, num_columns - start)
        in_batch = (column_indices >= start) & (column_indices < start + width)
        indicators = np.zeros(
            (max(row_indices[-1], left[-1], right[-1]) + 1, width), np.float32
        )
        indicators[row_indices[in_batch], column_indices[in_batch] - start] = 1
        counts += (indicators[left] @ indicators[right].T).astype(np.int32)
    return counts
