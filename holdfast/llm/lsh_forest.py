"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for generating candidate pairs.

In each tree a document's *label* is a string of MinHash digits. A tree is stored as its sorted
labels, so every prefix trie node is a contiguous range. The search starts at the longest prefix a
document shares with a neighbour, then shortens it until the target recall is reached.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from holdfast.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    list_array,
    mix64,
    counts_to_offsets,
    get_string_buffers,
)
from holdfast.llm.text import map_texts, shingles, tokenize_whitespace
from holdfast.operators.joins import join_lookup
from holdfast.sources.scratch import materialize

_DIGIT_BYTES = 2
_MAX_LABEL_LENGTH = 12
_HASH_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class LshForest:
    """Find each pair of at least ``threshold`` similarity with probability ``recall`` or more.

    Similarity is the Jaccard index of ``width``-word shingle sets. A document with many neighbours
    is more likely to miss one, so its prefix is shortened by up to ``climb`` more digits until it
    finds *all* with that probability. More ``trees`` allow longer prefixes and fewer false positives.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    trees: int = 40
    climb: int = 2

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.miss_chance(1) > 1 - self.recall:
            raise ValueError(
                "The threshold must be at most 1 and within reach of these trees"
            )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no ``depth``-digit prefix."""
        return (1 - self.threshold**depth) ** self.trees

    @property
    def depths(self) -> range:
        """The prefix lengths at which the search may stop, from longest to shortest."""
        lengths = range(1, _MAX_LABEL_LENGTH + 1)
        max_depth = max(
            depth for depth in lengths if self.miss_chance(depth) <= 1 - self.recall
        )
        return range(max_depth, max(0, max_depth - self.climb - 1), -1)

    def labels(self, text: Column | str) -> Column:
        """Return one label per tree, prefixed by the tree index. Texts without words get none."""
        return map_texts(self._labels, text, "array<binary>", _HASH_BATCH_BYTES)

    def stop_depth(self, nodes_col: str) -> Column:
        """Return the longest prefix length unlikely to miss a neighbour, given the count so far."""

        def estimate_misses(depth: int) -> Column:
            visited_nodes = F.filter(nodes_col, lambda node: node["depth"] >= depth)
            num_neighbours = coalesce(array_max(visited_nodes["members"]) - 1, lit(1))
            return num_neighbours * self.miss_chance(depth)

        stop_depths = (
            when(estimate_misses(depth) <= 1 - self.recall, depth)
            for depth in self.depths
        )
        return coalesce(*stop_depths, lit(self.depths[-1]))

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the nodes each sorted leaf shares with an adjacent leaf, keyed by prefix hash.

        A leaf at a batch boundary cannot be compared with both neighbours, so it emits all nodes.
        """
        for batch in filter(len, batches):
            data, offsets = get_string_buffers(batch["label"])
            digits = data.view(f"u{_DIGIT_BYTES}").reshape(len(batch), -1)
            prefix_lengths = (
                np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1)
                - 1
            )
            prefix_lengths = np.pad(prefix_lengths, 1, constant_values=self.depths[0])
            match_depths = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
            for depth in self.depths:
                rows = np.flatnonzero(match_depths >= depth)
                nodes = hash_spans(
                    data, offsets[rows], offsets[rows] + _DIGIT_BYTES * (1 + depth)
                )
                depths = np.full(len(rows), depth, np.int32)
                columns = [batch["doc_id"].take(rows), nodes.view(np.int64), depths]
                yield pa.record_batch(columns, ["doc_id", "node", "depth"])

    def _labels(self, texts: pa.Array) -> pa.Array:
        terms = shingles(tokenize_whitespace(texts), self.width, pad=True)
        has_words = terms.counts > 0
        num_digits = self.depths[0]
        starts = counts_to_offsets(terms.counts)[:-1][has_words]
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        seeds = mix64(
            np.arange(1, self.trees * num_digits + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        hashes = terms.hashes.astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
        labels = np.empty(
            (len(starts), self.trees, 1 + num_digits), f">u{_DIGIT_BYTES}"
        )
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = mix64(np.array(min_hashes, np.uint64)).T.reshape(
            -1, self.trees, num_digits
        )
        label_type = pa.binary(_DIGIT_BYTES * (1 + num_digits))
        data = pa.py_buffer(labels.tobytes())
        values = pa.Array.from_buffers(
            label_type, len(starts) * self.trees, [None, data]
        )
        return list_array(
            counts_to_offsets(has_words * self.trees), values.cast(pa.binary())
        )


def find_bucket_representatives(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Return ``doc_id`` and ``leaders``, the minimum id of each shared node the document visits.

    ``signatures`` has ``doc_id`` and ``labels``. Two documents are a candidate pair if they share
    a representative. Range partitioning spreads a skewed node across many tasks.
    """
    leaves = signatures.select("doc_id", explode("labels").alias("label"))
    sorted_leaves = leaves.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label"
    )
    paths = materialize(
        sorted_leaves.mapInArrow(forest.descend, "doc_id long, node long, depth int")
    )
    aggregations = count("*").alias("members"), F.min("doc_id").alias("leader")
    shared_nodes = materialize(
        paths.groupBy("node").agg(*aggregations).filter("members > 1")
    )
    memberships = join_lookup(
        paths, shared_nodes, ["node"], "inner", frequency="members"
    )
    path_nodes = collect_set(struct("depth", "members", "leader")).alias("nodes")
    doc_paths = (
        memberships.groupBy("doc_id")
        .agg(path_nodes)
        .withColumn("stop", forest.stop_depth("nodes"))
    )
    visited_nodes = F.filter("nodes", lambda node: node["depth"] >= col("stop"))
    return doc_paths.select(
        "doc_id", array_distinct(visited_nodes["leader"]).alias("leaders")
    )
