"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so the search estimates
containment: the fraction of an item's smallest shingle hashes that also occur in the document.
Items are partitioned by size. Each partition has a sketch length chosen for its largest item and a
maximum sketch hash. A document of any length is probed using its hashes up to that maximum.

Sketches are longer than the number of shingles a contained item may be missing, so there are no
false negatives. Candidates are then verified on all their shingles. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from holdfast.llm.arrays import (
    expand_group_indices,
    list_array,
    counts_to_offsets,
    batch_slices,
)
from holdfast.llm.text import (
    Terms,
    map_texts,
    tokenize_alphanumeric,
    shingles,
    term_keys,
)
from holdfast.sources.scratch import materialize

# A candidate must match at least this many sketch hashes, so a common phrase alone is not enough.
_EXTRA_HASHES = 4
_BATCH_SIZE = 2**20
_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class ContainmentSearch:
    """Match an item to any text that contains at least ``threshold`` of its distinct shingles.

    Shingles are ``width`` words long, ignoring case and punctuation. Texts and items that are
    null or shorter than one shingle match nothing, and duplicate items count once.

    The benchmark size is computed first to split it into shards of about ``index_bytes`` of item
    text. Executors receive one shard's index at a time, and documents are scanned once per shard.
    """

    width: int = 5
    threshold: float = 0.8
    index_bytes: int = 2**24

    def matches(self, benchmark: DataFrame) -> Iterator[Column]:
        """Yield one array column per benchmark shard, listing the items contained in ``text``."""
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        text = make_valid_utf8("text").alias("text")
        items = benchmark.select(col("item_id").cast("long"), text).dropna(
            subset="text"
        )
        total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        num_shards = math.ceil(total_bytes / self.index_bytes)
        for shard in range(num_shards):
            shard_items = items.where(
                pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
            )
            index = _ContainmentIndex(
                shard_items.distinct().toArrow(), self.width, self.threshold
            )
            yield map_texts(index.search, "text", _MATCHES_SCHEMA)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each row and each item it contains."""
    shard_matches = (
        materialize(documents.select("doc_id", inline(matches)))
        for matches in search.matches(benchmark)
    )
    return reduce(DataFrame.unionByName, shard_matches)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop rows containing a benchmark item, checking each independently. Keep all columns."""
    for shard, matches in enumerate(search.matches(benchmark)):
        # Materialize between shards so one shard's index is not shipped with the next one's tasks.
        documents = (materialize(documents) if shard else documents).where(
            size(matches) == 0
        )
    return documents


class _SketchPartition:
    """An inverted index from sketch hash to items, for items of similar size."""

    def __init__(self, items: np.ndarray, hashes: np.ndarray):
        self.items = items[np.argsort(hashes)]
        unique_hashes, self.counts = np.unique(hashes, return_counts=True)
        self.hashes, self.starts = pd.Index(unique_hashes), counts_to_offsets(
            self.counts
        )
        self.ceiling = unique_hashes[-1]

    def hits(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of document rows, items and the number of sketch hashes matched."""
        in_range = hashes <= self.ceiling
        entries = self.hashes.get_indexer(hashes[in_range])
        hit_keys = np.unique((rows[in_range] << 32 | entries)[entries >= 0])
        rows = hit_keys >> 32
        entries = hit_keys & 0xFFFFFFFF
        for row_batch in batch_slices(
            np.bincount(rows, self.counts[entries]).astype(int), _BATCH_SIZE
        ):
            batch = slice(*np.searchsorted(rows, [row_batch.start, row_batch.stop]))
            probes, positions = expand_group_indices(self.counts[entries[batch]])
            items = self.items[self.starts[entries[batch]][probes] + positions]
            pairs, hit_counts = np.unique(
                rows[batch][probes] << 32 | items, return_counts=True
            )
            yield pairs >> 32, pairs & 0xFFFFFFFF, hit_counts


class _ContainmentIndex:
    def __init__(self, items: pa.Table, width: int, threshold: float):
        self.width = width
        self.item_ids = items["item_id"].combine_chunks()
        terms = shingles(
            tokenize_alphanumeric(items["text"].combine_chunks()).terms(), width
        )
        item_hashes = pd.DataFrame({"item": terms.rows, "hash": terms.hashes})
        item_hashes = item_hashes.drop_duplicates().sort_values(["item", "hash"])
        self.shingles = item_hashes["hash"].to_numpy()
        self.sizes = np.bincount(item_hashes["item"], minlength=len(items))
        self.starts = counts_to_offsets(self.sizes)
        self.needed = np.ceil(threshold * self.sizes - 1e-9).astype(int)

        size_bounds = 2 ** np.ceil(np.log2(np.maximum(self.sizes, 1)))
        sketch_lengths = np.minimum(
            ((1 - threshold) * size_bounds).astype(int) + _EXTRA_HASHES, self.sizes
        )
        self.needed_hits = sketch_lengths - (self.sizes - self.needed)
        item_indices, positions = expand_group_indices(sketch_lengths)
        sketch_hashes = self.shingles[self.starts[item_indices] + positions]
        bounds = size_bounds[item_indices]
        self.partitions = [
            _SketchPartition(
                item_indices[bounds == bound], sketch_hashes[bounds == bound]
            )
            for bound in np.unique(bounds)
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        terms = shingles(tokenize_alphanumeric(texts).terms(), self.width)
        rows, items = self._candidates(terms)
        overlaps = self._shared_shingles(terms, rows, items)
        is_contained = overlaps >= self.needed[items]
        rows = rows[is_contained]
        items = items[is_contained]
        overlaps = overlaps[is_contained]
        fields = [self.item_ids.take(items), overlaps / self.sizes[items]]
        matches = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), matches)

    def _candidates(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        candidates = [(np.empty(0, int),) * 2]
        term_rows = terms.rows
        for partition in self.partitions:
            for rows, items, hit_counts in partition.hits(term_rows, terms.hashes):
                is_candidate = hit_counts >= self.needed_hits[items]
                candidates.append((rows[is_candidate], items[is_candidate]))
        rows, items = map(np.concatenate, zip(*candidates))
        order = np.argsort(rows, kind="stable")
        return rows[order], items[order]

    def _shared_shingles(
        self, terms: Terms, rows: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        document_keys = terms.keys()[np.isin(terms.rows, rows)].unique()
        overlaps = np.zeros(len(rows))
        for batch in batch_slices(self.sizes[items], _BATCH_SIZE):
            pairs, positions = expand_group_indices(self.sizes[items[batch]])
            item_hashes = self.shingles[self.starts[items[batch]][pairs] + positions]
            keys = term_keys(rows[batch][pairs], item_hashes)
            overlaps[batch] = np.bincount(pairs, document_keys.get_indexer(keys) >= 0)
        return overlaps
