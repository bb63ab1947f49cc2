"""Exact substring deduplication across documents using a sharded suffix array.

A *window* is any ``min_length`` consecutive bytes of a document. Its *anchor* is its minimizer: the
minimum hash of its byte n-grams. Identical windows have identical anchors, so suffixes can be
partitioned by anchor and each shard sorted independently without missing a match. Adjacent windows
usually share an anchor and are shuffled together as one *snippet*.

1. Partition the documents into blocks and emit each block's distinct anchors.
2. Aggregate the anchor counts. A window whose anchor occurs in only one document is not a duplicate.
3. Shuffle the snippets for the remaining anchors to their shards.
4. Sort each shard's suffixes with the difference-cover algorithm and compare adjacent prefixes.
   Send duplicate windows back to their blocks as spans, except those in the earliest document.
5. Remove the spans from each block.

Full texts are shuffled once, and all other rows are packed by destination.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
)

from holdfast.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    sliding_uint64,
    expand_group_indices,
    hash_spans,
    list_array,
    mix64,
    counts_to_offsets,
    get_string_buffers,
    find_true_runs,
    batch_slices,
)
from holdfast.llm.suffix_array import group_suffixes_by_prefix

_MAX_DOC_ID = 2**63 - 1
_SNIPPET_WINDOWS = 64
_MANY_TASKS = 2**15
# Number of windows or bytes per batch within a task, sized for the CPU cache.
_BATCH_SIZE = 2**16

_REPORTS_SCHEMA = (
    "target int, mark array<int>, load array<int>, shared array<boolean>, block int"
)
_SHARED_ANCHORS_SCHEMA = "target int, mark array<int>, hot array<boolean>, shard int"
_SNIPPETS_SCHEMA = (
    "target int, copied array<boolean>, part array<short>, doc_id array<long>, "
    "start array<int>, size array<int>, snippets binary, block int"
)
_SPANS_SCHEMA = "target int, start array<int>, size array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 2**22,
    hot_snippets: int = 4096,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur under a lower ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8
    byte offsets, the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD where a
    removal splits a character. Other columns are ignored. Matches are byte-exact, are computed on
    the original input, and never cross document boundaries. Null text is treated as empty, rows
    with the same ID are not deduplicated against each other, and null IDs sort last.

    Each task processes about ``block_bytes`` of text, or a single longer text. To mitigate skew,
    anchors with more than ``hot_snippets`` snippets are spread across all shards. Neither setting
    affects the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    data = coalesce("text", lit("")).cast("binary")
    texts = documents.select(col("doc_id").cast("long"), data.alias("data"))
    total_bytes = texts.agg(F.sum(octet_length("data") + 16)).first()[0] or 0
    spark = documents.sparkSession
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / block_bytes)
    )
    num_partitions = min(
        num_shards,
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), _MANY_TASKS),
    )
    stages = _DedupStages(min_length, num_shards, hot_snippets)

    def group_by_id(rows: DataFrame, id_column: str) -> GroupedData:
        """Partition and group directly by block or shard ID to avoid hash partitioning skew."""
        return rows.repartitionById(num_partitions, col(id_column)).groupBy(id_column)

    def group_texts_by_block() -> GroupedData:
        block_id = pmod(F.hash("doc_id", octet_length("data")), lit(stages.shards))
        return group_by_id(
            texts.select(block_id, "*").toDF("block", "doc_id", "data"), "block"
        )

    def apply_to_shards(
        stage: Callable[..., pa.Table], packed: DataFrame, schema: str
    ) -> DataFrame:
        return group_by_id(packed, "target").applyInArrow(
            lambda packed_rows: stage(packed_rows), schema
        )

    def apply_to_blocks(
        stage: Callable[..., pa.Table], packed: DataFrame, schema: str
    ) -> DataFrame:
        groups = group_texts_by_block().cogroup(group_by_id(packed, "target"))
        return groups.applyInArrow(
            lambda rows, packed_rows: stage(rows, packed_rows), schema
        )

    anchor_stats = group_texts_by_block().applyInArrow(
        lambda rows: stages.report_anchors(rows), _REPORTS_SCHEMA
    )
    shared_anchors = apply_to_shards(
        stages.count_anchors, anchor_stats, _SHARED_ANCHORS_SCHEMA
    )
    snippets = apply_to_blocks(stages.deal, shared_anchors, _SNIPPETS_SCHEMA)
    spans = apply_to_shards(stages.sort_shard, snippets, _SPANS_SCHEMA)
    result = apply_to_blocks(stages.cut, spans, _RESULT_SCHEMA)
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


class _TextBlock:
    """A block's concatenated texts, ordered deterministically across stages and task retries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        self.number = rows["block"][0]
        self.ids = rows["doc_id"]
        self.data, self.offsets = get_string_buffers(rows["data"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def signed(self, packed: pa.Table) -> pa.Table:
        return packed.append_column("block", pa.repeat(self.number, len(packed)))

    def snippets(
        self, anchors: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Table:
        """Extract snippets, using null for duplicates of an earlier document's in this block.

        However often a snippet is duplicated, its shard receives it from one document per block.
        """
        data = memoryview(self.data)
        spans = zip(starts.tolist(), (starts + sizes).tolist())
        encoded = pa.array(
            [bytes(data[start:end]) for start, end in spans], pa.binary()
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_ids = self.ids.fill_null(_MAX_DOC_ID).to_numpy()[self.rows_at(starts)]
        is_duplicate = doc_ids > _min_by_group(codes, doc_ids)[codes]
        snippets = encoded.dictionary.take(pa.array(codes, mask=is_duplicate))
        columns = [
            anchors,
            snippets,
            doc_ids,
            starts.astype(np.int32),
            sizes.astype(np.int32),
        ]
        return pa.table(columns, ["anchor", "snippet", "doc_id", "start", "size"])


@dataclass(frozen=True)
class _DedupStages:
    min_length: int
    shards: int
    hot_snippets: int

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        anchors, starts, _ = self._anchored_spans(block)
        codes, unique_anchors = pd.factorize(anchors)
        row_indices = block.rows_at(starts)
        anchor_stats = _pack_by_target(
            unique_anchors >> 32,
            mark=unique_anchors.astype(np.int32),
            load=np.bincount(codes).astype(np.int32),
            shared=_min_by_group(codes, row_indices)
            != -_min_by_group(codes, -row_indices),
        )
        return block.signed(anchor_stats)

    def count_anchors(self, packed: pa.Table) -> pa.Table:
        block_ids, fingerprints, snippet_counts, is_shared = _unpack(
            packed, "block", "mark", "load", "shared"
        )
        codes, _ = pd.factorize(fingerprints)
        is_shared = is_shared | (np.bincount(codes) > 1)[codes]
        is_hot = (np.bincount(codes, snippet_counts) > self.hot_snippets)[codes]
        shared_anchors = _pack_by_target(
            block_ids[is_shared], mark=fingerprints[is_shared], hot=is_hot[is_shared]
        )
        return shared_anchors.append_column(
            "shard", pa.repeat(packed["target"][0], len(shared_anchors))
        )

    def deal(self, rows: pa.Table, packed: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        shard_ids, fingerprints, is_hot = _unpack(packed, "shard", "mark", "hot")
        shared_anchors = shard_ids.astype(np.int64) << 32 | fingerprints.view(np.uint32)
        anchors, starts, sizes = self._anchored_spans(block)
        is_shared = pd.Index(shared_anchors).get_indexer(anchors) >= 0
        candidates = block.snippets(
            anchors[is_shared], starts[is_shared], sizes[is_shared]
        )

        needs_split = (
            pc.field("anchor").isin(shared_anchors[is_hot])
            & pc.field("snippet").is_valid()
        )
        windows = self._single_windows(block, candidates.filter(needs_split))
        candidates = pa.concat_tables([candidates.filter(~needs_split), *windows])
        anchors = candidates["anchor"].to_numpy()
        # Known duplicates need no sorting, so route them through the shard with this block's ID.
        shard_ids = pc.if_else(
            candidates["snippet"].is_null(), block.number, anchors >> 32
        )
        columns = {
            name: candidates[name].combine_chunks()
            for name in ("doc_id", "start", "size")
        }
        snippets = candidates["snippet"].combine_chunks()
        subpartitions = anchors.astype(np.int16)
        packed = _pack_by_target(
            shard_ids.to_numpy(),
            copied=snippets.is_null(),
            part=subpartitions,
            **columns,
            snippets=snippets
        )
        compressed = _compress(packed["snippets"].combine_chunks())
        return block.signed(
            packed.drop("snippets").append_column("snippets", compressed)
        )

    def sort_shard(self, packed: pa.Table) -> pa.Table:
        column_names = "block", "copied", "part", "doc_id", "start", "size"
        block_ids, is_duplicate, subpartitions, doc_ids, starts, sizes = _unpack(
            packed, *column_names
        )
        snippets = _decompress(
            packed["snippets"].combine_chunks(), np.where(is_duplicate, 0, sizes)
        )
        spans = [(block_ids[is_duplicate], starts[is_duplicate], sizes[is_duplicate])]

        # The anchor's low bits split a shard into subpartitions that can be sorted independently.
        pending = np.flatnonzero(~is_duplicate)
        pending = pending[np.argsort(subpartitions[pending], kind="stable")]
        bounds = np.append(
            np.flatnonzero(run_start_mask(subpartitions[pending])), len(pending)
        )
        for batch in batch_slices(
            np.diff(counts_to_offsets(sizes[pending])[bounds]), 4 * _BATCH_SIZE
        ):
            batch_indices = pending[bounds[batch.start] : bounds[batch.stop]]
            row_indices, offsets, lengths = self._repeats(
                snippets.take(batch_indices), doc_ids[batch_indices]
            )
            spans.append(
                (
                    block_ids[batch_indices[row_indices]],
                    starts[batch_indices[row_indices]] + offsets,
                    lengths,
                )
            )
        block_ids, starts, sizes = map(np.concatenate, zip(*spans))
        return _pack_by_target(
            block_ids, start=starts.astype(np.int32), size=sizes.astype(np.int32)
        )

    def cut(self, rows: pa.Table, packed: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        starts, sizes = _unpack(packed, "start", "size")
        max_ends = np.zeros(len(block.data), np.int32)
        np.maximum.at(max_ends, starts, starts + sizes)
        is_removed = np.maximum.accumulate(max_ends) > np.arange(
            len(max_ends), dtype=np.int32
        )

        starts, ends = find_true_runs(is_removed, block.offsets)
        doc_starts = block.offsets[block.rows_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, block.offsets)
        bounds = (
            block.offsets - counts_to_offsets(ends - starts)[span_offsets]
        ).tolist()
        retained_bytes = block.data[~is_removed].tobytes()
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.offsets),
                "spans": list_array(span_offsets, spans),
                "kept": pa.array(
                    [retained_bytes[start:end] for start, end in pairwise(bounds)],
                    pa.binary(),
                ),
            }
        )

    def _repeats(
        self, snippets: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return snippet index, offset and size for each window run seen in an earlier document."""
        encoded = snippets.dictionary_encode()
        codes = encoded.indices.to_numpy()
        data, offsets = get_string_buffers(encoded.dictionary)
        order, is_group_start = group_suffixes_by_prefix(
            data, self._window_starts(offsets), self.min_length
        )
        min_doc_ids = np.repeat(_min_by_group(codes, doc_ids), np.diff(offsets))
        group_ids = np.cumsum(is_group_start) - 1
        min_doc_ids[order] = _min_by_group(group_ids, min_doc_ids[order])[group_ids]

        window_counts = np.diff(offsets)[codes] - self.min_length + 1
        row_indices, window_offsets = expand_group_indices(window_counts)
        is_duplicate = (
            min_doc_ids[offsets[codes][row_indices] + window_offsets]
            < doc_ids[row_indices]
        )
        starts, ends = find_true_runs(is_duplicate, counts_to_offsets(window_counts))
        return (
            row_indices[starts],
            window_offsets[starts],
            ends - starts + self.min_length - 1,
        )

    def _anchored_spans(self, block: _TextBlock) -> tuple[np.ndarray, ...]:
        """Return anchor, start and size for snippets covering each window of the block once."""
        is_window_start = self._window_starts(block.offsets)
        runs = [(np.empty(0, np.int64),) * 3]
        for offset in range(0, len(block.data) - self.min_length + 1, _BATCH_SIZE):
            minimizers = self._least_hashes(
                block.data[offset : offset + _BATCH_SIZE + self.min_length - 1]
            )
            bounds = np.flatnonzero(run_start_mask(minimizers))
            starts, ends = find_true_runs(
                is_window_start[offset : offset + len(minimizers)], bounds
            )
            runs.append(
                (self._as_anchors(minimizers[starts]), offset + starts, offset + ends)
            )
        anchors, starts, ends = map(np.concatenate, zip(*runs))
        run_indices, snippet_indices = expand_group_indices(
            (ends - starts - 1) // _SNIPPET_WINDOWS + 1
        )
        starts = starts[run_indices] + snippet_indices * _SNIPPET_WINDOWS
        window_counts = np.minimum(ends[run_indices] - starts, _SNIPPET_WINDOWS)
        return anchors[run_indices], starts, window_counts + self.min_length - 1

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum n-gram hash, where n is about half the window length."""
        ngram_size = 8 * max(1, self.min_length // 16)
        num_ngrams = len(data) - ngram_size + 1
        chunk_hashes = mix64(sliding_uint64(data).copy())
        hashes = chunk_hashes[:num_ngrams] * GOLDEN_GAMMA
        for start in range(8, ngram_size, 8):
            hashes += chunk_hashes[start : start + num_ngrams]
            hashes *= GOLDEN_GAMMA
        covered = 1
        ngrams_per_window = self.min_length - ngram_size + 1
        while covered < ngrams_per_window:
            shift = min(covered, ngrams_per_window - covered)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            covered = covered + shift
        return hashes

    def _single_windows(
        self, block: _TextBlock, snippets: pa.Table
    ) -> Iterator[pa.Table]:
        """Yield one snippet per window, rekeyed by its full hash to spread out hot anchors."""
        starts = snippets["start"].to_numpy().astype(np.int64)
        window_counts = snippets["size"].to_numpy() - self.min_length + 1
        for batch in batch_slices(window_counts, 2 * _BATCH_SIZE):
            row_indices, window_offsets = expand_group_indices(window_counts[batch])
            window_starts = starts[batch][row_indices] + window_offsets
            anchors = self._as_anchors(
                hash_spans(block.data, window_starts, window_starts + self.min_length)
            )
            yield block.snippets(
                anchors, window_starts, np.full(len(window_starts), self.min_length)
            )

    def _window_starts(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a full window fits within the same string."""
        sizes = np.diff(offsets)
        tail_sizes = np.minimum(sizes, self.min_length - 1)
        run_lengths = np.column_stack([sizes - tail_sizes, tail_sizes]).ravel()
        return np.repeat(np.tile([True, False], len(sizes)), run_lengths)

    def _as_anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to a shard ID plus a 32-bit fingerprint. Collisions only add sorting work."""
        return (mix64(hashes) % np.uint64(self.shards << 32)).view(np.int64)


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group, indexed by zero-based group ID."""
    min_values = np.full(group_ids.max(initial=-1) + 1, _MAX_DOC_ID)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _compress(lists: pa.ListArray) -> pa.Array:
    """Compress each list into one Zstandard frame, half the size of shuffle compression alone."""
    data, offsets = get_string_buffers(lists.values)
    codec = pa.Codec("zstd")
    bounds = offsets[lists.offsets.to_numpy()]
    frames = (
        codec.compress(data[start:end], asbytes=True) for start, end in pairwise(bounds)
    )
    return pa.array(frames, pa.binary())


def _decompress(frames: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Decompress Zstandard frames into byte strings of the given sizes."""
    data = pa.input_stream(
        pa.py_buffer(get_string_buffers(frames)[0]), compression="zstd"
    ).read()
    buffers = [None, pa.py_buffer(counts_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _pack_by_target(targets: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return one row per target, collecting each column's values into a list."""
    order = np.argsort(targets, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(targets[order]))
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: list_array(offsets, values.take(order))
        for name, values in columns.items()
    }
    return pa.table(
        {"target": targets[order[group_starts]].astype(np.int32), **list_columns}
    )


def _unpack(packed: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Flatten list columns, repeating scalar columns to match the last column's list lengths."""
    counts = pc.list_value_length(packed[column_names[-1]]).to_numpy()
    return [
        (
            pc.list_flatten(column).to_numpy()
            if pa.types.is_list(column.type)
            else np.repeat(column.to_numpy(), counts)
        )
        for column in packed.select(column_names).columns
    ]
