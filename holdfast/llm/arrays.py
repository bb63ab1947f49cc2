"""NumPy and Arrow helpers for processing a batch of rows within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position in the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values, split at ``boundaries``."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[:-1] & mask[1:]
    continues[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an Arrow string array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``. Spans must be non-empty."""
    counts = (ends - starts + 7) // 8
    span_indices, chunk_indices = expand_group_indices(counts)
    positions = starts[span_indices] + 8 * chunk_indices
    sizes = np.minimum(ends[span_indices] - positions, 8)
    chunks = sliding_uint64(data)[positions] & _LOW_BYTE_MASKS[sizes]
    salts = (8 * chunk_indices + sizes).view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(chunks + salts), counts_to_offsets(counts)[:-1])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into batches that exceed ``limit`` by less than the size of their last item."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
