"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order for a non-negative integer array."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.zeros(length + 3, np.int64)
    text[:length] = symbols
    text[:length] += 1

    # Sort the triples at positions 1 and 2 (mod 3), recursing on their ranks to break ties.
    nonsample = np.arange(0, length, 3)
    sample = np.concatenate([nonsample + 1, np.arange(2, length, 3)])
    triples = _sort_keys(text[:-2], text[1:-1], text[2:]).take(sample)
    order = _argsort_keys(triples)
    is_new_triple = run_start_mask(triples.take(order))
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new_triple) - 1
        order = build_suffix_array(triple_ranks)
    # If the sample includes the position just past the end, drop its empty suffix, which sorts first.
    order = order[int(length % 3 == 1) :]
    sample = sample.take(order)
    is_mod1 = order < len(nonsample)
    ranks = np.zeros(length + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge in the non-sample suffixes. When comparing one with a mod-1 suffix, both reach ranked
    # sample positions after one symbol; with a mod-2 suffix, after two.
    mod1_keys = _sort_keys(text[:-1], ranks[1:])
    mod2_keys = _sort_keys(text[:-2], mod1_keys[1:])
    nonsample = 3 * _argsort_keys(mod1_keys[:length:3])
    merge_positions = np.arange(len(nonsample))
    for keys, mask in ((mod1_keys, is_mod1), (mod2_keys, ~is_mod1)):
        merge_positions += np.searchsorted(
            keys.take(sample.compress(mask)), keys.take(nonsample)
        )
    merged = np.full(length, -1)
    merged[merge_positions] = nonsample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def group_suffixes_by_prefix(
    data: np.ndarray, mask: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected positions in suffix order, and flags marking each prefix group's start.

    ``mask`` has one flag per byte and must be false where fewer than ``prefix_length`` bytes remain.
    """
    order = build_suffix_array(data)
    order = order.compress(mask.take(order))
    prefixes = sliding_window_view(data, prefix_length)[order]
    return order, run_start_mask(prefixes.view(f"S{prefix_length}").ravel())


def _sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode each row as a single integer key that preserves lexicographic order."""
    keys = columns[0]
    for column in columns[1:]:
        if (int(keys.max()) + 1) * (int(column.max()) + 1) >= 2**63:
            keys, column = (
                np.unique(values, return_inverse=True)[1] for values in (keys, column)
            )
        keys = keys * (column.max() + 1)
        keys += column
    return keys


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``.

    Sorting keys with their indices packed into the low bits is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)
