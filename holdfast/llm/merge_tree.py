"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree holds ``rank * width + i`` for the pair that starts at symbol ``i``, and
each internal node holds its subtree's minimum, so the root is the leftmost lowest-ranked pair.
A merge updates three leaves, and each update propagates to the root.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from holdfast.llm.arrays import expand_group_indices, counts_to_offsets

REMOVED = -1

# Words shorter than this are merged in vectorized batches. Longer ones are too rare to fill one.
_MAX_BATCHED_LENGTH = 512
_BATCH_LEAVES = 2**16


class MergeRules:
    """A vocabulary's BPE merge rules: ``{(left id, right id): merged id}``, in rank order."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        self.rank_of = {pair: rank for rank, pair in enumerate(merges)}
        self.pairs = pd.Index(
            [(left << 32) | right for left, right in merges], dtype=np.int64
        )
        self.merged = np.array(list(merges.values()), np.int64)
        self.no_rank = len(merges)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``symbols[offsets[i]:offsets[i + 1]]`` and return tokens and offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for word in np.flatnonzero(lengths >= _MAX_BATCHED_LENGTH):
            span = slice(offsets[word], offsets[word + 1])
            symbols[span] = self._merge_word(symbols[span].tolist())
        for height in range(2, _MAX_BATCHED_LENGTH.bit_length()):
            width = 2**height
            length_bucket = np.flatnonzero((lengths >= width // 2) & (lengths < width))
            for start in range(0, len(length_bucket), _BATCH_LEAVES // width):
                words = length_bucket[start : start + _BATCH_LEAVES // width]
                rows, positions = expand_group_indices(lengths[words])
                source_indices = offsets[words][rows] + positions
                slots = rows * width + positions
                batch = np.full(len(words) * width, REMOVED)
                batch[slots] = symbols[source_indices]
                symbols[source_indices] = self._merge_batch(batch, height)[slots]
        is_token = symbols != REMOVED
        return symbols[is_token], counts_to_offsets(is_token)[offsets]

    def _merge_batch(self, symbols: np.ndarray, height: int) -> np.ndarray:
        """Merge words padded to ``2**height`` slots each. The last slot is always ``REMOVED``."""
        slots = np.arange(len(symbols))
        position_mask = 2**height - 1
        next_slot = np.roll(slots, -1)
        prev_slot = np.roll(slots, 1)

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            ranks = self.pairs.get_indexer(
                (symbols[indices] << 32) | symbols[next_slot[indices]]
            )
            return (np.where(ranks < 0, self.no_rank, ranks) << height) | (
                indices & position_mask
            )

        levels = [compute_leaves(slots)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        unmergeable = self.no_rank << height

        while len(words := np.flatnonzero(roots < unmergeable)):
            left = (words << height) | (roots[words] & position_mask)
            right = next_slot[left]
            symbols[left], symbols[right] = self.merged[roots[words] >> height], REMOVED
            next_slot[left] = next_slot[right]
            prev_slot[next_slot[left]] = left
            nodes = np.concatenate([prev_slot[left], left])
            levels[0][nodes], levels[0][right] = compute_leaves(nodes), unmergeable
            nodes = np.concatenate([nodes, right])
            for child_level, parent_level in zip(levels, levels[1:]):
                min_values = np.minimum(
                    child_level.take(nodes), child_level.take(nodes ^ 1)
                )
                nodes >>= 1
                parent_level[nodes] = min_values
        return symbols

    def _merge_word(self, word: list[int]) -> list[int]:
        """Merge one word as in ``_merge_batch``, with a ``REMOVED`` sentinel at each end."""
        symbols = [REMOVED, *word, REMOVED]
        width = len(symbols)
        next_slot = [*range(1, width), 0]
        prev_slot = list(range(-1, width - 1))

        def compute_leaf(slot: int) -> int:
            pair = symbols[slot], symbols[next_slot[slot]]
            return self.rank_of.get(pair, self.no_rank) * width + slot

        tree = [0] * width + [compute_leaf(slot) for slot in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < self.no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_slot[left]
            symbols[left], symbols[right] = int(self.merged[rank]), REMOVED
            next_slot[left] = next_slot[right]
            prev_slot[next_slot[left]] = left
            for slot in (prev_slot[left], left, right):
                node, min_value = width + slot, compute_leaf(slot)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node // 2, min(min_value, tree[node ^ 1])
        return symbols[1:-1]
