"""Span tagging with a conditional random field (CRF) over word-shape features."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from holdfast.llm.arrays import (
    run_start_mask,
    hash_spans,
    counts_to_offsets,
    find_true_runs,
)
from holdfast.llm.crf import ChainModel, FeatureGroup

# Number of context tokens on each side that contribute to a token's features.
_CONTEXT_RADIUS = 2
_WINDOW_SIZE = 2 * _CONTEXT_RADIUS + 1
# Shapes and words seen fewer times than this in training are treated as out of vocabulary.
_MIN_FEATURE_COUNT = 8
_LONG_WORD = 16
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 11, 12, 14, 16, 19, 20, 31], np.arange(33)
)


def _char_shape(character: str) -> str:
    category = unicodedata.category(character)
    if character == "\n":
        return character
    if character.isspace() or character in "\"'" or category in ("Pi", "Pf", "Cc"):
        return " "
    if category[0] in "LMN":
        return "9" if category[0] == "N" else "X" if category in ("Lu", "Lt") else "x"
    return character if character.isascii() else "~"


_SHAPES = np.frombuffer(
    "".join(_char_shape(chr(code)) for code in range(2**16)).encode(), np.uint8
)
# Bit flags for the character classes allowed in a word; the lowest three are alphanumeric.
_KIND_BITS = np.zeros(256, np.uint8)
_KIND_BITS[list(b"xX9.-@_+/")] = [1, 2, 4, 8, 16, 32, 64, 128, 128]


class Span(NamedTuple):
    """A labelled text span with code point offsets; the end is exclusive."""

    kind: str
    start: int
    end: int


class _Tokens:
    """Word and punctuation tokens for a batch of texts, with four hashed attributes each.

    The attributes are the collapsed word shape (``Xx``, ``9-9``), the character classes combined
    with the length bucket, the case and digit mix of long words, and the word itself. Consecutive
    repeats of a word map to a sentinel value. A newline is a token that starts a new sequence.
    """

    def __init__(self, texts: Sequence[str]):
        padding = "\n" * _CONTEXT_RADIUS
        code_points = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.origins = (
            counts_to_offsets([len(text) + _CONTEXT_RADIUS for text in texts])
            + _CONTEXT_RADIUS
        )
        shapes = _SHAPES.take(code_points, mode="clip")
        char_flags = _KIND_BITS.take(shapes)
        in_word = char_flags & 7 > 0
        in_word[1:-1] |= (char_flags[1:-1] > 0) & in_word[:-2] & in_word[2:]
        delimiters = np.flatnonzero(~in_word & (shapes != ord(" ")))
        self.starts, self.ends = find_true_runs(
            shapes != ord(" "), np.concatenate([delimiters, delimiters + 1])
        )
        self.is_line_end = shapes[self.starts] == ord("\n")
        self.line_lengths = np.diff(
            np.flatnonzero(self.is_line_end), append=len(self.starts)
        )

        is_run_start = run_start_mask(shapes)
        is_run_start[self.starts] = True
        run_ids = np.cumsum(is_run_start, dtype=np.int32)
        first_runs, last_runs = (
            run_ids[idx].astype(np.int64) for idx in (self.starts, self.ends - 1)
        )
        length_buckets = _LENGTH_CLASSES.take(self.ends - self.starts, mode="clip")
        token_flags = np.bitwise_or.reduceat(char_flags, self.starts)
        case_folded = code_points.astype(np.uint8) | (in_word.view(np.uint8) << 5)
        word_hashes = hash_spans(case_folded, self.starts, self.ends)
        self.attributes = [
            hash_spans(shapes[is_run_start], first_runs - 1, last_runs),
            (length_buckets << 8) | token_flags,
            np.where(self.ends - self.starts < _LONG_WORD, 0, token_flags & 7),
            word_hashes * run_start_mask(word_hashes),
        ]


@dataclass(frozen=True)
class ShapeTagger:
    """BIO tagger: state 0 is outside any span; state ``i + 1`` is ``tags[i]``, a (kind, is_begin) pair."""

    tags: tuple[tuple[str, bool], ...]
    vocabularies: tuple[pd.Index, ...]
    model: ChainModel

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> "ShapeTagger":
        """Train on texts and their labelled spans. With no training spans, the model tags nothing."""
        tokens = _Tokens(texts)
        states = np.zeros(len(tokens.starts), int)
        tag_to_state = {}
        for offset, text_spans in zip(tokens.origins, spans):
            for kind, start, end in text_spans:
                token_start, token_end = np.searchsorted(
                    tokens.starts, [offset + start, offset + end]
                )
                for i in range(token_end - token_start):
                    states[token_start + i] = tag_to_state.setdefault(
                        (kind, i == 0), len(tag_to_state) + 1
                    )

        value_counts = (
            np.unique(values, return_counts=True) for values in tokens.attributes
        )
        vocabularies = tuple(
            pd.Index(values[counts >= _MIN_FEATURE_COUNT])
            for values, counts in value_counts
        )
        features, num_features = _extract_features(tokens, vocabularies)
        model = ChainModel.fit(
            features, states, tokens.line_lengths, (num_features, len(tag_to_state) + 1)
        )
        return cls(tuple(tag_to_state), vocabularies, model)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's predicted spans in order, decoding all lines in a single batch."""
        tokens = _Tokens(texts)
        scores = self.model.scores(_extract_features(tokens, self.vocabularies)[0])
        scores[tokens.is_line_end, 1:] = -np.inf
        states = self.model.viterbi(scores, tokens.line_lengths)

        is_begin_state = np.array([False, *(is_begin for _, is_begin in self.tags)])
        token_starts, token_ends = find_true_runs(
            states > 0, np.flatnonzero(is_begin_state[states])
        )
        rows = np.searchsorted(tokens.origins, tokens.starts[token_starts], "right") - 1
        starts = tokens.starts[token_starts] - tokens.origins[rows]
        ends = tokens.ends[token_ends - 1] - tokens.origins[rows]
        predictions = np.column_stack([rows, states[token_starts], starts, ends])
        spans = [[] for _ in texts]
        for row, state, start, end in predictions.tolist():
            spans[row].append(Span(self.tags[state - 1][0], start, end))
        return spans


def _extract_features(
    tokens: _Tokens, vocabularies: Sequence[pd.Index]
) -> tuple[list[FeatureGroup], int]:
    """Return one feature group per context window position, and the total number of features."""
    *offsets, size = counts_to_offsets(
        [len(vocab) + 1 for vocab in vocabularies]
    ).tolist()
    attributes = zip(offsets, vocabularies, tokens.attributes)
    feature_ids = [
        offset + 1 + vocab.get_indexer(values) for offset, vocab, values in attributes
    ]
    dims = [size] * len(feature_ids)
    row_indices, unique_keys = pd.factorize(np.ravel_multi_index(feature_ids, dims))
    rows = np.column_stack(np.unravel_index(unique_keys, dims))
    padded = np.pad(row_indices, _CONTEXT_RADIUS)
    views = (padded[shift : shift + len(row_indices)] for shift in range(_WINDOW_SIZE))
    return [
        FeatureGroup(rows + i * size, view) for i, view in enumerate(views)
    ], _WINDOW_SIZE * size
