"""Vectorized text processing on Arrow batches: UDF wrapping, tokenization and shingling."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from holdfast.llm.arrays import (
    GOLDEN_GAMMA,
    expand_group_indices,
    hash_spans,
    mix64,
    counts_to_offsets,
    get_string_buffers,
    find_true_runs,
    batch_slices,
)

SLICE_BYTES = 2**19


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NOT_SPACE = ~byte_lookup_table(" \t\n\v\f\r")
_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_WIDE_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF, in slices of about ``slice_bytes``.

    Texts are never split across slices, so memory use depends on the longest text, not batch size.
    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Add a per-row overhead, since even empty strings need memory to process.
            sizes = pc.binary_length(texts).to_numpy() + 64
            yield from (
                function(texts[batch_slice])
                for batch_slice in batch_slices(sizes, slice_bytes)
            )

    return apply_to_slices(make_valid_utf8(coalesce(text, lit(""))))


class Terms(NamedTuple):
    """Ordered word or shingle hashes for a batch of texts, with the term count per text.

    Terms are identified by their 64-bit hashes throughout the package.
    """

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The batch row index of each term."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def keys(self) -> pd.Index:
        """Return a composite (row, term) key for each term."""
        return pd.Index(term_keys(self.rows, self.hashes))


def term_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each row index and term hash into a single integer key."""
    return hashes + rows.view(np.uint64) * GOLDEN_GAMMA


class Words(NamedTuple):
    """Byte offsets of the words in a batch, with the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def between(cls, texts: pa.Array, is_word_byte: np.ndarray) -> "Words":
        """Split texts into maximal runs of bytes flagged in the ``is_word_byte`` lookup table."""
        data, offsets = get_string_buffers(texts)
        starts, ends = find_true_runs(is_word_byte.take(data), offsets)
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def terms(self) -> Terms:
        """Return the words as hashed terms."""
        return Terms(hash_spans(self.data, self.starts, self.ends), self.counts)


def tokenize_whitespace(texts: pa.Array) -> Terms:
    """Lowercase texts and split them on ASCII whitespace, keeping punctuation."""
    return Words.between(pc.utf8_lower(texts), NOT_SPACE).terms()


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Lowercase texts and split them into runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
    return Words.between(pc.utf8_lower(normalized), _ALPHANUMERIC)


def shingles(words: Terms, width: int, pad: bool = False) -> Terms:
    """Return hashed ``width``-word shingles. With ``pad``, a shorter non-empty text yields one."""
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, int(pad)))
    # Zero-pad each text so that shingles never cross text boundaries.
    starts = counts_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.hashes)) + width * words.rows] = words.hashes
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift - width]
    rows, positions = expand_group_indices(counts)
    return Terms(mix64(window_hashes[starts[rows] + positions]), counts)
