"""Text quality metrics and filtering using fixed thresholds and rules learned from labels."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from holdfast.llm.arrays import (
    expand_group_indices,
    hash_spans,
    counts_to_offsets,
    get_string_buffers,
    find_true_runs,
)
from holdfast.llm.decision_list import DecisionList
from holdfast.llm.examples import sample_labelled_documents
from holdfast.llm.text import NOT_SPACE, Terms, byte_lookup_table, map_texts, shingles

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

_SYMBOLS = byte_lookup_table("#*$%&|<>")
_CAPITALS = byte_lookup_table(string.ascii_uppercase)
_DIGITS = byte_lookup_table(string.digits)
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that every text must meet, regardless of the learned rules."""

    min_words: int = 50
    max_repeated_percent: int = 50

    def broken_by(self, counts: Column | DataFrame) -> Column:
        """Return whether the counts indicate a text that is too short or too repetitive."""
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeated_percent * n_words
        )


def text_counts(text: Column | str) -> Column:
    """Compute a struct of ``COUNT_COLUMNS`` over the full text; all are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    Blank lines are ignored; ``n_dup_lines`` counts lines identical to an earlier one.
    ``n_repeat_words`` counts words covered by a word trigram that occurs at least twice.
    Symbols are ``#*$%&|<>``.
    """
    return map_texts(
        _compute_counts_batch, text, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    thresholds: QualityThresholds = QualityThresholds(),
    max_examples: int = 20_000,
) -> DecisionList:
    """Learn rules that identify documents labelled 0, using up to ``max_examples`` in total.

    Metrics are computed on the executors. Texts that fail ``thresholds`` are excluded because they
    are rejected regardless of the rules. The list is empty unless both classes are present.
    """
    sample = sample_labelled_documents(documents, labels, label, max_examples)
    counts_df = sample.select("draw", "label", text_counts("text").alias("counts"))
    features = _rule_features(col("counts"))
    base_failed = thresholds.broken_by(col("counts"))
    features_df = counts_df.withColumns(features | {"failed": base_failed}).drop(
        "counts"
    )
    examples = (
        features_df.dropDuplicates(["draw"]).toArrow().sort_by("draw").to_pandas()
    )
    examples = examples[~examples["failed"]]
    return DecisionList.learn(examples[list(features)], examples["label"] == 0)


def evaluate_quality(
    documents: DataFrame,
    rules: DecisionList,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, the first matching rejection ``rule``, and ``kept``.

    ``base_failed`` flags texts that fail ``thresholds``, including null and empty ones. ``kept`` is
    true if a text meets the thresholds and matches no rule. Rows are evaluated independently.
    """
    counts = text_counts("text")
    counts_df = documents.withColumns({name: counts[name] for name in COUNT_COLUMNS})
    return counts_df.withColumns(_quality_result_columns(counts_df, rules, thresholds))


def filter_by_quality(
    documents: DataFrame,
    rules: DecisionList,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving the input schema."""
    return documents.where(
        _quality_result_columns(text_counts("text"), rules, thresholds)["kept"]
    )


def _quality_result_columns(
    counts: Column | DataFrame, rules: DecisionList, thresholds: QualityThresholds
) -> dict[str, Column]:
    base_failed = thresholds.broken_by(counts)
    rule = rules.first_match(_rule_features(counts))
    return {
        "base_failed": base_failed,
        "rule": rule,
        "kept": ~base_failed & rule.isNull(),
    }


def _rule_features(counts: Column | DataFrame) -> dict[str, Column]:
    """Build the feature columns available to the rules."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts["n_words"].cast("double"),
    }


def _compute_counts_batch(texts: pa.Array) -> pa.Array:
    data, offsets = get_string_buffers(texts)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    def count_matching_bytes(lookup_table: np.ndarray) -> np.ndarray:
        return count_per_text(np.flatnonzero(lookup_table.take(data)))

    starts, ends = find_true_runs(NOT_SPACE.take(data), offsets)
    words = Terms(hash_spans(data, starts, ends), count_per_text(starts))
    word_bytes = np.diff(
        counts_to_offsets(ends - starts)[counts_to_offsets(words.counts)]
    )
    continuation_bytes = count_per_text(np.flatnonzero(data & 0xC0 == 0x80))

    line_starts, line_ends = find_true_runs(data != ord("\n"), offsets)
    has_words = np.searchsorted(starts, line_starts) < np.searchsorted(
        starts, line_ends
    )
    line_starts = line_starts[has_words]
    line_ends = line_ends[has_words]
    lines = Terms(hash_spans(data, line_starts, line_ends), count_per_text(line_starts))

    ngrams = shingles(words, _WINDOW_WORDS)
    row_indices, ngram_offsets = expand_group_indices(ngrams.counts)
    repeat_starts = (counts_to_offsets(words.counts)[row_indices] + ngram_offsets)[
        ngrams.keys().duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_WINDOW_WORDS)] = True

    columns = {
        "n_words": words.counts,
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": count_matching_bytes(_SYMBOLS),
        "n_dup_lines": count_per_text(
            line_starts[lines.keys().duplicated(keep="first")]
        ),
        "n_repeat_words": count_per_text(starts[is_repeated]),
        "n_lines": lines.counts,
        "n_capitals": count_matching_bytes(_CAPITALS),
        "n_digits": count_matching_bytes(_DIGITS),
    }
    return pa.StructArray.from_arrays(
        [columns[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )
