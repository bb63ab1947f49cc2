"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode

from holdfast.llm.arrays import GOLDEN_GAMMA, hash_spans, list_array, mix64
from holdfast.llm.examples import sample_labelled_documents
from holdfast.llm.ftrl import Ftrl, logistic
from holdfast.llm.text import map_texts, tokenize_alphanumeric, term_keys
from holdfast.sources.scratch import materialize

# Word pair distances: 1 for bigrams, 2 for skip-grams that skip one word.
_DISTANCES = (1, 2)
# Prefix lengths in bytes, used as approximate stems so that inflected forms share features.
_STEM_BYTES = (4, 5, 6)

# Feature selection thresholds: a feature must reach both the minimum log odds ratio
# (toxic vs. non-toxic) and the minimum likelihood-ratio test statistic.
_MIN_LOG_ODDS = 2.0
_MIN_EVIDENCE = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero ``weights`` keyed by feature hash, small enough to serialize with every task."""

    hashes: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return each document's toxicity probability. Null and empty texts use only the bias."""
        return map_texts(self._score_all, text, "double")

    def _score_all(self, texts: pa.Array) -> pa.Array:
        indices = _lookup_feature_indices(self.hashes, texts)
        rows = indices.value_parent_indices()
        weights = self.weights[indices.values.to_numpy()]
        return pa.array(
            logistic(self.bias + np.bincount(rows.to_numpy(), weights, len(texts)))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_features: int = 500_000,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on at most ``max_examples`` labelled documents, deduplicated by text.

    A few words can make a long text toxic, and its other features would dilute that signal. Spark
    therefore first computes per-class counts for the ``max_features`` most frequent features in
    toxic examples. Only those strongly associated with toxicity are used for training, scaled by
    the strength of the association. If either class is missing, all texts get the same score.
    """
    sample_df = sample_labelled_documents(documents, labels, label, max_examples)
    dedup_aggs = F.max("label").alias("label"), F.min("draw").alias("draw")
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    sample_df = materialize(
        sample_df.groupBy("text").agg(*dedup_aggs).repartition(num_partitions)
    )
    hashes, log_odds = _select_features(sample_df, max_features)

    features = map_texts(
        partial(_lookup_feature_indices, hashes), "text", "array<int>"
    ).alias("features")
    train_table = sample_df.select("draw", "label", features).toArrow().sort_by("draw")
    scales = log_odds**2 / 3
    weights, bias = optimizer.fit(
        train_table["features"].to_numpy(), train_table["label"].to_numpy(), scales
    )
    is_nonzero = weights != 0
    return ToxicityModel(hashes[is_nonzero], (weights * scales)[is_nonzero], bias)


def _select_features(
    sample_df: DataFrame, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes of the selected features and their smoothed log odds ratios."""
    feature = explode(map_texts(_distinct_feature_hashes, "text", "array<long>")).alias(
        "hash"
    )
    toxic_stats = (
        sample_df.where("label = 1")
        .select(feature)
        .groupBy("hash")
        .count()
        .where("count > 1")
    )
    toxic_stats = (
        toxic_stats.orderBy(desc("count"), "hash").limit(max_features).toArrow()
    )
    candidates = pd.Index(toxic_stats["hash"].to_numpy().view(np.uint64))

    feature = explode(
        map_texts(partial(_lookup_feature_indices, candidates), "text", "array<int>")
    )
    clean_stats = (
        sample_df.where("label = 0")
        .select(feature.alias("at"))
        .groupBy("at")
        .count()
        .toArrow()
    )
    toxic_counts = toxic_stats["count"].to_numpy()
    clean_counts = np.bincount(
        clean_stats["at"].to_numpy(), clean_stats["count"].to_numpy(), len(toxic_counts)
    )

    toxic_prior = sample_df.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    log_odds = np.log(
        (toxic_counts / toxic_prior + 1) / (clean_counts / (1 - toxic_prior) + 1)
    )
    g_statistic = sum(
        2
        * observed
        * np.log(np.maximum(observed, 1) / ((toxic_counts + clean_counts) * prior))
        for observed, prior in (
            (toxic_counts, toxic_prior),
            (clean_counts, 1 - toxic_prior),
        )
    )
    is_selected = (log_odds >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_EVIDENCE)
    return candidates[is_selected], log_odds[is_selected]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    words = tokenize_alphanumeric(texts)
    terms = words.terms()
    rows, hashes = terms.rows, terms.hashes
    features = [(rows, hashes)]
    for distance in _DISTANCES:
        same_row = rows[distance:] == rows[:-distance]
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + np.uint64(distance)
        )
        features.append((rows[distance:][same_row], pair_hashes[same_row]))
    for prefix_length in _STEM_BYTES:
        is_longer = words.ends - words.starts > prefix_length
        starts = words.starts[is_longer]
        features.append(
            (rows[is_longer], ~hash_spans(words.data, starts, starts + prefix_length))
        )
    return tuple(map(np.concatenate, zip(*features)))


def _distinct_feature_hashes(texts: pa.Array) -> pa.ListArray:
    rows, hashes = _extract_features(texts)
    return _distinct_by_row(rows, hashes, hashes.view(np.int64), len(texts))


def _lookup_feature_indices(known: pd.Index, texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct feature indices in ``known``, dropping unknown features."""
    rows, hashes = _extract_features(texts)
    indices = known.get_indexer(hashes).astype(np.int32)
    is_known = indices >= 0
    return _distinct_by_row(
        rows[is_known], hashes[is_known], indices[is_known], len(texts)
    )


def _distinct_by_row(
    rows: np.ndarray, hashes: np.ndarray, values: np.ndarray, texts: int
) -> pa.ListArray:
    unique_indices = np.flatnonzero(~pd.Index(term_keys(rows, hashes)).duplicated())
    unique_indices = unique_indices[np.argsort(rows[unique_indices], kind="stable")]
    return list_array(
        np.searchsorted(rows[unique_indices], np.arange(texts + 1)),
        values[unique_indices],
    )
