"""URL filtering with explicit allow/block rules and a gradient-boosted tree fallback."""

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.sql_text import quoted
from holdfast.sources.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_FOLDS = 5
# Pseudo-count for smoothing each suffix's block rate toward the global rate.
_PRIOR_EXAMPLES = 10
_TRAINING_TASKS = 4


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing only ASCII."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def lexical_features(url: Column) -> dict[str, Column]:
    """Return numeric lexical features keyed by name. The URL must not be null."""
    host, path = extract_host(url), extract_path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "[%@]"),
        "parameters": count_matches(query, "[^&]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits; 0 for an empty string."""

    def compute_entropy(value: Column) -> Column:
        def add_entropy_term(acc: Column, char: Column) -> Column:
            probability = 1 - try_divide(length(replace(value, char)), length(value))
            return acc - zeroifnull(probability * log2(probability))

        return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)

    # Bind the text to a lambda variable so it is evaluated once instead of per character.
    return transform(array(text), compute_entropy)[0]


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees over :func:`lexical_features` and target-encoded URL suffixes."""

    block_rate: float
    suffix_rates: DataFrame
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label: str = "blocked",
        max_examples: int = 50_000,
        iterations: int = 12,
        max_depth: int = 3,
    ) -> "UrlClassifier":
        """Train on at most ``max_examples`` distinct ``url`` values, sampled by hash.

        Rows with a null url or label are ignored, and a URL with both labels counts as blocked.
        With a single class, every URL gets that class; with no rows, every URL is allowed.
        """
        valid_df = labelled_df.select(
            "url", col(label).cast("double").alias("label")
        ).dropna()
        deduped_df = valid_df.groupBy("url").agg(F.max("label").alias("label"))
        sample_df = materialize(
            deduped_df.orderBy(xxhash64("url"), "url").limit(max_examples)
        )
        block_rate = sample_df.agg(avg("label")).first()[0] or 0.0
        untrained = cls(
            block_rate, _out_of_fold_suffix_rates(sample_df, block_rate), None
        )
        if block_rate in (0, 1):
            return untrained
        train_df = untrained._with_features(
            sample_df.repartition(_TRAINING_TASKS, "url")
        )
        train_df = materialize(train_df).coalesce(1).sortWithinPartitions("url")
        estimator = GBTClassifier(
            maxIter=iterations, maxDepth=max_depth, stepSize=0.3, seed=42
        )
        return cls(block_rate, untrained.suffix_rates, estimator.fit(train_df))

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_score``, the block probability of ``url``. Null URLs are treated as empty."""
        if self.trees is None:
            return pages.withColumn("block_score", lit(self.block_rate))
        url = coalesce("url", lit("")).alias("url")
        nested_df = pages.select(struct("*").alias("page"), url)
        scored_df = self.trees.transform(self._with_features(nested_df))
        passthrough_cols = [
            f"page.{quoted(name)}" for name in pages.drop("block_score").columns
        ]
        return scored_df.select(
            *passthrough_cols, vector_to_array("probability")[1].alias("block_score")
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        url = col("url")
        input_cols = df.columns
        rate_cols = []
        df = df.withColumn("fold", _assign_fold(url))
        for name, suffix in _suffix_hashes(url).items():
            # Small enough to broadcast: at most one row per fold per training example.
            lookup_df = self.suffix_rates.filter(col("kind") == name).drop("kind")
            lookup_df = broadcast(lookup_df.toDF("fold", name, f"{name}_rate"))
            df = df.withColumn(name, suffix).join(lookup_df, ["fold", name], "left")
            rate_cols.append(coalesce(f"{name}_rate", lit(self.block_rate)))
        features = array(*lexical_features(url).values(), *rate_cols).cast(
            "array<double>"
        )
        return df.select(*input_cols, array_to_vector(features).alias("features"))


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], classifier: UrlClassifier
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``block_score`` and ``verdict`` columns.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule matches its host and all
    subdomains by path prefix. The longest matching rule applies, with ties going to the first.
    If none matches, ``rule`` is null and URLs scoring 0.5 or more are blocked. A URL that is null
    or lacks ``://`` has an empty host and path. Rows are classified independently. Rules compile
    to a single expression, which scales to hundreds of rules but not to a blocklist of millions.
    """
    if invalid_actions := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_actions)}")
    host, path = col("host"), col("path")
    rule = verdict = when(lit(False), lit(""))
    for pattern in sorted(rules, key=len, reverse=True):
        domain, slash, path_prefix = pattern.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        rule = rule.when(is_match, pattern)
        verdict = verdict.when(is_match, rules[pattern])
    verdict = verdict.when(col("block_score") >= 0.5, "block").otherwise("allow")
    url_parts = {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    scored_df = classifier.score(pages).withColumns(url_parts)
    return scored_df.withColumns({"rule": rule, "verdict": verdict})


def _suffix_hashes(url: Column) -> dict[str, Column]:
    """Hash the top-level domain, the last two host labels and the file extension."""
    return {
        "top_level": xxhash64(substring_index(extract_host(url), ".", -1)),
        "domain": xxhash64(substring_index(extract_host(url), ".", -2)),
        "extension": xxhash64(regexp_extract(extract_path(url), r"\.(\w{1,8})$", 1)),
    }


def _assign_fold(url: Column) -> Column:
    return pmod(F.hash(url), lit(_FOLDS))


def _out_of_fold_suffix_rates(sample_df: DataFrame, block_rate: float) -> DataFrame:
    """Compute each fold's suffix block rates from the other folds to avoid target leakage."""
    url = col("url")
    suffixes = _suffix_hashes(url)
    other_folds = explode(
        array_remove(sequence(lit(0), lit(_FOLDS - 1)), _assign_fold(url))
    )
    exploded_df = sample_df.withColumns(suffixes).withColumn("fold", other_folds)
    exploded_df = exploded_df.unpivot(
        ["fold", "label"], list(suffixes), "kind", "suffix"
    )
    smoothed_rate = (F.sum("label") + _PRIOR_EXAMPLES * block_rate) / (
        count("*") + _PRIOR_EXAMPLES
    )
    return materialize(
        exploded_df.groupBy("kind", "fold", "suffix").agg(smoothed_rate.alias("rate"))
    )
