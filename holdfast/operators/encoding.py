"""Encode customers as feature vectors: category codes followed by quantile bin codes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, when

from holdfast.functions.sql_text import bin_code, has_value, quoted
from holdfast.operators.categories import CategoryCodes
from holdfast.operators.cleaning import cast_columns
from holdfast.operators.quantiles import approximate_splits, exact_splits
from holdfast.operators.reshape import replace_columns
from holdfast.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES, FEATURES
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_table

OK = "ok"
INCOMPLETE = "incomplete"
UNSEEN_CATEGORY = "unseen_category"
UNSEEN_CODE = -1.0

_SAVED_FEATURES_SCHEMA = "position int, name string, size bigint, categories array<string>, splits array<double>"


def assemble_features(
    df: DataFrame, columns: Sequence[str], output: str = FEATURES
) -> DataFrame:
    """Pack numeric columns, in the given order, into one ``array<double>`` column."""
    return df.withColumn(
        output, expr(f"CAST(array({quoted(*columns)}) AS array<double>)")
    )


def quantile_bins(df: DataFrame, splits: dict[str, list[float]]) -> DataFrame:
    """Replace each column in ``splits`` with its bin code, placed after the other columns.

    Each split is the inclusive lower bound of its bin.
    """
    return replace_columns(
        df, {name: expr(bin_code(name, splits[name])) for name in splits}
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted category codes and quantile splits. Encoding never modifies the fitted state."""

    codes: CategoryCodes
    splits: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        continuous: Sequence[str] = CONTINUOUS_FEATURES,
        num_bins: int = 4,
        relative_error: float = 0.0,
    ) -> "FeatureEncoder":
        """Fit on a materialized DataFrame. Splits are exact when ``relative_error`` is zero."""

        def fit_splits() -> dict[str, list[float]]:
            if relative_error:
                return approximate_splits(df, continuous, num_bins, relative_error)
            return exact_splits(df, continuous, num_bins)

        codes, splits = run_concurrently(
            df.sparkSession, lambda: CategoryCodes.fit(df, categorical), fit_splits
        )
        return cls(codes, splits)

    @property
    def feature_names(self) -> list[str]:
        """The source column names, in feature vector order."""
        return [*self.codes.sizes, *self.splits]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their codes and add the feature vector.

        No rows are dropped: a missing or unseen value gets its column's next unused code.
        """
        bin_counts = {
            name: len(set(splits)) + 1 for name, splits in self.splits.items()
        }
        filled = {
            name: expr(f"coalesce({quoted(name)}, {fallback_code}D)")
            for name, fallback_code in (self.codes.sizes | bin_counts).items()
        }
        return assemble_features(
            self._known_codes(df).withColumns(filled), self.feature_names
        )

    def encode_stored(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the vector from :meth:`encode`, materialized for repeated scans.

        The codes are stored as separate columns, which Parquet writes twice as fast as an array.
        """
        codes = materialize(self.encode(df).select(*keep_cols, *self.feature_names))
        return assemble_features(codes, self.feature_names).select(*keep_cols, FEATURES)

    def encode_checked(self, df: DataFrame) -> DataFrame:
        """Validate the raw feature columns and replace them with an ``outcome`` and a vector.

        The vector is null unless the outcome is ``OK``.
        """
        parsed = cast_columns(df, dict.fromkeys(self.splits, "double"))
        dtypes = dict(parsed.dtypes)
        complete = " AND ".join(
            has_value(name, dtypes[name]) for name in self.feature_names
        )
        known = (
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in self.codes.sizes)
            or "true"
        )
        outcome = (
            when(~col("_complete"), INCOMPLETE)
            .when(expr(known), OK)
            .otherwise(UNSEEN_CATEGORY)
        )
        encoded = self._known_codes(parsed.withColumn("_complete", expr(complete)))
        return (
            assemble_features(
                encoded.withColumn("outcome", outcome), self.feature_names
            )
            .withColumn(FEATURES, when(col("outcome") == OK, col(FEATURES)))
            .drop("_complete", *self.feature_names)
        )

    def encode_observed(self, df: DataFrame) -> DataFrame:
        """Replace each raw feature with its code: null if missing, ``UNSEEN_CODE`` if unseen."""
        names = list(self.codes.sizes)
        fallbacks = array(*(when(col(name).isNotNull(), UNSEEN_CODE) for name in names))
        parsed = cast_columns(df, dict.fromkeys(self.splits, "double"))
        encoded = self._known_codes(parsed.withColumn("_fallbacks", fallbacks))
        codes = {
            name: coalesce(name, col("_fallbacks")[i]) for i, name in enumerate(names)
        }
        return encoded.withColumns(codes).drop("_fallbacks")

    def _known_codes(self, df: DataFrame) -> DataFrame:
        return quantile_bins(self.codes.encode(df), self.splits)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder as Parquet tables in a new directory."""
        sizes = self.codes.sizes
        narrow = self.codes.narrow
        rows = [
            (position, name, sizes.get(name), narrow.get(name), self.splits.get(name))
            for position, name in enumerate(self.feature_names)
        ]
        if self.codes.wide is not None:
            self.codes.wide.write.parquet(f"{path}/wide_categories")
        create_small_table(spark, rows, _SAVED_FEATURES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by :meth:`save`."""
        features = sorted(
            spark.read.schema(_SAVED_FEATURES_SCHEMA)
            .parquet(f"{path}/features")
            .collect()
        )
        sizes = {row.name: row.size for row in features if row.size is not None}
        narrow = {
            row.name: row.categories for row in features if row.categories is not None
        }
        splits = {row.name: row.splits for row in features if row.splits is not None}
        wide = (
            spark.read.parquet(f"{path}/wide_categories")
            if len(narrow) < len(sizes)
            else None
        )
        return cls(CategoryCodes(sizes, narrow, wide), splits)
