"""Join a large table to a lookup table of unknown size on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from holdfast.functions.predicates import all_of
from holdfast.functions.sql_text import quoted, balanced_sum

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 2**20

# Hot keys get enough salts for each salted key to hold at most 1 / SPREAD of all rows.
SPREAD = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Add the columns of ``lookup`` to ``facts`` with a null-safe left or inner join.

    Broadcast the lookup if it fits the broadcast limits, otherwise use :func:`salted_join`. The
    lookup is scanned more than once, so it should be materialized or cheap to recompute.
    """
    if fits_in_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, frequency)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Run a null-safe left or inner shuffle join, salting hot keys in proportion to frequency.

    Key frequencies are computed from ``facts`` unless ``frequency`` names a lookup column that
    already holds them. ``frequency`` is required if ``facts`` is a streaming DataFrame.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    frequency_source, weight = (
        (lookup, col(frequency)) if frequency else (facts, lit(1))
    )
    counts = frequency_source.groupBy(key_hash).agg(F.sum(weight).alias("rows"))
    share = col("rows") / counts.agg(F.sum("rows")).scalar()
    # Safe to collect: shares sum to 1, so there are fewer than SPREAD hot keys, at 16 bytes each.
    hot_df = counts.select("_key_hash", ceil(share * SPREAD).alias("_salts")).filter(
        "_salts > 1"
    )
    hot_df = broadcast(
        facts.sparkSession.createDataFrame(hot_df.toArrow(), hot_df.schema)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_df, "_key_hash", "left")
            .fillna(1, "_salts")
        )

    # Salting by input partition ID also spreads duplicate rows and is stable across task retries.
    row_salt = spark_partition_id() % col("_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_facts = with_salt_count(facts).select(
        *facts.columns, row_salt.alias("_salt")
    )
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return null_safe_join(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows that match ``excluded_keys`` on all its columns. Rows with null keys are kept."""
    right = (
        broadcast(excluded_keys) if fits_in_broadcast(excluded_keys) else excluded_keys
    )
    return rows.join(right, excluded_keys.columns, "left_anti").select(
        *map(quoted, rows.columns)
    )


def fits_in_broadcast(df: DataFrame) -> bool:
    """Check whether the row count and estimated uncompressed size are within broadcast limits."""
    row_size = balanced_sum(
        _estimate_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    num_rows, size_bytes = df.selectExpr(
        "count(*)", f"zeroifnull(sum({row_size}))"
    ).first()
    return num_rows <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return balanced_sum(
            _estimate_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"(16L + 8L * zeroifnull(array_size({expr})))"
    if isinstance(data_type, NumericType):
        return "8L"
    return f"(8L + zeroifnull(octet_length(string({expr}))))"
