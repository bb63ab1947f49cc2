"""Class sizes and churn rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    product,
    try_divide,
)

from holdfast.functions.numbers import rounded_ratio
from holdfast.operators.ranking import top_n


def class_distribution(df: DataFrame, label: str, id_col: str) -> DataFrame:
    """Count distinct ids per label, with each count as a percentage of the sum of the counts."""
    counts = df.groupBy(label).agg(count_distinct(id_col).alias("customers"))
    total = counts.agg(F.sum("customers")).scalar()
    return counts.withColumn("percentage", try_divide(100 * col("customers"), total))


def top_groups(df: DataFrame, by: str, id_col: str, n: int = 50) -> DataFrame:
    """Return the top ``n`` groups by count of rows with a non-null id, ranked in ``<by>_rank``."""
    sizes = df.groupBy(by).agg(count(id_col).alias("customer_rows"))
    return top_n(sizes, [desc("customer_rows"), asc_nulls_last(by)], n, f"{by}_rank")


def raw_churn_rate(
    df: DataFrame, by: Sequence[str], label: str, id_col: str
) -> DataFrame:
    """Compute each group's churn rate on raw data: the label sum divided by the distinct id count.

    Duplicate rows add to ``churned`` but not to ``customers``, so the rate can exceed 1.
    """
    groups = df.groupBy(*by).agg(
        count_distinct(id_col).alias("customers"), F.sum(label).alias("churned")
    )
    return groups.withColumn("churn_rate", try_divide("churned", "customers"))


def raw_churn_rate_of_top_groups(
    df: DataFrame, by: str, label: str, id_col: str, n: int = 50, digits: int = 2
) -> DataFrame:
    """Return the rounded :func:`raw_churn_rate` of the ``n`` groups with the most customers."""
    groups = raw_churn_rate(df, [by], label, id_col)
    largest_groups = top_n(
        groups, [desc("customers"), asc_nulls_last(by)], n, f"{by}_rank"
    )
    rate = rounded_ratio(col("churned"), col("customers"), digits)
    return largest_groups.withColumn("churn_rate", rate)


def retention_curve(
    df: DataFrame, by: Sequence[str], months: str, label: str
) -> DataFrame:
    """Compute each group's Kaplan-Meier retention curve over ``months``.

    Churners leave at their ``months`` value, and stayers are right-censored at theirs. Counts are
    aggregated first, so the windows process one row per month regardless of group size.
    """
    counts = df.groupBy(*by, months).agg(
        count("*").alias("_rows"), F.sum(label).alias("churned")
    )
    window = Window.partitionBy(*by)
    at_risk = F.sum("_rows").over(window.orderBy(desc(months)))
    retention = product(1 - col("churned") / col("at_risk")).over(
        window.orderBy(months)
    )
    censored = (col("_rows") - col("churned")).alias("censored")
    risk_df = counts.withColumn("at_risk", at_risk)
    return risk_df.select(
        *by, months, "at_risk", "churned", censored, retention.alias("retention")
    )


def churn_measures(churned: Column) -> list[Column]:
    """Return the ``customers``, ``churned`` and ``churn_rate`` aggregate expressions.

    Assumes one row per customer.
    """
    return [
        count("*").alias("customers"),
        count_if(churned).alias("churned"),
        try_divide(count_if(churned), count("*")).alias("churn_rate"),
    ]
