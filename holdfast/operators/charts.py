"""Build the tables for exploratory charts of the raw customer extract."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.operators import rates
from holdfast.operators.boxes import box_stats
from holdfast.operators.cleaning import cast_columns
from holdfast.operators.reshape import unpivot_columns, union_all
from holdfast.schema import CUSTOMER_ID, EXTRACT_COLUMNS, LABEL
from holdfast.session import map_concurrently
from holdfast.sources.tables import write_table

_GROUP_COLUMNS = (LABEL, "city", "latitude", "longitude")
_MEASURES = {
    "class": ("customers", "percentage"),
    "city_size": ("customer_rows",),
    "city_rate": ("customers", "churn_rate"),
    "location": ("customers", "churn_rate"),
    "charges": ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers"),
}


def class_chart(extract: DataFrame) -> DataFrame:
    """Return the count and percentage of distinct customers per label."""
    return rates.class_distribution(extract, LABEL, CUSTOMER_ID)


def city_size_chart(extract: DataFrame) -> DataFrame:
    """Return the top 50 cities by row count."""
    return rates.top_groups(extract, "city", CUSTOMER_ID)


def city_rate_chart(extract: DataFrame) -> DataFrame:
    """Return the churn rate of the top 50 cities by customer count."""
    return rates.raw_churn_rate_of_top_groups(extract, "city", LABEL, CUSTOMER_ID)


def location_chart(extract: DataFrame) -> DataFrame:
    """Return the customer count and churn rate for each coordinate pair."""
    return rates.raw_churn_rate(extract, ["latitude", "longitude"], LABEL, CUSTOMER_ID)


def charge_amounts(extract: DataFrame) -> DataFrame:
    """Unpivot the charges into ``charge`` and ``amount``, rounding totals to whole numbers."""
    amounts = {
        "total_charges": F.round("total_charges"),
        "monthly_charges": col("monthly_charges"),
    }
    parsed_df = cast_columns(extract, dict.fromkeys(amounts, "double"))
    return unpivot_columns(parsed_df, [CUSTOMER_ID, LABEL], amounts, "charge", "amount")


def charge_chart(extract: DataFrame) -> DataFrame:
    """Return box plot statistics for total and monthly charges per label."""
    return box_stats(charge_amounts(extract), [LABEL, "charge"], "amount")


def write_charts(extract: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write one table per chart to ``folder``. Each query scans only the columns it needs."""
    chart_builders = {
        "class": class_chart,
        "city_size": city_size_chart,
        "city_rate": city_rate_chart,
        "location": location_chart,
        "charges": charge_chart,
    }

    def write_chart(name: str) -> DataFrame:
        return write_table(chart_builders[name](extract), f"{folder}/{name}")

    return map_concurrently(extract.sparkSession, write_chart, chart_builders)


def union_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the :func:`write_charts` tables in long format, one row per chart row and measure."""

    def unpivot_chart(name: str, chart_df: DataFrame) -> DataFrame:
        missing_cols = [
            column for column in _GROUP_COLUMNS if column not in chart_df.columns
        ]
        new_cols = {
            column: lit(None).cast(EXTRACT_COLUMNS[column]) for column in missing_cols
        }
        new_cols["report"] = col("charge") if name == "charges" else lit(name)
        measures = {measure: col(measure).cast("double") for measure in _MEASURES[name]}
        id_cols = ["report", *_GROUP_COLUMNS]
        return unpivot_columns(
            chart_df.withColumns(new_cols),
            id_cols,
            measures,
            "measure",
            "measure_value",
        )

    return union_all(
        *(unpivot_chart(name, chart_df) for name, chart_df in charts.items())
    )
