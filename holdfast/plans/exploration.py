"""Exploratory churn analysis jobs by class, location, charges and segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from holdfast.functions.sql_text import bin_code
from holdfast.operators import charts
from holdfast.operators.boxes import box_outliers
from holdfast.operators.quantiles import approximate_quartiles, exact_splits
from holdfast.operators.rates import churn_measures, retention_curve
from holdfast.operators.reshape import unpivot_columns
from holdfast.plans.ingest import load_customer_csv
from holdfast.plans.inputs import (
    EXTRACT,
    labelled_customers,
    output_folder,
    materialize_customers,
)
from holdfast.schema import (
    CHURNER,
    CONTINUOUS_FEATURES,
    CUSTOMER_ID,
    LABEL,
    SEGMENT_COLUMNS,
)
from holdfast.sources.tables import read_table


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports, write each chart's table, and return their union in long format."""
    output = output_folder(spark, output)
    extract = load_customer_csv(spark, data_dir, output)
    return charts.union_charts(charts.write_charts(extract, f"{output}/charts"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of distinct customers per class to show class imbalance."""
    return charts.class_chart(read_table(spark, data_dir, EXTRACT))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 cities with the most customer rows."""
    return charts.city_size_chart(read_table(spark, data_dir, EXTRACT))


def churn_rate_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate, to two decimals, for the 50 cities with the most customers."""
    return charts.city_rate_chart(read_table(spark, data_dir, EXTRACT))


def churn_rate_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and churn rate per coordinate pair, for plotting on a map."""
    return charts.location_chart(read_table(spark, data_dir, EXTRACT))


def charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of total and monthly charges for each churn class."""
    return charts.charge_chart(read_table(spark, data_dir, EXTRACT))


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose charges fall outside the box plot whiskers for their class."""
    amounts = charts.charge_amounts(read_table(spark, data_dir, EXTRACT))
    outliers = box_outliers(amounts, [LABEL, "charge"], "amount")
    return outliers.select(
        CUSTOMER_ID, "charge", LABEL, "amount", "side", "fence"
    ).distinct()


def charge_quartiles_by_city_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of monthly charges per city and class, with a rank error of 0.001."""
    extract = read_table(spark, data_dir, EXTRACT)
    return approximate_quartiles(extract, ["city", LABEL], "monthly_charges")


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each category of the demographic, service and billing columns."""
    return (
        labelled_customers(spark, data_dir, *SEGMENT_COLUMNS)
        .unpivot(LABEL, list(SEGMENT_COLUMNS), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(*churn_measures(col(LABEL) == CHURNER))
    )


def retention_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention curve over months of tenure for each contract type."""
    customers = labelled_customers(spark, data_dir, "contract", "tenure_months")
    valid_customers = customers.filter(col("tenure_months") >= 0)
    return retention_curve(valid_customers, ["contract"], "tenure_months", LABEL)


def churn_rate_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value range, size and churn rate of each quartile bin used by the models."""
    customers = materialize_customers(spark, data_dir, CONTINUOUS_FEATURES)
    bin_exprs = {
        name: expr(
            f"struct(int({bin_code(name, splits)}) AS code, double({name}) AS value)"
        )
        for name, splits in exact_splits(customers, CONTINUOUS_FEATURES).items()
    }
    return (
        unpivot_columns(customers, [LABEL], bin_exprs, "feature", "bin")
        .groupBy("feature", "bin.code")
        .agg(
            F.min("bin.value").alias("lowest"),
            F.max("bin.value").alias("highest"),
            *churn_measures(col(LABEL) == CHURNER),
        )
    )
