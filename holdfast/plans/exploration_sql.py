"""DuckDB reference queries for the exploration jobs."""

from holdfast.plans.features_sql import FITTED_ENCODER_CTES
from holdfast.plans.ingest_sql import LOADED_CUSTOMERS
from holdfast.plans.quality_sql import parse_decimal_sql
from holdfast.schema import SEGMENT_COLUMNS

LABELLED_CUSTOMERS = "SELECT DISTINCT * FROM churn_extract WHERE churn_value IN (0, 1)"

CHURN_MEASURES = """
count(*) AS customers, count(*) FILTER (churn_value = 1) AS churned, avg(churn_value) AS churn_rate
"""

CLASS_DISTRIBUTION = """
SELECT *, 100 * customers / nullif(sum(customers) OVER (), 0) AS percentage
FROM (SELECT churn_value, count(DISTINCT customer_id) AS customers FROM churn_extract GROUP BY ALL)
"""

TOP_CITIES = """
SELECT row_number() OVER (ORDER BY customer_rows DESC, city NULLS LAST)::int AS city_rank, *
FROM (SELECT city, count(customer_id) AS customer_rows FROM churn_extract GROUP BY city)
QUALIFY city_rank <= 50
"""

CHURN_RATE_OF_TOP_CITIES = """
SELECT row_number() OVER (ORDER BY customers DESC, city NULLS LAST)::int AS city_rank,
       *,
       sign(churned) * ((200 * abs(churned) + customers) // nullif(2 * customers, 0)) / 100
           AS churn_rate
FROM (
    SELECT city, count(DISTINCT customer_id) AS customers, sum(churn_value)::bigint AS churned
    FROM churn_extract
    GROUP BY city
)
QUALIFY city_rank <= 50
"""

CHURN_RATE_BY_LOCATION = """
SELECT latitude,
       longitude,
       count(DISTINCT customer_id) AS customers,
       sum(churn_value)::bigint AS churned,
       churned / nullif(customers, 0) AS churn_rate
FROM churn_extract
GROUP BY latitude, longitude
"""

CHARGES_WITH_OUTLIER_BOUNDS = f"""
WITH amounts AS (
    SELECT customer_id, churn_value, 'monthly_charges' AS charge, monthly_charges AS amount
    FROM churn_extract
    UNION ALL
    SELECT customer_id, churn_value, 'total_charges', round({parse_decimal_sql("total_charges")})
    FROM churn_extract
), boxes AS (
    SELECT *,
           quantile_cont(amount, 0.25) OVER box AS q1,
           quantile_cont(amount, 0.5) OVER box AS median,
           quantile_cont(amount, 0.75) OVER box AS q3
    FROM amounts
    WHERE isfinite(amount)
    WINDOW box AS (PARTITION BY churn_value, charge)
)
SELECT *,
       q1 - 1.5 * (q3 - q1) AS low_fence,
       q3 + 1.5 * (q3 - q1) AS high_fence,
       CASE WHEN amount < low_fence - 1e-9 THEN 'low'
            WHEN amount > high_fence + 1e-9 THEN 'high' END AS side
FROM boxes
"""

CHARGE_BOXPLOT_STATS = f"""
SELECT churn_value, charge, count(*) AS n, q1, median, q3,
       min(amount) FILTER (side IS NULL) AS whisker_low,
       max(amount) FILTER (side IS NULL) AS whisker_high,
       count(side) AS outliers
FROM ({CHARGES_WITH_OUTLIER_BOUNDS})
GROUP BY churn_value, charge, q1, median, q3
"""

CHARGE_OUTLIERS = f"""
SELECT DISTINCT customer_id, charge, churn_value, amount, side,
       if(side = 'low', low_fence, high_fence) AS fence
FROM ({CHARGES_WITH_OUTLIER_BOUNDS})
WHERE side IS NOT NULL
"""

CHURN_RATE_BY_SEGMENT = f"""
SELECT column_name, category, {CHURN_MEASURES}
FROM ({LABELLED_CUSTOMERS})
UNPIVOT INCLUDE NULLS (category FOR column_name IN ({", ".join(SEGMENT_COLUMNS)}))
GROUP BY column_name, category
"""

CHURN_RATE_BY_QUARTILE = f"""
{FITTED_ENCODER_CTES}
SELECT feature, code, min(amount) AS lowest, max(amount) AS highest, {CHURN_MEASURES}
FROM (
    SELECT *,
           (SELECT count(*)::int FROM splits WHERE feature = amounts.feature AND split <= amount)
               AS code
    FROM amounts
)
GROUP BY feature, code
"""


def _unpivot_report_sql(
    report_expr: str, chart_sql: str, group_cols: str, measures: str
) -> str:
    return f"""
    SELECT {report_expr} AS report, {group_cols}, measure, measure_value::double AS measure_value
    FROM ({chart_sql}) UNPIVOT INCLUDE NULLS (measure_value FOR measure IN ({measures}))
    """


_RATE_MEASURES = "customers, churn_rate"
_BOXPLOT_MEASURES = "q1, median, q3, whisker_low, whisker_high, outliers"
_CHARTS = [
    _unpivot_report_sql(
        "'class'", CLASS_DISTRIBUTION, "churn_value", "customers, percentage"
    ),
    _unpivot_report_sql("'city_size'", TOP_CITIES, "city", "customer_rows"),
    _unpivot_report_sql(
        "'city_rate'", CHURN_RATE_OF_TOP_CITIES, "city", _RATE_MEASURES
    ),
    _unpivot_report_sql(
        "'location'", CHURN_RATE_BY_LOCATION, "latitude, longitude", _RATE_MEASURES
    ),
    _unpivot_report_sql(
        "charge", CHARGE_BOXPLOT_STATS, "churn_value", _BOXPLOT_MEASURES
    ),
]

EXPLORATION_REPORT = f"""
WITH churn_extract AS MATERIALIZED ({LOADED_CUSTOMERS})
SELECT report, churn_value, city, latitude, longitude, measure, measure_value
FROM ({" UNION ALL BY NAME ".join(_CHARTS)})
"""

RETENTION_BY_TENURE = f"""
SELECT *,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure_months)
           AS retention
FROM (
    SELECT contract,
           tenure_months,
           sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure_months DESC)::bigint
               AS at_risk,
           count(*) FILTER (churn_value = 1) AS churned,
           count(*) FILTER (churn_value = 0) AS censored
    FROM ({LABELLED_CUSTOMERS})
    WHERE tenure_months >= 0
    GROUP BY contract, tenure_months
)
"""
