"""DuckDB reference queries for the final output of streaming jobs with no batch equivalent."""

from holdfast.plans.features_sql import FITTED_ENCODER_CTES
from holdfast.schema import TEXT_COLUMNS

CHURN_RATE_BY_CITY = """
SELECT city,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (churn_value = 1) AS churned,
       churned / customers AS churn_rate
FROM churn_extract
GROUP BY city
"""

DAILY_REQUEST_QUALITY = f"""
{FITTED_ENCODER_CTES},
sent AS (
    SELECT requested_at::date AS request_day, column_name, nullif(category, ' ') AS category
    FROM (SELECT DISTINCT * FROM scoring_requests)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN ({", ".join(TEXT_COLUMNS)}))
)
SELECT request_day,
       column_name,
       count(*) AS requests,
       count(*) - count(category) AS missing_rows,
       count(category) - count(code) AS unseen_rows
FROM sent LEFT JOIN codes USING (column_name, category)
GROUP BY request_day, column_name
"""
