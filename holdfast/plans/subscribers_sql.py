"""DuckDB SQL equivalents of the subscriber jobs."""

from collections.abc import Collection

from holdfast.operators.sections import ALLOWED_VALUES
from holdfast.plans.scores_sql import band_sql


def _current_rows_sql(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (customer_count, loaded_at)
    FROM {table}
    QUALIFY row_number() OVER (PARTITION BY customer_id, fiscal_quarter ORDER BY loaded_at DESC) = 1
    """


def _value_audit_sql(table: str, column: str, allowed: Collection) -> str:
    is_range = isinstance(allowed, range)
    predicate = (
        f"BETWEEN {allowed[0]} AND {allowed[-1]}" if is_range else f"IN {allowed}"
    )
    return f"""
    SELECT '{table}' AS table_name,
           '{column}' AS column_name,
           count(*) AS total_rows,
           count(*) - count({column}) AS null_rows,
           count(*) FILTER ({column} NOT {predicate}) AS invalid_rows
    FROM {table}
    """


_CHURN_MEASURES = """
count(*) AS customers,
count(*) FILTER (churn_label = 'Yes') AS churned,
churned / customers AS churn_rate
"""

CURRENT_STATUS = _current_rows_sql("subscriber_status")
CURRENT_SERVICES = _current_rows_sql("subscriber_services")
DEMOGRAPHICS = "SELECT DISTINCT * EXCLUDE (customer_count) FROM subscriber_demographics"
LOCATIONS = "SELECT DISTINCT * EXCLUDE (customer_count) FROM subscriber_locations"
POPULATIONS = """
SELECT zip_code, population
FROM zip_population
QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY population_id DESC) = 1
"""

ASSEMBLED_CUSTOMERS = f"""
SELECT *
FROM ({CURRENT_STATUS})
LEFT JOIN ({DEMOGRAPHICS}) USING (customer_id)
LEFT JOIN ({LOCATIONS}) USING (customer_id)
LEFT JOIN ({POPULATIONS}) USING (zip_code)
LEFT JOIN ({CURRENT_SERVICES}) USING (customer_id, fiscal_quarter)
"""

SCORE_AND_CLTV_BANDS = f"""
SELECT customer_id, fiscal_quarter,
       churn_score, {band_sql("churn_score", 0, 100, 10)} AS churn_score_category,
       cltv, {band_sql("cltv", 2000, 7000, 500)} AS cltv_category
FROM ({CURRENT_STATUS})
"""

DERIVED_FLAGS = f"""
SELECT customer_id, fiscal_quarter, age,
       CASE WHEN age >= 65 THEN 'Yes' WHEN age < 65 THEN 'No' END AS senior_citizen,
       CASE churn_label WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn_value
FROM ({CURRENT_STATUS}) LEFT JOIN ({DEMOGRAPHICS}) USING (customer_id)
"""

SECTION_GAPS = """
WITH ids(id) AS (
    SELECT customer_id FROM subscriber_demographics
    UNION SELECT customer_id FROM subscriber_locations
    UNION SELECT customer_id FROM subscriber_services
    UNION SELECT customer_id FROM subscriber_status
),
status AS (SELECT customer_id, fiscal_quarter FROM subscriber_status),
services AS (SELECT customer_id, fiscal_quarter FROM subscriber_services),
audited AS (
    SELECT id AS customer_id,
           id IN (SELECT customer_id FROM subscriber_demographics) AS has_demographics,
           id IN (SELECT customer_id FROM subscriber_locations) AS has_location,
           id IN (SELECT customer_id FROM subscriber_locations JOIN zip_population USING (zip_code))
               AS has_population,
           (SELECT count(*) FROM (FROM status EXCEPT FROM services) AS gap
            WHERE gap.customer_id = id) AS quarters_without_services,
           (SELECT count(*) FROM (FROM services EXCEPT FROM status) AS gap
            WHERE gap.customer_id = id) AS quarters_without_status
    FROM ids
)
SELECT *
FROM audited
WHERE NOT (has_demographics AND has_location AND has_population)
   OR quarters_without_services > 0
   OR quarters_without_status > 0
"""

SECTION_VALUE_AUDIT = " UNION ALL ".join(
    _value_audit_sql(table, column, allowed)
    for table, columns in ALLOWED_VALUES.items()
    for column, allowed in columns.items()
)

ZIP_PENETRATION = f"""
SELECT *, CASE WHEN population > 0 THEN 1000 * customers / population END AS customers_per_1000
FROM (
    SELECT fiscal_quarter, zip_code, {_CHURN_MEASURES}
    FROM ({CURRENT_STATUS}) LEFT JOIN ({LOCATIONS}) USING (customer_id)
    GROUP BY fiscal_quarter, zip_code
)
LEFT JOIN ({POPULATIONS}) USING (zip_code)
"""

CHURN_REASONS = f"""
SELECT *,
       100 * departures / sum(departures) OVER (PARTITION BY churn_category) AS category_percentage,
       100 * departures / sum(departures) OVER () AS overall_percentage
FROM (
    SELECT churn_category, churn_reason,
           count(*) AS departures,
           coalesce(sum(cltv), 0)::bigint AS lost_cltv
    FROM ({CURRENT_STATUS})
    WHERE churn_label = 'Yes'
    GROUP BY churn_category, churn_reason
)
"""

QUARTERLY_MOVEMENT = f"""
SELECT fiscal_quarter,
       count(*) AS customers,
       count(*) FILTER (customer_status = 'Joined') AS joined,
       count(*) FILTER (customer_status = 'Stayed') AS stayed,
       count(*) FILTER (customer_status = 'Churned') AS churned,
       count(*) FILTER ((customer_status IN ('Joined', 'Stayed', 'Churned')) IS NOT TRUE)
           AS unknown_status,
       churned / customers AS churn_rate
FROM ({CURRENT_STATUS})
GROUP BY fiscal_quarter
"""

HIGH_VALUE_WATCHLIST = f"""
WITH newest AS (
    SELECT *
    FROM ({CURRENT_STATUS})
    QUALIFY fiscal_quarter = max(fiscal_quarter) OVER (PARTITION BY customer_id)
)
SELECT customer_id, city,
       row_number() OVER (PARTITION BY city ORDER BY cltv DESC, customer_id)::int AS city_rank,
       fiscal_quarter, churn_score, cltv
FROM newest LEFT JOIN ({LOCATIONS}) USING (customer_id)
WHERE churn_label = 'No' AND churn_score BETWEEN 51 AND 100 AND cltv IS NOT NULL
QUALIFY city_rank <= 4
"""

LOST_REVENUE_BY_OFFER = f"""
SELECT fiscal_quarter, offer, contract, {_CHURN_MEASURES},
       coalesce(sum(monthly_charge) FILTER (isfinite(monthly_charge)), 0) AS monthly_revenue,
       coalesce(sum(monthly_charge) FILTER (isfinite(monthly_charge) AND churn_label = 'Yes'), 0)
           AS lost_revenue
FROM ({CURRENT_STATUS}) JOIN ({CURRENT_SERVICES}) USING (customer_id, fiscal_quarter)
GROUP BY fiscal_quarter, offer, contract
"""
