"""DuckDB reference queries for the feature jobs."""

from holdfast.plans.quality_sql import CLEAN_CUSTOMERS, parse_decimal_sql
from holdfast.schema import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)


def _category_code(name: str) -> str:
    return f"(SELECT code FROM codes WHERE column_name = '{name}' AND category = source.{name})"


def _quartile_code(name: str) -> str:
    predicate = f"feature = '{name}' AND split <= source.{name}"
    return f"(SELECT count(*)::double FROM splits WHERE {predicate})"


_CANDIDATES = ", ".join(NUMERIC_COLUMNS + TEXT_COLUMNS)
_MODEL_CODES = ", ".join(
    [f"{_category_code(name)} AS {name}" for name in CATEGORICAL_FEATURES]
    + [f"{_quartile_code(name)} AS {name}" for name in CONTINUOUS_FEATURES]
)
_IS_COMPLETE = " AND ".join(
    [f"source.{name} IS NOT NULL" for name in CATEGORICAL_FEATURES]
    + [f"isfinite(source.{name})" for name in CONTINUOUS_FEATURES]
)

# Shared WITH clause defining the cleaned customers, category codes and quartile splits.
FITTED_ENCODER_CTES = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_CUSTOMERS}),
codes AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY column_name ORDER BY customers DESC, category)::double
               - 1 AS code
    FROM (
        SELECT column_name, category, count(*) AS customers
        FROM cleaned UNPIVOT (category FOR column_name IN ({", ".join(TEXT_COLUMNS)}))
        GROUP BY ALL
    )
),
amounts AS (
    SELECT churn_value, feature, amount::double AS amount
    FROM cleaned UNPIVOT (amount FOR feature IN ({", ".join(CONTINUOUS_FEATURES)}))
),
splits AS MATERIALIZED (
    SELECT DISTINCT feature, amount AS split
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY feature ORDER BY amount) AS place,
               count(*) OVER (PARTITION BY feature) AS n
        FROM amounts
    )
    WHERE place IN (ceil(n / 4), ceil(n / 2), ceil(3 * n / 4))
)
"""

CATEGORY_INDEX = f"{FITTED_ENCODER_CTES} SELECT * FROM codes"

QUARTILE_SPLITS = f"""
{FITTED_ENCODER_CTES}
SELECT feature, quartile, n, amount AS split_value, rows_below
FROM (
    SELECT *,
           row_number() OVER rising AS place,
           rank() OVER rising - 1 AS rows_below,
           count(*) OVER (PARTITION BY feature) AS n
    FROM amounts
    WINDOW rising AS (PARTITION BY feature ORDER BY amount)
)
JOIN (VALUES (1), (2), (3)) AS quartiles(quartile) ON place = ceil(quartile * n / 4)
"""

CODED_CUSTOMERS = f"""
{FITTED_ENCODER_CTES}
SELECT * EXCLUDE ({", ".join(TEXT_COLUMNS)}),
       {", ".join(f"{_category_code(name)} AS {name}" for name in TEXT_COLUMNS)}
FROM cleaned AS source
"""

PREPARED_FEATURES = f"""
{FITTED_ENCODER_CTES}
SELECT * EXCLUDE (churn_value), [{", ".join(MODEL_FEATURES)}] AS features, churn_value
FROM (SELECT customer_id, {_MODEL_CODES}, churn_value FROM cleaned AS source)
"""

ENCODED_REQUESTS = f"""
{FITTED_ENCODER_CTES},
requests AS (
    SELECT DISTINCT * REPLACE ({parse_decimal_sql("total_charges")} AS total_charges) FROM scoring_requests
),
coded AS (
    SELECT request_id, customer_id, {_IS_COMPLETE} AS complete, {_MODEL_CODES}
    FROM requests AS source
)
SELECT request_id,
       customer_id,
       CASE WHEN complete IS NOT TRUE THEN 'incomplete'
            WHEN {" + ".join(CATEGORICAL_FEATURES)} IS NULL THEN 'unseen_category'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN [{", ".join(MODEL_FEATURES)}] END AS features
FROM coded
"""

_OBSERVED_CODES = ", ".join(
    [
        f"if({name} IS NULL, NULL, coalesce({_category_code(name)}, -1)) AS {name}"
        for name in CATEGORICAL_FEATURES
    ]
    + [
        f"if(isfinite({col}), {_quartile_code(col)}, NULL) AS {col}"
        for col in CONTINUOUS_FEATURES
    ]
)

DAILY_FEATURE_DRIFT = f"""
{FITTED_ENCODER_CTES},
requests AS (
    SELECT DISTINCT * REPLACE ({parse_decimal_sql("total_charges")} AS total_charges) FROM scoring_requests
),
observed AS MATERIALIZED (
    FROM (SELECT requested_at::date AS request_day, {_OBSERVED_CODES} FROM requests AS source)
    UNPIVOT INCLUDE NULLS (code FOR feature IN ({", ".join(MODEL_FEATURES)}))
),
days AS (
    SELECT request_day, feature, count(*) AS requests, count(*) - count(code) AS missing_rows,
           count(*) FILTER (code = -1) AS unseen_rows
    FROM observed GROUP BY ALL
),
day_shares AS (
    SELECT request_day, feature, code, count(*) / any_value(requests - missing_rows) AS p
    FROM observed JOIN days USING (request_day, feature) WHERE code IS NOT NULL GROUP BY ALL
),
training_shares AS (
    SELECT feature, code, count(*) / (SELECT count(*) FROM cleaned) AS q
    FROM (SELECT {_MODEL_CODES} FROM cleaned AS source)
    UNPIVOT (code FOR feature IN ({", ".join(MODEL_FEATURES)}))
    GROUP BY feature, code
),
lifted AS (
    SELECT request_day, feature, greatest(p, 0.0001) AS p, greatest(q, 0.0001) AS q
    FROM (FROM days JOIN training_shares USING (feature))
    FULL JOIN day_shares USING (request_day, feature, code)
),
indexes AS (SELECT request_day, feature, sum((p - q) * ln(p / q)) AS total FROM lifted GROUP BY ALL)
SELECT *, psi > 0.25 AS drifted
FROM (
    SELECT days.*, if(requests > missing_rows AND EXISTS (FROM cleaned), total, NULL) AS psi
    FROM days LEFT JOIN indexes USING (request_day, feature)
)
"""

FEATURE_VALUES = f"""
SELECT customer_id, churn_value, feature, amount::double AS amount
FROM ({CODED_CUSTOMERS}) UNPIVOT (amount FOR feature IN ({_CANDIDATES}))
"""

_FEATURE_NAMES = f"SELECT unnest(split('{_CANDIDATES}', ', ')) AS feature"

CORRELATION_MATRIX = f"""
WITH feature_values AS MATERIALIZED ({FEATURE_VALUES}),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.amount, b.amount) AS correlation
    FROM feature_values AS a JOIN feature_values AS b USING (customer_id)
    GROUP BY ALL
    HAVING min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
),
pairs AS (
    SELECT feature AS feature_a, unnest(split('{_CANDIDATES}', ', ')) AS feature_b
    FROM ({_FEATURE_NAMES})
)
SELECT *, feature_a IN {MODEL_FEATURES} AND feature_b IN {MODEL_FEATURES} AS after_pruning
FROM pairs LEFT JOIN measured USING (feature_a, feature_b)
"""

LABEL_CORRELATION = f"""
SELECT feature,
       CASE WHEN min(amount) < max(amount) AND min(churn_value) < max(churn_value)
            THEN corr(amount, churn_value) END AS correlation,
       avg(amount) FILTER (churn_value = 0) AS stayer_mean,
       avg(amount) FILTER (churn_value = 1) AS churner_mean
FROM ({_FEATURE_NAMES}) LEFT JOIN ({FEATURE_VALUES}) USING (feature)
GROUP BY feature
"""
