"""DuckDB reference query for oversampling, the only resampling job with no randomness."""

from holdfast.plans.features_sql import PREPARED_FEATURES

OVERSAMPLED_CUSTOMERS = f"""
WITH counted AS (
    SELECT *, sum(churn_value) OVER () AS churners, sum(1 - churn_value) OVER () AS stayers
    FROM ({PREPARED_FEATURES})
), rated AS (
    SELECT *, greatest(1, round_even(stayers / nullif(churners, 0), 0))::bigint AS ratio
    FROM counted
)
SELECT customer_id,
       unnest(generate_series(1, if(churn_value = 1, ratio, 1))) AS copy_no,
       features,
       churn_value,
       ratio
FROM rated
"""
