"""Brute-force DuckDB reference queries for the exact similarity jobs, for small test tables."""

from holdfast.plans.features_sql import PREPARED_FEATURES

PROFILE_DISTANCES = f"""
WITH profiles AS MATERIALIZED (
    SELECT min(customer_id) AS id, features
    FROM ({PREPARED_FEATURES})
    WHERE churn_value = 1
    GROUP BY features
)
SELECT a.id AS anchor_id, b.id AS neighbor_id, list_distance(a.features, b.features) AS distance
FROM profiles AS a JOIN profiles AS b ON a.id <> b.id
"""

CLOSE_PROFILE_PAIRS = f"""
SELECT * FROM ({PROFILE_DISTANCES}) WHERE anchor_id < neighbor_id AND distance < 1.5
"""

NEAREST_PROFILES = f"""
SELECT anchor_id,
       row_number() OVER (PARTITION BY anchor_id ORDER BY distance, neighbor_id)::int
           AS neighbor_rank,
       neighbor_id,
       distance
FROM ({PROFILE_DISTANCES})
QUALIFY neighbor_rank <= 4
"""

STAYERS_NEAR_CHURNERS = f"""
WITH prepared AS MATERIALIZED ({PREPARED_FEATURES}),
near AS (
    SELECT stayer.customer_id,
           churner.customer_id AS churner_id,
           list_distance(stayer.features, churner.features) AS apart
    FROM prepared AS stayer
    JOIN prepared AS churner ON list_distance(stayer.features, churner.features) <= 1
    WHERE stayer.churn_value = 0 AND churner.churn_value = 1
)
SELECT customer_id,
       count(*) AS near_churners,
       first(churner_id ORDER BY apart, churner_id) AS nearest_id,
       min(apart) AS distance
FROM near
GROUP BY customer_id
"""

NEAREST_EMBEDDINGS = """
WITH used AS MATERIALIZED (
    SELECT vec_id, label, embedding::double[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), pairs AS (
    SELECT a.vec_id, label, b.vec_id AS neighbor_id, list_distance(a.vector, b.vector) AS distance
    FROM used AS a JOIN used AS b USING (label)
)
SELECT vec_id,
       row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id)::int AS neighbor_rank,
       label,
       neighbor_id,
       distance
FROM pairs
WHERE distance > 0
QUALIFY neighbor_rank <= 4
"""
