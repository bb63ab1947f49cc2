"""DuckDB reference queries for the churn score jobs."""

from holdfast.plans.exploration_sql import CHURN_MEASURES, LABELLED_CUSTOMERS
from holdfast.plans.quality_sql import parse_decimal_sql


def band_sql(value: str, low: int, high: int, width: int) -> str:
    """Build SQL that labels a value with its band. The first band also includes ``low``."""
    upper = f"greatest(ceil({value} / {width})::int * {width}, {low + width})"
    lower = f"if({upper} = {low + width}, {low}, {upper} - {width - 1})"
    return (
        f"CASE WHEN {value} BETWEEN {low} AND {high} THEN {lower} || '-' || {upper} END"
    )


def _confusion_counts_sql(predicted: str) -> str:
    return f"""
    count(*) FILTER (churn_value = 1 AND {predicted}) AS tp,
    count(*) FILTER (churn_value = 0 AND {predicted}) AS fp,
    count(*) FILTER (churn_value = 1 AND NOT {predicted}) AS fn,
    count(*) FILTER (churn_value = 0 AND NOT {predicted}) AS tn
    """


def _ranking_auc_sql(subquery: str, group: str, score: str) -> str:
    """Build SQL for ROC AUC using the Mann-Whitney rank sum, with average ranks for ties."""
    return f"""
    SELECT {group},
           count({score}) FILTER (churn_value = 1) AS churners,
           count({score}) FILTER (churn_value = 0) AS stayers,
           (sum(place) FILTER (churn_value = 1 AND {score} IS NOT NULL)
               - churners * (churners + 1) / 2) / nullif(churners * stayers, 0) AS auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS place
        FROM ({subquery})
        WINDOW rising AS (PARTITION BY {group} ORDER BY {score} NULLS LAST)
    )
    GROUP BY {group}
    """


_HARD_LABEL_AUC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc"
_ACCURACY_AND_F1 = """
(tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
(if(tp = 0, 0, (tp + fn) * 2 * tp / (2 * tp + fp + fn))
    + if(tn = 0, 0, (tn + fp) * 2 * tn / (2 * tn + fp + fn))) / nullif(tp + fp + fn + tn, 0) AS f1
"""

SCORED_CUSTOMERS = f"{LABELLED_CUSTOMERS} AND churn_score IS NOT NULL"

SCORE_METRICS = f"""
SELECT *, {_HARD_LABEL_AUC}, {_ACCURACY_AND_F1}
FROM (SELECT {_confusion_counts_sql("churn_score > 50")} FROM ({SCORED_CUSTOMERS}))
"""

SCORE_METRICS_BY_CITY = f"""
SELECT counts.*, {_HARD_LABEL_AUC}, {_ACCURACY_AND_F1}, ranking.auc AS ranking_auc
FROM (
    SELECT city, {_confusion_counts_sql("churn_score > 50")} FROM ({SCORED_CUSTOMERS}) GROUP BY city
) AS counts
JOIN ({_ranking_auc_sql(SCORED_CUSTOMERS, "city", "churn_score")}) AS ranking
  ON counts.city IS NOT DISTINCT FROM ranking.city
"""

SCORE_ROC_CURVE = f"""
WITH scored AS ({SCORED_CUSTOMERS})
SELECT *,
       tp / nullif(tp + fn, 0) AS true_positive_rate,
       fp / nullif(fp + tn, 0) AS false_positive_rate,
       {_ACCURACY_AND_F1}
FROM (SELECT DISTINCT churn_score AS threshold FROM scored),
     LATERAL (SELECT {_confusion_counts_sql("churn_score >= threshold")} FROM scored)
"""

_RANKED_COLUMNS = "churn_score, cltv, tenure_months, monthly_charges, total_charges"

RANKED_VALUES = f"""
SELECT churn_value, score_name, CASE WHEN isfinite(amount) THEN amount END AS score
FROM (SELECT * REPLACE ({parse_decimal_sql("total_charges")} AS total_charges) FROM ({LABELLED_CUSTOMERS}))
UNPIVOT INCLUDE NULLS (amount FOR score_name IN ({_RANKED_COLUMNS}))
"""

RANKING_AUC_BY_SCORE = f"""
SELECT score_name, coalesce(churners, 0) AS churners, coalesce(stayers, 0) AS stayers, auc
FROM (SELECT unnest(split('{_RANKED_COLUMNS}', ', ')) AS score_name)
LEFT JOIN ({_ranking_auc_sql(RANKED_VALUES, "score_name", "score")}) USING (score_name)
"""

CHURN_RATE_BY_SCORE_BAND = f"""
SELECT {band_sql("churn_score", 0, 100, 10)} AS score_band,
       {CHURN_MEASURES},
       avg(churn_score) AS mean_score
FROM ({LABELLED_CUSTOMERS})
GROUP BY score_band
"""
