"""DuckDB reference queries for the profiling and cleaning jobs."""

from holdfast.plans.ingest_sql import DECIMAL
from holdfast.schema import EXTRACT_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, allowing surrounding spaces."""
    is_number = f"regexp_full_match({expr}, ' *{DECIMAL} *')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({expr} AS double) END"


_VALIDITY_CHECKS = (
    {name: f"{name} IS NOT NULL" for name in TEXT_COLUMNS}
    | {name: f"isfinite({name})" for name in NUMERIC_COLUMNS}
    | {"churn_value": "churn_value IN (0, 1)"}
)
_INVALID_COLUMN_NAMES = ", ".join(
    f"if({_VALIDITY_CHECKS[name]}, NULL, '{name}')" for name in sorted(_VALIDITY_CHECKS)
)

VALIDATED_CUSTOMERS = f"""
SELECT *,
       min(customer_id) OVER (PARTITION BY {", ".join(_VALIDITY_CHECKS)}) AS lowest_id,
       nullif(concat_ws(',', {_INVALID_COLUMN_NAMES}), '') AS bad_columns
FROM (
    SELECT DISTINCT *
           EXCLUDE (customer_count, country, state_name, lat_long, churn_label, churn_reason)
           REPLACE ({parse_decimal_sql("total_charges")} AS total_charges)
    FROM churn_extract
)
"""

CLEAN_CUSTOMERS = f"""
SELECT * EXCLUDE (lowest_id, bad_columns)
FROM ({VALIDATED_CUSTOMERS})
WHERE customer_id = lowest_id AND bad_columns IS NULL
"""

DROPPED_CUSTOMERS = f"""
SELECT customer_id,
       if(customer_id = lowest_id, 'incomplete', 'merged') AS reason,
       nullif(lowest_id, customer_id) AS merged_into,
       bad_columns
FROM ({VALIDATED_CUSTOMERS})
WHERE customer_id <> lowest_id OR bad_columns IS NOT NULL
"""

CLEANING_AUDIT = f"""
SELECT (SELECT count(*) FROM churn_extract) AS rows_before,
       (SELECT count(*) - count(DISTINCT customer_id) FROM churn_extract) AS repeated_rows,
       count(*) FILTER (customer_id <> lowest_id) AS merged_customers,
       count(*) FILTER (customer_id = lowest_id AND bad_columns IS NOT NULL) AS incomplete_rows,
       count(*) FILTER (customer_id = lowest_id AND bad_columns IS NULL) AS rows_after
FROM ({VALIDATED_CUSTOMERS})
"""

MISSING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count(*) AS total_rows,
           count(*) FILTER ({name} IS NULL) AS null_rows,
           count(*) FILTER ({name}::string = ' ') AS blank_rows,
           null_rows + blank_rows AS missing_rows
    FROM churn_extract
    """ for name in EXTRACT_COLUMNS)

CONSTANT_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count({name}) AS filled_rows,
           count(DISTINCT {name}) = 1 AS is_constant
    FROM churn_extract
    """ for name in EXTRACT_COLUMNS)

CONTRADICTIONS = f"""
SELECT customer_id, 'churn_label' AS column_name, churn_label AS found_text
FROM churn_extract
WHERE churn_label IS NOT NULL AND churn_value IS NOT NULL
  AND NOT (churn_label = 'Yes' AND churn_value = 1 OR churn_label = 'No' AND churn_value = 0)
UNION
SELECT customer_id, 'lat_long', lat_long
FROM churn_extract
WHERE lat_long IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND (len(split(lat_long, ',')) = 2
       AND abs({parse_decimal_sql("split_part(lat_long, ',', 1)")} - latitude) <= 5e-7
       AND abs({parse_decimal_sql("split_part(lat_long, ',', 2)")} - longitude) <= 5e-7) IS NOT TRUE
"""
