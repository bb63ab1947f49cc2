"""DuckDB reference queries for the ingestion jobs."""

from holdfast.schema import EXTRACT_COLUMNS

INTEGER = "[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _typed_field(position: int, data_type: str) -> str:
    field = f"fields[{position}]"
    if data_type == "string":
        return field
    parsed = f"TRY_CAST({field} AS {data_type})"
    pattern = DECIMAL if data_type == "double" else INTEGER
    return f"if(regexp_full_match({field}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


_FIELDS = list(enumerate(EXTRACT_COLUMNS.items(), start=1))
_TYPED = ", ".join(
    f"{_typed_field(pos, dtype)} AS {name}" for pos, (name, dtype) in _FIELDS
)
_HAS_PARSE_ERROR = " OR ".join(
    f"(fields[{pos}] IS NOT NULL AND {name} IS NULL)" for pos, (name, _) in _FIELDS
)

SPLIT_LINES = """
SELECT file_name, line_no, line_text,
       [nullif(CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                         || regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 2)
                    ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
       ] AS fields
FROM churn_csv_lines
"""

VALIDATED_LINES = f"""
WITH typed AS MATERIALIZED (SELECT *, {_TYPED} FROM ({SPLIT_LINES}))
SELECT *, CASE WHEN line_text = '' THEN 'empty'
               WHEN fields[1] = 'CustomerID' THEN 'header'
               WHEN len(fields) <> 33 THEN 'wrong_field_count'
               WHEN {_HAS_PARSE_ERROR} THEN 'bad_number'
               ELSE 'accepted' END AS verdict
FROM typed
"""

ACCEPTED_LINES = f"""
SELECT * EXCLUDE (line_text, fields, verdict) FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'
"""

REJECTED_LINES = f"""
SELECT file_name, line_no, line_text, verdict
FROM ({VALIDATED_LINES})
WHERE verdict IN ('wrong_field_count', 'bad_number')
"""

LOADED_CUSTOMERS = f"SELECT * EXCLUDE (file_name, line_no) FROM ({ACCEPTED_LINES})"

LOAD_AUDIT = f"""
SELECT file_name,
       count(*) AS total_lines,
       count(*) FILTER (verdict = 'empty') AS empty_lines,
       count(*) FILTER (verdict = 'header') AS header_lines,
       count(*) FILTER (verdict = 'wrong_field_count') AS wrong_field_count,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM ({VALIDATED_LINES})
GROUP BY file_name
"""

INFERRED_SCHEMA = f"""
WITH cells AS (
    SELECT fields[1] IS NOT DISTINCT FROM 'CustomerID' AS in_header,
           unnest(fields) AS cell,
           generate_subscripts(fields, 1) AS place
    FROM ({SPLIT_LINES})
    WHERE len(fields) = 33
), header_names AS (
    SELECT place, min(cell) AS column_name FROM cells WHERE in_header GROUP BY place
), kinds AS (
    SELECT place,
           CASE WHEN NOT bool_and(regexp_full_match(cell, '{DECIMAL}')) THEN 'string'
                WHEN NOT bool_and(regexp_full_match(cell, '{INTEGER}')) THEN 'double'
                WHEN bool_and(TRY_CAST(cell AS int) IS NOT NULL) THEN 'int'
                WHEN bool_and(TRY_CAST(cell AS bigint) IS NOT NULL) THEN 'bigint'
                ELSE 'double' END AS kind
    FROM cells
    WHERE NOT in_header AND cell IS NOT NULL
    GROUP BY place
)
SELECT place::int AS column_position,
       column_name,
       coalesce(kind, 'string') AS inferred_type,
       inferred_type = 'string' AS is_categorical
FROM range(1, 34) AS places(place)
LEFT JOIN header_names USING (place)
LEFT JOIN kinds USING (place)
"""
