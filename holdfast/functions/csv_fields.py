"""Column expressions for splitting a CSV line into fields.

Spark's CSV reader pads short lines, truncates long ones and accepts padded numbers, so it cannot
report why a line is malformed. These expressions preserve every field so that ingestion can
validate field counts and values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Quoted text, where "" is an escaped quote. Possessive quantifiers keep matching in linear time.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, with null for empty fields.

    A quote opens quoted text only at the start of a field. Unterminated quoted text extends to
    the end of the line.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return transform(fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), concat(unescaped, suffix))
        .otherwise(field)
    )
