"""Parse the fields of a line in the feeds' CSV dialect.

Fields are comma-delimited. Inside a double-quoted field, commas are literal and quotes are backslash-escaped.
``from_csv`` is unsuitable because it requires a fixed schema and does not report a line's field count, while
feed schemas drift from file to file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
FIELD_PATTERN = r'("(?:[^"\\]++|\\"?)*+"|[^,]*+),'


def split_fields(line_col: str) -> Column:
    """Split a line into an array of fields, preserving quotes and empty fields, including trailing ones."""
    return F.expr(
        f"""CASE WHEN contains(`{line_col}`, '"') THEN regexp_extract_all(`{line_col}` || ',', r'{FIELD_PATTERN}')
                 ELSE split(`{line_col}`, ',')
            END"""
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its inner quotes. Whitespace is preserved."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('\\"'), F.lit('"'))
    ).otherwise(field)


def field_value(field: Column) -> Column:
    """Return a field's unquoted value, or null if it is empty."""
    return F.when(~field.isin("", '""'), unquote(field))
