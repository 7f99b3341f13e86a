"""Parse raw string columns into typed values. Malformed input becomes null and never raises, even in ANSI mode.

Spark's casts accept more than the feeds allow (``2025-3-7`` as a date, non-ASCII digits in a number), so values
are validated with a regex before casting. This is also several times faster than parsing with a format string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"

# Accepted formats for feed values.
INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
DECIMAL_PATTERN = r"\s*[+-]?[\d.]+\s*"
SCIENTIFIC_PATTERN = r"\s*[+-]?[\d.]+[eE][+-]?\d+\s*"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Maps each inferable column type to the value types it accepts.
COMPATIBLE_TYPES = {
    "bigint": ("bigint",),
    "double": ("bigint", "double"),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp_ntz": ("date", "timestamp"),
}


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'^(?:{pattern})\z'"


def to_quantity(column: str) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding whitespace."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(column, INTEGER_PATTERN)} THEN try_cast(`{column}` AS int) END"
    )


def to_price(column: str) -> Column:
    """Parse a price, rounding half away from zero to two decimals. Return null if it overflows ``PRICE_TYPE``.

    Scientific notation is range-checked as a double first, because rounding ``1e-99999999`` exactly takes minutes.
    """
    price = f"try_cast(`{column}` AS {PRICE_TYPE})"
    magnitude = f"abs(try_cast(`{column}` AS double))"
    return F.expr(f"""CASE WHEN {_full_match_sql(column, DECIMAL_PATTERN)} THEN {price}
                 WHEN {_full_match_sql(column, SCIENTIFIC_PATTERN)}
                 THEN CASE WHEN {magnitude} < 1e-3 THEN 0.00 WHEN {magnitude} < 1e11 THEN {price} END
            END""")


def to_date(column: str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(column, DATE_PATTERN)} THEN try_cast(`{column}` AS date) END"
    )


def to_instant(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` value as TIMESTAMP_NTZ. Date-only values default to midnight."""
    matches_format = _full_match_sql(column, f"{DATE_PATTERN}(?: {TIME_PATTERN})?")
    return F.expr(
        f"CASE WHEN {matches_format} THEN try_cast(`{column}` AS timestamp_ntz) END"
    )


def to_flag(column: str) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case and surrounding spaces."""
    return F.expr(
        f"CASE lower(trim(`{column}`)) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def kind_of(column: str) -> Column:
    """Infer the name of the narrowest SQL type for each string value, without trimming it."""
    bigint_pattern = r"[+-]?\d{1,18}"
    double_pattern = r"[+-]?\d+\.\d+"
    # Signs and digits sort before letters, so one comparison lets most text skip the numeric and date regexes.
    return F.expr(f"""CASE WHEN `{column}` IS NULL THEN NULL
                 WHEN `{column}` >= 'A'
                 THEN IF(octet_length(`{column}`) <= 5 AND {_full_match_sql(column, "(?i)true|false")}, 'boolean', 'string')
                 WHEN {_full_match_sql(column, bigint_pattern)} THEN 'bigint'
                 WHEN {_full_match_sql(column, double_pattern)} THEN 'double'
                 WHEN {_full_match_sql(column, DATE_PATTERN)} AND try_cast(`{column}` AS date) IS NOT NULL THEN 'date'
                 WHEN {_full_match_sql(column, f"{DATE_PATTERN} {TIME_PATTERN}")}
                      AND try_cast(`{column}` AS timestamp_ntz) IS NOT NULL THEN 'timestamp'
                 ELSE 'string'
            END""")


def to_type(column: str, sql_type: str) -> Column:
    """Cast a string column to a type in ``COMPATIBLE_TYPES``. Incompatible values become null."""
    return F.when(
        kind_of(column).isin(*COMPATIBLE_TYPES[sql_type]),
        F.col(column).try_cast(sql_type),
    )


def cast_columns_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` back to strings, formatting each value as its narrowest type. Missing columns become null."""
    dtypes = dict(df.dtypes)

    def to_string(name: str) -> Column:
        string_col = (F.col(name) if name in dtypes else F.lit(None)).cast("string")
        if dtypes.get(name) == "double":
            bigint_col = F.col(name).try_cast("bigint")
            return F.when(
                bigint_col == F.col(name), bigint_col.cast("string")
            ).otherwise(string_col)
        return F.replace(string_col, F.lit(" 00:00:00"))

    casts = {name: to_string(name) for name in columns if dtypes.get(name) != "string"}
    return df.withColumns(casts) if casts else df
