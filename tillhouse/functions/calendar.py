"""Date and timestamp helpers. Timestamps are TIMESTAMP_NTZ, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a datetime or date to a TIMESTAMP_NTZ literal. A date is interpreted as the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates or timestamps, or 0 within the same month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_index(column: str) -> Column:
    """Return a timestamp's hourly bucket index, in whole hours since 0001-01-01."""
    return F.expr(f"(`{column}` - TIMESTAMP_NTZ '0001-01-01') div INTERVAL '1' HOUR")


def days_before(run_date: date | None, date_col: Column | str) -> Column:
    """Return the days from ``date_col`` to ``run_date`` (default: today). Negative for dates after the run date."""
    return F.datediff(F.lit(run_date) if run_date else F.current_date(), date_col)


def add_months(first_of_month: date, months: int) -> date:
    """Return the first day of the month offset by ``months``, which may be negative."""
    year, month = divmod(
        first_of_month.year * 12 + first_of_month.month - 1 + months, 12
    )
    return date(year, month + 1, 1)
