"""Column expressions and helpers for months, date ranges and date lists."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month. Group by this before formatting, as a date is a cheaper key than a string."""
    return F.trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate over `dates` that supports partition pruning."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return F.expr(f"{date_col} IN ({literals})") if literals else F.lit(False)


def dates_between(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    validate_date_range(start, end)
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def validate_date_range(start: date | None, end: date | None) -> None:
    """Raise ValueError if `start` is after `end`. A bound of None is open-ended."""
    if start is not None and end is not None and start > end:
        raise ValueError(f"the start date {start} is after the end date {end}")
