"""Parse source strings into typed values. Malformed input returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark casts accept values the source format disallows ('NaN', '1d', '2026-7'), so validate the format first.
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_SMALL_INTEGER_PATTERN = r"^[0-9]{1,9}\z"
_NEGATIVE_NUMBER_PATTERN = r"^ *-[0.]*[1-9]"
_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Characters trimmed from master data: space, tab, carriage return and line feed.
_WHITESPACE_CHARS = " \t\r\n"


def strip_padding(text: Column) -> Column:
    """Trim `_WHITESPACE_CHARS` from both ends. Other whitespace, such as a no-break space, is preserved."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def parse_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is not a valid calendar date."""
    return F.when(text.rlike(_DATE_PREFIX_PATTERN), text.substr(1, 10).try_cast("date"))


def parse_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_money(text: Column) -> Column:
    """Parse an exact decimal and round it to cents, half away from zero. Return null on overflow."""
    return _parse_decimal(text, "decimal(12,2)")


def parse_count(text: Column) -> Column:
    """Parse a number as an int, truncating toward zero. Return null on overflow."""
    number = _parse_decimal(text, "decimal(38,28)")
    # A plain cast to int goes through a double, which turns 0.99999999999999999999 into 1.
    truncated = F.call_function("div", number, F.lit(1)).try_cast("int")
    return F.when(text.rlike(_SMALL_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        truncated
    )


def is_below_zero(text: Column) -> Column:
    """Check whether a numeric string is negative before rounding: true for '-0.001', false for '-0.0'."""
    return text.rlike(_NEGATIVE_NUMBER_PATTERN)


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # Short-circuit tiny values to 0, since rounding '1e-999999999' digit by digit would stall the task.
    is_negligible = F.abs(text.try_cast("double")) < 1e-3
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(is_negligible, "0").otherwise(text).try_cast(decimal_type),
    )
