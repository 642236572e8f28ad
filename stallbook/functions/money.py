"""Exact monetary arithmetic, so totals are independent of row order and rounded only once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(18,2)"


def total(amount_expr: str) -> Column:
    """Sum a column or SQL expression with two decimal places, returning 0 if there are no amounts.

    Summing integer cents is as exact as summing decimals, and avoids Spark's byte-array buffer for wide decimals.
    """
    return F.expr(
        f"CAST(nvl(sum(bigint(({amount_expr}) * 100)), 0) * 0.01 AS {TOTAL_TYPE})"
    )


def exact_mean(summed: Column | str, count: Column | str) -> Column:
    """Return `summed / count` with enough precision to round correctly to cents, or null if `count` is 0."""
    return F.try_divide(summed, count)


def unrounded_mean(summed: Column, count: Column) -> Column:
    """Return the double nearest to `summed / count`, or null if `count` is 0.

    Dividing integer cents rounds only once, so 0.30 / 3 and 0.10 / 1 produce the same double and tie in a ranking.
    """
    return F.try_divide((summed * 100).cast("double"), count * 100)
