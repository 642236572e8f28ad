"""Helpers for building expressions with higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default value of spark.sql.debug.maxToStringFields.
_PRINTED_ARGUMENTS = 25


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Catalyst doesn't eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]


def let_large(
    literal: Column, array_col: Column, body: Callable[[Column], Column]
) -> Column:
    """Bind a multi-megabyte literal with `let`. `array_col` can be any array column of the row.

    Spark prints literals in full in every plan description and retains those for 1,000 queries. It truncates long
    argument lists, so the literal is hidden by placing it after `_PRINTED_ARGUMENTS` always-null arguments.
    """
    always_null = F.when(F.size(array_col) < -1, F.array())
    return let(F.coalesce(*[always_null] * _PRINTED_ARGUMENTS, literal), body)
