"""Distributed quantiles that never collect all of a group's values in a single task.

The quantile p of n sorted values lies at position 1 + p(n - 1), interpolated linearly. Every function here
takes `probabilities` as a mapping from output column to p, skips null values, and returns one row per group
with `n_values` and those columns as doubles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.errors import TooManyGroupsError
from stallbook.operators.frames import join_collected_summary
from stallbook.operators.ordering import running_totals
from stallbook.runtime import collect_bounded

MEDIAN = {"median": 0.5}
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Distance from the target rank to its lower and upper bounds, as a fraction of the row count.
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY
# For groups up to this size, fewer than a million distinct values fall within a quantile's bounds.
MAX_BRACKETED_ROWS = 1_000_000_000


def approximate_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles in one pass with a mergeable sketch. The rank error is at most 0.01%."""
    sketch = F.percentile_approx(
        F.col(value).cast("double"), list(probabilities.values()), SKETCH_ACCURACY
    )
    estimates = (sketch[index].alias(name) for index, name in enumerate(probabilities))
    return (
        rows.dropna(subset=value)
        .groupBy(*by)
        .agg(F.count("*").alias("n_values"), *estimates)
    )


def exact_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles for a few large groups in two scans, without shuffling `rows`.

    The first scan uses a sketch to find narrow bounds guaranteed to contain each quantile. Clamping values to
    those bounds preserves the quantile and reduces cardinality enough for the second scan to use Spark's exact
    percentile. Falls back to a distributed sort if the groups are too large or too numerous.
    """
    bound_probabilities = {}
    for name, p in probabilities.items():
        bound_probabilities[f"_{name}_low"] = max(p - _BRACKET_MARGIN, 0.0)
        bound_probabilities[f"_{name}_high"] = min(p + _BRACKET_MARGIN, 1.0)
    bounds_df = approximate_quantiles(rows, value, bound_probabilities, by)
    try:
        bounds = collect_bounded(bounds_df)
    except TooManyGroupsError:
        return sorted_quantiles(rows, value, probabilities, by)
    if any(group.n_values > MAX_BRACKETED_ROWS for group in bounds):
        return sorted_quantiles(rows, value, probabilities, by)

    def build_quantile_expr(name: str, p: float) -> Column:
        # Small groups don't need clamping, and their bounds can be narrower than the gap between adjacent ranks.
        clamped = f"least(greatest(double({value}), _{name}_low), _{name}_high)"
        return F.expr(
            f"percentile(if(n_values > {SKETCH_ACCURACY}, {clamped}, double({value})), {p}D) AS {name}"
        )

    with_bounds = join_collected_summary(
        rows.select(*by, value).dropna(subset=value), bounds, bounds_df.schema, by
    )
    quantile_exprs = (build_quantile_expr(name, p) for name, p in probabilities.items())
    return with_bounds.groupBy(*by).agg(F.count("*").alias("n_values"), *quantile_exprs)


def sorted_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size, using a distributed sort of value counts."""
    value_counts = (
        rows.dropna(subset=value).groupBy(*by, value).agg(F.count("*").alias("copies"))
    )
    quantile_exprs = (
        ranked_quantile(value, "copies_so_far", "copies_total", p).alias(name)
        for name, p in probabilities.items()
    )
    ranked = running_totals(value_counts, value, ["copies"], by)
    return ranked.groupBy(*by).agg(
        F.zeroifnull(F.sum("copies")).alias("n_values"), *quantile_exprs
    )


def ranked_quantile(value: str, cumulative_count: str, size: str, p: float) -> Column:
    """Build an aggregate expression for the exact quantile from cumulative and total count columns."""
    position = f"1 + {p}D * ({size} - 1)"
    lower = f"min(if({cumulative_count} >= floor({position}), double({value}), NULL))"
    upper = f"min(if({cumulative_count} >= ceil({position}), double({value}), NULL))"
    return F.expr(
        f"{lower} + max(if({size} > 0, ({position}) % 1, NULL)) * ({upper} - {lower})"
    )
