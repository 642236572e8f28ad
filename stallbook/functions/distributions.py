"""Tail probabilities and quantiles of the normal, t and F distributions, as column expressions.

Spark SQL has no special functions, but Spark ships Apache Commons Math, and `java_method` calls it on the
executors without a Python worker. Arguments are double columns; nulls propagate to the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this threshold, a corrected normal tail is within 1e-10 of Student's t, while the beta function loses precision.
_NORMAL_APPROX_DF = 1e5
_NEWTON_STEPS = 25


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return F.when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) at `probability`."""
    return F.when(
        probability.isNotNull(),
        _call_special_function("Erf", "erfInv", probability * 2 - 1) * math.sqrt(2),
    )


def t_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of Student's t with `df` degrees of freedom, which may be fractional."""
    z_approx = t * (1 - 0.25 / df) / F.sqrt(1 + t * t / (df * 2))
    return F.when(df > _NORMAL_APPROX_DF, normal_p_value(z_approx)).otherwise(
        f_p_value(t * t, F.lit(1.0), df)
    )


def f_p_value(f: Column, df_model: Column, df_residual: Column) -> Column:
    """Return the upper-tail p-value of the F statistic `f`."""
    a, b = df_model / 2, df_residual / 2
    scaled_f = a * f
    denominator = scaled_f + b
    # Near 0 the argument of the upper tail rounds to 1, so the lower tail is used there.
    lower_tail = _call_special_function(
        "Beta", "regularizedBeta", scaled_f / denominator, a, b
    )
    upper_tail = _call_special_function(
        "Beta", "regularizedBeta", b / denominator, b, a
    )
    return F.when(
        (f >= 0) & (a > 0) & (b > 0),
        F.when(f < 1, 1 - lower_tail).otherwise(upper_tail),
    )


def t_critical_value(df: Column, confidence: float) -> Column:
    """Return the two-sided critical value of Student's t at the given confidence level.

    The tail probability is convex, so Newton's method converges monotonically from 0 without overshooting.
    """
    log_scale = (
        _call_special_function("Beta", "logBeta", df / 2, F.lit(0.5)) + F.log(df) / 2
    )

    def newton_step(t: Column, _: Column) -> Column:
        density = F.exp(-log_scale - (df + 1) / 2 * F.log1p(t * t / df))
        return t + (t_p_value(t, df) - (1 - confidence)) / (density * 2)

    return F.when(
        df > 0,
        F.aggregate(F.array_repeat(F.lit(0), _NEWTON_STEPS), F.lit(0.0), newton_step),
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.java_method(java_class, F.lit(method_name), *args).cast("double")
