"""Linear regression and a two-sample t-test relating order amount to quantity for completed orders.

Both need only the sufficient statistics from `quantity_sums`, so they can share one scan of the orders. The sums are
exact decimals, so they can be merged across tasks and dates in any order, and constant values have a variance of
exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.distributions import t_critical_value, t_p_value
from stallbook.functions.money import total
from stallbook.functions.status import is_completed
from stallbook.operators.frames import fill_missing_dates
from stallbook.operators.ordering import running_totals
from stallbook.operators.quantiles import ranked_quantile

INTERCEPT = "(Intercept)"

# R-squared above which a fit is treated as perfect and p-values are not meaningful.
PERFECT_FIT = 0.999999999

# Expressions that roll per-quantity sums up to group-level moments, where x is the quantity and y the amount.
_X = "CAST(quantity AS decimal(10,0))"
_MOMENTS = {
    "n": "n",
    "x": f"{_X} * n",
    "y": "y",
    "xx": f"{_X} * {_X} * n",
    "xy": f"{_X} * y",
    "yy": "yy",
}


def quantity_sums(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count `n`, sum `y` and sum of squares `yy` of completed order amounts per group and quantity.

    Other orders get a null quantity and do not contribute to the sums, but their group (e.g. a date) is preserved.
    """
    masked = orders.withColumns(
        {
            name: F.when(is_completed(), F.col(name))
            for name in ("quantity", "total_amount")
        }
    )
    return masked.groupBy(*by, "quantity").agg(
        F.count("total_amount").alias("n"),
        total("total_amount").alias("y"),
        F.expr("sum(total_amount * total_amount)").alias("yy"),
    )


def fit_regressions(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of amount on quantity for each group that has completed orders.

    Returns `n_obs`, `intercept`, `slope`, the coefficients' standard errors and p-values, and `r_squared`. All but
    `n_obs` are null for groups with fewer than three orders or only one distinct quantity.
    """
    return _regression_from_moments(
        sums.filter("n > 0").groupBy(*by).agg(*_moments(*_MOMENTS)), by
    )


def fit_cumulative_regressions(
    daily_sums: DataFrame, including: Sequence[date] = ()
) -> DataFrame:
    """Fit a regression over all orders up to each `analysis_date`, from sums grouped by `order_date`.

    The output has a row for every date in the range spanned by the order dates and `including`.
    """
    daily_moments = daily_sums.groupBy(F.col("order_date").alias("analysis_date")).agg(
        *_moments(*_MOMENTS)
    )
    cumulative_window = Window.orderBy("analysis_date")
    cumulative_moments = {
        name: F.sum(name).over(cumulative_window) for name in _MOMENTS
    }
    gap_filled = fill_missing_dates(daily_moments, "analysis_date", including)
    return _regression_from_moments(
        gap_filled.withColumns(cumulative_moments), ["analysis_date"]
    )


def fit_latest_regression(daily_sums: DataFrame) -> DataFrame:
    """Fit a regression over all orders as of the latest order date: the last row of `fit_cumulative_regressions`."""
    moments = daily_sums.agg(
        F.max("order_date").alias("analysis_date"), *_moments(*_MOMENTS)
    )
    return _regression_from_moments(moments, ["analysis_date"])


def unpivot_regression_terms(regressions: DataFrame) -> DataFrame:
    """Unpivot regressions to the stored table's long format: an intercept and a slope row per `analysis_date`."""
    terms = f"stack(2, '{INTERCEPT}', intercept, intercept_p_value, 'quantity', slope, slope_p_value)"
    return regressions.selectExpr(
        f"{terms} AS (variable, coefficient, p_value)", "r_squared", "analysis_date"
    )


def compare_quantity_halves(
    sums: DataFrame, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Run Welch's t-test on the mean amount of orders above each group's median quantity versus the rest."""
    per_quantity = (
        sums.filter("n > 0").groupBy(*by, "quantity").agg(*_moments("n", "y", "yy"))
    )
    ranked = running_totals(per_quantity, "quantity", ["n"], by)
    # A quantity is above the median when at least half of the orders have a smaller one.
    half_filters = {
        "high": "2 * (n_so_far - n) >= n_total",
        "low": "2 * (n_so_far - n) < n_total",
    }
    sample_moments = ranked.groupBy(*by).agg(
        ranked_quantile("quantity", "n_so_far", "n_total", 0.5).alias(
            "median_quantity"
        ),
        *(
            F.expr(f"nvl(sum({name}) FILTER (WHERE {predicate}), 0) AS {name}_{half}")
            for half, predicate in half_filters.items()
            for name in ("n", "y", "yy")
        ),
    )

    def variance_of_mean_sql(half: str) -> str:
        n, y = f"n_{half}", f"y_{half}"
        return f"try_divide({_centered_cross_product_sql(n, f'yy_{half}', y, y)}, double({n}) * ({n} - 1)) AS noise_{half}"

    welch_stats = (
        sample_moments.selectExpr(
            "*",
            *(
                f"try_divide(double(y_{half}), n_{half}) AS mean_{half}"
                for half in half_filters
            ),
            *(variance_of_mean_sql(half) for half in half_filters),
        )
        .selectExpr(
            "*",
            "mean_high - mean_low AS difference",
            "nullif(sqrt(noise_high + noise_low), 0) AS error",
        )
        .selectExpr(
            "*",
            "difference / error AS t_statistic",
            "if(error IS NULL, NULL, pow(error, 4)"
            " / (pow(noise_high, 2) / (n_high - 1) + pow(noise_low, 2) / (n_low - 1))) AS df",
        )
    )
    dof = F.col("df")
    return welch_stats.withColumns(
        {
            "p_value": t_p_value(F.col("t_statistic"), dof),
            "critical": t_critical_value(dof, confidence),
        }
    ).selectExpr(
        *by,
        "median_quantity",
        "n_high",
        "n_low",
        "mean_high",
        "mean_low",
        "t_statistic",
        "df",
        "p_value",
        "difference - critical * error AS ci_low",
        "difference + critical * error AS ci_high",
    )


def _moments(*names: str) -> list[Column]:
    return [F.expr(f"sum({_MOMENTS[name]}) AS {name}") for name in names]


def _centered_cross_product_sql(n: str, sum_ab: str, sum_a: str, sum_b: str) -> str:
    """Build SQL for the centered sum of cross products: exact up to 38 digits, falling back to doubles on overflow."""
    exact = f"try_subtract(try_multiply({n}, {sum_ab}), try_multiply({sum_a}, {sum_b}))"
    return f"try_divide(nvl(double({exact}), {n} * double({sum_ab}) - double({sum_a}) * {sum_b}), {n})"


def _regression_from_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    regressions = (
        moments.selectExpr(
            *by,
            "nvl(n, 0) AS n_obs",
            "try_divide(double(x), n) AS mean_x",
            "try_divide(double(y), n) AS mean_y",
            f"if(n > 2, nullif({_centered_cross_product_sql('n', 'xx', 'x', 'x')}, 0), NULL) AS sxx",
            f"{_centered_cross_product_sql('n', 'xy', 'x', 'y')} AS sxy",
            f"{_centered_cross_product_sql('n', 'yy', 'y', 'y')} AS syy",
        )
        .selectExpr("*", "sxy / sxx AS slope", "syy - sxy * sxy / sxx AS unexplained")
        # The residual of a perfect fit is floating-point error of either sign, so treat it as zero.
        .selectExpr(
            "*",
            "try_divide(if(unexplained < 1e-15 * syy, 0, unexplained), n_obs - 2) AS variance",
        )
        .selectExpr(
            *by,
            "n_obs",
            "mean_y - slope * mean_x AS intercept",
            "slope",
            "sqrt(variance * (try_divide(1, n_obs) + mean_x * mean_x / sxx)) AS intercept_std_error",
            "sqrt(variance / sxx) AS slope_std_error",
            "try_divide(if(variance = 0, syy, slope * sxy), syy) AS r_squared",
        )
    )
    dof = F.expr(f"if(r_squared <= {PERFECT_FIT}D, double(n_obs - 2), NULL)")
    return regressions.withColumns(
        {
            f"{term}_p_value": t_p_value(F.try_divide(term, f"{term}_std_error"), dof)
            for term in ("intercept", "slope")
        }
    )
