"""Ordinary least squares with classical inference, residual diagnostics and refitting without outliers.

A term that is a linear combination of earlier terms is dropped from the fit and reported with null statistics.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.distributions import f_p_value, normal_quantile, t_p_value
from stallbook.models.algebra import SlopeEstimates, solve_least_squares
from stallbook.models.design import Design, ModelSpec, dot_product_expr
from stallbook.models.splits import split_customers
from stallbook.operators.frames import join_summary, evaluate_once, to_long, union_all
from stallbook.operators.ordering import number_rows
from stallbook.operators.quantiles import OUTER_QUARTILES, ranked_quantile
from stallbook.runtime import materialize

SPEND_MODEL = ModelSpec(
    name="linear_total_spend",
    target="total_spend",
    predictors=(
        "purchase_frequency",
        "avg_order_value",
        "unique_products",
        "recency",
        "tenure",
        "country",
        "total_quantity",
    ),
    factor="country",
)
FIT_METRICS = ("r_squared", "adj_r_squared", "rmse", "f_statistic", "n_obs")
DIAGNOSTICS = ("fitted", "residual", "leverage", "std_residual")

# A residual is not standardised if its leverage is close to 1 or the residual standard error is close to 0.
MAX_LEVERAGE = 0.999999
MIN_SPREAD = 1e-6

FIT_TOTALS_SCHEMA = (
    "n_obs bigint, n_terms bigint, residual_squares double, total_squares double"
)


class LinearModel:
    """Least-squares fits of one model spec. If `by` is set, it is the first column of every output table."""

    def __init__(
        self,
        design: Design,
        cells: DataFrame,
        solutions: dict[Hashable, tuple[SlopeEstimates, tuple]],
    ) -> None:
        self.design = design
        self._slopes = {fit: slopes for fit, (slopes, _) in solutions.items()}
        self._totals = {fit: totals for fit, (_, totals) in solutions.items()}
        self._values = {fit: slopes.values for fit, slopes in self._slopes.items()}
        mean_offset = dot_product_expr(
            "_slopes", [f"_mean[{i}]" for i in range(len(design.spec.numeric))]
        )
        self._cells = design.with_fit_array(cells, "_slopes", self._values).selectExpr(
            "_fit",
            "_cell",
            "_weight",
            "_mean",
            f"_gradient[0] / _weight - {mean_offset} AS _intercept",
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: ModelSpec = SPEND_MODEL,
        by: str | None = None,
        like: Design | None = None,
    ) -> LinearModel:
        """Fit `spec` to the rows with no nulls in the model's columns. Scans `df` twice."""
        design = Design(df, spec, by, like)
        training_df = design.usable(design.encode(df))
        (cells, stats), fitted = design.settle_terms(
            lambda: design.sum_cells(training_df, *least_squares_exprs(spec))
        )
        solutions = {
            fit: solve_least_squares(stats[fit], terms.basis, fitted[fit])
            for fit, terms in design.fits.items()
        }
        return cls(design, cells, solutions)

    @property
    def n_obs(self) -> int:
        """The number of observations used across all fits."""
        return sum(n_obs for n_obs, *_ in self._totals.values())

    def terms(self) -> DataFrame:
        """Return one row per term with its estimate, standard error, t statistic, p-value and fit metrics."""
        design = self.design
        terms = design.with_fit_array(
            design.report(self._cells, self._slopes), "_totals", self._totals
        )
        fields = enumerate(field.split() for field in FIT_TOTALS_SCHEMA.split(", "))
        total_exprs = (
            f"{dtype}(_totals[{i}]) AS {name}" for i, (name, dtype) in fields
        )
        return with_inference(
            terms.selectExpr(*design.key, "term", "estimate", "std_error", *total_exprs)
        )

    def summary(self) -> DataFrame:
        """Return one row per fit with `FIT_METRICS`, the number of fitted terms and the F-test p-value."""
        fits = _with_fit_metrics(self.design.frame(self._totals, FIT_TOTALS_SCHEMA))
        degrees_of_freedom = F.expr("double(n_terms - 1)"), F.expr(
            "double(n_obs - n_terms)"
        )
        return fits.withColumn(
            "f_p_value", f_p_value(F.col("f_statistic"), *degrees_of_freedom)
        )

    def coefficients(self) -> DataFrame:
        """Return `terms` in the schema of the stored coefficient table."""
        return self.terms().select(
            *self.design.labels, "term", "estimate", "std_error", "statistic", "p_value"
        )

    def metrics(self) -> DataFrame:
        """Return `summary` in the long format of the stored metric table."""
        long_df = to_long(
            self.summary(), self.design.key, FIT_METRICS, "metric_name", "metric_value"
        )
        return long_df.select(*self.design.labels, "metric_name", "metric_value")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `fitted`, which is null for rows with a null predictor or an unseen factor level."""
        return self._with_fitted(self.design.encode(df)).select(*df.columns, "fitted")

    def diagnose(self, df: DataFrame) -> DataFrame:
        """Return the rows used in the fit, with `fitted`, `residual`, `leverage` and `std_residual`."""
        design = self.design
        centred = [f"{x} - _mean[{i}]" for i, x in enumerate(design.spec.x_columns[1:])]
        predictions = self._with_fitted(design.usable(design.encode(df)))
        residual_stds = {
            fit: [np.nan_to_num(slopes.variance) ** 0.5]
            for fit, slopes in self._slopes.items()
        }
        with_stats = design.with_fit_array(
            design.with_quadratic_form(predictions, centred, self._slopes),
            "_s",
            residual_stds,
        )
        exprs = {
            "fitted": F.col("fitted"),
            "leverage": F.expr("1 / _weight + _form"),
            "_spread": F.col("_s")[0],
        }
        return evaluate_once(with_stats, df.columns, exprs).selectExpr(
            *df.columns,
            "fitted",
            f"{design.spec.target} - fitted AS residual",
            "leverage",
            f"if(leverage <= {MAX_LEVERAGE}D AND _spread >= {MIN_SPREAD}D,"
            " residual / (_spread * sqrt(1 - leverage)), NULL) AS std_residual",
        )

    def _with_fitted(self, encoded_df: DataFrame) -> DataFrame:
        predictions = self.design.with_linear_predictor(
            encoded_df, self._cells, self._values
        )
        return predictions.selectExpr("*", "_baseline + _eta AS fitted")


def least_squares_exprs(spec: ModelSpec) -> tuple[str, str, str]:
    """Return SQL expressions for a row's weight, residual and loss in a least-squares pass."""
    deviation = f"({spec.target} - _baseline)"
    return "1D", deviation, f"{deviation} * {deviation}"


def with_inference(terms: DataFrame) -> DataFrame:
    """Add t-test results and fit metrics to `terms`, which must have the `FIT_TOTALS_SCHEMA` columns."""
    statistic = F.try_divide("estimate", "std_error")
    p_value = t_p_value(statistic, F.expr("double(n_obs - n_terms)"))
    return _with_fit_metrics(
        terms.withColumns({"statistic": statistic, "p_value": p_value})
    )


def prediction_errors(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_scored`, `rmse`, `mae` and `bias` (mean of predicted minus actual) where both are non-null."""
    error = F.col(predicted_col).cast("double") - F.col(actual_col)
    return df.groupBy(*by).agg(
        F.count(error).alias("n_scored"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )


def holdout_errors(profiles: DataFrame, spec: ModelSpec = SPEND_MODEL) -> DataFrame:
    """Fit on the training customers only and return `prediction_errors` for each `subset`."""
    split_df = split_customers(profiles)
    predictions = LinearModel.fit(split_df.filter("subset = 'train'"), spec).predict(
        split_df
    )
    return prediction_errors(predictions, spec.target, "fitted", by=["subset"])


def qq_points(diagnostics: DataFrame, key: str = "customer_id") -> DataFrame:
    """Return normal QQ plot points for all standardised residuals, with the reference line through Q1 and Q3."""
    residuals = diagnostics.selectExpr(key, "std_residual AS sample_quantile").dropna(
        subset="sample_quantile"
    )
    ranked = number_rows(residuals, ["sample_quantile", key])
    quartiles = ranked.agg(
        *(
            ranked_quantile("sample_quantile", "position", "group_size", p).alias(name)
            for name, p in OUTER_QUARTILES.items()
        )
    )
    probability = F.expr(
        "if(group_size > 10, (position - 0.5D) / group_size, (position - 0.375D) / (group_size + 0.25D))"
    )
    points = join_summary(ranked, quartiles).withColumn(
        "normal_quantile", normal_quantile(probability)
    )
    return points.selectExpr(
        "position AS rank",
        "sample_quantile",
        "normal_quantile",
        f"(q1 + q3) / 2 + normal_quantile * (q3 - q1) / {2 * NormalDist().inv_cdf(0.75)}D AS line_value",
    )


def refit_without_outliers(
    df: DataFrame,
    spec: ModelSpec = SPEND_MODEL,
    threshold: float = 3.0,
    max_rounds: int = 5,
) -> DataFrame:
    """Refit repeatedly, dropping rows whose absolute standardised residual in the previous fit exceeds `threshold`.

    Returns the `terms` of every round. All rounds reuse the first round's terms. Stops early if no row is dropped.
    """
    models = [LinearModel.fit(df, spec)]
    remaining = df.select(spec.target, *spec.predictors)
    while len(models) < max_rounds:
        inliers = (
            models[-1]
            .diagnose(remaining)
            .filter(f"std_residual IS NULL OR abs(std_residual) <= {threshold}D")
        )
        remaining = materialize(inliers.select(*remaining.columns))
        refit = LinearModel.fit(remaining, spec, like=models[0].design)
        if refit.n_obs == models[-1].n_obs:
            break
        models.append(refit)
    return union_all(
        [
            model.terms().selectExpr(f"{i} AS round_no", "*")
            for i, model in enumerate(models, start=1)
        ]
    )


def _with_fit_metrics(fits: DataFrame) -> DataFrame:
    residual_variance = "try_divide(residual_squares, n_obs - n_terms)"
    return fits.selectExpr(
        "* EXCEPT (residual_squares, total_squares)",
        "1 - try_divide(residual_squares, total_squares) AS r_squared",
        f"1 - try_divide({residual_variance} * (n_obs - 1), total_squares) AS adj_r_squared",
        "sqrt(try_divide(residual_squares, n_obs)) AS rmse",
        f"try_divide(total_squares - residual_squares, (n_terms - 1) * {residual_variance}) AS f_statistic",
    )
