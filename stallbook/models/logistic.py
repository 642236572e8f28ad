"""Unpenalised logistic regression by Newton's method, with one pass over the data per iteration."""

from __future__ import annotations

import warnings
from collections.abc import Hashable
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.errors import ModelWarning
from stallbook.functions.distributions import normal_p_value
from stallbook.models.algebra import SlopeEstimates, SufficientStats
from stallbook.models.design import Design, ModelSpec, PassResult, dot_product_expr
from stallbook.operators.frames import evaluate_once

# Spend and order value define the label, so they are excluded from the predictors to avoid target leakage.
HIGH_VALUE_MODEL = ModelSpec(
    name="logistic_high_value",
    target="high_value_customer",
    predictors=(
        "purchase_frequency",
        "recency",
        "tenure",
        "unique_products",
        "avg_quantity_per_order",
        "country",
    ),
    factor="country",
)

MAX_PASSES = 50
DECISION_THRESHOLD = 0.5

# A fit has converged when a step would lower the deviance by less than this per row.
_CONVERGED_GAIN = 1e-17
# A fit has stalled, with diverging coefficients, when the gain is below this and no longer shrinks tenfold per step.
_STALLED_GAIN = 1e-9
# Finite substitute for the infinite log-odds of a factor level that contains only one class.
_SATURATION_LOGIT = 32.0
_IS_PURE = "2 * abs(_gradient[0]) = _rows"


class _OptimizerState:
    """The state of one fit between passes. Cell intercepts are stored in a DataFrame and updated from `move`."""

    def __init__(self, fitted: np.ndarray) -> None:
        self.slopes = SlopeEstimates(
            np.zeros(len(fitted)), fitted, np.zeros((len(fitted),) * 2)
        )
        self.finished = False
        self.converged = False
        self._deviance = np.inf
        self._step = np.zeros(len(fitted))
        self._gain = np.inf

    def move(self, stats: SufficientStats) -> list[float]:
        """Take a Newton step using `stats` at the current coefficients, or halve the last step if the deviance rose.

        Returns a flag for a Newton step, a flag for backtracking, and the step for each slope.
        """
        if self.finished:
            return [0, 0, *self._step]
        if stats.loss > self._deviance * (1 + 1e-9) + 1e-9:
            self._step = self._step / 2
            self.slopes = replace(self.slopes, values=self.slopes.values - self._step)
            return [0, 1, *self._step]

        self._step, inverse, gain = stats.newton_step(self.slopes.fitted)
        self.slopes = replace(
            self.slopes, values=self.slopes.values + self._step, inverse=inverse
        )
        is_converging = gain < self._gain / 10
        self.finished = gain <= (
            _CONVERGED_GAIN * stats.rows if is_converging else _STALLED_GAIN
        )
        self.converged = self.finished and is_converging
        self._deviance, self._gain = stats.loss, gain
        return [1, 0, *self._step]


class LogisticModel:
    """Maximum-likelihood fits of one model spec. If `by` is set, it is the first column of every output table.

    `converged` is true if every fit reached a finite maximum.
    """

    def __init__(
        self,
        design: Design,
        cells: DataFrame,
        slopes: dict[Hashable, SlopeEstimates],
        converged: bool,
    ) -> None:
        self.design = design
        self.converged = converged
        self._cells = cells
        self._slopes = slopes

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: ModelSpec = HIGH_VALUE_MODEL,
        by: str | None = None,
        max_passes: int = MAX_PASSES,
    ) -> LogisticModel:
        """Fit `spec`, whose target is 0 or 1, to the rows with no nulls in the model's columns.

        Warns if the classes are separable, as there is then no finite maximum, and warns separately if the fit is
        still improving after `max_passes`. In both cases the estimates from the last iteration are kept.
        """
        design = Design(df, spec, by)
        training_df = design.usable(design.encode(df)).selectExpr(
            "_fit", "_level", *spec.x_columns, f"2 * {spec.target} - 1 AS _sign"
        )
        training_df.persist()
        try:
            initial_df = training_df.selectExpr(
                "*", "0D AS _intercept", "0D AS _step", "0D AS _eta"
            )
            (cells, stats), fitted = design.settle_terms(
                lambda: _run_newton_pass(design, initial_df)
            )
            has_pure_level = not cells.filter(_IS_PURE).isEmpty()
            states = {fit: _OptimizerState(fitted[fit]) for fit in design.fits}
            # Saturate single-class levels immediately; Newton's method would need one pass per unit of log-odds.
            cells = _apply_optimizer_step(
                design,
                cells,
                stats,
                states,
                f"if({_IS_PURE}, sign(_gradient[0]) * {_SATURATION_LOGIT}D, 0)",
            )
            for _ in range(1, max_passes):
                if all(state.finished for state in states.values()):
                    break
                slope_values = {
                    fit: state.slopes.values for fit, state in states.items()
                }
                cells, stats = _run_newton_pass(
                    design,
                    design.with_linear_predictor(training_df, cells, slope_values),
                )
                cells = _apply_optimizer_step(design, cells, stats, states)
        finally:
            training_df.unpersist()

        separated = has_pure_level or any(
            state.finished and not state.converged for state in states.values()
        )
        unfinished = not all(state.finished for state in states.values())
        if separated:
            warnings.warn(
                f"{spec.name}: the fit did not converge, as the classes are separated",
                ModelWarning,
            )
        if unfinished:
            warnings.warn(
                f"{spec.name}: the fit was still improving after {max_passes} passes",
                ModelWarning,
            )
        slopes = {fit: state.slopes for fit, state in states.items()}
        return cls(design, cells, slopes, converged=not (separated or unfinished))

    def coefficients(self) -> DataFrame:
        """Return one row per term, with its standard error from the information matrix and a two-sided z-test."""
        statistic = F.try_divide("estimate", "std_error")
        return self.design.report(self._cells, self._slopes).select(
            *self.design.labels,
            "term",
            "estimate",
            "std_error",
            statistic.alias("statistic"),
            normal_p_value(statistic).alias("p_value"),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of class 1 and the `predicted` class.

        Both are null for rows with a null predictor or an unseen factor level.
        """
        slope_values = {fit: slopes.values for fit, slopes in self._slopes.items()}
        scored = self.design.with_linear_predictor(
            self.design.encode(df), self._cells, slope_values
        )
        with_probability = evaluate_once(
            scored, df.columns, {"probability": F.expr("1 / (1 + exp(-_eta))")}
        )
        return with_probability.selectExpr(
            "*", f"int(probability >= {DECISION_THRESHOLD}D) AS predicted"
        )


def _run_newton_pass(design: Design, predictions: DataFrame) -> PassResult:
    # For numerical stability, use the odds of the less likely class, which neither overflow nor round to 1.
    return design.sum_cells(
        predictions.selectExpr(
            "*", "_sign * _eta AS _margin", "exp(-abs(_eta)) AS _odds"
        ),
        weight="_odds / ((1 + _odds) * (1 + _odds))",
        residual="_sign * if(_margin > 0, _odds, 1) / (1 + _odds)",
        loss="2 * (log1p(_odds) + greatest(-_margin, 0))",
        carried=["_intercept", "_step"],
    )


def _apply_optimizer_step(
    design: Design,
    cells: DataFrame,
    stats: dict[Hashable, SufficientStats],
    states: dict[Hashable, _OptimizerState],
    extra_step: str = "0",
) -> DataFrame:
    """Advance each fit by one step and return the cells with the updated `_intercept` and its latest `_step`."""
    updates = design.with_fit_array(
        cells, "_move", {fit: state.move(stats[fit]) for fit, state in states.items()}
    )
    mean_offset = dot_product_expr(
        "_move", [f"_mean[{i}]" for i in range(len(design.spec.numeric))], start=2
    )
    newton_step = (
        f"zeroifnull(try_divide(_gradient[0], _weight)) - {mean_offset} + {extra_step}"
    )
    step = f"if(_move[0] = 1, {newton_step}, _step / 2)"
    intercept = f"_intercept + (_move[0] - _move[1]) * {step}"
    return updates.selectExpr(
        "_fit",
        "_cell",
        "_weight",
        "_mean",
        f"{intercept} AS _intercept",
        f"{step} AS _step",
    )
