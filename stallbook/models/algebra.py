"""Linear algebra for fitting models from Spark-aggregated cross products. No matrix grows with the factor levels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Bound on the relative rounding error in a difference of two sums of squares.
SUM_NOISE = 1e-11
# Bound on the relative rounding error in a sum of squared differences.
VALUE_NOISE = 1e-24

# A column is only used as a pivot if earlier columns leave more than this fraction of its sum of squares unexplained.
_INDEPENDENCE_THRESHOLD = 1e-7


@dataclass(frozen=True)
class Basis:
    """A change of basis: `matrix` maps a row's raw values (1, numeric predictors, target) to working values.

    `raw_squares` holds the sums of squares of the raw values.
    """

    matrix: np.ndarray
    raw_squares: np.ndarray

    @classmethod
    def choose(
        cls, triangle: Sequence[float], damped_sums: Sequence[float], n_pivots: int
    ) -> Basis:
        """Build a unit lower triangular matrix that projects the first `n_pivots` columns out of all later ones.

        `triangle` is the upper triangle of the cross-product matrix. Columns are centred on the weighted mean from
        `damped_sums`, because an outlier row can dominate the unweighted mean. The result need not be accurate: the
        fit is invariant under any such matrix, which only has to remove most of the collinearity.
        """
        products = symmetric_from_triangle(triangle)
        matrix = np.eye(len(products))
        reduced = products.copy()
        for pivot in range(min(n_pivots, int(products[0, 0]))):
            if reduced[pivot, pivot] > _INDEPENDENCE_THRESHOLD * products[pivot, pivot]:
                trailing = slice(pivot + 1, None)
                multipliers = reduced[trailing, pivot] / reduced[pivot, pivot]
                matrix[trailing] -= np.outer(multipliers, matrix[pivot])
                reduced[trailing] -= np.outer(multipliers, reduced[pivot])
        if damped_sums[0]:
            matrix[1:, 0] -= matrix[1:] @ np.divide(damped_sums, damped_sums[0])
        return cls(matrix, np.diag(products))

    @property
    def baseline(self) -> np.ndarray:
        """Coefficients of the baseline prediction that the change of basis subtracts from the target."""
        return np.linalg.solve(self.matrix[:-1, :-1].T, -self.matrix[-1, :-1])


@dataclass(frozen=True)
class SufficientStats:
    """Sufficient statistics for one fit: the sums of the loss, weight * x * x' and residual * x over its rows.

    `between` is the component explained by the per-cell intercepts, for the predictors followed by the residual.
    """

    rows: int
    cells: int
    loss: float
    products: np.ndarray
    gradient: np.ndarray
    between: np.ndarray

    @classmethod
    def of(
        cls,
        rows: int,
        cells: int,
        loss: float,
        products: Sequence,
        gradient: Sequence,
        between: Sequence,
    ) -> SufficientStats:
        """Create an instance with `products` and `between` given as flattened upper triangles."""
        return cls(
            rows,
            cells,
            loss,
            symmetric_from_triangle(products),
            np.array(gradient),
            symmetric_from_triangle(between),
        )

    @classmethod
    def of_no_rows(cls, width: int) -> SufficientStats:
        return cls(
            0,
            0,
            0.0,
            np.zeros((width, width)),
            np.zeros(width),
            np.zeros((width, width)),
        )

    @property
    def within(self) -> np.ndarray:
        """The normal-equations matrix for the slopes, after eliminating the per-cell intercepts."""
        return self.products[1:, 1:] - self.between[:-1, :-1]

    def newton_step(self, fitted: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the slope update, the inverse of `within`, and the combined gain from slopes and intercepts."""
        gradient = self.gradient[1:] - self.between[:-1, -1]
        inverse = invert(self.within, fitted)
        step = inverse @ gradient
        return step, inverse, gradient @ step + self.between[-1, -1]

    def independent(
        self, basis: Basis, n_leading: int
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return a mask of the predictors that are linearly independent of earlier ones within cells.

        The first `n_leading` predictors precede the factor. If one of them varies only between cells, a level must be
        dropped instead; the second result is then a linear combination of predictors that is constant in every cell.
        """
        tolerance = (
            SUM_NOISE * np.diag(self.products) + VALUE_NOISE * basis.raw_squares[:-1]
        )
        fitted = _find_independent_terms(
            self.within, tolerance[1:], self.rows - self.cells
        )
        aliased = np.flatnonzero(
            (
                _find_independent_terms(self.products, tolerance, self.rows)[1:]
                & ~fitted
            )[:n_leading]
        )
        if self.cells < 2 or not len(aliased):
            return fitted, None
        term = aliased[0]
        combination = (
            -invert(self.within, fitted & (np.arange(len(fitted)) < term))
            @ self.within[term]
        )
        combination[term] = 1
        return fitted, combination


@dataclass(frozen=True)
class SlopeEstimates:
    """Slope estimates for the working predictors, with covariance `inverse` times `variance`.

    The reported coefficients are the intercept and these `values`, plus `offsets`.
    """

    values: np.ndarray
    fitted: np.ndarray
    inverse: np.ndarray
    variance: float = 1.0
    offsets: np.ndarray | float = 0.0

    def report(
        self, basis: Basis, intercept: float, weight: float, mean: Sequence[float]
    ) -> list[tuple]:
        """Return (estimate, standard error) for the intercept and each raw predictor, with None where undefined.

        `intercept`, `weight` and `mean` describe the base cell.
        """
        to_raw = basis.matrix[:-1, :-1].T
        jacobian = to_raw @ np.vstack([np.negative(mean), np.eye(len(mean))])
        variances = np.diag(jacobian @ self.inverse @ jacobian.T) + to_raw[:, 0] / max(
            weight, 1e-300
        )
        std_errors = np.sqrt(np.maximum(variances, 0) * self.variance)
        estimates = to_raw @ (np.r_[intercept, self.values] + self.offsets)
        return [
            (
                float(estimate) if is_fitted else None,
                float(std_error) if is_fitted and np.isfinite(std_error) else None,
            )
            for estimate, std_error, is_fitted in zip(
                estimates, std_errors, [True, *self.fitted]
            )
        ]


def solve_least_squares(
    stats: SufficientStats, basis: Basis, fitted: np.ndarray
) -> tuple[SlopeEstimates, tuple[int, int, float, float]]:
    """Return the slope estimates and (row count, fitted term count, residual sum of squares, total sum of squares)."""
    corrections, inverse, gain = stats.newton_step(fitted)
    n_terms = stats.cells + int(fitted.sum())
    residual_dof = stats.rows - n_terms

    slopes = basis.baseline[1:] + corrections
    target_coefs = np.r_[basis.baseline[1:], 1]
    target_sum = target_coefs @ np.r_[stats.products[0, 1:], stats.gradient[0]]
    explained_ss = slopes @ stats.within @ slopes
    if stats.cells > 1:
        explained_ss += (
            target_coefs @ stats.between @ target_coefs - target_sum**2 / stats.rows
        )

    tolerance = SUM_NOISE * stats.loss + VALUE_NOISE * basis.raw_squares[-1]
    residual_ss = stats.loss - gain if residual_dof else 0.0
    residual_ss, explained_ss = (
        float(ss) if ss > tolerance else 0.0 for ss in (residual_ss, explained_ss)
    )
    variance = residual_ss / residual_dof if residual_dof else float("nan")
    totals = (stats.rows, n_terms, residual_ss, residual_ss + explained_ss)
    return (
        SlopeEstimates(corrections, fitted, inverse, variance, basis.baseline),
        totals,
    )


def invert(products: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Invert the submatrix of the fitted terms, leaving zeros elsewhere. It is scaled to a unit diagonal first."""
    block = np.ix_(fitted, fitted)
    norms = np.sqrt(np.maximum(np.abs(np.diag(products)[fitted]), 1e-150))
    scale = np.outer(norms, norms)
    inverse = np.zeros_like(products)
    inverse[block] = np.linalg.pinv(products[block] / scale, hermitian=True) / scale
    return inverse


def symmetric_from_triangle(triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    matrix = np.zeros((int(np.sqrt(2 * len(triangle))),) * 2)
    matrix[np.triu_indices(len(matrix))] = triangle
    return matrix + np.triu(matrix, 1).T


def _find_independent_terms(
    products: np.ndarray, tolerance: np.ndarray, most: int
) -> np.ndarray:
    """Flag up to `most` terms that are linearly independent of earlier ones, using Gaussian elimination in order."""
    reduced = products.copy()
    is_independent = np.zeros(len(products), dtype=bool)
    for term in range(len(products)):
        pivot = reduced[term, term]
        if pivot > tolerance[term] and is_independent.sum() < most:
            is_independent[term] = True
            reduced[term:, term:] -= (
                np.outer(reduced[term:, term], reduced[term, term:]) / pivot
            )
    return is_independent
