"""Model terms and cross-product aggregation passes shared by linear and logistic regression.

Each row belongs to one *cell*: the combination of its fit and its factor level. Every cell has its own intercept, so
the factor's block of the normal equations is diagonal and Spark eliminates it per cell. Only the system for the numeric
predictors is solved on the driver; the cell intercepts are then derived in a DataFrame. As a result, a factor can have
any cardinality, no one-hot encoding is needed, and multiple fits (folds, run dates) share each pass.

A single customer with a third of all orders makes spend, frequency and quantity so collinear that naive cross products
lose all other customers to rounding error. A first pass therefore computes a basis that roughly orthogonalizes the
columns, and later passes use the transformed columns. A row's *x* is 1 followed by these working predictors.
"""

from __future__ import annotations

import json
import warnings
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stallbook.errors import ModelWarning
from stallbook.models.algebra import Basis, SlopeEstimates, SufficientStats
from stallbook.operators.frames import broadcast_if_small, evaluate_once
from stallbook.operators.order_statistics import INTERCEPT
from stallbook.runtime import create_local_dataframe

# A level's mean must differ from the base mean by this many standard deviations to count as different.
_LEVEL_NOISE = 1e-6

# The per-cell DataFrame, and each fit's sufficient statistics keyed by its value in the grouping column.
PassResult = tuple[DataFrame, dict[Hashable, SufficientStats]]


@dataclass(frozen=True)
class ModelSpec:
    """A model's target and its predictors in term order. `factor` names the single categorical predictor."""

    name: str
    target: str
    predictors: tuple[str, ...]
    factor: str | None = None

    @property
    def numeric(self) -> list[str]:
        return [name for name in self.predictors if name != self.factor]

    @property
    def x_columns(self) -> list[str]:
        return [f"_x{i}" for i in range(1 + len(self.numeric))]

    @property
    def leading(self) -> int:
        """The number of predictors before the factor."""
        return (
            self.predictors.index(self.factor) if self.factor else len(self.predictors)
        )

    def without_factor(self) -> ModelSpec:
        return ModelSpec(self.name, self.target, tuple(self.numeric))


@dataclass(frozen=True)
class TermEncoding:
    """Encoding for one fit. `base` lists the reference levels, which have no separate intercept; None means all."""

    base: tuple[str, ...] | None
    basis: Basis


class Design:
    """Model terms for a single fit, or for one fit per value of `by`, a low-cardinality column such as the fold.

    If `like` is given, the single fit reuses that design's terms, even if some levels are missing from its own data.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: ModelSpec,
        by: str | None = None,
        like: Design | None = None,
    ) -> None:
        self.spark = df.sparkSession
        self.spec = spec
        self.by = by
        self._key_type = df.schema[by].dataType.simpleString() if by else "int"

        level_sums = broadcast_if_small(
            raw_sums(self._labelled(df), spec, ["_key", "_level"])
        )
        summaries_by_fit = defaultdict(list, {} if by else {0: []})
        for row in self._per_fit(level_sums).collect():
            summaries_by_fit[row["_key"]].append(row)
        self.fits = {
            fit: _choose_terms(spec, rows, like and like.fits[fit])
            for fit, rows in summaries_by_fit.items()
        }
        nonempty_df = self._with_cell(
            level_sums.filter("products[0] > 0").withColumn("_fit", self._fit_number())
        )
        self._indicators = (
            like._indicators
            if like
            else nonempty_df.filter("_cell != ''").select("_key", "_fit", "_level")
        )

    @property
    def key(self) -> list[str]:
        """The grouping columns that identify a fit."""
        return [self.by] if self.by else []

    @property
    def labels(self) -> list[Column | str]:
        """The leading columns of a result table: the grouping key and the model name."""
        return [*self.key, F.lit(self.spec.name).alias("model_name")]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `_fit` (null if any numeric predictor is null), `_level`, and the `working_value_exprs` columns."""
        is_complete = F.expr(_all_not_null_expr(self.spec.numeric))
        indexed_df = self._labelled(df).withColumn(
            "_fit", F.when(is_complete, self._fit_number())
        )
        bases = {
            fit: encoding.basis.matrix[:, :-1] for fit, encoding in self.fits.items()
        }
        return self.with_fit_array(indexed_df, "_basis", bases).selectExpr(
            *df.columns, "_fit", "_level", *working_value_exprs(self.spec)
        )

    def usable(self, encoded_df: DataFrame) -> DataFrame:
        """Filter to the encoded rows usable for training: those with a non-null fit, cell and target."""
        return self._with_cell(encoded_df).filter(
            _all_not_null_expr(["_fit", "_cell", self.spec.target])
        )

    def with_fit_array(
        self, df: DataFrame, name: str, arrays: Mapping[Hashable, Sequence]
    ) -> DataFrame:
        """Add a column `name` containing the flattened array for each row's fit.

        The values are passed as a single literal, so Spark reuses the compiled stage when only they change.
        """
        flattened = [np.ravel(arrays[fit]).tolist() for fit in self.fits]
        fit_array = F.from_json(F.lit(json.dumps(flattened)), "array<array<double>>")[
            F.col("_fit")
        ]
        return evaluate_once(df, ["*"], {name: fit_array})

    def with_linear_predictor(
        self,
        encoded_df: DataFrame,
        cells_df: DataFrame,
        slopes: Mapping[Hashable, np.ndarray],
    ) -> DataFrame:
        """Join each row to its cell and add the linear predictor `_eta`: `_intercept` plus x times the slopes.

        The added columns are null if the row matches no fit, has a null predictor, or has an unseen level.
        """
        joined_df = self._with_cell(encoded_df).join(
            cells_df, ["_fit", "_cell"], "left"
        )
        eta = f"_intercept + {dot_product_expr('_slopes', self.spec.x_columns[1:])} AS _eta"
        return self.with_fit_array(joined_df, "_slopes", slopes).selectExpr("*", eta)

    def sum_cells(
        self,
        usable_df: DataFrame,
        weight: str,
        residual: str,
        loss: str,
        carried: Sequence[str] = (),
    ) -> PassResult:
        """Run one `compute_cell_sums` pass over usable rows, adding each cell's `_weight` and the `_mean` of its x."""
        group_cols = ["_fit", "_cell", *carried]
        cells_df = broadcast_if_small(
            compute_cell_sums(
                self._with_cell(usable_df),
                self.spec,
                group_cols,
                weight,
                residual,
                loss,
            )
        )
        stats = {
            fit: SufficientStats.of(*sums)
            for fit, *sums in compute_fit_sums(cells_df, self.spec, "_fit").collect()
        }
        empty_stats = SufficientStats.of_no_rows(len(self.spec.x_columns))
        means = ", ".join(
            f"zeroifnull(try_divide(_products[{i + 1}], _weight))"
            for i in range(len(self.spec.numeric))
        )
        cell_stats_df = cells_df.selectExpr(
            "*", "_products[0] AS _weight", f"array({means}) AS _mean"
        )
        return cell_stats_df, {
            fit: stats.get(fit_index, empty_stats)
            for fit_index, fit in enumerate(self.fits)
        }

    def settle_terms(
        self, run_pass: Callable[[], PassResult]
    ) -> tuple[PassResult, dict[Hashable, np.ndarray]]:
        """Run the first pass and return its result with a mask of the predictors retained in each fit.

        A level whose indicator is collinear with earlier terms is merged into the base, and the pass is rerun. This
        happens at most once per predictor.
        """
        while True:
            cells_df, stats = run_pass()
            rank_checks = {
                fit: stats[fit].independent(encoding.basis, self.spec.leading)
                for fit, encoding in self.fits.items()
            }
            aliased = {
                fit: combination
                for fit, (_, combination) in rank_checks.items()
                if combination is not None
            }
            if not [
                fit
                for fit in aliased
                if self._give_up_level(fit, cells_df, stats[fit], aliased[fit])
            ]:
                return (cells_df, stats), {
                    fit: fitted for fit, (fitted, _) in rank_checks.items()
                }

    def report(
        self, cells_df: DataFrame, slopes: Mapping[Hashable, SlopeEstimates]
    ) -> DataFrame:
        """Return `term`, `estimate` and `std_error` for each `_fit` in term order, with null where undefined."""
        width = len(self.spec.numeric)
        names = [INTERCEPT, *self.spec.numeric]
        cells_df = cells_df.select("_fit", "_cell", "_intercept", "_weight", "_mean")
        base_cells = {
            fit_index: base
            for fit_index, _, *base in cells_df.filter("_cell = ''").collect()
        }
        coef_rows, constants = [], {}
        for fit_index, (fit, encoding) in enumerate(self.fits.items()):
            intercept, weight, mean = base = base_cells.get(
                fit_index, (0.0, 0.0, [0.0] * width)
            )
            estimates = (
                slopes[fit].report(encoding.basis, *base)
                if fit_index in base_cells
                else [(None, None)] * len(names)
            )
            coef_rows += [
                (fit, fit_index, 2 * i, name, *estimates[i])
                for i, name in enumerate(names)
            ]
            constants[fit] = [*mean, intercept, weight, slopes[fit].variance]

        levels_df = self._with_cell(self._indicators).join(
            cells_df.filter("_cell != ''"), ["_fit", "_cell"], "left"
        )
        levels_df = self.with_quadratic_form(
            self.with_fit_array(levels_df, "_base", constants),
            [f"_mean[{i}] - _base[{i}]" for i in range(width)],
            slopes,
        )
        variance = f"(try_divide(1, _weight) + try_divide(1, _base[{width + 1}]) + _form) * _base[{width + 2}]"
        contrasts_df = levels_df.selectExpr(
            "_key",
            "_fit",
            f"{2 * self.spec.leading + 1}",
            f"concat('{self.spec.factor}', _level)",
            f"_intercept - _base[{width}]",
            f"nanvl(sqrt({variance}), NULL)",
        )
        schema = f"_key {self._key_type}, _fit int, _place int, term string, estimate double, std_error double"
        terms_df = (
            create_local_dataframe(self.spark, coef_rows, schema)
            .union(contrasts_df)
            .orderBy("_fit", "_place", "term")
        )
        return self._with_key(terms_df).drop("_place")

    def with_quadratic_form(
        self,
        df: DataFrame,
        vector: list[str],
        slopes: Mapping[Hashable, SlopeEstimates],
    ) -> DataFrame:
        """Add `_form` = v'Mv, where v is a vector of SQL expressions and M is the `inverse` for the row's fit."""
        row, column = np.triu_indices(len(vector))
        entries = {
            fit: fitted.inverse[row, column] * np.where(row == column, 1, 2)
            for fit, fitted in slopes.items()
        }
        form_expr = dot_product_expr(
            "_entries", _pairwise_product_exprs([f"({value})" for value in vector])
        )
        return self.with_fit_array(df, "_entries", entries).selectExpr(
            "*", f"{form_expr} AS _form"
        )

    def frame(self, rows_by_fit: Mapping[Hashable, Sequence], schema: str) -> DataFrame:
        """Create a small DataFrame with one row per fit, prefixed with the `by` column if there is one."""
        keyed_rows = [(fit, *row) for fit, row in rows_by_fit.items()]
        return self._with_key(
            create_local_dataframe(
                self.spark, keyed_rows, f"_key {self._key_type}, {schema}"
            )
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("_key", self.by) if self.by else df.drop("_key")

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{self.by or 0} AS _key",
            f"string({self.spec.factor or 'NULL'}) AS _level",
        )

    def _fit_number(self) -> Column:
        matches = (
            F.when(F.col("_key").eqNullSafe(fit), fit_index)
            for fit_index, fit in enumerate(self.fits)
        )
        return F.coalesce(*matches, F.lit(None).cast("int"))

    def _with_cell(self, df: DataFrame) -> DataFrame:
        """Set `_cell`: an empty string for base levels, and null if the fit requires a level and the row has none."""
        is_base = F.lit(False)
        for fit_index, encoding in enumerate(self.fits.values()):
            is_base |= (F.col("_fit") == fit_index) & (
                encoding.base is None or F.col("_level").isin(*encoding.base)
            )
        return df.withColumn(
            "_cell", F.when(is_base, "").otherwise(F.concat(F.lit("="), "_level"))
        )

    def _per_fit(self, level_sums: DataFrame) -> DataFrame:
        """Aggregate the raw sums to at most two rows per fit: one for non-null levels and one for the null level."""
        n_cols = len(self.spec.numeric) + 2
        return level_sums.groupBy(
            "_key", F.expr("_level IS NOT NULL AS has_level")
        ).agg(
            F.count("_level").alias("n_levels"),
            *(
                F.expr(f"{agg}(_level) FILTER (WHERE products[0] > 0) AS {agg}_level")
                for agg in ("min", "max")
            ),
            _sum_each(
                f"products[{i}]" for i in range(n_cols * (n_cols + 1) // 2)
            ).alias("products"),
            _sum_each(f"damped[{i}]" for i in range(n_cols)).alias("damped"),
        )

    def _give_up_level(
        self,
        fit: Hashable,
        cells_df: DataFrame,
        stats: SufficientStats,
        combination: np.ndarray,
    ) -> bool:
        """Merge into the base the last level where `combination` differs from the base value. Return False if none."""
        fit_cells = self.with_fit_array(
            cells_df, "_combination", dict.fromkeys(self.fits, combination)
        ).filter(F.col("_fit") == list(self.fits).index(fit))
        value = F.expr(
            dot_product_expr(
                "_combination", [f"_mean[{i}]" for i in range(len(combination))]
            )
        )
        scale = np.sqrt(
            combination @ stats.products[1:, 1:] @ combination / stats.products[0, 0]
        )
        (base_value,) = fit_cells.filter("_cell = ''").select(value).first()
        (last_cell,) = (
            fit_cells.filter(F.abs(value - base_value) > float(_LEVEL_NOISE * scale))
            .agg(F.max("_cell"))
            .first()
        )
        if last_cell:
            self.fits[fit] = replace(
                self.fits[fit], base=(*self.fits[fit].base, last_cell[1:])
            )
        return bool(last_cell)


def raw_sums(df: DataFrame, spec: ModelSpec, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's raw cross `products` and its `damped` sums, with rows scaled to a max absolute value of 1.

    Rows containing a null are treated as all zeros, so they contribute nothing but their group still appears.
    """
    columns = [*spec.numeric, spec.target]
    raw_exprs = {
        f"v{i}": f"if({_all_not_null_expr(columns)}, double({value}), 0)"
        for i, value in enumerate(["1", *columns])
    }
    return (
        df.selectExpr(
            *group_cols, *(f"{value} AS {name}" for name, value in raw_exprs.items())
        )
        .selectExpr(
            "*",
            f"greatest(1D, {', '.join(f'abs({name})' for name in raw_exprs)}) AS size",
        )
        .groupBy(*group_cols)
        .agg(
            _sum_each(_pairwise_product_exprs(list(raw_exprs))).alias("products"),
            _sum_each(f"{name} / size" for name in raw_exprs).alias("damped"),
        )
    )


def working_value_exprs(spec: ModelSpec) -> list[str]:
    """Build SQL for the `x_columns` and for `_baseline`, the component of the target removed by the `_basis` array."""
    raw_exprs = ["1D", *spec.numeric]
    *x_exprs, target_expr = (
        dot_product_expr("_basis", raw_exprs[: i + 1], i * len(raw_exprs))
        for i in range(len(raw_exprs) + 1)
    )
    return [
        *(f"{expr} AS {name}" for expr, name in zip(x_exprs, spec.x_columns)),
        f"-{target_expr} AS _baseline",
    ]


def compute_cell_sums(
    df: DataFrame,
    spec: ModelSpec,
    group_cols: Sequence[str],
    weight: str,
    residual: str,
    loss: str,
) -> DataFrame:
    """Compute each cell's row count and its sums of the SQL expression `loss`, weight * x * x' and residual * x."""
    return (
        df.selectExpr("*", f"{weight} AS _row_weight", f"{residual} AS _residual")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("_rows"),
            F.expr(f"sum({loss}) AS _loss"),
            _sum_each(
                f"_row_weight * {product}"
                for product in _pairwise_product_exprs(spec.x_columns)
            ).alias("_products"),
            _sum_each(f"_residual * {x}" for x in spec.x_columns).alias("_gradient"),
        )
    )


def compute_fit_sums(cells_df: DataFrame, spec: ModelSpec, fit_col: str) -> DataFrame:
    """Aggregate cells by `fit_col`, returning that column followed by the arguments of `SufficientStats.of`."""
    width = len(spec.x_columns)
    totals = [*(f"_products[{i}]" for i in range(1, width)), "_gradient[0]"]
    between = (
        f"{product} / greatest(_products[0], 1e-150)"
        for product in _pairwise_product_exprs(totals)
    )
    return cells_df.groupBy(fit_col).agg(
        F.sum("_rows").alias("rows"),
        F.count("*").alias("cells"),
        F.sum("_loss").alias("loss"),
        _sum_each(f"_products[{i}]" for i in range(width * (width + 1) // 2)).alias(
            "products"
        ),
        _sum_each(f"_gradient[{i}]" for i in range(width)).alias("gradient"),
        _sum_each(between).alias("between"),
    )


def dot_product_expr(array_col: str, values: Sequence[str], start: int = 0) -> str:
    """Build SQL for the dot product of `values` and the elements of `array_col` starting at index `start`."""
    return f"({' + '.join(f'{array_col}[{start + i}] * {value}' for i, value in enumerate(values))})"


def _all_not_null_expr(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _pairwise_product_exprs(columns: Sequence[str]) -> list[str]:
    """Build SQL for the upper triangle of the pairwise column products, in row-major order."""
    return [f"{a} * {b}" for a, b in combinations_with_replacement(columns, 2)]


def _sum_each(expressions: Iterable[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({expression})' for expression in expressions)})"
    )


def _choose_terms(
    spec: ModelSpec, summaries: list[Row], like: TermEncoding | None
) -> TermEncoding:
    has_factor = (
        like.base is not None if like else sum(row.n_levels for row in summaries) >= 2
    )
    if spec.factor and not (has_factor or like):
        warnings.warn(
            f"{spec.name}: {spec.factor} is left out, as it has fewer than two values",
            ModelWarning,
        )
    usable = [
        row
        for row in summaries
        if row.products[0] > 0 and (row.has_level or not has_factor)
    ]
    if not usable:
        n_cols = len(spec.numeric) + 2
        return TermEncoding(
            () if has_factor else None, Basis(np.eye(n_cols), np.zeros(n_cols))
        )

    # Predictors after the factor may be dropped as collinear, so they must not be mixed into other columns.
    n_pivots = 1 + (spec.leading if has_factor else len(spec.numeric))
    basis = Basis.choose(
        *(
            np.sum([row[name] for row in usable], axis=0)
            for name in ("products", "damped")
        ),
        n_pivots,
    )
    # If the first level has no rows, the other indicators sum to the intercept, so the last one is redundant.
    is_base_missing = like and like.base and like.base[0] != usable[0].min_level
    return TermEncoding(
        (
            (usable[0].max_level if is_base_missing else usable[0].min_level,)
            if has_factor
            else None
        ),
        basis,
    )
