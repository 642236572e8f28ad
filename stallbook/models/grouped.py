"""Per-group least squares for any number of groups: Spark aggregates each group, and executors solve the fits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.models import algebra
from stallbook.models.algebra import Basis, SufficientStats, solve_least_squares
from stallbook.models.design import (
    ModelSpec,
    compute_cell_sums,
    compute_fit_sums,
    raw_sums,
    working_value_exprs,
)
from stallbook.models.linear import (
    FIT_TOTALS_SCHEMA,
    least_squares_exprs,
    with_inference,
)
from stallbook.operators.frames import broadcast_if_small, null_safe_left_join
from stallbook.operators.order_statistics import INTERCEPT

# Pickle the algebra module by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(algebra)


def fit_each_group(df: DataFrame, spec: ModelSpec, by: str) -> DataFrame:
    """Return `LinearModel.terms` for each value of `by` with at least one null-free row. The factor is excluded."""
    spec = spec.without_factor()
    term_names = [INTERCEPT, *spec.numeric]
    df = df.select(by, spec.target, *spec.numeric).dropna(
        subset=[spec.target, *spec.numeric]
    )

    @F.arrow_udf("array<double>")
    def compute_basis(raw_sums: pa.Array) -> pa.Array:
        bases = (
            Basis.choose(*sums.values(), len(term_names))
            for sums in raw_sums.to_pylist()
        )
        return pa.array(
            [basis.matrix[:, :-1].ravel() for basis in bases], pa.list_(pa.float64())
        )

    def solve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtypes = [
            pa.string(),
            pa.float64(),
            pa.float64(),
            pa.int64(),
            pa.int64(),
            pa.float64(),
            pa.float64(),
        ]
        for batch in batches:
            term_rows = []
            for group in batch.to_pylist():
                basis = Basis.choose(*group["raw"].values(), len(term_names))
                stats = SufficientStats.of(**group["sums"])
                slopes, totals = solve_least_squares(
                    stats, basis, stats.independent(basis, 0)[0]
                )
                mean = stats.products[0, 1:] / stats.rows
                estimates = slopes.report(
                    basis,
                    stats.gradient[0] / stats.rows - mean @ slopes.values,
                    stats.rows,
                    mean,
                )
                term_rows += [
                    (group[by], name, *pair, *totals)
                    for name, pair in zip(term_names, estimates)
                ]
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*term_rows), [batch[by].type, *dtypes])
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in schema.split(", ")]
            )

    schema = f"{by} {df.schema[by].dataType.simpleString()}, term string, estimate double, std_error double, {FIT_TOTALS_SCHEMA}"
    raw_sums_df = raw_sums(df, spec, [by]).selectExpr(
        by, "struct(products, damped) AS raw"
    )
    bases_df = broadcast_if_small(
        raw_sums_df.withColumn("_basis", compute_basis("raw"))
    )
    encoded_df = null_safe_left_join(df, bases_df.drop("raw"), [by]).selectExpr(
        by, spec.target, *working_value_exprs(spec)
    )
    sums_df = compute_fit_sums(
        compute_cell_sums(encoded_df, spec, [by], *least_squares_exprs(spec)), spec, by
    )
    packed_df = sums_df.select(by, F.struct(*sums_df.columns[1:]).alias("sums"))
    return with_inference(
        null_safe_left_join(packed_df, bases_df.drop("_basis"), [by]).mapInArrow(
            solve_groups, schema
        )
    )
