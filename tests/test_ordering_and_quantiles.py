"""Tests for distributed sorting and quantiles on groups that span many tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook import runtime
from stallbook.operators import quantiles
from stallbook.operators.ordering import number_rows, running_totals
from tests.brute_force import column_array, group_rows
from tests.support import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

PROBABILITIES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}


@pytest.fixture(scope="module")
def values(spark):
    """Build edge-case groups: large and skewed, large with two distinct values, null-keyed, tiny, and all-null."""
    rng = random.Random(3)
    groups = {
        "hot": [
            rng.choice([5.0, rng.gauss(0, 1e6), rng.expovariate(1)])
            for _ in range(40_001)
        ],
        "step": [0.0, 1.0] * 6_000,
        None: [rng.random() for _ in range(500)],
        "pair": [1.0, 2.0, None],
        "one": [-7.0],
        "none": [None],
    }
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    indexed_rows = [(n, *row) for n, row in enumerate(rng.sample(rows, len(rows)))]
    df = runtime.create_local_dataframe(
        spark, indexed_rows, "id int, name string, value double"
    )
    return runtime.materialize(df.repartition(7))


def compute_numpy_quantiles(df, by):
    return [
        dict(zip(by, key), n_values=len(rows))
        | {
            name: np.quantile(column_array(rows, "value"), p)
            for name, p in PROBABILITIES.items()
        }
        for key, rows in group_rows(
            collect_rows(df.dropna(subset="value")), *by
        ).items()
    ]


@pytest.mark.parametrize("by", [[], ["name"]])
@pytest.mark.parametrize("summary_limit", [runtime.MAX_SUMMARY_ROWS, 3])
def test_row_numbers_match_in_memory_sort(values, by, summary_limit, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_SUMMARY_ROWS", summary_limit)
    non_null_df = values.dropna(subset="value")
    expected = [
        {**row, "position": position, "group_size": len(rows)}
        for rows in group_rows(collect_rows(non_null_df), *by).values()
        for position, row in enumerate(
            sorted(rows, key=lambda row: (-row["value"], row["id"])), start=1
        )
    ]
    assert_rows_equal(number_rows(non_null_df, [F.desc("value"), "id"], by), expected)


@pytest.mark.parametrize("by", [[], ["name"]])
def test_running_totals_accumulate_across_partitions(values, by):
    weighted_df = values.selectExpr("id", "name", "id % 7 AS w")
    expected = []
    for rows in group_rows(collect_rows(weighted_df.orderBy("id")), *by).values():
        totals = list(accumulate(row["w"] for row in rows))
        expected += [
            {**row, "w_so_far": running_total, "w_total": totals[-1]}
            for row, running_total in zip(rows, totals)
        ]
    assert_rows_equal(running_totals(weighted_df, "id", ["w"], by), expected)


@pytest.mark.parametrize("by", [[], ["name"]])
@pytest.mark.parametrize(
    "method", [quantiles.exact_quantiles, quantiles.sorted_quantiles]
)
def test_quantiles_match_numpy(values, method, by):
    assert_rows_equal(
        method(values, "value", PROBABILITIES, by),
        compute_numpy_quantiles(values, by),
        rel=1e-12,
        absolute=0,
    )


@pytest.mark.parametrize(
    "module, limit", [(quantiles, "MAX_BRACKETED_ROWS"), (runtime, "MAX_SUMMARY_ROWS")]
)
def test_quantiles_stay_exact_beyond_the_size_limits(
    values, module, limit, monkeypatch
):
    monkeypatch.setattr(module, limit, 2)
    result_df = quantiles.exact_quantiles(values, "value", PROBABILITIES, ["name"])
    assert_rows_equal(
        result_df, compute_numpy_quantiles(values, ["name"]), rel=1e-12, absolute=0
    )


@pytest.mark.parametrize(
    "method", [quantiles.exact_quantiles, quantiles.sorted_quantiles]
)
def test_all_null_input_has_no_quantiles(values, method):
    all_null_df = values.filter("name = 'none'")
    assert collect_rows(method(all_null_df, "value", quantiles.MEDIAN)) == [
        {"n_values": 0, "median": None}
    ]
    assert collect_rows(method(all_null_df, "value", quantiles.MEDIAN, ["name"])) == []
