"""Validate order statistics, iterative outlier detection, correlations and sketches against a NumPy reference."""

import math
from datetime import timedelta
from itertools import count, product

import numpy as np
import pytest

from stallbook.operators.customers import PROFILE_METRICS
from tests import brute_force
from tests.brute_force import LeastSquares, column_array, group_rows
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def orders(tables):
    return tables.stated("categorised_orders")


@pytest.fixture(scope="module")
def completed(orders):
    return [row for row in orders if row["status"] == "completed"]


def is_count_within_tolerance(estimate, rows, column):
    exact_count = len({row[column] for row in rows})
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def is_quantile_within_tolerance(estimate, values, p):
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((p - 0.001) * n), 1)
    max_rank = min(math.ceil((p + 0.001) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_amount_regression(dataset, orders, completed):
    fit = LeastSquares(completed, "total_amount", ["quantity"])
    common_fields = {
        "r_squared": fit.r_squared,
        "analysis_date": max(row["order_date"] for row in orders),
    }
    expected = [
        {
            "variable": term["term"],
            "coefficient": term["estimate"],
            "p_value": term["p_value"],
            **common_fields,
        }
        for term in fit.coefficients()
    ]
    assert_rows_equal(dataset("amount_quantity_regression"), expected)


def test_amount_regression_by_seller(dataset, completed):
    expected = []
    for (seller,), rows in group_rows(completed, "seller_id").items():
        stats = {"seller_id": seller, "n_obs": len(rows)} | dict.fromkeys(
            ["intercept", "slope", "r_squared", "p_value"]
        )
        if len(rows) > 2 and np.ptp(column_array(rows, "quantity")):
            fit = LeastSquares(rows, "total_amount", ["quantity"])
            stats |= {
                "intercept": fit.estimates[0],
                "slope": fit.estimates[1],
                "r_squared": fit.r_squared,
            }
            if fit.r_squared is not None and fit.r_squared <= 0.999999999:
                stats["p_value"] = fit.coefficients()[1]["p_value"]
        expected.append(stats)
    assert_rows_equal(
        dataset("amount_quantity_regression_by_seller"), expected, absolute=5.1e-7
    )


def test_quantity_group_ttest(dataset, completed):
    assert_rows_equal(
        dataset("quantity_group_ttest"), [brute_force.welch_test(completed)]
    )


def test_quantity_group_ttest_by_category_and_month(dataset, completed):
    expected = [
        {"category": category, "year_month": month, **brute_force.welch_test(rows)}
        for (category, month), rows in group_rows(
            completed, "category", "year_month"
        ).items()
    ]
    assert_rows_equal(
        dataset("quantity_group_ttest_by_category"), expected, absolute=5.1e-7
    )


def test_iterative_outlier_detection(dataset, tables):
    expected = []
    for metric in ("total_spend", "avg_order_value"):
        remaining = {
            row["customer_id"]: float(row[metric])
            for row in tables.stated("customer_metrics")
        }
        for round_no in count(1):
            threshold = brute_force.upper_fence(list(remaining.values()))
            anomaly_fields = {
                "anomaly_type": f"{metric}_outlier",
                "round_no": round_no,
                "threshold_value": threshold,
            }
            outlier_ids = [
                customer_id
                for customer_id, value in remaining.items()
                if value > threshold
            ]
            expected += [
                {"customer_id": c, "metric_value": remaining.pop(c), **anomaly_fields}
                for c in outlier_ids
            ]
            if not outlier_ids:
                break
    assert max(row["round_no"] for row in expected) > 1
    assert_rows_equal(dataset("customer_anomalies_repeated"), expected)


def test_correlations(dataset, tables):
    profiles = tables.stated("customer_metrics")
    expected = []
    for a, b in product(PROFILE_METRICS, repeat=2):
        non_null_rows = [row for row in profiles if None not in (row[a], row[b])]
        correlation = np.corrcoef(
            column_array(non_null_rows, a), column_array(non_null_rows, b)
        )[0, 1]
        expected.append(
            {
                "metric_a": a,
                "metric_b": b,
                "n_pairs": len(non_null_rows),
                "correlation": correlation,
            }
        )
    assert_rows_equal(dataset("eda_correlation_matrix"), expected)


def test_approx_monthly_distinct_counts_are_within_tolerance(dataset, orders):
    orders_by_period = {**group_rows(orders, "year_month"), ("all",): orders}
    result = dataset("kpi_monthly_approx")
    assert sorted((row["year_month"],) for row in result) == sorted(orders_by_period)
    for row in result:
        rows = orders_by_period[(row["year_month"],)]
        assert (row["n_orders"], row["total_revenue"]) == (
            len(rows),
            sum(o["total_amount"] for o in rows),
        )
        for entity in ("customer", "seller", "product"):
            assert is_count_within_tolerance(row[f"n_{entity}s"], rows, f"{entity}_id")


def test_approx_active_counts_are_within_tolerance(dataset, tables, orders):
    orders_by_date = group_rows(orders, "order_date")
    result = dataset("dashboard_actives_approx")
    assert sorted(row["end_date"] for row in result) == [
        row["day"] for row in tables.stated("order_calendar")
    ]
    for row in result:
        rows = [
            order
            for offset in range(30)
            for order in orders_by_date[(row["end_date"] - timedelta(offset),)]
        ]
        assert (row["orders"], row["revenue"]) == (
            len(rows),
            sum(o["total_amount"] for o in rows),
        )
        assert is_count_within_tolerance(row["active_sellers"], rows, "seller_id")
        assert is_count_within_tolerance(row["active_customers"], rows, "customer_id")


def test_approx_amount_quartiles_are_within_tolerance(dataset, completed):
    groups = group_rows(completed, "category", "year_month")
    result = dataset("order_amount_quartiles_approx")
    assert len(result) == len(groups)
    for row in result:
        amounts = column_array(
            groups[row["category"], row["year_month"]], "total_amount"
        )
        assert row["n_orders"] == len(amounts)
        assert row["q1"] <= row["median"] <= row["q3"]
        for column, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert is_quantile_within_tolerance(row[column], amounts, p)


def test_approx_outliers_match_values_above_reported_threshold(dataset, tables):
    profiles = tables.stated("customer_metrics")
    anomalies_by_type = group_rows(dataset("customer_anomalies_approx"), "anomaly_type")
    for metric in ("total_spend", "avg_order_value"):
        rows = anomalies_by_type[(f"{metric}_outlier",)]
        ((q1, q3, threshold),) = group_rows(rows, "q1", "q3", "threshold_value")
        assert is_quantile_within_tolerance(q1, column_array(profiles, metric), 0.25)
        assert is_quantile_within_tolerance(q3, column_array(profiles, metric), 0.75)
        assert threshold == q3 + 1.5 * (q3 - q1)
        expected = {
            row["customer_id"]: float(row[metric])
            for row in profiles
            if float(row[metric]) > threshold
        }
        assert {row["customer_id"]: row["metric_value"] for row in rows} == expected
