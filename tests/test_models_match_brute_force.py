"""Compare both customer models and their reports with dense reference fits on SQL-computed customer profiles."""

from statistics import NormalDist

import numpy as np
import pytest

from stallbook.plans import RUN_DATE
from tests import brute_force
from tests.brute_force import LeastSquares, Logistic, group_rows
from tests.support import assert_rows_equal

SPEND_LABELS = {"model_name": "linear_total_spend", "run_date": RUN_DATE}
HIGH_VALUE_LABELS = {"model_name": "logistic_high_value", "run_date": RUN_DATE}


@pytest.fixture(scope="module")
def profiles(tables):
    return tables.stated("customer_profile")


@pytest.fixture(scope="module")
def spend(profiles):
    return LeastSquares(profiles)


@pytest.fixture(scope="module")
def holdout(profiles):
    train, test = brute_force.train_test_split(profiles)
    return Logistic(train), train, test


def coefficient_rows(fit, labels):
    return [
        {**labels, **row, "p_value": row["p_value"] and round(row["p_value"], 6)}
        for row in fit.coefficients()
    ]


def metric_rows(metrics, labels):
    return [
        {**labels, "metric_name": name, "metric_value": float(value)}
        for name, value in metrics.items()
    ]


def test_spend_coefficients(dataset, spend):
    assert_rows_equal(
        dataset("spend_model_coefficients"),
        coefficient_rows(spend, SPEND_LABELS),
        rel=1e-8,
    )


def test_spend_metrics(dataset, spend):
    assert_rows_equal(
        dataset("spend_model_metrics"), metric_rows(spend.metrics(), SPEND_LABELS)
    )


def test_spend_residuals(dataset, spend):
    assert_rows_equal(
        dataset("spend_model_residuals"), spend.diagnostics(), rel=1e-7, absolute=1e-8
    )


def test_spend_qq_plot(dataset, spend):
    residuals = sorted(
        row["std_residual"]
        for row in spend.diagnostics()
        if row["std_residual"] is not None
    )
    normal_quantile = NormalDist().inv_cdf
    qq_line = np.poly1d(
        np.polyfit(
            [normal_quantile(0.25), normal_quantile(0.75)],
            np.quantile(residuals, [0.25, 0.75]),
            1,
        )
    )
    expected = []
    for rank, residual in enumerate(residuals, start=1):
        z = normal_quantile((rank - 0.5) / len(residuals))
        expected.append(
            {
                "rank": rank,
                "sample_quantile": residual,
                "normal_quantile": z,
                "line_value": qq_line(z),
            }
        )
    assert_rows_equal(dataset("spend_model_qq"), expected, absolute=1e-7)


def test_spend_model_by_country(dataset, profiles):
    predictors = [name for name in brute_force.SPEND_PREDICTORS if name != "country"]
    complete_rows = [
        row for row in profiles if None not in (row["country"], row["tenure"])
    ]
    expected = []
    for (country,), rows in group_rows(complete_rows, "country").items():
        fit = LeastSquares(rows, predictors=predictors)
        summary = {"country": country, "n_obs": len(rows), "r_squared": fit.r_squared}
        expected += [
            summary | {name: t[name] for name in ("term", "estimate", "std_error")}
            for t in fit.coefficients()
        ]
    assert_rows_equal(dataset("spend_model_by_country"), expected, absolute=1e-7)


def test_trimmed_refits(dataset, spend):
    fit, expected = spend, []
    for round_no in range(1, 6):
        summary = {"round_no": round_no, "n_obs": len(fit.rows), "rmse": fit.rmse}
        expected += [
            {"term": row["term"], "estimate": row["estimate"], **summary}
            for row in fit.coefficients()
        ]
        inliers = [
            row
            for row, diagnostics in zip(fit.rows, fit.diagnostics())
            if abs(diagnostics["std_residual"] or 0) <= 3
        ]
        if len(inliers) == len(fit.rows):
            break
        fit = LeastSquares(
            inliers, predictors=spend.predictors, countries=spend.countries
        )
    assert_rows_equal(dataset("spend_model_trimmed_refit"), expected, rel=1e-8)


def test_spend_errors_on_held_out_customers(dataset, holdout):
    _, train, test = holdout
    fit, expected = LeastSquares(train), []
    for subset, rows in (("train", train), ("test", test)):
        scored = [
            row
            for row in rows
            if row["country"] in fit.countries and row["tenure"] is not None
        ]
        errors = np.array(
            [
                fit.encode(row)[fit.kept] @ fit.estimates - float(row["total_spend"])
                for row in scored
            ]
        )
        metrics = {
            "rmse": np.sqrt(np.mean(errors**2)),
            "mae": np.abs(errors).mean(),
            "bias": errors.mean(),
        }
        expected.append({"subset": subset, "n_scored": len(scored), **metrics})
    assert_rows_equal(dataset("spend_model_holdout"), expected)


def test_high_value_coefficients(dataset, holdout):
    fit, _, _ = holdout
    result = dataset("high_value_model_coefficients")
    assert [row["term"] for row in result] == fit.terms
    if not fit.has_maximum:
        pytest.skip(
            "the classes are separated in these tables, so no finite estimates exist"
        )
    assert_rows_equal(result, coefficient_rows(fit, HIGH_VALUE_LABELS), rel=1e-7)


def test_high_value_scores(dataset, holdout):
    fit, train, test = holdout
    expected = [
        {
            "customer_id": row["customer_id"],
            "subset": subset,
            "actual": row["high_value_customer"],
            "probability": (p := fit.probability(row)),
            "predicted": None if p is None else int(p >= 0.5),
        }
        for subset, rows in (("train", train), ("test", test))
        for row in rows
    ]
    assert_rows_equal(dataset("high_value_scores"), expected, absolute=1e-7)


def test_high_value_confusion_matrix(dataset, holdout):
    fit, _, test = holdout
    outcomes = [
        (int(p >= 0.5), row["high_value_customer"])
        for row in test
        if (p := fit.probability(row)) is not None
    ]
    expected = [
        {"predicted": p, "actual": a, "n_customers": outcomes.count((p, a))}
        for p in (0, 1)
        for a in (0, 1)
    ]
    assert_rows_equal(dataset("high_value_confusion"), expected)


def test_high_value_metrics(dataset, holdout):
    fit, train, test = holdout
    metrics = {"n_train": len(train), "n_test": len(test), **fit.quality(test)}
    assert_rows_equal(
        dataset("high_value_model_metrics"), metric_rows(metrics, HIGH_VALUE_LABELS)
    )


def test_high_value_roc_curve(dataset):
    scores = [
        row
        for row in dataset("high_value_scores")
        if row["subset"] == "test" and row["probability"] is not None
    ]
    positives, negatives = (
        np.array([round(r["probability"], 9) for r in scores if r["actual"] == label])
        for label in (1, 0)
    )
    expected = [{"point": 0, "threshold": None, "tpr": 0.0, "fpr": 0.0}] + [
        {
            "point": point,
            "threshold": threshold,
            "tpr": np.mean(positives >= threshold),
            "fpr": np.mean(negatives >= threshold),
        }
        for point, threshold in enumerate(
            sorted({*positives, *negatives}, reverse=True), start=1
        )
    ]
    assert_rows_equal(dataset("high_value_roc_curve"), expected)


def test_high_value_cross_validation(dataset, profiles):
    shuffled = brute_force.shuffled(profiles)
    expected = []
    for fold in range(5):
        train = [row for n, row in enumerate(shuffled) if n % 5 != fold]
        test = shuffled[fold::5]
        expected.append(
            {
                "fold": fold,
                "n_train": len(train),
                "n_test": len(test),
                **Logistic(train).quality(test),
            }
        )
    assert_rows_equal(dataset("high_value_cross_validation"), expected)
