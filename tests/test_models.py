"""Tests for regression fitting and evaluation on degenerate data."""

import math
import random
import warnings
from dataclasses import replace
from statistics import NormalDist

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from stallbook import runtime
from stallbook.errors import ModelWarning
from stallbook.models import evaluation, linear, splits
from stallbook.models.design import ModelSpec
from stallbook.models.grouped import fit_each_group
from stallbook.models.linear import LinearModel
from stallbook.models.logistic import LogisticModel
from stallbook.operators import order_statistics
from stallbook.runtime import create_local_dataframe
from tests.brute_force import LeastSquares, Logistic
from tests.samples import frame, order
from tests.support import assert_rows_equal, collect_rows, collect_values

SPEC = ModelSpec("trial", "y", ("a", "country", "b"), factor="country")


def sample(spark, size=120, **overrides):
    """Generate seeded random rows. Each keyword overrides a column with a function of the row, applied in order."""
    rng = random.Random(5)
    rows = []
    for n in range(size):
        row = {
            "customer_id": str(n),
            "country": rng.choice(["NL", "IT", ""]),
            "a": rng.gauss(0, 1),
        }
        row |= {"b": rng.random(), "y": float(row["a"] + rng.gauss(0, 2) > 0)}
        for name, compute_value in overrides.items():
            row[name] = compute_value(row)
        rows.append(tuple(row.values()))
    return create_local_dataframe(
        spark, rows, "customer_id string, country string, a double, b double, y double"
    )


def estimates(model):
    return {row.term: row.estimate for row in model.coefficients().collect()}


@pytest.mark.parametrize(
    "model, family", [(LinearModel, "gaussian"), (LogisticModel, "binomial")]
)
def test_inference_agrees_with_spark_ml(spark, model, family):
    df = sample(spark)
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    summary = (
        GeneralizedLinearRegression(labelCol="y", family=family, tol=1e-12)
        .fit(features_df)
        .summary
    )
    intercept, *slopes = model.fit(df, SPEC.without_factor()).coefficients().collect()
    assert [row.statistic for row in (*slopes, intercept)] == pytest.approx(
        summary.tValues, rel=1e-7
    )
    assert [row.p_value for row in (*slopes, intercept)] == pytest.approx(
        summary.pValues, abs=1e-8
    )


@pytest.mark.parametrize("model", [LinearModel, LogisticModel])
@pytest.mark.parametrize(
    "b",
    [lambda r: 3 * r["a"] + 0.1, lambda r: 0.1, lambda r: float(r["country"] == "")],
)
def test_term_collinear_with_earlier_terms_has_null_estimate(spark, model, b):
    actual = estimates(model.fit(sample(spark, b=b), SPEC))
    assert list(actual) == ["(Intercept)", "a", "countryIT", "countryNL", "b"]
    assert [term for term, estimate in actual.items() if estimate is None] == ["b"]


def test_single_predictor_model_matches_order_statistics_regression(spark):
    points = [(1, "9.50"), (2, "4"), (2, "31"), (3, "12.25"), (5, "40"), (8, "33")]
    orders_df = frame(
        spark,
        "silver_orders",
        [order(0, 1, amount, quantity=quantity) for quantity, amount in points],
    )
    expected = order_statistics.fit_regressions(
        order_statistics.quantity_sums(orders_df), by=[]
    ).first()
    model = LinearModel.fit(orders_df, ModelSpec("line", "total_amount", ("quantity",)))
    summary = model.summary().first()
    assert list(estimates(model).values()) == pytest.approx(
        [expected.intercept, expected.slope]
    )
    assert (summary.r_squared, summary.f_p_value) == pytest.approx(
        (expected.r_squared, expected.slope_p_value)
    )


def test_large_predictor_offset_preserves_precision(spark):
    baseline = estimates(LinearModel.fit(sample(spark), SPEC))
    shifted = estimates(LinearModel.fit(sample(spark, a=lambda r: r["a"] + 1e8), SPEC))
    assert shifted["a"] == pytest.approx(baseline["a"], rel=1e-7)


def sample_with_outlier(spark, **values):
    """Return the sample with one row set to outlier values, like a walk-in account with a third of all orders."""
    return sample(spark).withColumns(
        {
            name: F.when(F.col("customer_id") == "0", value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


@pytest.mark.parametrize("size", [3e3, 1e7])
def test_linear_coefficients_and_residuals_stay_accurate_with_extreme_outlier(
    spark, size
):
    df = sample_with_outlier(spark, a=size, b=2.5 * size, y=7 * size)
    model = LinearModel.fit(df, SPEC)
    expected = LeastSquares(collect_rows(df), "y", SPEC.predictors)
    assert_rows_equal(
        model.coefficients().drop("model_name"),
        expected.coefficients(),
        rel=1e-7,
        absolute=1e-7,
    )
    diagnostics_df = model.diagnose(df).select("customer_id", *linear.DIAGNOSTICS)
    assert_rows_equal(diagnostics_df, expected.diagnostics(), absolute=1e-7)


@pytest.mark.parametrize("size", [3e3, 1e7])
def test_easily_classified_outlier_does_not_affect_logistic_fit(spark, size):
    df = sample_with_outlier(spark, a=size, y=1.0)
    model = LogisticModel.fit(df, SPEC)
    fit_without_outlier = Logistic(collect_rows(df)[1:], "y", SPEC.predictors)
    assert model.converged
    assert_rows_equal(
        model.coefficients().drop("model_name"),
        fit_without_outlier.coefficients(),
        rel=1e-7,
        absolute=1e-7,
    )


@pytest.mark.parametrize("model", [LinearModel, LogisticModel])
def test_single_level_factor_is_dropped_with_warning(spark, model):
    df = sample(spark, country=lambda r: "NL" if r["b"] > 0.5 else None)
    with pytest.warns(ModelWarning, match="country is left out"):
        actual = estimates(model.fit(df, SPEC))
    assert actual == pytest.approx(estimates(model.fit(df, SPEC.without_factor())))


def test_grouped_fit_selects_terms_per_group(spark):
    df = sample(spark).selectExpr(
        "*", "if(country = 'NL' AND b > 0.5, 'narrow', 'wide') AS part"
    )
    with pytest.warns(ModelWarning):
        grouped_model = LinearModel.fit(df, SPEC, by="part")
    for predicate in ("part = 'narrow'", "part = 'wide'"):
        expected = LeastSquares(
            collect_rows(df.filter(predicate)), "y", SPEC.predictors
        )
        assert_rows_equal(
            grouped_model.coefficients().filter(predicate).drop("part", "model_name"),
            expected.coefficients(),
        )
        diagnostics_df = grouped_model.diagnose(df).filter(predicate)
        assert_rows_equal(
            diagnostics_df.select("customer_id", *linear.DIAGNOSTICS),
            expected.diagnostics(),
        )


def test_zero_residual_degrees_of_freedom_gives_estimates_without_standard_errors(
    spark,
):
    df = sample(spark, size=2, y=lambda r: r["b"])
    model = LinearModel.fit(df, SPEC.without_factor())
    assert [estimate is None for estimate in estimates(model).values()] == [
        False,
        False,
        True,
    ]
    assert set(
        collect_values(model.coefficients(), "std_error", "statistic", "p_value")
    ) == {(None, None, None)}
    assert collect_values(model.diagnose(df), "std_residual") == [None, None]


def test_perfect_fit_has_no_f_statistic_or_standardised_residuals(spark):
    df = sample(spark, y=lambda r: 1e4 * r["a"] - r["b"])
    model = LinearModel.fit(df, SPEC)
    assert collect_values(model.summary(), "r_squared", "rmse", "f_statistic") == [
        (1, 0, None)
    ]
    assert linear.qq_points(model.diagnose(df)).isEmpty()
    assert (
        collect_values(linear.refit_without_outliers(df, SPEC), "round_no") == [1] * 5
    )


def test_constant_target_has_null_r_squared(spark):
    assert collect_values(
        LinearModel.fit(sample(spark, y=lambda r: 0.1), SPEC).summary(), "r_squared"
    ) == [None]


@pytest.mark.filterwarnings("ignore::stallbook.errors.ModelWarning")
@pytest.mark.parametrize("size", [0, 9])
def test_models_without_complete_rows_report_nulls(spark, size):
    df = sample(spark, size, b=lambda r: None)
    spend = LinearModel.fit(df, SPEC)
    high_value = evaluation.HoldoutResult.fit(df, SPEC)
    assert (
        set(estimates(spend).values())
        == set(estimates(high_value.model).values())
        == {None}
    )
    assert collect_values(spend.metrics().dropna(), "metric_name", "metric_value") == [
        ("n_obs", 0)
    ]
    assert collect_values(high_value.metrics().dropna(), "metric_name") == [
        "n_test",
        "n_train",
    ]
    assert spend.diagnose(df).isEmpty()
    assert set(
        collect_values(high_value.model.score(sample(spark)), "probability")
    ) == {None}


def test_qq_points_use_small_sample_plotting_positions(spark):
    residuals = [("a", 1.0), ("b", None), ("c", -1.0)]
    points_df = linear.qq_points(
        create_local_dataframe(
            spark, residuals, "customer_id string, std_residual double"
        )
    )
    z = NormalDist().inv_cdf(0.625 / 2.25)
    assert collect_values(points_df, "normal_quantile") == pytest.approx([z, -z])


@pytest.mark.parametrize(
    "y", [lambda r: float(r["a"] > 0), lambda r: r["y"] if r["country"] else 1.0]
)
def test_separated_classes_warn_and_still_score(spark, y):
    df = sample(spark, y=y)
    with pytest.warns(ModelWarning, match="did not converge"):
        model = LogisticModel.fit(df, SPEC)
    assert not model.converged
    assert len(estimates(model)) == 5
    assert (
        model.score(df).filter("country = '' AND abs(probability - y) > 1e-6").isEmpty()
    )


def test_unseen_countries_and_null_predictors_get_null_scores(spark):
    with warnings.catch_warnings():
        warnings.simplefilter("error", ModelWarning)
        model = LogisticModel.fit(sample(spark), SPEC)
    new_rows = [("NL", 0.0, 0.0), ("nl", 0.0, 0.0), (None, 0.0, 0.0), ("NL", None, 0.0)]
    scored_df = model.score(
        create_local_dataframe(spark, new_rows, "country string, a double, b double")
    )
    assert scored_df.count() == 4
    assert collect_values(
        scored_df.filter("nvl(probability, predicted) IS NOT NULL"), "country", "a"
    ) == [("NL", 0)]


@pytest.mark.parametrize("size, in_training", [(0, 0), (1, 0), (90, 63)])
def test_train_test_split_has_exact_size_and_ignores_row_order(
    spark, many_tasks, size, in_training
):
    df = sample(spark, size)
    first, second = (
        collect_values(
            splits.split_customers(input_df).filter("subset = 'train'"), "customer_id"
        )
        for input_df in (df, df.repartition(5, "b"))
    )
    assert first == second
    assert len(first) == in_training


def scored_rows(spark, pairs):
    df = create_local_dataframe(spark, pairs, "actual int, probability double")
    return df.selectExpr(
        "*", "'test' AS subset", "int(probability >= 0.5) AS predicted"
    )


def test_tied_scores_get_half_credit_and_null_scores_are_ignored(spark, many_tasks):
    scored_df = scored_rows(spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, None)])
    assert evaluation.holdout_metrics(scored_df).collect() == [
        (0, 5, 0.75, 1, 0.5, 0.875)
    ]
    assert evaluation.confusion_matrix(scored_df).collect() == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 2),
    ]
    curve = collect_values(
        evaluation.roc_curve(scored_df), "point", "threshold", "tpr", "fpr"
    )
    assert curve == [
        (0, None, 0, 0),
        (1, 0.9, 0.5, 0),
        (2, 0.5, 1, 0.5),
        (3, 0.1, 1, 1),
    ]


def test_single_class_has_no_auc_or_roc_curve(spark):
    scored_df = scored_rows(spark, [(1, 0.9), (1, 0.2)])
    assert evaluation.holdout_metrics(scored_df).collect() == [
        (0, 2, 0.5, 0.5, None, None)
    ]
    assert evaluation.roc_curve(scored_df).isEmpty()
    predictor_auc_df = evaluation.predictor_auc(scored_df, ["probability"], "actual")
    assert predictor_auc_df.collect() == [("probability", 2, 0, None, None)]


def test_predictor_auc_direction_follows_medians_but_model_auc_is_not_flipped(spark):
    scored_df = scored_rows(spark, [(1, 0.1), (1, 0.2), (0, 0.8)])
    predictor_auc_df = evaluation.predictor_auc(scored_df, ["probability"], "actual")
    assert collect_values(predictor_auc_df, "direction", "auc") == [("lower", 1)]
    assert collect_values(evaluation.holdout_metrics(scored_df), "auc") == [0]


def test_prediction_errors_skip_rows_without_a_prediction(spark):
    df = create_local_dataframe(
        spark, [(1, 4.0), (5, 1.0), (9, None)], "actual int, guess double"
    )
    assert linear.prediction_errors(df, "actual", "guess").collect() == [
        (2, math.sqrt(12.5), 3.5, -0.5)
    ]


def many_countries(spark, n_countries):
    """Generate six customers per country, three per class, with spend linear in a and b plus the country index."""
    return spark.range(6 * n_countries).selectExpr(
        "format_string('%05d', id div 6) AS country",
        "sin(id) AS a",
        "cos(id * id) AS b",
        "double(id % 2) AS y",
        "id div 6 + 2 * a - 3 * b AS spend",
    )


@pytest.mark.parametrize("summary_limit", [runtime.MAX_SUMMARY_ROWS, 100])
def test_both_models_support_high_cardinality_factor(spark, monkeypatch, summary_limit):
    monkeypatch.setattr(runtime, "MAX_SUMMARY_ROWS", summary_limit)
    df = many_countries(spark, 5000)
    expected = {"(Intercept)": 0, "a": 2, "b": -3} | {
        f"country{n:05d}": n for n in range(1, 5000)
    }
    assert estimates(
        LinearModel.fit(df, replace(SPEC, target="spend"))
    ) == pytest.approx(expected, abs=1e-6)

    model = LogisticModel.fit(df, SPEC)
    assert model.converged and len(estimates(model)) == 5002
    # At the maximum likelihood estimate, the residuals are orthogonal to every term.
    residuals_df = model.score(df).selectExpr("*", "y - probability AS r")
    assert (
        max(
            map(abs, collect_values(residuals_df.groupBy("country").sum("r"), "sum(r)"))
        )
        < 1e-6
    )
    assert residuals_df.selectExpr("sum(r * a)", "sum(r * b)").first() == pytest.approx(
        (0, 0), abs=1e-6
    )


def test_fit_each_group_supports_more_groups_than_summary_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_SUMMARY_ROWS", 100)
    terms_df = fit_each_group(
        many_countries(spark, 500), replace(SPEC, target="spend"), "country"
    )
    expected = {
        (n, term): value
        for n in range(500)
        for term, value in (("(Intercept)", n), ("a", 2), ("b", -3))
    }
    assert {
        (int(row.country), row.term): row.estimate for row in terms_df.collect()
    } == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "model, dense", [(LinearModel, LeastSquares), (LogisticModel, Logistic)]
)
@pytest.mark.parametrize(
    "a", [lambda r: float(r["country"] == "IT"), lambda r: float(len(r["country"]))]
)
def test_factor_level_collinear_with_earlier_predictor_has_null_estimate(
    spark, model, dense, a
):
    df = sample(spark, a=a)
    expected = dense(collect_rows(df), "y", SPEC.predictors).coefficients()
    assert_rows_equal(
        model.fit(df, SPEC).coefficients().drop("model_name"),
        expected,
        rel=1e-7,
        absolute=1e-7,
    )


@pytest.mark.parametrize("lost", ["", "IT"])
def test_refit_keeps_terms_for_missing_factor_level(spark, lost):
    df = sample(spark)
    filtered_df = df.filter(F.col("country") != lost)
    refit = LinearModel.fit(filtered_df, SPEC, like=LinearModel.fit(df, SPEC).design)
    expected = LeastSquares(
        collect_rows(filtered_df), "y", SPEC.predictors, ["", "IT", "NL"]
    )
    assert_rows_equal(refit.coefficients().drop("model_name"), expected.coefficients())


def test_reaching_iteration_limit_is_not_reported_as_separation(spark):
    with pytest.warns(ModelWarning) as caught:
        model = LogisticModel.fit(sample(spark), SPEC, max_passes=2)
    assert not model.converged
    messages = [
        str(warning.message) for warning in caught if warning.category is ModelWarning
    ]
    assert messages == ["trial: the fit was still improving after 2 passes"]
