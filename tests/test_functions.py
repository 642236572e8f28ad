"""Edge-case tests for column expressions."""

import math
from datetime import date
from decimal import Decimal
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from stallbook.functions import distributions, money, parsing, status
from stallbook.runtime import create_local_dataframe
from tests import brute_force

INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "e5",
    "1e",
    "NaN",
    "Infinity",
    "12,5",
    "1d",
    "1\n",
    "\t1",
    "\uff11",
    "1e999",
]


def evaluate(spark, function, arguments, schema="text string"):
    """Apply a column function to each argument or argument tuple and return the results keyed by input."""
    df = create_local_dataframe(
        spark, [a if isinstance(a, tuple) else (a,) for a in arguments], schema
    )
    results = df.select(function(*map(F.col, df.columns))).collect()
    return {argument: value for argument, (value,) in zip(arguments, results)}


def test_parse_money_rounds_from_exact_decimal_value(spark):
    amounts = {
        "2.675": "2.68",
        "2.67499999999999999999": "2.67",
        "-0.005": "-0.01",
        " +1.2e2 ": "120",
        ".5": "0.5",
        "5.": "5",
        "0e77": "0",
        "1e-999999999": "0",
        "9999999999.994": "9999999999.99",
    }
    expected = {text: Decimal(value) for text, value in amounts.items()}
    expected |= dict.fromkeys(
        [*INVALID_NUMBERS, "9999999999.995", "1e13", "1e999999999"]
    )
    assert evaluate(spark, parsing.parse_money, expected) == expected


def test_parse_count_truncates_toward_zero(spark):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        " 2 ": 2,
        "007": 7,
        "1.2e2": 120,
        "0.99999999999999999999": 0,
    }
    expected |= {
        "2147483647.9": 2147483647,
        **dict.fromkeys([*INVALID_NUMBERS, "2147483648", "1e30"]),
    }
    assert evaluate(spark, parsing.parse_count, expected) == expected


def test_parse_double_accepts_only_finite_numbers(spark):
    expected = {" -1.5E1": -15.0, "4000000000": 4e9, **dict.fromkeys(INVALID_NUMBERS)}
    assert evaluate(spark, parsing.parse_double, expected) == expected


def test_is_below_zero_checks_sign_before_rounding(spark):
    expected = {
        "-0.001": True,
        " -1e-400": True,
        "-0": False,
        "-0.00e5": False,
        "1e-3": False,
    }
    assert evaluate(spark, parsing.is_below_zero, expected) == expected


def test_parse_date_requires_valid_iso_date_prefix(spark):
    expected = dict.fromkeys(
        ["2024-02-29", "2024-02-29T23:00:00Z", "2024-02-29 or so"], date(2024, 2, 29)
    )
    expected |= dict.fromkeys(
        [None, "", "2026-02-29", "2026-7-1", " 2026-07-01", "01/07/2026", "0000-01-01"]
    )
    assert evaluate(spark, parsing.parse_date, expected) == expected


def test_strip_padding_trims_only_ascii_whitespace(spark):
    expected = {" \ta b\r\n": "a b", "\u00a0a ": "\u00a0a", "\n": "", None: None}
    assert evaluate(spark, parsing.strip_padding, expected) == expected


def test_status_group_ignores_case_and_padding_but_not_accents(spark):
    expected = dict.fromkeys(
        [" Cancelled ", "ANNULÉE", "\u3000refunded\u00a0\n"], "Commandes annulées"
    )
    expected |= dict.fromkeys(
        ["pending", "", "completed", "cancels", "annule\u0301e"], "Commandes validées"
    )
    assert evaluate(spark, lambda _: status.status_group("text"), expected) == expected


def test_unrounded_mean_returns_identical_doubles_for_equal_ratios(spark):
    ratios = [(Decimal("0.10") * n, n) for n in range(1, 50)]
    assert set(
        evaluate(
            spark, money.unrounded_mean, ratios, "sum decimal(18,2), n bigint"
        ).values()
    ) == {0.1}


def test_t_p_values_match_numerical_integration(spark):
    cases = [
        (t, dof)
        for t in (0.0, 1e-7, -0.3, 1.0, 2.5, 40.0)
        for dof in (1.0, 2.7, 30.0, 99_999.0, 100_001.0)
    ]
    expected = {case: brute_force.t_p_value(*case) for case in cases}
    expected |= {
        (2.0, 1e13): math.erfc(math.sqrt(2)),
        (None, 3.0): None,
        (1.0, None): None,
        (1.0, 0.0): None,
    }
    actual = evaluate(spark, distributions.t_p_value, expected, "t double, df double")
    assert actual == pytest.approx(expected, abs=2e-10)


def test_t_critical_values_invert_p_values(spark):
    expected = {
        dof: brute_force.t_critical_value(dof, 0.99) for dof in (1.0, 1.3, 8.0, 500.0)
    }
    expected |= {1e13: NormalDist().inv_cdf(0.995)}
    actual = evaluate(
        spark,
        lambda dof: distributions.t_critical_value(dof, 0.99),
        [*expected, None],
        "df double",
    )
    assert actual.pop(None) is None
    assert actual == pytest.approx(expected, rel=1e-9)


def test_f_p_values_match_closed_form_for_two_model_terms(spark):
    expected = {
        (f, 2.0, dof): (1 + 2 * f / dof) ** (-dof / 2)
        for f in (0.0, 0.4, 3.0, 90.0)
        for dof in (1.0, 17.0)
    }
    actual = evaluate(
        spark, distributions.f_p_value, expected, "f double, a double, b double"
    )
    assert actual == pytest.approx(expected, rel=1e-10)


def test_normal_quantiles(spark):
    expected = {p: NormalDist().inv_cdf(p) for p in (1e-9, 0.025, 0.5, 0.9)} | {
        None: None
    }
    actual = evaluate(spark, distributions.normal_quantile, expected, "p double")
    assert actual == pytest.approx(expected, abs=1e-7)
