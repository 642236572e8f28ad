"""Tests for customer profiles, outliers and exploration tables on synthetic data."""

import csv
from decimal import Decimal

from stallbook.jobs.charts import ChartFolder
from stallbook.operators import customers, dashboard, exploration, kpis, outliers
from stallbook.runtime import create_local_dataframe
from stallbook.sources.schemas import MODEL_METRICS
from tests.samples import RUN_DATE, day, frame, order
from tests.support import collect_rows, collect_values


def small_profiles(spark):
    orders = [
        order(1, 1, "30", customer_id="torn", seller_id="nl"),
        order(2, 3, "10", customer_id="torn", seller_id="IT", status="cancelled"),
        order(3, 4, "5", customer_id="nowhere", seller_id="gone"),
        order(4, 9, "999", customer_id="unlisted"),
    ]
    signups = {"torn": day(10), "nowhere": day(10), "idle": None}
    customer_rows = [
        {"customer_id": name, "signup_date": signup} for name, signup in signups.items()
    ]
    sellers = [
        {"seller_id": country, "name": "Stall", "country": country}
        for country in ("nl", "IT")
    ]
    tables = {
        "silver_orders": orders,
        "silver_customers": customer_rows,
        "silver_sellers": sellers,
    }
    return customers.customer_profiles(
        *(frame(spark, name, rows) for name, rows in tables.items())
    )


def test_profiles_include_customers_without_orders_and_break_ties(spark):
    columns = (
        "customer_id",
        "total_spend",
        "recency",
        "tenure",
        "country",
        "high_value_customer",
    )
    assert collect_values(small_profiles(spark), *columns) == [
        ("idle", 0, 0, None, None, 0),
        ("nowhere", 5, 5, -1, None, 0),
        ("torn", 40, 6, -1, "IT", 1),
    ]


def test_country_kpis_count_customers_with_a_country_once_and_are_deterministic(spark):
    first, second = (
        collect_rows(kpis.kpis_by_customer_country(small_profiles(spark), RUN_DATE))
        for _ in range(2)
    )
    assert [
        (row["country"], row["n_customers"], row["pct_high_value"]) for row in first
    ] == [("IT", 1, 100)]
    assert first == second


def test_outlier_threshold_multiplier_is_configurable(spark):
    df = create_local_dataframe(
        spark,
        [(str(x), x) for x in (-99, 2, 3, 4, 7, None)],
        "customer_id string, x int",
    )
    assert outliers.customer_outliers(df, ["x"]).isEmpty()
    assert outliers.iterative_customer_outliers(df, ["x"]).isEmpty()
    assert outliers.customer_outliers(df, ["x"], k=1).collect() == [
        ("7", "x_outlier", 7, 6)
    ]


def test_quartile_summary_includes_all_null_metric(spark):
    summary = outliers.quartile_summary(
        create_local_dataframe(spark, [(None,)], "tenure int"), ["tenure"]
    )
    assert summary.collect() == [("tenure", 0, *[None] * 6)]


def test_linear_histograms_round_half_up_and_put_constants_in_first_bin(spark):
    df = create_local_dataframe(
        spark, [(x, 5, None) for x in (0, 1, 6)], "spread int, flat int, unknown int"
    )
    bins = exploration.linear_histograms(df, df.columns, bins=4)
    assert collect_values(bins, *bins.columns) == [
        *(("flat", n, 5, count) for n, count in enumerate([3, 0, 0, 0])),
        *(("spread", n, 2 * n, count) for n, count in enumerate([1, 1, 0, 1])),
    ]


def test_log_histograms_exclude_non_positive_values(spark):
    df = create_local_dataframe(spark, [(x,) for x in (-1, 0, 3, 21, 147)], "x int")
    assert collect_values(
        exploration.log_histograms(df, ["x"], bins=2), "bin", "n_customers"
    ) == [(0, 1), (1, 2)]


def test_top_countries_include_ties_at_last_rank(spark):
    spends = [(f"c{n}", Decimal(max(n, 2))) for n in range(1, 12)] + [
        (None, Decimal(1))
    ]
    df = create_local_dataframe(
        spark, spends, "country string, total_spend decimal(18,2)"
    )
    assert collect_values(exploration.top_countries(df), "rank") == [*range(1, 11), 10]


def test_correlation_is_null_when_metric_is_constant_over_complete_pairs(spark):
    df = create_local_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None)], "a double, b double"
    )
    pairs = exploration.correlations(df.repartition(3), ["a", "b"])
    expected = [
        ("a", "a", 4, 1),
        ("a", "b", 3, None),
        ("b", "a", 3, None),
        ("b", "b", 3, 1),
    ]
    assert collect_values(pairs, *pairs.columns) == expected


def test_correlation_matrix_is_written_as_single_csv_with_row_labels(spark, tmp_path):
    ChartFolder(str(tmp_path)).write_correlations(small_profiles(spark))
    (file,) = (tmp_path / "correlation_matrix").glob("*.csv")
    header, *lines = csv.reader(file.read_text().splitlines())
    assert header == ["metric", *customers.PROFILE_METRICS]
    assert [line[0] for line in lines] == header[1:]
    assert (lines[0][1], lines[0][2]) == ("1.0", lines[1][1])


def test_model_cards_ignore_values_from_older_runs(spark):
    metric_rows = [
        ("a", "rmse", 3.0, day(1)),
        ("b", "auc", 0.5, day(2)),
        ("a", "AUC", 0.91234, day(2)),
    ]
    metrics = create_local_dataframe(spark, metric_rows, MODEL_METRICS.schema)
    coefficients = create_local_dataframe(
        spark, [(day(0),), (day(1),), (day(1),)], "run_date date"
    )
    assert dashboard.model_cards(metrics, coefficients).collect() == [
        (day(2), 0.912, None, None, 2)
    ]


def test_profiles_as_of_match_profiles_from_orders_up_to_each_date(spark):
    order_rows = [
        order(1, 1, "30", customer_id="moved", seller_id="nl"),
        order(2, 3, "10", customer_id="moved", seller_id="it", quantity=4),
        order(3, 5, "0.10", customer_id="moved", seller_id="nl", product_id="q"),
        order(4, 5, "5", customer_id="late", seller_id="it", product_id=None),
        order(5, 2, "999", customer_id="unlisted"),
        order(6, 9, "7", customer_id="future", seller_id="nl"),
    ]
    orders_df = frame(spark, "silver_orders", order_rows)
    names = ("moved", "late", "late", "future", "idle", None)
    customers_df = frame(
        spark,
        "silver_customers",
        [{"customer_id": name, "signup_date": day(0)} for name in names],
    )
    sellers_df = frame(
        spark,
        "silver_sellers",
        [{"seller_id": name, "country": name} for name in ("nl", "it")],
    )
    run_dates = [day(n) for n in (4, 0, 2, 6)]
    history_df = customers.profiles_as_of(
        orders_df, customers_df, sellers_df, run_dates
    )
    for as_of in run_dates:
        expected_df = customers.customer_profiles(
            orders_df.filter(f"order_date <= '{as_of}'"), customers_df, sellers_df
        )
        snapshot_df = history_df.filter(f"run_date = '{as_of}'").drop("run_date")
        assert snapshot_df.dtypes == expected_df.dtypes
        assert collect_values(snapshot_df, *snapshot_df.columns) == collect_values(
            expected_df, *expected_df.columns
        )
    assert customers.profiles_as_of(orders_df, customers_df, sellers_df, []).isEmpty()
