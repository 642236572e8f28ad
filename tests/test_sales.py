"""Tests for daily revenue, revenue drops, order statistics and dashboard datasets using sample orders."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stallbook.operators import dashboard, drops, order_statistics, outliers, revenue
from stallbook.operators.order_statistics import quantity_sums
from tests.samples import day, frame, order
from tests.support import collect_rows, collect_values


def create_silver_orders_df(spark, *orders):
    return frame(spark, "silver_orders", orders)


def test_daily_revenue_fills_date_gaps_and_rounds_half_up(spark):
    orders_df = create_silver_orders_df(
        spark, order(1, 1, "0.02"), order(2, 1, "0.03"), order(3, 3, status="Completed")
    )
    daily_df = revenue.gap_filled_daily_revenue(orders_df)
    assert collect_values(daily_df, *daily_df.columns) == [
        (day(1), 2, Decimal("0.05"), Decimal("0.03"), Decimal("0.01")),
        (day(2), 0, 0, None, 0),
        (day(3), 1, 0, None, 0),
    ]


def test_seller_ranking_breaks_revenue_ties_by_seller_id(spark, many_tasks):
    orders_df = create_silver_orders_df(
        spark,
        *(order(s, seller_id=s) for s in "bBa"),
        order(4, amount="11", seller_id="z"),
    )
    sellers_df = frame(spark, "silver_sellers", [{"seller_id": "a", "name": "Ada's"}])
    ranking_df = revenue.rank_sellers(revenue.seller_days(orders_df), sellers_df)
    ranks = collect_values(ranking_df, "rank", "seller_id", "seller_name")
    assert ranks == [(1, "z", None), (2, "B", None), (3, "a", "Ada's"), (4, "b", None)]


def test_revenue_drop_baseline_uses_sales_days_not_calendar_days(spark):
    amounts = {1: "1000", **dict.fromkeys(range(2, 9), "10"), 90: "7"}
    seller_days_df = revenue.seller_days(
        create_silver_orders_df(
            spark, *(order(n, n, amount) for n, amount in amounts.items())
        )
    )
    rows = collect_values(
        drops.detect_revenue_drops(seller_days_df),
        "order_date",
        "expected_value",
        "threshold",
        "is_anomaly",
    )
    assert rows[:2] == [(day(1), None, None, False), (day(2), 1000, 700, True)]
    assert rows[-1] == (day(90), 10, 7, False)


def test_revenue_drop_detection_uses_unrounded_threshold(spark):
    drops_df = drops.detect_revenue_drops(
        revenue.seller_days(
            create_silver_orders_df(spark, order(1, 1, "14.29"), order(2, 2, "10"))
        )
    )
    assert collect_values(drops_df.filter("is_anomaly"), "value", "threshold") == [
        (10, 10)
    ]


def test_inactive_seller_is_flagged_for_seven_days(spark):
    drops_df = drops.detect_calendar_drops(
        revenue.seller_days(create_silver_orders_df(spark, order(1, 1, "70"))),
        F.lit(day(30)),
    )
    assert collect_values(drops_df, "order_date", "is_silent") == [
        (day(n), True) for n in range(2, 9)
    ]
    assert collect_values(drops_df, "expected_value")[0] == 10


@pytest.mark.parametrize("window_rows", [outliers.MAX_WINDOW_ROWS, 1])
def test_amount_equal_to_upper_fence_is_not_an_outlier(spark, monkeypatch, window_rows):
    monkeypatch.setattr(outliers, "MAX_WINDOW_ROWS", window_rows)
    orders = []
    for cents in range(1, 60):
        q1 = Decimal(cents * 37) / 100
        step = Decimal(cents) / 100
        for seller, excess in ((f"on {cents}", 0), (f"above {cents}", Decimal("0.01"))):
            amounts = [q1, q1, q1 + step, q1 + 2 * step, q1 + 5 * step + excess]
            orders += [
                order(f"{seller} {n}", 1, amount, seller_id=seller)
                for n, amount in enumerate(amounts)
            ]
    outliers_df = outliers.outliers_by_group(
        create_silver_orders_df(spark, *orders), "total_amount", "seller_id"
    )
    assert collect_values(outliers_df, "order_id") == sorted(
        f"above {cents} 4" for cents in range(1, 60)
    )


def test_degenerate_regressions_return_null_for_undefined_statistics(spark):
    points = {
        "two orders": [(1, "1"), (2, "5")],
        "one quantity": [(2, "1"), (2, "5"), (2, "6")],
        "one amount": [(1, "0.10"), (2, "0.10"), (7, "0.10")],
        "perfect": [(1, "999.99"), (2, "1999.98"), (7, "6999.93")],
        "huge": [(2**31 - 1 - n, str(9_999_999_999 - 2 * n)) for n in range(3)],
    }
    orders = [
        order(0, 1, a, quantity=q, seller_id=name)
        for name, pairs in points.items()
        for q, a in pairs
    ]
    regressions_df = order_statistics.fit_regressions(
        quantity_sums(create_silver_orders_df(spark, *orders), ["seller_id"]),
        by=["seller_id"],
    )
    assert collect_values(
        regressions_df,
        "seller_id",
        "slope",
        "slope_std_error",
        "r_squared",
        "slope_p_value",
    ) == [
        ("huge", 2, 0, 1, None),
        ("one amount", 0, 0, None, None),
        ("one quantity", None, None, None, None),
        ("perfect", pytest.approx(999.99), 0, 1, None),
        ("two orders", None, None, None, None),
    ]


@pytest.mark.parametrize(
    "points, described",
    [
        ([], (None, 0, 0, None, None)),
        ([(2, "1"), (2, "3")], (2, 0, 2, None, 2)),
        ([(1, "1"), (1, "3"), (5, "9")], (1, 1, 2, 9, 2)),
        ([(1, "4"), (1, "4"), (2, "9"), (2, "9")], (1.5, 2, 2, 9, 4)),
    ],
)
def test_quantity_groups_without_variance_return_only_descriptive_statistics(
    spark, points, described
):
    orders_df = create_silver_orders_df(
        spark, *(order(0, 1, amount, quantity=quantity) for quantity, amount in points)
    )
    assert order_statistics.compare_quantity_halves(
        quantity_sums(orders_df)
    ).collect() == [described + (None,) * 5]


def test_top_sellers_rounds_half_to_even(spark):
    orders_df = create_silver_orders_df(
        spark, order(1, amount="0.02"), order(2, amount="0.03")
    )
    assert collect_values(dashboard.top_sellers(orders_df), "average_order_value") == [
        Decimal("0.02")
    ]


def test_category_shares_are_zero_when_total_is_not_positive(spark):
    shares_df = dashboard.category_shares(
        create_silver_orders_df(spark, order(1, 1, "-1")),
        frame(spark, "silver_products", []),
    )
    assert collect_rows(shares_df) == [
        {"category": "Autres", "revenue": -1, "percentage": 0}
    ]


def test_dashboard_cards_show_zeros_without_orders(spark):
    empty_dfs = create_silver_orders_df(spark), frame(spark, "silver_products", [])
    assert dashboard.cards_by_filter_combination(*empty_dfs).collect() == [
        (None, None, 0, 0, 0, 0)
    ]
    assert dashboard.compute_breakdowns(*empty_dfs).collect() == [
        ("cards", "all", 0, 0, 0)
    ]


def test_dashboard_filter_includes_date_bounds_and_rejects_reversed_range(spark):
    input_dfs = create_silver_orders_df(
        spark, *(order(n, n) for n in range(1, 6))
    ), frame(spark, "silver_products", [])
    assert collect_values(
        dashboard.Selection(day(2), day(4)).apply(*input_dfs), "order_id"
    ) == ["2", "3", "4"]
    assert dashboard.Selection(seller_id="").apply(*input_dfs).isEmpty()
    with pytest.raises(ValueError, match="after the end"):
        dashboard.Selection(day(4), day(2))


def test_anomaly_ids_are_unique_despite_hash_bucket_collisions(spark):
    sellers_df = spark.range(20_000).selectExpr(
        "string(id) AS seller_id", "DATE'1969-12-31' + int(id % 2) AS order_date"
    )
    ids = collect_values(drops.with_anomaly_ids(sellers_df), "anomaly_id")
    assert len({anomaly_id >> 20 for anomaly_id in ids}) < len(set(ids)) == 20_000
