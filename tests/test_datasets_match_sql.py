"""Tests that each dataset with a reference SQL query matches that query's result in DuckDB."""

import pytest

from stallbook import runtime
from stallbook.operators import outliers
from stallbook.plans import catalogue, sales, sql
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", sorted(set(catalogue.DATASETS) & set(sql.names())))
def test_dataset_matches_reference_sql(dataset, tables, name):
    rows = dataset(name)
    expected = tables.stated(name)
    assert_rows_equal(rows, expected)
    assert list(rows[0]) == list(expected[0])


def test_revenue_drops_match_reference_sql_and_have_stable_ids(dataset, spark, tables):
    rows = dataset("seller_revenue_drops")
    assert_rows_equal(sales.seller_revenue_drops(spark, tables.folder), rows)
    assert len({row.pop("anomaly_id") for row in rows} - {None}) == len(rows)
    assert_rows_equal(rows, tables.stated("judged_sale_days"))


def test_customer_anomalies_match_outliers_and_share_detection_timestamp(
    dataset, tables
):
    rows = dataset("customer_anomalies")
    assert len({row.pop("detected_at") for row in rows} - {None}) == 1
    assert_rows_equal(rows, tables.stated("customer_outliers"))


def test_dashboard_shows_anomalies_for_customers_active_in_latest_week(dataset, tables):
    expected = tables.query(f"""
        SELECT *, count(*) OVER () AS n_anomalies, count(DISTINCT customer_id) OVER () AS n_customers,
               count(DISTINCT anomaly_type) OVER () AS n_types
        FROM ({sql.render_statement("customer_outliers")})
        WHERE customer_id IN (
            SELECT customer_id FROM silver_orders WHERE order_date >= (SELECT max(order_date) - 6 FROM silver_orders)
        )
        """)
    rows = dataset("dashboard_anomalies")
    assert_rows_equal(rows, expected, absolute=0.0050001)
    assert all(row["metric_value"] == round(row["metric_value"], 2) for row in rows)


@pytest.mark.parametrize("summary_limit", [runtime.MAX_SUMMARY_ROWS, 2])
def test_order_outliers_match_reference_sql_when_sellers_exceed_window_row_limit(
    spark, tables, many_tasks, monkeypatch, summary_limit
):
    monkeypatch.setattr(outliers, "MAX_WINDOW_ROWS", 100)
    monkeypatch.setattr(runtime, "MAX_SUMMARY_ROWS", summary_limit)
    assert_rows_equal(
        sales.seller_order_outliers(spark, tables.folder),
        tables.stated("seller_order_outliers"),
    )
