"""Tests that country KPIs and customer countries reuse one join of orders and sellers. All rows are synthetic."""

from unittest.mock import MagicMock

from stallbook.jobs import gold_customers
from stallbook.operators.customers import country_purchases, customer_countries
from stallbook.operators.kpis import kpis_by_seller_country
from stallbook.runtime import materialize
from tests.samples import RUN_DATE, frame, order, write_table
from tests.support import collect_values, measure_io

SELLERS = [
    {"seller_id": seller, "country": country}
    for seller, country in zip("sttu", ["NL", "BE", "BE", None])
]


def test_orders_are_scanned_once_each_for_countries_totals_and_months(
    spark, warehouse, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.parquet.columnarReaderBatchSize": "10"})
    # Models and charts can be mocked because they read only the checkpointed profiles.
    monkeypatch.setattr(
        gold_customers, "_fit_models", lambda _profiles: (MagicMock(), MagicMock())
    )
    for name in ("ModelResults", "ChartFolder"):
        monkeypatch.setattr(gold_customers, name, MagicMock())
    path = tmp_path / "orders.parquet"
    write_table(path, "silver_orders", [order(n) for n in range(1000)])
    customers_df = frame(spark, "silver_customers", [{"customer_id": "c"}])
    input_dfs = (
        spark.read.parquet(str(path)),
        customers_df,
        frame(spark, "silver_sellers", SELLERS),
    )
    io_metrics = measure_io(
        spark,
        lambda: gold_customers.run(
            warehouse, *input_dfs, RUN_DATE, warehouse.charts_root
        ),
    )
    assert io_metrics["read"] // 1000 == 3


def test_reusing_purchases_preserves_results_with_null_and_duplicate_ids(spark):
    base_orders = [
        order(1),
        order(1),
        order(2, amount="5", seller_id="t"),
        order(3, customer_id=None),
    ]
    edge_case_orders = [
        order(4, customer_id="", total_amount=None),
        *(order(5, seller_id=seller) for seller in ("u", "?", None)),
    ]
    orders_df = frame(spark, "silver_orders", base_orders + edge_case_orders)
    sellers_df = frame(spark, "silver_sellers", SELLERS)
    for purchases_df in (None, materialize(country_purchases(orders_df, sellers_df))):
        kpis_df = kpis_by_seller_country(orders_df, sellers_df, RUN_DATE, purchases_df)
        kpi_values = collect_values(
            kpis_df, "country", "n_customers", "total_revenue", "avg_order_value"
        )
        assert kpi_values == [("BE", 1, 10, 5), ("NL", 2, 30, 7.5)]
        countries = collect_values(
            customer_countries(orders_df, sellers_df, purchases_df),
            "customer_id",
            "country",
            "n_orders",
        )
        assert countries == [(None, "NL", 1), ("", "NL", 1), ("c", "BE", 2)]
    assert kpis_by_seller_country(orders_df.limit(0), sellers_df, RUN_DATE).isEmpty()
