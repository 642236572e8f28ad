"""Datasets for the dashboard's cards, charts, tables and filter options."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.jobs import dashboard as dashboard_job
from stallbook.jobs import gold_customers
from stallbook.operators import dashboard, kpis
from stallbook.operators.customers import SPEND_METRICS, customer_metrics
from stallbook.operators.dashboard import Selection
from stallbook.operators.outliers import customer_outliers
from stallbook.plans import RUN_DATE
from stallbook.plans.gold import with_weekly_model_runs
from stallbook.runtime import run_concurrently, materialize
from stallbook.sources import schemas
from stallbook.sources.inputs import InputFolder
from stallbook.sources.schemas import Table
from stallbook.sources.warehouse import Warehouse

STANDARD_SELECTIONS = {
    "default": Selection(),
    "category": Selection(date(2026, 4, 1), date(2026, 6, 15), category="Garden"),
    "seller": Selection(date(2026, 2, 1), date(2026, 4, 30), seller_id="S00000001"),
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = STANDARD_SELECTIONS,
) -> DataFrame:
    """Run the refresh job for each filter selection and return the stored cards and breakdowns."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.prepare(*dashboard_job.TABLES)
    refresh = partial(
        dashboard_job.refresh,
        warehouse,
        data.orders,
        data.products,
        materialize(_anomalies(data)),
    )
    run_concurrently(
        spark,
        *(partial(refresh, name, selection) for name, selection in selections.items()),
    )
    return warehouse.read(dashboard_job.BREAKDOWNS)


def transactions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored orders with their product category, using the dashboard's column names."""
    data = InputFolder(spark, data_dir)
    return dashboard.build_transactions(data.orders, data.products)


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, average order value and active sellers for each category and seller filter."""
    data = InputFolder(spark, data_dir)
    return dashboard.cards_by_filter_combination(data.orders, data.products)


def dashboard_lenient_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and order counts directly from the raw feed."""
    return dashboard.lenient_daily_series(
        InputFolder(spark, data_dir).read("raw_orders")
    )


def dashboard_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product category's revenue and share of the total."""
    data = InputFolder(spark, data_dir)
    return dashboard.category_shares(data.orders, data.products)


def dashboard_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue. The bar chart uses the first five."""
    return dashboard.top_sellers(InputFolder(spark, data_dir).orders)


def dashboard_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and shares of cancelled and validated orders."""
    return dashboard.status_shares(InputFolder(spark, data_dir).orders)


def dashboard_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent transactions with their category."""
    data = InputFolder(spark, data_dir)
    return dashboard.latest_transactions(data.orders, data.products)


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: categories, sellers and date bounds."""
    data = InputFolder(spark, data_dir)
    return dashboard.filter_options(data.orders, data.products)


def dashboard_actives_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day orders, revenue and approximate counts of active sellers and customers."""
    return kpis.rolling_activity(InputFolder(spark, data_dir).orders)


def dashboard_anomalies(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return anomalies and the three summary cards for customers with recent orders (default: the latest week)."""
    data = InputFolder(spark, data_dir)
    latest_date = data.orders.agg(F.max("order_date")).scalar()
    recent_orders = data.orders.filter(
        F.col("order_date") > F.date_sub(latest_date, days)
    )
    return dashboard.anomalies_for_orders(_anomalies(data), recent_orders)


def dashboard_gold_listings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the country and monthly KPI tables and read them back in display order."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gold_customers.store_kpis(warehouse, data.orders, data.sellers, run_date)
    return dashboard.sort_kpi_tables(
        warehouse.read(schemas.KPI_COUNTRY), warehouse.read(schemas.KPI_MONTHLY)
    )


def dashboard_model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics of the latest run in the stored model history."""
    warehouse = with_weekly_model_runs(InputFolder(spark, data_dir))
    return dashboard.model_cards(
        warehouse.read(schemas.MODEL_METRICS),
        warehouse.read(schemas.MODEL_COEFFICIENTS),
    )


def dashboard_model_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored coefficients and metrics of all model runs, newest first, with the latest run flagged."""
    warehouse = with_weekly_model_runs(InputFolder(spark, data_dir))

    def read_model_listing(
        table: Table, item_col: str, value_col: str, *extra_cols: str
    ) -> DataFrame:
        labels = (
            f"'{table.name}' AS listing",
            "run_date",
            "model_name",
            f"{item_col} AS item",
            "position",
            "is_latest",
        )
        return dashboard_job.read_listing(warehouse, table).selectExpr(
            *labels, f"{value_col} AS value", *extra_cols
        )

    coefficients = read_model_listing(
        schemas.MODEL_COEFFICIENTS,
        "term",
        "estimate",
        "std_error",
        "statistic",
        "p_value",
    )
    metrics = read_model_listing(schemas.MODEL_METRICS, "metric_name", "metric_value")
    return coefficients.unionByName(metrics, allowMissingColumns=True)


def dashboard_anomaly_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full customer anomaly table and read it back sorted by detection time, newest first."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gold_customers.store_anomalies(
        warehouse, customer_metrics(data.orders, data.customers, SPEND_METRICS)
    )
    amount_exprs = (
        f"CAST({name} AS decimal(16,2)) AS {name}"
        for name in ("metric_value", "threshold_value")
    )
    listing = dashboard_job.read_listing(warehouse, schemas.CUSTOMER_ANOMALIES)
    return listing.selectExpr(
        "position", "customer_id", "anomaly_type", *amount_exprs, "detected_at"
    )


def _anomalies(data: InputFolder) -> DataFrame:
    return customer_outliers(
        customer_metrics(data.orders, data.customers, SPEND_METRICS)
    )
