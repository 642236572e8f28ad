"""Trial runs of the streaming jobs: each streams a table until all available data has been processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans import RUN_DATE
from stallbook.sources.inputs import InputFolder
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming import alerts, metrics, orders
from stallbook.streaming.sinks import await_all


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest version of each order in the Bronze documents, flagging unmatched dimension keys."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all(
        orders.start_document_orders(
            warehouse, inputs.stream("bronze_documents"), inputs.dimensions, run_date
        )
    )
    return warehouse.read(orders.DOCUMENT_ORDERS)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily revenue and commission from the order feed, with all corrections applied."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all(
        orders.start_daily_revenue(warehouse, inputs.stream("raw_orders"), run_date)
    )
    return warehouse.read(orders.DAILY_REVENUE)


def stream_seller_revenue_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue-drop alerts that remain active after all orders have been processed."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all(alerts.start_revenue_alerts(warehouse, inputs.stream("silver_orders")))
    return warehouse.read(alerts.REVENUE_ALERTS)


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running spend, frequency and product count."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all(metrics.start_customer_metrics(warehouse, inputs.stream("silver_orders")))
    return metrics.read_customer_metrics(warehouse)


def stream_invoice_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines into invoice count, customer count and revenue per month."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all(metrics.start_invoice_months(warehouse, inputs.stream("invoice_lines")))
    return warehouse.read(metrics.INVOICE_MONTHS)
