"""Materialize the dashboard datasets for a named filter selection, so the front end only reads a few small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.errors import NoDataError
from stallbook.operators import dashboard
from stallbook.operators.ordering import number_rows
from stallbook.runtime import run_concurrently
from stallbook.sources import schemas
from stallbook.sources.schemas import Table
from stallbook.sources.warehouse import Warehouse

BREAKDOWNS = Table(
    "dashboard",
    "breakdowns",
    (
        "selection string",
        "dataset string",
        "item string",
        "revenue decimal(18,2)",
        "orders bigint",
        "active_sellers bigint",
    ),
    key=("selection", "dataset", "item"),
    partition_by="selection",
)
LATEST_TRANSACTIONS = Table(
    "dashboard",
    "latest_transactions",
    (
        "selection string",
        "position int",
        "invoice string",
        "customer_id string",
        "seller_id string",
        "product_id string",
        "invoice_date date",
        "quantity int",
        "transaction_amount decimal(12,2)",
        "status string",
        "category string NULL",
    ),
    key=("selection", "position"),
    partition_by="selection",
)
ANOMALIES = Table(
    "dashboard",
    "anomalies",
    (
        "selection string",
        "customer_id string",
        "anomaly_type string",
        "metric_value double",
        "threshold_value double",
        "n_anomalies bigint",
        "n_customers bigint",
        "n_types bigint",
    ),
    key=("selection", "customer_id", "anomaly_type"),
    partition_by="selection",
)
TABLES = (BREAKDOWNS, LATEST_TRANSACTIONS, ANOMALIES)

# Sort keys for the Gold tables that the dashboard displays as is. A "-" prefix means descending.
LISTINGS = {
    schemas.KPI_COUNTRY: ("-total_revenue", "country"),
    schemas.KPI_MONTHLY: ("year_month",),
    schemas.CUSTOMER_ANOMALIES: ("-detected_at", "customer_id", "anomaly_type"),
    schemas.MODEL_COEFFICIENTS: ("-run_date", "model_name", "term"),
    schemas.MODEL_METRICS: ("-run_date", "model_name", "metric_name"),
}


def read_listing(
    warehouse: Warehouse, table: Table, latest_only: bool = False
) -> DataFrame:
    """Read a `LISTINGS` table and add each row's `position` in display order. Dashboard filters are not applied.

    Tables partitioned by run date also get an `is_latest` flag, and `latest_only` filters them to the latest run.
    """
    df = warehouse.read(table)
    if table.partition_by == "run_date":
        latest_run_date = max(warehouse.folders(table), default=None)
        df = df.withColumn(
            "is_latest", F.col("run_date") == F.lit(latest_run_date).cast("date")
        )
        df = df.filter("is_latest") if latest_only else df
    sort_cols = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name)
        for name in LISTINGS[table]
    ]
    return number_rows(df, sort_cols).drop("group_size")


def refresh(
    warehouse: Warehouse,
    orders: DataFrame,
    products: DataFrame,
    customer_anomalies: DataFrame,
    name: str = "default",
    selection: dashboard.Selection = dashboard.Selection(),
) -> None:
    """Overwrite the `name` partitions with the breakdowns, latest transactions and anomalies for `selection`."""
    if "order_date" not in orders.columns:
        raise NoDataError("the orders have no order_date column")
    if orders.dropna(subset="order_date").isEmpty():
        raise NoDataError("Silver has no orders with a date")
    warehouse.prepare(*TABLES)

    filtered_orders = selection.apply(orders, products)

    def overwrite_partition(table: Table, df: DataFrame) -> None:
        warehouse.replace(
            table, df.withColumn("selection", F.lit(name)), [name], unique=True
        )

    def write_sales() -> None:
        overwrite_partition(
            BREAKDOWNS, dashboard.compute_breakdowns(filtered_orders, products)
        )
        # Use the daily counts to prune to the dates with the latest transactions before reading all columns.
        recent_orders = dashboard.filter_to_latest_dates(
            filtered_orders, warehouse.read(BREAKDOWNS, [name])
        )
        overwrite_partition(
            LATEST_TRANSACTIONS, dashboard.latest_transactions(recent_orders, products)
        )

    def write_anomalies() -> None:
        overwrite_partition(
            ANOMALIES,
            dashboard.anomalies_for_orders(customer_anomalies, filtered_orders),
        )

    run_concurrently(warehouse.spark, write_sales, write_anomalies)
