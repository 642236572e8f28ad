"""Trial runs of the ingestion and load jobs against a scratch copy of the Silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import total
from stallbook.functions.status import is_completed
from stallbook.jobs import bronze, chains, member_history, setup, silver
from stallbook.operators.cleaning import loadable_orders
from stallbook.operators.frames import date_bounds, union_all
from stallbook.plans import RUN_DATE
from stallbook.runtime import distinct_values, materialize
from stallbook.sources import landing, schemas
from stallbook.sources.inputs import InputFolder
from stallbook.sources.warehouse import Warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup over existing Silver data and describe the Silver and Gold tables, flagging new ones as `created`."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    setup.import_silver(warehouse, {"orders": inputs.orders, **inputs.dimensions})
    created_tables = [table.name for table in setup.create_tables(warehouse)]
    return setup.describe_tables(warehouse).withColumn(
        "created", F.col("table_name").isin(created_tables)
    )


def bronze_land_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest batch and the master lists in Bronze, then read the records back as pipe-delimited text."""
    feed = InputFolder(spark, data_dir).feed
    _, latest_date = date_bounds(feed["orders"], "batch_date")
    root = Warehouse.scratch(spark).bronze_root
    bronze.land_day(feed, root, latest_date)

    def read_as_text(entity: str) -> DataFrame:
        fields = ", ".join(
            f"nvl({field}, '<null>')" for field in schemas.RECORD_FIELDS[entity]
        )
        return landing.read_records(spark, root, entity, [latest_date]).selectExpr(
            "batch_date AS dt",
            f"'{entity}' AS entity",
            "seq",
            f"concat_ws('|', {fields}) AS content",
        )

    return union_all([read_as_text(entity) for entity in feed])


def silver_load_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the Bronze documents for the earliest date and return the Silver orders."""
    inputs = InputFolder(spark, data_dir)
    warehouse = _with_stored_orders(inputs)
    documents = inputs.read("bronze_documents")
    earliest_date, _ = date_bounds(documents, "dt")
    silver.load_documents(warehouse, documents, earliest_date, earliest_date, run_date)
    return warehouse.read(schemas.ORDERS)


def silver_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load all Bronze documents and return daily totals of the Silver orders."""
    inputs = InputFolder(spark, data_dir)
    warehouse = _with_stored_orders(inputs)
    documents = inputs.read("bronze_documents")
    if not documents.isEmpty():
        silver.load_documents(
            warehouse, documents, *date_bounds(documents, "dt"), run_date
        )
    return (
        warehouse.read(schemas.ORDERS)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if(is_completed()).alias("n_completed"),
            F.sum("quantity").alias("total_quantity"),
            total("total_amount").alias("total_amount"),
        )
    )


def silver_orders_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the feed by order ID and return the Silver orders, each with its merge `action`."""
    inputs = InputFolder(spark, data_dir)
    warehouse = _with_stored_orders(inputs)
    batches = materialize(loadable_orders(inputs.feed, run_date))
    merge_actions = silver.upsert_orders(warehouse, batches).select(
        "order_id", "action"
    )
    return (
        warehouse.read(schemas.ORDERS)
        .join(merge_actions, "order_id", "left")
        .fillna("kept", subset="action")
    )


def dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the dimensions from the master lists and return the added, removed and changed members."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    setup.import_silver(warehouse, inputs.dimensions)
    return silver.refresh_dimensions(warehouse, inputs.master_lists)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of sellers, products and customers from the daily master lists."""
    warehouse = Warehouse.scratch(spark)
    member_history.update(
        warehouse, InputFolder(spark, data_dir).read("bronze_documents")
    )
    return warehouse.read(member_history.DIMENSION_HISTORY)


def daily_chain(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline for the latest batch and return each table's row count and control total."""
    inputs = InputFolder(spark, data_dir)
    warehouse = _with_stored_orders(inputs)
    feed = inputs.feed
    _, day = date_bounds(feed["orders"], "batch_date")
    chains.run_daily(warehouse, feed, day, run_date)

    tables = {
        "bronze": union_all(
            [
                landing.read_records(spark, warehouse.bronze_root, e, [day]).select(
                    "seq"
                )
                for e in feed
            ]
        ),
        **{
            f"silver_{table.name}": warehouse.read(table)
            for table in schemas.SILVER_TABLES
        },
        **{table.name: warehouse.read(table) for table in schemas.CUSTOMER_GOLD_TABLES},
    }
    amount_columns = {
        "silver_orders": "total_amount",
        "kpi_country": "total_revenue",
        "kpi_monthly": "total_revenue",
    }
    totals = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            (
                total(amount_columns[name]) if name in amount_columns else F.lit(None)
            ).alias("amount"),
        )
        for name, df in tables.items()
    ]
    return union_all(totals)


def history_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill every batch of the feed and return the monthly KPIs."""
    inputs = InputFolder(spark, data_dir)
    warehouse = _with_stored_orders(inputs)
    feed = inputs.feed
    batch_dates = distinct_values(feed["orders"], "batch_date") or [run_date]
    chains.backfill_history(warehouse, feed, batch_dates[0], batch_dates[-1], run_date)
    return warehouse.read(schemas.KPI_MONTHLY).select(
        "year_month", "n_orders", "n_customers", "total_revenue"
    )


def _with_stored_orders(inputs: InputFolder) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)
    warehouse.import_rows(schemas.ORDERS, inputs.orders, unique=True)
    return warehouse
