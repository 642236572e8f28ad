"""Datasets for ingestion, cleaning and reconciliation against stored data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs import silver
from stallbook.operators import cleaning, quality, reconciliation
from stallbook.plans import RUN_DATE
from stallbook.sources import documents, schemas
from stallbook.sources.inputs import InputFolder
from stallbook.sources.warehouse import Warehouse


def bronze_orders_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten readable Bronze documents into one row per order, with its source document and position."""
    return documents.flatten_orders(
        InputFolder(spark, data_dir).read("bronze_documents")
    )


def bronze_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, unreadable documents and duplicate documents per date, including dates with no data."""
    return quality.audit_documents(
        InputFolder(spark, data_dir).read("bronze_documents")
    )


def orders_clean(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first valid record of each order in each batch, with typed columns."""
    return cleaning.clean_orders(
        InputFolder(spark, data_dir).read("raw_orders"), run_date
    )


def sellers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension from the raw seller records."""
    return cleaning.clean_members(
        InputFolder(spark, data_dir).read("raw_sellers"), schemas.SELLERS
    )


def products_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the raw product records."""
    return cleaning.clean_members(
        InputFolder(spark, data_dir).read("raw_products"), schemas.PRODUCTS
    )


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the raw customer records."""
    return cleaning.clean_members(
        InputFolder(spark, data_dir).read("raw_customers"), schemas.CUSTOMERS
    )


def orders_reference_check(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the cleaned orders whose seller, product and customer all exist in the cleaned dimensions."""
    return silver.get_accepted_orders(InputFolder(spark, data_dir).feed, run_date)


def orders_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the quarantine job and return each raw order record excluded from Silver, with its rejection reason."""
    warehouse = Warehouse.scratch(spark)
    silver.quarantine_orders(warehouse, InputFolder(spark, data_dir).feed, run_date)
    return warehouse.read(schemas.QUARANTINED_ORDERS).select(
        "seq", "batch_date", "order_id", "reason"
    )


def reject_accounting(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the raw records that were accepted and those rejected by each rule, for all four entities."""
    return quality.count_record_outcomes(InputFolder(spark, data_dir).feed, run_date)


def batch_guards(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether a strict load would accept each date's batch, or which validation check would reject it."""
    feed = InputFolder(spark, data_dir).feed
    return quality.validate_batches(
        feed["orders"], cleaning.get_reference_dimensions(feed), run_date
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the feed that would violate Silver's key constraints."""
    return quality.key_violations(InputFolder(spark, data_dir).feed)


def silver_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products and customers referenced by stored orders but missing from their dimension."""
    data = InputFolder(spark, data_dir)
    return reconciliation.find_orphaned_keys(data.orders, data.dimensions)


def replay_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether reloading each stored date replayed by the source would change Silver."""
    data = InputFolder(spark, data_dir)
    return reconciliation.compare_replay(data.feed, data.orders, run_date)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's revenue across the daily tables, monthly KPIs and country KPIs."""
    data = InputFolder(spark, data_dir)
    return reconciliation.revenue_by_scope(data.orders, data.sellers)
