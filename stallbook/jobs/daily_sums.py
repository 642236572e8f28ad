"""Incremental per-date aggregates for the amount regression, so daily runs avoid scanning the full history.

Each date's aggregates record the version of the Silver partition they were computed from. Any rewrite (a load, a
correction or an order moving to another date) creates a new version, so other jobs do not need to report changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.order_statistics import quantity_sums
from stallbook.runtime import collect_bounded, create_local_dataframe
from stallbook.sources.schemas import ORDERS, Table
from stallbook.sources.warehouse import Warehouse

QUANTITY_SUMS = Table(
    "summary",
    "quantity_sums",
    (
        "order_date date",
        "quantity int NULL",
        "n bigint",
        "y decimal(18,2)",
        "yy decimal(35,4) NULL",
        "orders_edition string",
    ),
    key=("order_date", "quantity"),
)


def refresh(warehouse: Warehouse) -> DataFrame:
    """Refresh and return `quantity_sums` by date, reading only the Silver partitions written since the last call."""
    current_versions = warehouse.editions(ORDERS)
    warehouse.prepare(QUANTITY_SUMS)
    stored_sums = warehouse.read(QUANTITY_SUMS)
    stored_versions = {
        str(day): version
        for day, version in collect_bounded(
            stored_sums.select("order_date", "orders_edition").distinct()
        )
    }
    stale_dates = [
        day
        for day in current_versions | stored_versions
        if current_versions.get(day) != stored_versions.get(day)
    ]
    if not stale_dates:
        return stored_sums

    version_rows = (
        (date.fromisoformat(day), current_versions.get(day)) for day in stale_dates
    )
    new_versions = F.broadcast(
        create_local_dataframe(
            warehouse.spark, version_rows, "order_date date, orders_edition string"
        )
    )
    unchanged_sums = stored_sums.join(new_versions, "order_date", "left_anti")
    updated_sums = quantity_sums(
        warehouse.read(ORDERS, stale_dates), ["order_date"]
    ).join(new_versions, "order_date")
    warehouse.replace(
        QUANTITY_SUMS, unchanged_sums.unionByName(updated_sums), unique=True
    )
    return warehouse.read(QUANTITY_SUMS)
