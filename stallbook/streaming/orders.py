"""Streaming jobs for order records, where a later batch may correct an order, including its date.

The state store holds each order's current version and the order dates of all its versions. A micro-batch can
therefore determine which date partitions to rewrite without scanning the table for the previous version.

Orders dated after `run_date` are rejected. Long-running streams should pass None to use the current date.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.operators.cleaning import (
    BATCH_COLUMNS,
    flag_unknown_members,
    parse_orders,
)
from stallbook.operators.revenue import revenue_by_day
from stallbook.runtime import distinct_values
from stallbook.sources.documents import parse_documents, records
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import ORDERS, REVENUE_ANALYSIS, Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.sinks import start_sink, upsert

DOCUMENT_ORDERS = Table(
    "live",
    "document_orders",
    (*ORDERS.columns, "batch_date date", "references_known boolean"),
    key=ORDERS.key,
    partition_by="order_date",
)
UNREADABLE_DOCUMENTS = Table(
    "live",
    "unreadable_documents",
    ("doc_id bigint", "dt date", "body string NULL"),
    key=("doc_id",),
    partition_by="dt",
)
FEED_ORDERS = Table(
    "live", "feed_orders", ORDERS.columns, key=ORDERS.key, partition_by="order_date"
)
DAILY_REVENUE = Table(
    "live",
    "daily_revenue",
    REVENUE_ANALYSIS.columns,
    key=("order_date",),
    partition_by="order_date",
)


def start_document_orders(
    warehouse: Warehouse,
    documents: DataFrame,
    dimensions: Entities,
    run_date: date | None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start streams that upsert orders from Bronze documents and quarantine unreadable documents.

    Orders with an unknown seller, product or customer are flagged rather than dropped.
    """
    warehouse.prepare(DOCUMENT_ORDERS, UNREADABLE_DOCUMENTS)

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        flagged = flag_unknown_members(updates, dimensions).selectExpr(
            "*", "unknown IS NULL AS references_known"
        )
        warehouse.merge(
            DOCUMENT_ORDERS, flagged, _affected_dates(updates), outdated=updates
        )

    orders = _current_versions(
        records(parse_documents(documents, ["orders"]), "orders"), run_date
    )
    unreadable = (
        parse_documents(documents, entities=())
        .filter("NOT readable")
        .select(*documents.columns)
    )
    quarantine_batch = partial(upsert, warehouse, UNREADABLE_DOCUMENTS)
    return [
        start_sink(orders, warehouse, DOCUMENT_ORDERS.name, write_batch, interval),
        start_sink(
            unreadable, warehouse, UNREADABLE_DOCUMENTS.name, quarantine_batch, interval
        ),
    ]


def start_daily_revenue(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    run_date: date | None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start a stream that maintains daily revenue from the order feed.

    When a correction cancels an order or changes its date, all affected dates are recomputed.
    """
    warehouse.prepare(FEED_ORDERS, DAILY_REVENUE)

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        dates = _affected_dates(updates)
        warehouse.merge(FEED_ORDERS, updates, dates)
        warehouse.replace(
            DAILY_REVENUE,
            revenue_by_day(warehouse.read(FEED_ORDERS, dates)),
            dates,
            unique=True,
        )

    return [
        start_sink(
            _current_versions(raw_orders, run_date),
            warehouse,
            DAILY_REVENUE.name,
            write_batch,
            interval,
        )
    ]


def _current_versions(raw_orders: DataFrame, run_date: date | None) -> DataFrame:
    """Return each order's first valid record from its latest batch. The result is independent of arrival order."""
    current_version = F.min_by(
        F.struct(*BATCH_COLUMNS), F.struct(-F.unix_date("batch_date"), "seq")
    )
    return (
        parse_orders(raw_orders, run_date)
        .filter("flaw IS NULL")
        .groupBy("order_id")
        .agg(
            current_version.alias("version"), F.collect_set("order_date").alias("dates")
        )
        .select("version.*", "dates")
    )


def _affected_dates(updates: DataFrame) -> list[date]:
    return distinct_values(updates.select(F.explode("dates").alias("day")), "day")
