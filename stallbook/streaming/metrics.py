"""Running totals with exact distinct counts: per customer from orders, and per month from invoice lines.

Spark has no streaming count distinct, and a set per group would grow without bound in a single state row.
Instead, each distinct value gets its own small state row and increments its group's count when first seen.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.dates import month_start, year_month
from stallbook.functions.money import total, unrounded_mean
from stallbook.sources.schemas import Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.sinks import deduplicate_stream, start_sink, upsert

COMPACT_EVERY = 32
_COMPACTED = -1

# Each micro-batch appends its updated customers. Use `read_customer_metrics` to get the latest row for each.
CUSTOMER_METRICS = Table(
    "live",
    "customer_metrics",
    (
        "customer_id string",
        "total_spend decimal(18,2)",
        "total_quantity bigint",
        "purchase_frequency bigint",
        "unique_products bigint",
        "avg_order_value double",
        "first_purchase_date date",
        "last_purchase_date date",
        "batch_id bigint",
    ),
    key=("customer_id", "batch_id"),
    partition_by="batch_id",
)
INVOICE_MONTHS = Table(
    "live",
    "invoice_months",
    (
        "year_month string",
        "n_orders bigint",
        "n_customers bigint",
        "total_revenue decimal(18,2)",
    ),
    key=("year_month",),
    partition_by="year_month",
)


def start_customer_metrics(
    warehouse: Warehouse,
    orders: DataFrame,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> list[StreamingQuery]:
    """Start a stream that maintains each customer's spend, purchase frequency and distinct product count.

    Each micro-batch writes only the customers it updated. Once the table has more than `compact_every` batch
    partitions, it is compacted to one row per customer.
    """
    warehouse.prepare(CUSTOMER_METRICS)
    new_products = deduplicate_stream(orders, ["customer_id", "product_id"])
    purchases = orders.select("customer_id", "total_amount", "quantity", "order_date")
    metrics = (
        purchases.unionByName(new_products, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            total("total_amount").alias("total_spend"),
            F.sum("quantity").alias("total_quantity"),
            F.count("order_date").alias("purchase_frequency"),
            F.count("product_id").alias("unique_products"),
            unrounded_mean(total("total_amount"), F.count("order_date")).alias(
                "avg_order_value"
            ),
            F.min("order_date").alias("first_purchase_date"),
            F.max("order_date").alias("last_purchase_date"),
        )
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        warehouse.replace(
            CUSTOMER_METRICS,
            updates.withColumn("batch_id", F.lit(batch_id)),
            [batch_id],
            unique=True,
        )
        if len(warehouse.folders(CUSTOMER_METRICS)) > compact_every:
            compacted = read_customer_metrics(warehouse).withColumn(
                "batch_id", F.lit(_COMPACTED)
            )
            warehouse.replace(CUSTOMER_METRICS, compacted, unique=True)

    return [
        start_sink(metrics, warehouse, CUSTOMER_METRICS.name, write_batch, interval)
    ]


def read_customer_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the latest metrics for each customer, by batch ID."""
    latest = F.max_by(F.struct(*CUSTOMER_METRICS.names[1:-1]), "batch_id").alias(
        "latest"
    )
    return (
        warehouse.read(CUSTOMER_METRICS)
        .groupBy("customer_id")
        .agg(latest)
        .select("customer_id", "latest.*")
    )


def start_invoice_months(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that maintains monthly invoice counts, customer counts and revenue.

    An invoice that spans two months is counted in both.
    """
    warehouse.prepare(INVOICE_MONTHS)
    with_month = lines.withColumn(
        "month", month_start(F.col("invoice_date").cast("date"))
    )
    entity_ids = with_month.selectExpr(
        "month", "stack(2, 'invoice', invoice, 'customer', customer_id) AS (kind, id)"
    )
    monthly_metrics = (
        with_month.select("month", "transaction_amount")
        .unionByName(
            deduplicate_stream(entity_ids, ["month", "kind", "id"]),
            allowMissingColumns=True,
        )
        .groupBy("month")
        .agg(
            F.expr("count_if(kind = 'invoice') AS n_orders"),
            F.expr("count_if(kind = 'customer') AS n_customers"),
            total("transaction_amount").alias("total_revenue"),
        )
        .withColumn("year_month", year_month("month"))
    )
    write_batch = partial(upsert, warehouse, INVOICE_MONTHS)
    return [
        start_sink(
            monthly_metrics, warehouse, INVOICE_MONTHS.name, write_batch, interval
        )
    ]
