"""Customer analytics over invoice lines, where one order spans many rows and returns are negative."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import AMOUNT_TYPE, exact_mean, total, unrounded_mean
from stallbook.operators.customers import (
    customer_countries,
    flag_high_value,
    most_frequent_country,
)
from stallbook.operators.frames import join_summary
from stallbook.operators.outliers import customer_outliers
from stallbook.runtime import materialize
from stallbook.sources.schemas import INVOICE_CUSTOMERS

DAYS_PER_MONTH = 365.25 / 12


def order_customers(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Run `invoice_customers` on stored orders, treating each as a one-line invoice priced at its amount per unit."""
    lines = orders.select(
        F.col("order_id").alias("invoice"),
        F.col("product_id").alias("stock_code"),
        "quantity",
        F.col("order_date").alias("invoice_date"),
        exact_mean("total_amount", "quantity").cast(AMOUNT_TYPE).alias("price"),
        "customer_id",
        F.col("total_amount").alias("transaction_amount"),
    )
    return invoice_customers(lines, customer_countries(orders, sellers))


def invoice_customers(
    lines: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Build one profile row per customer, using their most frequent country unless `countries` is provided.

    `tenure` and `recency` are the days from the customer's first and last purchase to the latest date in the data.
    `avg_product_price` is the mean unit price of the customer's lines. `purchase_frequency_per_month` divides
    the invoice count by tenure in months, with a one-month minimum so that the rate stays finite for new customers.
    """
    invoice_date = F.col("invoice_date").cast("date")
    purchase_stats = lines.groupBy("customer_id").agg(
        *_spend_aggregates(),
        F.count_distinct("invoice").alias("purchase_frequency"),
        F.sum("quantity").alias("total_quantity"),
        F.min(invoice_date).alias("first_purchase_date"),
        F.max(invoice_date).alias("last_purchase_date"),
        unrounded_mean(total("price"), F.count("price")).alias("avg_product_price"),
    )
    # A second distinct count in the same aggregate would make Spark triple every line before shuffling it.
    product_counts = lines.groupBy("customer_id").agg(
        F.count_distinct("stock_code").alias("unique_products")
    )
    if countries is None:
        countries = most_frequent_country(lines, ["customer_id"])
    totals = materialize(
        purchase_stats.join(product_counts, "customer_id").join(
            countries, "customer_id", "left"
        )
    )
    profiles = join_summary(
        totals, totals.agg(F.max("last_purchase_date").alias("as_of"))
    ).selectExpr(
        "*",
        "datediff(as_of, last_purchase_date) AS recency",
        "datediff(as_of, first_purchase_date) AS tenure",
        "total_quantity / purchase_frequency AS avg_quantity_per_order",
        f"purchase_frequency / greatest(tenure / {DAYS_PER_MONTH}D, 1) AS purchase_frequency_per_month",
    )
    return flag_high_value(profiles).select(*INVOICE_CUSTOMERS.names)


def invoice_anomalies(lines: DataFrame) -> DataFrame:
    """Find customers with outlier total spend or average order value, or with remaining negative-quantity lines."""
    returns = (
        lines.filter("quantity < 0")
        .groupBy("customer_id")
        .agg(
            F.lit("negative_quantity").alias("anomaly_type"),
            F.sum("quantity").cast("double").alias("metric_value"),
            F.lit(0.0).alias("threshold_value"),
        )
    )
    return customer_outliers(
        materialize(lines.groupBy("customer_id").agg(*_spend_aggregates()))
    ).unionByName(returns)


def _spend_aggregates() -> list[Column]:
    return [
        total("transaction_amount").alias("total_spend"),
        unrounded_mean(total("transaction_amount"), F.count_distinct("invoice")).alias(
            "avg_order_value"
        ),
    ]
