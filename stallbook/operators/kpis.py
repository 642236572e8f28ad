"""Exact and approximate KPIs by country and month, over orders of every status."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import month_start, year_month
from stallbook.functions.money import exact_mean, total
from stallbook.operators.customers import country_purchases
from stallbook.operators.frames import fill_missing_dates
from stallbook.runtime import materialize

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14


def kpis_by_seller_country(
    orders: DataFrame,
    sellers: DataFrame,
    run_date: date,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """Compute customer count, revenue and average order value by seller country.

    A customer is counted in every country they order from, so recency and high-value share do not apply here.
    Both columns are stored as 0; `kpis_by_customer_country` populates them.
    """
    if purchases is None:
        purchases = country_purchases(orders, sellers)
    revenue = total("revenue")
    return purchases.groupBy("country").agg(
        F.count("customer_id").alias("n_customers"),
        revenue.alias("total_revenue"),
        exact_mean(revenue, F.sum("count"))
        .cast("decimal(14,2)")
        .alias("avg_order_value"),
        F.lit(0).cast("decimal(10,2)").alias("avg_recency_days"),
        F.lit(0).cast("decimal(5,2)").alias("pct_high_value"),
        F.lit(run_date).alias("run_date"),
    )


def kpis_by_customer_country(profiles: DataFrame, run_date: date) -> DataFrame:
    """Compute KPIs by each customer's assigned country, weighting all customers equally."""
    return (
        profiles.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            F.count("*").alias("n_customers"),
            total("total_spend").alias("total_revenue"),
            F.avg("avg_order_value").alias("avg_order_value"),
            F.avg("recency").alias("avg_recency_days"),
            (F.avg("high_value_customer") * 100).alias("pct_high_value"),
            F.lit(run_date).alias("run_date"),
        )
    )


def kpis_by_month(orders: DataFrame, run_date: date) -> DataFrame:
    """Compute order count, distinct customer count and revenue for each month that has orders."""
    monthly = orders.groupBy(month_start("order_date").alias("month_date")).agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        total("total_amount").alias("total_revenue"),
    )
    return monthly.select(
        year_month("month_date").alias("year_month"),
        "*",
        F.lit(run_date).alias("run_date"),
    )


def approximate_kpis_by_month(orders: DataFrame) -> DataFrame:
    """Compute monthly KPIs with approximate distinct counts, plus an 'all' row that merges the monthly sketches."""
    distinct_cols = {
        "n_customers": "customer_id",
        "n_sellers": "seller_id",
        "n_products": "product_id",
    }
    monthly = orders.groupBy(month_start("order_date").alias("month")).agg(
        *_sketch_aggregates(distinct_cols)
    )
    periods = monthly.withColumn(
        "year_month", F.explode(F.array(year_month("month"), F.lit("all")))
    )
    merged = periods.groupBy("year_month").agg(*_sketch_merge_aggregates(distinct_cols))
    return merged.withColumnsRenamed({"orders": "n_orders", "revenue": "total_revenue"})


def rolling_activity(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute orders, revenue and approximate active sellers and customers over the `window_days` ending on each date.

    Orders are scanned once into daily sketches. Only those aggregates are replicated to the windows covering each date.
    """
    id_cols = {"active_sellers": "seller_id", "active_customers": "customer_id"}
    daily = materialize(orders.groupBy("order_date").agg(*_sketch_aggregates(id_cols)))
    last_window_end = F.least(
        F.date_add("order_date", window_days - 1),
        daily.agg(F.max("order_date")).scalar(),
    )
    ranges = daily.withColumn("until", last_window_end).selectExpr(
        "*", "explode(sequence(order_date, until)) AS end_date"
    )
    return fill_missing_dates(
        ranges.groupBy("end_date").agg(*_sketch_merge_aggregates(id_cols)), "end_date"
    ).fillna(0)


def _sketch_aggregates(distinct_cols: Mapping[str, str]) -> list[Column]:
    # Hash IDs first because the sketch ignores the empty string, which is a valid ID.
    return [
        F.count("*").alias("orders"),
        total("total_amount").alias("revenue"),
        *(
            F.hll_sketch_agg(F.xxhash64(id_col), SKETCH_BITS).alias(name)
            for name, id_col in distinct_cols.items()
        ),
    ]


def _sketch_merge_aggregates(distinct_cols: Mapping[str, str]) -> list[Column]:
    return [
        F.sum("orders").alias("orders"),
        total("revenue").alias("revenue"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    ]
