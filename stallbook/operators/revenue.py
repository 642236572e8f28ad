"""Daily revenue metrics. Only orders whose status is exactly 'completed' count towards revenue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE, exact_mean, total
from stallbook.functions.status import is_completed
from stallbook.operators.frames import fill_missing_dates, union_all
from stallbook.operators.ordering import number_rows

COMMISSION_RATE = Decimal("0.10")


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category` column if absent. It is null for products missing from the dimension."""
    if "category" in df.columns:
        return df
    return df.join(products.select("product_id", "category"), "product_id", "left")


def revenue_by_day(
    orders: DataFrame, commission_rate: Decimal = COMMISSION_RATE
) -> DataFrame:
    """Compute order count (all statuses), revenue, average order value and commission for each date with orders."""
    daily_totals = (
        orders.withColumn("earned", F.when(is_completed(), F.col("total_amount")))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"),
            F.count("earned").alias("completed"),
            total("earned").alias("revenue"),
        )
    )
    return daily_totals.select(
        "order_date",
        F.col("orders").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        exact_mean("revenue", "completed")
        .cast(AMOUNT_TYPE)
        .alias("average_order_value"),
        (F.col("revenue") * F.lit(commission_rate))
        .cast(TOTAL_TYPE)
        .alias("total_commission"),
    )


def gap_filled_daily_revenue(
    orders: DataFrame, including: Sequence[date] = ()
) -> DataFrame:
    """Return `revenue_by_day` with zero totals for missing dates in the range spanned by `orders` and `including`."""
    daily_totals = fill_missing_dates(revenue_by_day(orders), "order_date", including)
    return daily_totals.fillna(
        0, subset=["total_orders", "total_revenue", "total_commission"]
    )


def seller_days(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders into `total_orders` and `revenue` per seller and date.

    Each seller has at most one row per date regardless of order volume, so a window partitioned by seller is safe.
    """
    return (
        orders.filter(is_completed())
        .groupBy("seller_id", "order_date")
        .agg(*_sales_aggregates())
    )


def corrected_seller_days(
    orders: DataFrame, withdrawn: DataFrame, added: DataFrame
) -> DataFrame:
    """Compute `seller_days` with the `withdrawn` orders removed and the `added` orders included.

    Withdrawn orders are subtracted from the sums, which avoids shuffling all orders by id to remove them.
    """
    signed_orders = [
        df.filter(is_completed()).select(
            "seller_id", "order_date", "total_amount", F.lit(sign).alias("sign")
        )
        for df, sign in ((orders, 1), (withdrawn, -1), (added, 1))
    ]
    return (
        union_all(signed_orders)
        .groupBy("seller_id", "order_date")
        .agg(
            F.sum("sign").alias("total_orders"),
            total("sign * total_amount").alias("revenue"),
        )
        .filter("total_orders > 0")
    )


def rank_sellers(daily_sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers within each date by descending revenue, breaking ties by seller id.

    There are few dates and very many sellers, so each date is ranked across multiple tasks instead of in a window.
    """
    ranked = number_rows(
        daily_sales, [F.desc("revenue"), "seller_id"], by=["order_date"]
    )
    return ranked.join(
        sellers.selectExpr("seller_id", "name AS seller_name"), "seller_id", "left"
    ).select(
        "seller_id",
        "seller_name",
        "order_date",
        "total_orders",
        "revenue",
        _average_order_value(),
        F.col("position").cast("int").alias("rank"),
    )


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate completed orders by category and date. Orders with a null category form their own group."""
    completed = with_category(orders.filter(is_completed()), products)
    return (
        completed.groupBy("category", "order_date")
        .agg(*_sales_aggregates())
        .select("*", _average_order_value())
    )


def _sales_aggregates() -> list[Column]:
    return [F.count("*").alias("total_orders"), total("total_amount").alias("revenue")]


def _average_order_value() -> Column:
    return (
        exact_mean("revenue", "total_orders")
        .cast(AMOUNT_TYPE)
        .alias("average_order_value")
    )
