"""Customer profiles: spend, frequency, recency, tenure, country and the high-value flag.

Unlike the daily tables, profiles include orders of every status. Orders are aggregated per customer before the join
to the customer dimension, so a hot key, such as a walk-in account with a third of all orders, does not skew the join.

`recency` and `tenure` are the days from the customer's last order and signup, respectively, to the latest order date
overall. A customer without orders has 0 for every metric except `tenure`, which is null without a signup date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import month_start, year_month
from stallbook.functions.money import TOTAL_TYPE, total, unrounded_mean
from stallbook.operators.frames import join_summary
from stallbook.operators.quantiles import MEDIAN, exact_quantiles
from stallbook.runtime import collect_bounded, materialize

# Numeric profile columns summarised in the exploratory analysis.
PROFILE_METRICS = (
    "total_spend",
    "purchase_frequency",
    "avg_order_value",
    "unique_products",
    "recency",
    "tenure",
    "total_quantity",
)
SPEND_METRICS = ("total_spend", "avg_order_value")

_PROFILE_COLUMNS = (
    "total_spend",
    "purchase_frequency",
    "avg_order_value",
    "unique_products",
    "recency",
    "total_quantity",
    "avg_quantity_per_order",
    "country",
    "tenure",
)


def customer_metrics(
    orders: DataFrame, customers: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return `customer_id` and `metrics` for every customer, checkpointed. Only the requested metrics are computed."""
    totals = materialize(
        _order_totals(orders, without_contact_details(customers), metrics)
    )
    return _known_customer_metrics(totals, metrics, by=()).select(
        "customer_id", *metrics
    )


def most_frequent_country(
    df: DataFrame, key: Sequence[str], counted: bool = False
) -> DataFrame:
    """Return each key's most frequent non-null `country` and its count as `n_orders`, breaking ties alphabetically.

    Set `counted` if `df` is already aggregated to one row per key and country, with a `count` column.
    """
    with_country = df.filter("country IS NOT NULL")
    counts = with_country if counted else with_country.groupBy(*key, "country").count()
    top_country = counts.groupBy(*key).agg(
        F.expr("min(struct(-count AS rarity, country)) AS best")
    )
    return top_country.selectExpr(*key, "best.country", "-best.rarity AS n_orders")


def customer_countries(
    orders: DataFrame, sellers: DataFrame, purchases: DataFrame | None = None
) -> DataFrame:
    """Infer each customer's country from their most frequent seller country, as customer records have none."""
    if purchases is None:
        return most_frequent_country(
            with_seller_country(orders, sellers), ["customer_id"]
        )
    return most_frequent_country(purchases, ["customer_id"], counted=True)


def country_purchases(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the order `count` and `revenue` per customer and seller `country`.

    Pass the checkpointed result to other operators as `purchases` to avoid repeating the join of orders to sellers.
    """
    grouped = with_seller_country(orders, sellers).groupBy("customer_id", "country")
    return grouped.agg(
        F.count("*").alias("count"), total("total_amount").alias("revenue")
    )


def with_seller_country(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's `country`, dropping orders whose seller is unknown or has no country."""
    return orders.join(sellers.select("seller_id", "country").dropna(), "seller_id")


def flag_high_value(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `high_value_customer`: 1 if `total_spend` is strictly above the exact median, else 0.

    Computing the median scans `profiles` twice, so checkpoint it first.
    """
    with_median = join_summary(
        profiles, exact_quantiles(profiles, "total_spend", MEDIAN, by), by
    )
    return with_median.selectExpr(
        *profiles.columns, "int(total_spend > median) AS high_value_customer"
    )


def customer_profiles(
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """Return the customer columns with all metrics, `country` and the high-value flag, checkpointed."""
    with_country = customers.join(
        customer_countries(orders, sellers, purchases).drop("n_orders"),
        "customer_id",
        "left",
    )
    return _build_profiles(
        _order_totals(orders, with_country, _PROFILE_COLUMNS), customers.columns, by=()
    )


def profiles_as_of(
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return `customer_profiles` as of each `run_date`. Extra run dates add no scans or shuffled rows.

    Orders are not duplicated per run. Each customer has one row that stores each metric as an array indexed by run and
    is exploded after the joins. Customer-product pairs are nearly as numerous as orders, so they keep only their
    first order date.
    """
    # With no run dates the result is empty, but a placeholder condition is still needed to resolve the column types.
    run_filters = [f"order_date <= DATE'{run_date}'" for run_date in run_dates] or [
        "false"
    ]
    counts = F.array(*(F.expr(f"count_if({condition})") for condition in run_filters))

    run_aggs = [_order_aggregates(condition) for condition in run_filters]
    order_metrics = orders.groupBy("customer_id").agg(
        *(
            F.array(*(aggs[name] for aggs in run_aggs)).alias(name)
            for name in run_aggs[0]
            if name != "unique_products"
        )
    )
    first_purchases = orders.groupBy("customer_id", "product_id").agg(
        F.min("order_date").alias("order_date")
    )
    product_counts = (
        first_purchases.dropna(subset="product_id")
        .groupBy("customer_id")
        .agg(counts.alias("unique_products"))
    )
    per_country = (
        with_seller_country(orders, sellers)
        .groupBy("customer_id", "country")
        .agg(counts.alias("n"))
    )
    top_country_exprs = (
        f"min(if(n[{i}] > 0, struct(-n[{i}] AS rarity, country), NULL)).country"
        for i in range(len(run_filters))
    )
    countries = per_country.groupBy("customer_id").agg(
        F.array(*map(F.expr, top_country_exprs)).alias("country")
    )

    history = order_metrics.join(product_counts, "customer_id", "left").join(
        countries, "customer_id", "left"
    )
    all_customers = customers.withColumn("listed", F.lit(True)).join(
        history, "customer_id", "full"
    )
    runs = all_customers.select(
        "*", F.posexplode(_date_array(run_dates)).alias("_run", "run_date")
    )
    totals = runs.withColumns(
        {name: F.get(name, "_run") for name in (*run_aggs[0], "country")}
    ).drop("_run")
    return _build_profiles(
        totals.fillna(0, subset=list(run_aggs[0])),
        [*customers.columns, "run_date"],
        by=["run_date"],
    )


def without_contact_details(customers: DataFrame) -> DataFrame:
    """Drop `email` and `city` to keep contact details out of analysis checkpoints."""
    return customers.drop("email", "city")


def value_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's spend, frequency, recency and high-value flag as of each month's last order date.

    Each customer has at most two rows per month, their purchase totals and a month-end marker, so the window
    partitions for the running totals stay small.
    """
    month = month_start("order_date")
    cutoff_dates = [
        last_date
        for _, last_date in collect_bounded(
            orders.groupBy(month).agg(F.max("order_date"))
        )
    ]
    cutoff_rows = customers.select(
        "customer_id",
        F.explode(_date_array(cutoff_dates)).alias("day"),
        F.lit(True).alias("is_close"),
    )
    purchases = orders.groupBy("customer_id", month.alias("month")).agg(
        F.max("order_date").alias("day"),
        total("total_amount").alias("spend"),
        F.count("*").alias("orders"),
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("day")
    last_order = F.max(F.when(F.col("orders") > 0, F.col("day"))).over(
        cumulative_window
    )
    timeline = cutoff_rows.unionByName(purchases, allowMissingColumns=True).select(
        "is_close",
        year_month("day").alias("year_month"),
        "customer_id",
        F.zeroifnull(F.sum("spend").over(cumulative_window))
        .cast(TOTAL_TYPE)
        .alias("total_spend"),
        F.zeroifnull(F.sum("orders").over(cumulative_window)).alias(
            "purchase_frequency"
        ),
        F.zeroifnull(F.datediff("day", last_order)).alias("recency"),
    )
    return flag_high_value(
        materialize(timeline.filter("is_close").drop("is_close")), ["year_month"]
    )


def _build_profiles(
    totals: DataFrame, base_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    profiles = _known_customer_metrics(
        materialize(totals), _PROFILE_COLUMNS, by
    ).select(*base_columns, *_PROFILE_COLUMNS)
    return flag_high_value(profiles, by)


def _order_totals(
    orders: DataFrame, customers: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return one row per customer who is `listed` or has orders. Unlisted ones still affect the latest order date."""
    aggregates = _order_aggregates()
    requested = [name for name in aggregates if name in metrics]
    order_metrics = orders.groupBy("customer_id").agg(
        *(aggregates[name].alias(name) for name in ("last_order", *requested))
    )
    return (
        customers.withColumn("listed", F.lit(True))
        .join(order_metrics, "customer_id", "full")
        .fillna(0, subset=requested)
    )


def _order_aggregates(counted: str = "true") -> dict[str, Column]:
    """Return aggregate expressions for `last_order` and the metrics of orders matching the SQL condition `counted`."""
    order_date, amount, product_id, quantity = (
        f"if({counted}, {name}, NULL)"
        for name in ("order_date", "total_amount", "product_id", "quantity")
    )
    n_orders = F.expr(f"count_if({counted})")
    return {
        "last_order": F.max(F.expr(order_date)),
        "total_spend": total(amount),
        "purchase_frequency": n_orders,
        "avg_order_value": unrounded_mean(total(amount), n_orders),
        "unique_products": F.count_distinct(F.expr(product_id)),
        "total_quantity": F.sum(F.expr(quantity)),
        "avg_quantity_per_order": F.try_divide(F.sum(F.expr(quantity)), n_orders),
    }


def _known_customer_metrics(
    totals: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    known_customers = totals.filter("listed")
    if {"recency", "tenure"}.isdisjoint(metrics):
        return known_customers
    as_of_dates = totals.groupBy(*by).agg(F.max("last_order").alias("as_of"))
    return join_summary(known_customers, as_of_dates, by).selectExpr(
        "*",
        "nvl(datediff(as_of, last_order), 0) AS recency",
        "datediff(as_of, signup_date) AS tenure",
    )


def _date_array(dates: Sequence[date]) -> Column:
    return F.array(*map(F.lit, dates)).cast("array<date>")
