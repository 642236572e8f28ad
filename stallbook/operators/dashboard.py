"""Dashboard datasets. They include orders of every status."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import validate_date_range
from stallbook.functions.money import AMOUNT_TYPE, exact_mean, total, unrounded_mean
from stallbook.functions.parsing import parse_date, parse_double
from stallbook.functions.status import status_group
from stallbook.operators.frames import (
    join_summary,
    evaluate_once,
    bloom_filter_by_keys,
    union_all,
    with_percentage,
)
from stallbook.operators.ordering import number_rows
from stallbook.operators.revenue import with_category
from stallbook.runtime import collect_bounded, create_local_dataframe, materialize

# Display names for a missing category and for order columns.
NO_CATEGORY_LABEL = "Autres"
REPORTING_NAMES = {
    "order_id": "invoice",
    "order_date": "invoice_date",
    "total_amount": "transaction_amount",
}

TOP_SELLERS = 10
LATEST_TRANSACTIONS = 500

_TRANSACTION_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
    "status",
    "category",
)


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. Both dates are inclusive, and a filter set to None is not applied."""

    start: date | None = None
    end: date | None = None
    category: str | None = None
    seller_id: str | None = None

    def __post_init__(self) -> None:
        validate_date_range(self.start, self.end)

    def apply(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Return matching orders. Date filters prune partitions, and products are only joined to filter by category."""
        if self.start is not None:
            orders = orders.filter(F.col("order_date") >= self.start)
        if self.end is not None:
            orders = orders.filter(F.col("order_date") <= self.end)
        if self.category is not None:
            orders = with_category(orders, products).filter(
                F.col("category") == self.category
            )
        if self.seller_id is not None:
            orders = orders.filter(F.col("seller_id") == self.seller_id)
        return orders


def build_transactions(
    orders: DataFrame, products: DataFrame, *leading_columns: str
) -> DataFrame:
    """Return orders with their category, using the dashboard's column names and placing `leading_columns` first."""
    return (
        with_category(orders, products)
        .select(*leading_columns, *_TRANSACTION_COLUMNS)
        .withColumnsRenamed(REPORTING_NAMES)
    )


def latest_transactions(
    orders: DataFrame, products: DataFrame, limit: int = LATEST_TRANSACTIONS
) -> DataFrame:
    """Return the latest transactions, breaking ties by order id. The limit is applied before the category join."""
    latest_orders = materialize(
        _top_n(orders, [F.desc("order_date"), F.asc("order_id")], limit, "position")
    )
    return build_transactions(
        latest_orders,
        bloom_filter_by_keys(products, latest_orders, "product_id"),
        "position",
    )


def filter_to_latest_dates(
    orders: DataFrame, breakdowns: DataFrame, limit: int = LATEST_TRANSACTIONS
) -> DataFrame:
    """Filter to the fewest latest dates that cover `limit` orders, using the daily counts from `compute_breakdowns`."""
    running_count = 0
    for day, count in sorted(
        collect_bounded(
            breakdowns.filter("dataset = 'daily'").selectExpr("date(item)", "orders")
        ),
        reverse=True,
    ):
        running_count += count
        if running_count >= limit:
            return orders.filter(F.col("order_date") >= day)
    return orders


def top_sellers(orders: DataFrame, limit: int = TOP_SELLERS) -> DataFrame:
    """Return the top sellers by revenue, with their average order value rounded half to even for display."""
    return _rank_top_sellers(
        orders.groupBy("seller_id").agg(*_sales_aggregates()), limit
    ).withColumn(
        "average_order_value",
        F.bround(exact_mean("revenue", "orders"), 2).cast(AMOUNT_TYPE),
    )


def compute_breakdowns(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, orders and active sellers for the KPI cards, by date, category and status, and per top seller.

    Orders are scanned and aggregated once, and every dataset is rolled up from that result.
    """
    item_exprs = {
        "daily": F.col("order_date").cast("string"),
        "category": _category_label(),
        "status": status_group(),
    }
    base_totals = materialize(
        with_category(orders, products)
        .groupBy("seller_id", "order_date", "category", "status")
        .agg(*_sales_aggregates())
    )
    per_seller = (
        base_totals.withColumns({**item_exprs, "cards": F.lit("all")})
        .unpivot(
            ["seller_id", "revenue", "orders"],
            [*item_exprs, "cards"],
            "dataset",
            "item",
        )
        .groupBy("dataset", "item", "seller_id")
        .agg(*_sales_rollup_aggregates())
    )
    default_cards = create_local_dataframe(
        orders.sparkSession, [("cards", "all")], "dataset string, item string"
    )
    totals = (
        per_seller.unionByName(default_cards, allowMissingColumns=True)
        .groupBy("dataset", "item")
        .agg(*_seller_rollup_aggregates())
    )
    top_seller_totals = _rank_top_sellers(
        base_totals.groupBy("seller_id").agg(*_sales_rollup_aggregates()), TOP_SELLERS
    ).selectExpr(
        "'top_sellers' AS dataset",
        "seller_id AS item",
        "revenue",
        "orders",
        "1L AS active_sellers",
    )
    return totals.unionByName(top_seller_totals)


def cards_by_filter_combination(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the four KPI cards for each combination of category and seller that has orders. Null means 'all'.

    Orders are first aggregated by category and seller, and all other rows are rolled up from that result.
    """
    base_totals = (
        with_category(orders, products)
        .groupBy("category", "seller_id")
        .agg(*_sales_aggregates())
    )
    per_seller = (
        base_totals.withColumn(
            "category", F.expr("explode(array_distinct(array(category, NULL)))")
        )
        .groupBy("category", "seller_id")
        .agg(*_sales_rollup_aggregates())
    )
    default_cards = create_local_dataframe(
        orders.sparkSession, [(None, None)], "category string, seller_id string"
    )
    return (
        per_seller.withColumn("seller_id", F.expr("explode(array(seller_id, NULL))"))
        .unionByName(default_cards, allowMissingColumns=True)
        .groupBy("category", "seller_id")
        .agg(*_seller_rollup_aggregates())
        .select(
            "category",
            "seller_id",
            F.col("revenue").alias("total_revenue"),
            F.col("orders").alias("total_orders"),
            F.zeroifnull(unrounded_mean(F.col("revenue"), F.col("orders"))).alias(
                "average_order_value"
            ),
            "active_sellers",
        )
    )


def category_shares(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and revenue share per category. Orders are aggregated per product first to avoid join skew."""
    per_product = orders.groupBy("product_id").agg(
        total("total_amount").alias("revenue")
    )
    per_category = with_category(per_product, products).groupBy(
        _category_label().alias("category")
    )
    return with_percentage(
        per_category.agg(total("revenue").alias("revenue")), "revenue"
    )


def status_shares(orders: DataFrame) -> DataFrame:
    """Return the counts and shares of cancelled and validated orders. Each distinct status is classified only once."""
    per_group = (
        orders.groupBy("status").count().groupBy(status_group().alias("status_group"))
    )
    return with_percentage(per_group.agg(F.sum("count").alias("orders")), "orders")


def lenient_daily_series(raw_orders: DataFrame) -> DataFrame:
    """Compute daily totals from raw records, dropping those with an invalid date and treating invalid numbers as 0."""
    parsed_df = evaluate_once(
        raw_orders,
        ["order_id"],
        {
            "order_date": parse_date(F.col("dt")),
            "amount": parse_double(F.col("total_amount")),
            "units": parse_double(F.col("quantity")),
        },
    )
    return (
        parsed_df.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            F.expr("nvl(sum(amount), 0) AS revenue"),
            F.expr("nvl(sum(units), 0) AS total_quantity"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )


def filter_options(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the sorted options for each filter: categories and sellers with orders, and the min and max dates."""
    stacked_ids = orders.selectExpr(
        "stack(2, true, seller_id, false, product_id) AS (is_seller, id)", "order_date"
    )
    entities = materialize(
        stacked_ids.groupBy("is_seller", "id").agg(
            F.min("order_date").alias("first"), F.max("order_date").alias("last")
        )
    )
    sold_products = with_category(
        entities.filter("NOT is_seller").selectExpr("id AS product_id"), products
    )
    date_bounds = entities.selectExpr(
        "string(min(first)) AS min_date", "string(max(last)) AS max_date"
    )
    options = union_all(
        [
            sold_products.selectExpr(
                "'category' AS filter_name", "category AS option_value"
            ).distinct(),
            entities.filter("is_seller").selectExpr(
                "'seller' AS filter_name", "id AS option_value"
            ),
            date_bounds.unpivot([], date_bounds.columns, "filter_name", "option_value"),
        ]
    )
    return number_rows(options.dropna(), ["option_value"], by=["filter_name"]).drop(
        "group_size"
    )


def anomalies_for_orders(anomalies: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the anomalies of customers who appear in `orders`, rounded for display, with three summary cards."""
    matched_anomalies = materialize(
        anomalies.join(
            orders.select("customer_id").distinct(), "customer_id", "left_semi"
        ).selectExpr(
            "customer_id",
            "anomaly_type",
            "bround(double(metric_value), 2) AS metric_value",
            "bround(double(threshold_value), 2) AS threshold_value",
        )
    )
    cards = matched_anomalies.selectExpr(
        "count(*) AS n_anomalies",
        "count(DISTINCT customer_id) AS n_customers",
        "count(DISTINCT anomaly_type) AS n_types",
    )
    return join_summary(matched_anomalies, cards)


def sort_kpi_tables(kpi_country: DataFrame, kpi_monthly: DataFrame) -> DataFrame:
    """Union the KPI tables and number rows in display order: countries by descending revenue, months oldest first."""
    metric_columns = ("n_customers", "total_revenue")
    kpis = kpi_country.selectExpr(
        "'kpi_country' AS listing", "country AS item", *metric_columns
    ).unionByName(
        kpi_monthly.selectExpr(
            "'kpi_monthly' AS listing", "year_month AS item", *metric_columns
        )
    )
    display_order = Window.partitionBy("listing").orderBy(
        F.expr("if(listing = 'kpi_country', total_revenue, 0)").desc(), "item"
    )
    return kpis.select(
        "listing",
        "item",
        F.row_number().over(display_order).alias("position"),
        *metric_columns,
    )


def latest_run(results: DataFrame) -> DataFrame:
    """Return the rows with the latest `run_date`, regardless of which run was written last."""
    return results.filter(F.col("run_date") == results.agg(F.max("run_date")).scalar())


def model_cards(metrics: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return one row with the latest run's key metrics, rounded for display. A missing metric is null."""
    decimals = {"auc": 3, "r_squared": 3, "rmse": 2}
    summary = latest_run(metrics).selectExpr(
        "max(run_date) AS run_date",
        *(
            f"round(min_by(metric_value, model_name) FILTER (WHERE metric_name RLIKE '(?i)^{name}$'), {scale})"
            f" AS {name}"
            for name, scale in decimals.items()
        ),
    )
    return summary.withColumn(
        "n_coefficients", latest_run(coefficients).agg(F.count("*")).scalar()
    )


def _top_n(
    df: DataFrame, order_by: list[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top rows, numbered in `rank_col`. Each task keeps its top N, so the window sees only `limit` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def _rank_top_sellers(sellers: DataFrame, limit: int) -> DataFrame:
    return _top_n(sellers, [F.desc("revenue"), F.asc("seller_id")], limit, "rank")


def _category_label() -> Column:
    return F.coalesce("category", F.lit(NO_CATEGORY_LABEL))


def _sales_aggregates() -> list[Column]:
    return [total("total_amount").alias("revenue"), F.count("*").alias("orders")]


def _sales_rollup_aggregates() -> list[Column]:
    return [total("revenue").alias("revenue"), F.sum("orders").alias("orders")]


def _seller_rollup_aggregates() -> list[Column]:
    return [
        total("revenue").alias("revenue"),
        F.zeroifnull(F.sum("orders")).alias("orders"),
        F.count("orders").alias("active_sellers"),
    ]
