"""Silver-to-Gold daily job: revenue, seller ranking, categories, revenue drops and the amount regression."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stallbook.errors import NoDataError
from stallbook.functions.dates import dates_between
from stallbook.jobs import daily_sums
from stallbook.operators import drops, order_statistics, reconciliation, revenue
from stallbook.operators.frames import bloom_filter_by_keys
from stallbook.runtime import run_concurrently, distinct_values, materialize
from stallbook.sources import schemas
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """The number of sellers flagged on a date, and the high vs. low quantity test on orders up to that date."""

    anomalies: int
    quantity_test: Row


@dataclass(frozen=True)
class FrozenSalesHistory:
    """Precomputed baseline `sale_days` for past Silver `dates` that stay unchanged across several nightly runs."""

    dates: set[date]
    sale_days: DataFrame

    @classmethod
    def of(
        cls, warehouse: Warehouse, dates: set[date], sellers: DataFrame
    ) -> FrozenSalesHistory:
        """Build the history for runs after all `dates`. `sellers` must include every seller active in those runs."""
        orders = warehouse.read(schemas.ORDERS, dates)
        day_after = max(dates) + timedelta(1)
        return cls(
            dates,
            materialize(
                drops.baseline_days(orders, sellers, day_after, revenue.seller_days)
            ),
        )


def run_day(
    warehouse: Warehouse,
    orders: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    day: date,
    stored_sums: DataFrame | None = None,
) -> DailyReport:
    """Overwrite one date in the five daily tables using `run_range` and return its report."""
    sums = run_range(warehouse, orders, sellers, products, day, day, stored_sums)
    anomaly_count, quantity_test = run_concurrently(
        warehouse.spark,
        warehouse.read(schemas.ANOMALY_RESULTS, [day]).filter("is_anomaly").count,
        lambda: order_statistics.compare_quantity_halves(sums).first(),
    )
    log.info(
        "%s: %d revenue drop(s); high against low quantities: %s",
        day,
        anomaly_count,
        quantity_test.asDict(),
    )
    return DailyReport(anomaly_count, quantity_test)


def run_range(
    warehouse: Warehouse,
    orders: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    start: date,
    end: date,
    stored_sums: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a date range in the five daily tables and return the daily quantity sums through `end`.

    Each date's baselines and regression use all orders up to that date, matching a nightly run. Each table takes
    one query and one write regardless of the range length. If `orders` is the warehouse's own table, pass the
    result of `daily_sums.refresh` as `stored_sums` to avoid scanning the history for the regression.
    """
    dates = dates_between(start, end)
    if orders.isEmpty():
        raise NoDataError("Silver has no orders")
    warehouse.prepare(*schemas.DAILY_GOLD_TABLES)

    history = orders.filter(F.col("order_date") <= end)

    def store_regressions() -> DataFrame:
        if stored_sums is None:
            sums = materialize(order_statistics.quantity_sums(history, ["order_date"]))
        else:
            sums = stored_sums.filter(F.col("order_date") <= end)
        regressions = order_statistics.fit_cumulative_regressions(
            sums, including=(start, end)
        ).filter(F.col("analysis_date") >= start)
        warehouse.replace(
            schemas.REGRESSION_RESULTS,
            order_statistics.unpivot_regression_terms(regressions),
            dates,
            unique=True,
        )
        return sums

    sums_to_date, _ = run_concurrently(
        warehouse.spark,
        store_regressions,
        lambda: _store_sales(warehouse, history, sellers, products, start, end),
    )
    return sums_to_date


def run_evening(
    warehouse: Warehouse, day: date, settled: FrozenSalesHistory | None = None
) -> None:
    """Overwrite one date in the five daily tables from current Silver data. The regression includes later orders.

    Dates covered by `settled` are not reread to compute baselines.
    """
    frozen_dates, frozen_sales = (
        (settled.dates, settled.sale_days) if settled else ((), None)
    )
    orders = warehouse.skipping(schemas.ORDERS, frozen_dates).read_rest(schemas.ORDERS)
    sellers, products = map(warehouse.read, (schemas.SELLERS, schemas.PRODUCTS))
    warehouse.prepare(*schemas.DAILY_GOLD_TABLES)
    regression = order_statistics.fit_latest_regression(daily_sums.refresh(warehouse))
    terms = order_statistics.unpivot_regression_terms(
        regression.withColumn("analysis_date", F.lit(day))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            schemas.REGRESSION_RESULTS, terms, [day], unique=True
        ),
        lambda: _store_sales(
            warehouse, orders, sellers, products, day, day, frozen_sales
        ),
    )


def refresh_revenue_drops(
    warehouse: Warehouse, stored_orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Update stored revenue drop results for late and corrected orders, and return the `drops.diff_results` output.

    Correcting a day also changes the baselines of that seller's subsequent sale days, but never another seller's.
    Run this before merging `changes` into Silver: reassigning an order also affects its previous seller.
    Only dates with changed results are rewritten.
    """
    table = schemas.ANOMALY_RESULTS
    warehouse.prepare(table)
    changed_orders = reconciliation.compare_with_stored(changes, stored_orders).filter(
        "action != 'unchanged'"
    )
    affected_sellers = changed_orders.selectExpr(
        "explode(array(seller_id, stored.seller_id)) AS seller_id"
    ).distinct()

    def filter_to_affected_sellers(df: DataFrame) -> DataFrame:
        return df.join(affected_sellers, "seller_id", "left_semi")

    daily_sales = revenue.corrected_seller_days(
        bloom_filter_by_keys(stored_orders, affected_sellers, "seller_id"),
        withdrawn=changed_orders.select("stored.*"),
        added=changed_orders,
    )
    stored_results = filter_to_affected_sellers(
        bloom_filter_by_keys(
            warehouse.read(table).drop("anomaly_id"), affected_sellers, "seller_id"
        )
    )
    result_diff = materialize(
        drops.diff_results(
            stored_results,
            drops.flag_revenue_drops(filter_to_affected_sellers(daily_sales)),
        )
    )
    if affected_dates := distinct_values(result_diff, "order_date"):
        unchanged_results = (
            warehouse.read(table, affected_dates)
            .drop("anomaly_id")
            .join(result_diff, drops.SALE_DAY_KEY, "left_anti")
        )
        warehouse.replace(
            table,
            drops.with_anomaly_ids(
                unchanged_results.unionByName(drops.revised_rows(result_diff))
            ),
            affected_dates,
            unique=True,
        )
    return result_diff


def _store_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    start: date,
    end: date,
    summarised: DataFrame | None = None,
) -> None:
    """Overwrite a date range in all daily tables except regression results. Earlier dates are read only for baselines.

    `summarised` holds pre-aggregated daily seller sales for earlier dates excluded from `orders`.
    """
    orders_in_range = orders.filter(F.col("order_date").between(start, end))
    daily_sales = materialize(revenue.seller_days(orders_in_range))

    def build_anomaly_results() -> DataFrame:
        baseline_sales = drops.baseline_days(
            orders, daily_sales, start, revenue.seller_days, summarised=summarised
        )
        flagged_sales = drops.flag_revenue_drops(
            daily_sales.unionByName(baseline_sales)
        )
        return drops.with_anomaly_ids(
            flagged_sales.filter(F.col("order_date") >= start)
        )

    table_builders = {
        schemas.REVENUE_ANALYSIS: lambda: revenue.gap_filled_daily_revenue(
            orders_in_range, including=(start, end)
        ),
        schemas.SELLER_ANALYSIS: lambda: revenue.rank_sellers(daily_sales, sellers),
        schemas.CATEGORY_ANALYSIS: lambda: revenue.revenue_by_category(
            orders_in_range, products
        ),
        schemas.ANOMALY_RESULTS: build_anomaly_results,
    }
    warehouse.replace_each(table_builders, dates_between(start, end), unique=True)
