"""Sales aggregates by date, seller, category, country and month, and order-level statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import month_start, year_month
from stallbook.functions.status import is_completed
from stallbook.operators import drops, kpis, order_statistics, outliers, revenue
from stallbook.operators.quantiles import QUARTILES, approximate_quantiles
from stallbook.plans import RUN_DATE
from stallbook.sources.inputs import InputFolder

_CATEGORY_MONTH = ["category", "month"]


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order count, completed revenue, average order value and commission, with date gaps filled."""
    return revenue.gap_filled_daily_revenue(InputFolder(spark, data_dir).orders)


def seller_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by completed revenue for each date."""
    inputs = InputFolder(spark, data_dir)
    return revenue.rank_sellers(revenue.seller_days(inputs.orders), inputs.sellers)


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed order count, revenue and average order value per product category and date."""
    inputs = InputFolder(spark, data_dir)
    return revenue.revenue_by_category(inputs.orders, inputs.products)


def seller_revenue_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily seller revenue, flagged if more than 30% below the mean of the previous seven days with sales."""
    return drops.detect_revenue_drops(
        revenue.seller_days(InputFolder(spark, data_dir).orders)
    )


def seller_revenue_drops_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue drops against the previous seven calendar days, which also catches sellers who stop selling."""
    orders = InputFolder(spark, data_dir).orders
    return drops.detect_calendar_drops(
        revenue.seller_days(orders), orders.agg(F.max("order_date")).scalar()
    )


def seller_order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are high outliers for their seller under the interquartile range (IQR) rule."""
    amounts = InputFolder(spark, data_dir).orders.select(
        "order_id", "seller_id", "total_amount"
    )
    return outliers.outliers_by_group(amounts, "total_amount", "seller_id")


def kpi_country_sellers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customer count, revenue and average order value by seller country."""
    inputs = InputFolder(spark, data_dir)
    return kpis.kpis_by_seller_country(inputs.orders, inputs.sellers, run_date)


def kpi_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return order count, distinct customer count and revenue per month."""
    return kpis.kpis_by_month(InputFolder(spark, data_dir).orders, run_date)


def kpi_monthly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, seller and product counts per month and overall, without shuffling IDs."""
    return kpis.approximate_kpis_by_month(InputFolder(spark, data_dir).orders)


def order_amount_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of completed order amounts per category and month."""
    completed_orders = _completed_by_category_month(InputFolder(spark, data_dir))
    quartiles = approximate_quantiles(
        completed_orders, "total_amount", QUARTILES, _CATEGORY_MONTH
    )
    return _with_year_month(quartiles).withColumnRenamed("n_values", "n_orders")


def amount_quantity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress amount on quantity over all completed orders; return intercept and slope with significance and fit."""
    return order_statistics.unpivot_regression_terms(
        order_statistics.fit_latest_regression(
            _quantity_sums(spark, data_dir, "order_date")
        )
    )


def amount_quantity_regression_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress amount on quantity as of each date, using an expanding window of completed orders."""
    regressions = order_statistics.fit_cumulative_regressions(
        _quantity_sums(spark, data_dir, "order_date")
    )
    return regressions.select(
        "analysis_date", "n_obs", "intercept", "slope", "slope_std_error", "r_squared"
    )


def amount_quantity_regression_by_seller(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Regress amount on quantity per seller; return the fit and the slope's p-value, rounded to six decimals."""
    regressions = order_statistics.fit_regressions(
        _quantity_sums(spark, data_dir, "seller_id"), by=["seller_id"]
    )
    rounded_columns = (
        F.round(name, 6).alias(name)
        for name in ("intercept", "slope", "r_squared", "p_value")
    )
    return regressions.withColumnRenamed("slope_p_value", "p_value").select(
        "seller_id", "n_obs", *rounded_columns
    )


def quantity_group_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test comparing the mean amount of completed orders above the median quantity with the rest."""
    return order_statistics.compare_quantity_halves(_quantity_sums(spark, data_dir))


def quantity_group_ttest_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the t-test of high- versus low-quantity orders per product category and month."""
    sums = order_statistics.quantity_sums(
        _completed_by_category_month(InputFolder(spark, data_dir)), _CATEGORY_MONTH
    )
    ttest_results = order_statistics.compare_quantity_halves(sums, by=_CATEGORY_MONTH)
    return _with_year_month(ttest_results).withColumn("p_value", F.round("p_value", 6))


def _quantity_sums(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return order_statistics.quantity_sums(InputFolder(spark, data_dir).orders, by)


def _completed_by_category_month(inputs: InputFolder) -> DataFrame:
    completed_orders = revenue.with_category(
        inputs.orders.filter(is_completed()), inputs.products
    )
    return completed_orders.withColumn("month", month_start("order_date"))


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", year_month("month")).withColumnRenamed(
        "month", "year_month"
    )
