"""Customer profiles and the KPIs, outliers and distributions derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs import gold_customers
from stallbook.jobs.charts import ChartFolder
from stallbook.operators import customers, exploration, invoices, kpis, outliers
from stallbook.plans import RUN_DATE
from stallbook.sources.inputs import InputFolder
from stallbook.sources.warehouse import Warehouse


def customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each customer's country from the most frequent seller country in their orders."""
    data = InputFolder(spark, data_dir)
    return customers.customer_countries(data.orders, data.sellers)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's profile: spend, frequency, recency, tenure, country and high-value flag."""
    data = InputFolder(spark, data_dir)
    return customers.customer_profiles(data.orders, data.customers, data.sellers)


def customer_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend, frequency, recency and high-value flag as of every month end."""
    data = InputFolder(spark, data_dir)
    return customers.value_by_month(data.orders, data.customers)


def kpi_country_customers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute customer count, revenue, basket value, recency and high-value share by customer country."""
    return kpis.kpis_by_customer_country(
        anonymous_profiles(InputFolder(spark, data_dir)), run_date
    )


def customer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with unusually high total spend or average order value, using the IQR rule."""
    return gold_customers.detect_anomalies(_metrics(spark, data_dir))


def customer_anomalies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with unusually high total spend or average order value, using approximate quartiles."""
    return outliers.approximate_customer_outliers(_metrics(spark, data_dir))


def customer_anomalies_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer outliers, including masked ones, by reapplying the IQR rule to the remaining customers."""
    return outliers.iterative_customer_outliers(_metrics(spark, data_dir))


def profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary and outlier threshold of each numeric customer metric."""
    return outliers.quartile_summary(
        _metrics(spark, data_dir, customers.PROFILE_METRICS), customers.PROFILE_METRICS
    )


def eda_histograms_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of customer purchase frequency, recency and tenure."""
    return exploration.linear_histograms(
        _metrics(spark, data_dir, exploration.LINEAR_METRICS)
    )


def eda_histograms_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin log-scale histograms of customer total spend and average order value."""
    return exploration.log_histograms(
        _metrics(spark, data_dir, exploration.LOG_METRICS)
    )


def eda_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer countries by revenue, including ties."""
    data = InputFolder(spark, data_dir)
    countries = customers.customer_countries(data.orders, data.sellers)
    return exploration.top_countries(
        _metrics(spark, data_dir, ["total_spend"]).join(
            countries, "customer_id", "left"
        )
    )


def eda_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric customer metrics and export the matrix as CSV."""
    metrics = _metrics(spark, data_dir, customers.PROFILE_METRICS)
    return ChartFolder(Warehouse.scratch(spark).charts_root).write_correlations(metrics)


def invoice_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide customer table from invoice lines, then validate, store and return it."""
    lines = InputFolder(spark, data_dir).read("invoice_lines")
    return gold_customers.store_invoice_customers(Warehouse.scratch(spark), lines)


def order_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide customer table from stored orders, with purchase dates, unit price and monthly rate."""
    data = InputFolder(spark, data_dir)
    return invoices.order_customers(data.orders, data.sellers)


def invoice_customer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the invoice lines with outlier spend, outlier basket value or negative quantities."""
    return invoices.invoice_anomalies(
        InputFolder(spark, data_dir).read("invoice_lines")
    )


def anonymous_profiles(data: InputFolder) -> DataFrame:
    """Build customer profiles without contact details, for use in the KPIs and models."""
    return customers.customer_profiles(
        data.orders, customers.without_contact_details(data.customers), data.sellers
    )


def _metrics(
    spark: SparkSession, data_dir: str, names: Sequence[str] = customers.SPEND_METRICS
) -> DataFrame:
    data = InputFolder(spark, data_dir)
    return customers.customer_metrics(data.orders, data.customers, names)
