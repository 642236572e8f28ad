"""Silver-to-Gold customer job: KPIs, outliers, the spend and high-value models, and exploratory chart data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.errors import NoDataError
from stallbook.jobs.charts import ChartFolder
from stallbook.models.evaluation import HoldoutResult
from stallbook.models.linear import LinearModel
from stallbook.operators import kpis
from stallbook.operators.customers import (
    country_purchases,
    customer_profiles,
    profiles_as_of,
    without_contact_details,
)
from stallbook.operators.invoices import invoice_customers
from stallbook.operators.outliers import customer_outliers
from stallbook.runtime import run_concurrently, materialize
from stallbook.sources import schemas
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_DECIMALS = 6


@dataclass(frozen=True)
class ModelResults:
    """Coefficients and metrics of the spend and high-value models, tagged with `run_date`."""

    coefficients: DataFrame
    metrics: DataFrame

    @classmethod
    def of(
        cls,
        spend_model: LinearModel,
        high_value_result: HoldoutResult,
        run_date: date | None = None,
    ) -> ModelResults:
        """Format model results for storage. If `run_date` is omitted, the models must be grouped by that column."""

        def union_and_format(
            spend_df: DataFrame, high_value_df: DataFrame
        ) -> DataFrame:
            combined = spend_df.unionByName(high_value_df)
            rounded_columns = {
                name: F.round(name, MODEL_DECIMALS)
                for name, dtype in combined.dtypes
                if dtype == "double"
            }
            return combined.withColumns(
                rounded_columns | ({"run_date": F.lit(run_date)} if run_date else {})
            )

        return cls(
            union_and_format(
                spend_model.coefficients(), high_value_result.model.coefficients()
            ),
            union_and_format(
                spend_model.metrics(), materialize(high_value_result.metrics())
            ),
        )

    def store(self, warehouse: Warehouse, run_dates: Sequence[date]) -> None:
        """Overwrite both models' results for `run_dates`, leaving other runs unchanged."""
        warehouse.prepare(schemas.MODEL_COEFFICIENTS, schemas.MODEL_METRICS)
        run_date_filter = F.col("run_date").isin(*run_dates)
        warehouse.replace_each(
            {
                schemas.MODEL_COEFFICIENTS: lambda: self.coefficients.filter(
                    run_date_filter
                ),
                schemas.MODEL_METRICS: lambda: self.metrics.filter(run_date_filter),
            },
            run_dates,
        )


def run(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    run_date: date,
    output_root: str,
) -> ChartFolder:
    """Rebuild the five customer tables, write the chart data under `output_root`, and return its folder.

    The KPI and anomaly tables are fully overwritten, the model tables only for `run_date`. Orders are joined to
    sellers once, profiles are built once, and each downstream step starts as soon as its input is ready.
    """
    if orders.isEmpty():
        raise NoDataError("Silver has no orders")
    spark = warehouse.spark
    warehouse.prepare(*schemas.CUSTOMER_GOLD_TABLES)
    charts = ChartFolder.new(f"{output_root}/run_date={run_date}")
    purchases = materialize(country_purchases(orders, sellers))

    def run_models(profiles: DataFrame) -> None:
        spend_model, high_value_result = _fit_models(profiles)
        run_concurrently(
            spark,
            lambda: ModelResults.of(spend_model, high_value_result, run_date).store(
                warehouse, [run_date]
            ),
            lambda: charts.write_diagnostics(
                spend_model.diagnose(profiles), high_value_result.tested
            ),
        )

    def analyse_customers() -> None:
        profiles = customer_profiles(
            orders, without_contact_details(customers), sellers, purchases
        )
        run_concurrently(
            spark,
            lambda: run_models(profiles),
            lambda: store_anomalies(warehouse, profiles),
            lambda: charts.write_exploration(profiles),
        )

    run_concurrently(
        spark,
        analyse_customers,
        lambda: store_kpis(warehouse, orders, sellers, run_date, purchases),
    )
    log.info(
        "finished the customer analysis of %s; its chart data is in %s",
        run_date,
        charts.path,
    )
    return charts


def store_kpis(
    warehouse: Warehouse,
    orders: DataFrame,
    sellers: DataFrame,
    run_date: date,
    purchases: DataFrame | None = None,
) -> None:
    """Overwrite the country and monthly KPI tables. Pass `purchases` to reuse precomputed `country_purchases`."""
    warehouse.prepare(schemas.KPI_COUNTRY, schemas.KPI_MONTHLY)
    warehouse.replace_each(
        {
            schemas.KPI_COUNTRY: lambda: kpis.kpis_by_seller_country(
                orders, sellers, run_date, purchases
            ),
            schemas.KPI_MONTHLY: lambda: kpis.kpis_by_month(orders, run_date),
        }
    )


def detect_anomalies(profiles: DataFrame) -> DataFrame:
    """Return spend and basket outliers with a `detected_at` timestamp."""
    return customer_outliers(profiles).withColumn("detected_at", F.current_timestamp())


def store_anomalies(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Overwrite the customer anomaly table."""
    warehouse.prepare(schemas.CUSTOMER_ANOMALIES)
    # Floating-point error can put a threshold just below an exact half cent, which would then be rounded down.
    anomalies = detect_anomalies(profiles).withColumn(
        "threshold_value", F.round("threshold_value", 8)
    )
    warehouse.replace(schemas.CUSTOMER_ANOMALIES, anomalies)


def backfill_models(
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    run_dates: Sequence[date],
) -> ModelResults:
    """Fit both models as of each run date, sharing the same passes over the data across all dates."""
    profiles = profiles_as_of(
        orders, without_contact_details(customers), sellers, run_dates
    )
    return ModelResults.of(*_fit_models(profiles, by="run_date"))


def store_invoice_customers(
    warehouse: Warehouse, invoice_lines: DataFrame
) -> DataFrame:
    """Rebuild the wide customer table from invoice lines and return its rows with unrounded ratios."""
    warehouse.prepare(schemas.INVOICE_CUSTOMERS)
    customer_metrics = invoice_customers(invoice_lines)
    warehouse.replace(schemas.INVOICE_CUSTOMERS, customer_metrics)
    return customer_metrics


def _fit_models(
    profiles: DataFrame, by: str | None = None
) -> tuple[LinearModel, HoldoutResult]:
    spend_model, high_value_result = run_concurrently(
        profiles.sparkSession,
        lambda: LinearModel.fit(profiles, by=by),
        lambda: HoldoutResult.fit(profiles, by=by),
    )
    return spend_model, high_value_result
