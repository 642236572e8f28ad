"""Trial runs of the jobs that write the Gold tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.jobs import chains, gold_customers, gold_daily
from stallbook.operators import drops, revenue
from stallbook.operators.cleaning import loadable_orders
from stallbook.operators.customers import SPEND_METRICS, customer_metrics
from stallbook.operators.frames import date_bounds, to_long, union_all
from stallbook.operators.reconciliation import latest_versions
from stallbook.plans import RUN_DATE
from stallbook.sources import files, schemas
from stallbook.sources.inputs import InputFolder
from stallbook.sources.schemas import Table
from stallbook.sources.warehouse import Warehouse


def gold_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily analysis for the latest order date and return the stored measures in long format."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _, latest_date = date_bounds(data.orders, "order_date")
    gold_daily.run_day(warehouse, data.orders, data.sellers, data.products, latest_date)
    return _daily_measures(warehouse)


def daily_analysis_chain(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load and analyse each landing date in sequence and return the five daily tables in long format."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.import_rows(schemas.ORDERS, data.orders, unique=True)
    warehouse.prepare(*schemas.DAILY_GOLD_TABLES)
    documents = data.read("bronze_documents")
    if not documents.isEmpty():
        chains.analyse_documents(
            warehouse, documents, *date_bounds(documents, "dt"), run_date
        )
    return _daily_measures(warehouse)


def gold_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five daily tables over the full history and return one summary row per date."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gold_daily.run_range(
        warehouse,
        data.orders,
        data.sellers,
        data.products,
        *date_bounds(data.orders, "order_date"),
    )

    def agg_by_date(table: Table, *aggregates: str) -> DataFrame:
        grouped = warehouse.read(table).groupBy(
            F.col(table.partition_by).alias("order_date")
        )
        return grouped.agg(*map(F.expr, aggregates))

    summary = warehouse.read(schemas.REVENUE_ANALYSIS)
    for table_summary in (
        agg_by_date(
            schemas.SELLER_ANALYSIS,
            "count(*) AS n_sellers",
            "min_by(seller_id, rank) AS top_seller_id",
        ),
        agg_by_date(schemas.CATEGORY_ANALYSIS, "count(*) AS n_categories"),
        agg_by_date(schemas.ANOMALY_RESULTS, "count_if(is_anomaly) AS n_anomalies"),
        agg_by_date(
            schemas.REGRESSION_RESULTS,
            "max(if(variable = 'quantity', coefficient, NULL)) AS slope",
        ),
    ):
        summary = summary.join(table_summary, "order_date", "left")
    count_columns = ["n_sellers", "n_categories", "n_anomalies"]
    return summary.fillna(0, subset=count_columns).select(
        "order_date",
        "total_orders",
        "total_revenue",
        *count_columns,
        "top_seller_id",
        "slope",
    )


def gold_late_order_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the stored revenue-drop results added, removed or changed by late-arriving and corrected orders."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.prepare(schemas.ANOMALY_RESULTS)
    warehouse.replace(
        schemas.ANOMALY_RESULTS,
        drops.detect_revenue_drops(revenue.seller_days(data.orders)),
    )
    changes = latest_versions(loadable_orders(data.feed, run_date))
    return gold_daily.refresh_revenue_drops(warehouse, data.orders, changes).selectExpr(
        *drops.SALE_DAY_KEY,
        "change",
        "new.value",
        "new.expected_value",
        "new.threshold",
        "new.is_anomaly",
        "old.is_anomaly AS was_anomaly",
    )


def gold_customer_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the customer analysis and return the stored measures in long format."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gold_customers.run(
        warehouse,
        data.orders,
        data.customers,
        data.sellers,
        run_date,
        warehouse.charts_root,
    )
    labels = {
        schemas.KPI_COUNTRY: ("country", "''"),
        schemas.KPI_MONTHLY: ("year_month", "''"),
        schemas.CUSTOMER_ANOMALIES: ("customer_id", "anomaly_type"),
        schemas.MODEL_COEFFICIENTS: ("model_name", "term"),
        schemas.MODEL_METRICS: ("model_name", "metric_name"),
    }
    tables = [
        _unpivot_measures(warehouse, table, item=item, detail=detail)
        for table, (item, detail) in labels.items()
    ]
    return union_all(tables)


def model_results_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' stored metrics for the last three weekly runs."""
    return (
        with_weekly_model_runs(InputFolder(spark, data_dir))
        .read(schemas.MODEL_METRICS)
        .select("run_date", "model_name", "metric_name", "metric_value")
    )


def gold_replace_recovery(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate recovery: read the KPI and anomaly tables after a successful write, a failed write and a retry."""
    data = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    (latest_month,) = data.orders.agg(F.trunc(F.max("order_date"), "month")).first()
    earlier_orders = data.orders.filter(F.col("order_date") < F.lit(latest_month))
    labels = {
        schemas.KPI_COUNTRY: ("country", "''", "total_revenue"),
        schemas.KPI_MONTHLY: ("year_month", "''", "total_revenue"),
        schemas.CUSTOMER_ANOMALIES: ("customer_id", "anomaly_type", "metric_value"),
    }
    failing_warehouse = _FailingWarehouse(spark, warehouse.root)
    attempts = (
        (warehouse, earlier_orders),
        (failing_warehouse, data.orders),
        (warehouse, data.orders),
    )
    snapshots = []
    for attempt, (target, orders) in enumerate(attempts, start=1):
        with suppress(InterruptedError):
            gold_customers.store_kpis(target, orders, data.sellers, run_date)
        with suppress(InterruptedError):
            gold_customers.store_anomalies(
                target, customer_metrics(orders, data.customers, SPEND_METRICS)
            )
        reader = Warehouse(spark, warehouse.root)
        snapshots += [
            reader.read(table).selectExpr(
                f"{attempt}", f"'{table.name}'", *labels[table]
            )
            for table in labels
        ]
    return union_all(
        [
            snapshot.toDF("attempt", "gold_table", "item", "detail", "amount")
            for snapshot in snapshots
        ]
    )


def with_weekly_model_runs(data: InputFolder) -> Warehouse:
    """Create a scratch warehouse with model runs for the latest order date and for one and two weeks earlier.

    The previous week's run is rewritten at the end to simulate a retry, so the latest run isn't the last written.
    """
    warehouse = Warehouse.scratch(data.spark)
    warehouse.prepare(schemas.MODEL_COEFFICIENTS, schemas.MODEL_METRICS)
    if data.orders.isEmpty():
        return warehouse
    earliest_date, latest_date = date_bounds(data.orders, "order_date")
    weekly_dates = [latest_date - timedelta(weeks=weeks) for weeks in (2, 1, 0)]
    run_dates = [day for day in weekly_dates if day >= earliest_date]
    results = gold_customers.backfill_models(
        data.orders, data.customers, data.sellers, run_dates
    )
    results.store(warehouse, run_dates)
    results.store(warehouse, run_dates[-2:-1])
    return warehouse


class _FailingWarehouse(Warehouse):
    """Warehouse that writes all rows, then fails halfway through writing the commit marker."""

    def place_marker(self, path: str, content: str) -> None:
        files.write_temp_file(self.spark, path, content[: len(content) // 2])
        raise InterruptedError(f"stopped while writing {path}")


def _daily_measures(warehouse: Warehouse) -> DataFrame:
    items = {
        schemas.REVENUE_ANALYSIS: "'all'",
        schemas.SELLER_ANALYSIS: "seller_id",
        schemas.CATEGORY_ANALYSIS: "category",
        schemas.ANOMALY_RESULTS: "seller_id",
        schemas.REGRESSION_RESULTS: "variable",
    }
    tables = [
        _unpivot_measures(warehouse, table, order_date=table.partition_by, item=item)
        for table, item in items.items()
    ]
    return union_all(tables).select(
        "order_date", "gold_table", "item", "measure", "value"
    )


def _unpivot_measures(warehouse: Warehouse, table: Table, **labels: str) -> DataFrame:
    """Unpivot the table's numeric and boolean measures. `labels` maps identifier columns to SQL expressions."""
    measures = [
        name
        for name, data_type in table.types.items()
        if data_type not in ("string", "date", "timestamp") and not name.endswith("_id")
    ]
    id_exprs = [
        f"'{table.name}' AS gold_table",
        *(f"{expr} AS {name}" for name, expr in labels.items()),
    ]
    return to_long(warehouse.read(table), id_exprs, measures, "measure", "value")
