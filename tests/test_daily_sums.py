"""Tests that stored regression sums stay in sync with Silver and are recomputed only for changed dates."""

from pyspark.sql import functions as F

from stallbook.jobs import daily_sums, gold_daily, silver
from stallbook.operators.order_statistics import quantity_sums
from stallbook.sources.schemas import ORDERS, REGRESSION_RESULTS
from tests.samples import day, frame, order
from tests.support import measure_io


def make_orders(spark, *days):
    """Build 50 orders per day with three distinct quantities and varying amounts. Every tenth order is cancelled."""
    return spark.range(50 * len(days)).selectExpr(
        "string(id) AS order_id",
        *(f"'1' AS {entity}_id" for entity in ("seller", "customer", "product")),
        f"DATE'{day(0)}' + get(array({', '.join(map(str, days))}), int(id div 50)) AS order_date",
        "int(1 + id % 3) AS quantity",
        "CAST(id * 1.25 AS decimal(12,2)) AS total_amount",
        "if(id % 10 = 0, 'cancelled', 'completed') AS status",
    )


def assert_current(warehouse):
    expected = quantity_sums(warehouse.read(ORDERS), ["order_date"])
    actual = daily_sums.refresh(warehouse).select(*expected.columns)
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_refresh_reflects_loads_order_date_changes_and_cleared_partitions(
    spark, warehouse
):
    warehouse.prepare(ORDERS)
    assert_current(warehouse)
    warehouse.import_rows(ORDERS, make_orders(spark, 1, 2, 3))
    assert_current(warehouse)
    updates = frame(spark, "silver_orders", [order(1, 4)]).withColumn(
        "batch_date", F.lit(day(4))
    )
    silver.upsert_orders(warehouse, updates)
    warehouse.replace(ORDERS, updates.limit(0), [day(2)])
    assert_current(warehouse)


def test_refresh_reads_only_rewritten_partitions_and_skips_write_when_unchanged(
    spark, warehouse
):
    orders = make_orders(spark, 1, 2, 3)
    warehouse.import_rows(ORDERS, orders)
    daily_sums.refresh(warehouse)
    warehouse.replace(ORDERS, orders.filter(F.col("order_date") == day(2)), [day(2)])
    assert 50 <= measure_io(spark, lambda: daily_sums.refresh(warehouse))["read"] < 100
    before = warehouse.folders(daily_sums.QUANTITY_SUMS)
    daily_sums.refresh(warehouse)
    assert warehouse.folders(daily_sums.QUANTITY_SUMS) == before


def test_results_for_earlier_date_match_with_and_without_stored_sums(spark, warehouse):
    warehouse.import_rows(ORDERS, make_orders(spark, 1, 2, 3))
    tables = (
        warehouse.read(ORDERS),
        frame(spark, "silver_sellers", []),
        frame(spark, "silver_products", []),
    )

    def run_analysis(sums):
        report = gold_daily.run_day(warehouse, *tables, day(2), sums)
        return report, sorted(warehouse.read(REGRESSION_RESULTS).collect())

    assert run_analysis(daily_sums.refresh(warehouse)) == run_analysis(None)
