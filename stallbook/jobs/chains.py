"""Source-to-Gold pipelines. Each stage reads the previous stage's stored output, and any failure aborts the run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from stallbook.functions.dates import dates_between
from stallbook.jobs import bronze, gold_customers, gold_daily, silver
from stallbook.operators.frames import union_all
from stallbook.operators.kpis import kpis_by_month
from stallbook.operators.reconciliation import find_affected_dates, latest_versions
from stallbook.runtime import distinct_values, materialize
from stallbook.sources import files
from stallbook.sources.documents import records
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import CUSTOMERS, KPI_MONTHLY, ORDERS, SELLERS
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily(
    warehouse: Warehouse,
    feed: Entities,
    day: date,
    run_date: date,
    strict: bool = False,
) -> silver.LoadReport:
    """Run the daily pipeline: land one date, load it into Silver and rebuild the customer Gold tables."""
    bronze.land_day(feed, warehouse.bronze_root, day)
    report = silver.require_loaded(
        silver.load_landed(warehouse, warehouse.bronze_root, day, day, run_date, strict)
    )
    orders, customers, sellers = (
        warehouse.read(table) for table in (ORDERS, CUSTOMERS, SELLERS)
    )
    gold_customers.run(
        warehouse, orders, customers, sellers, run_date, warehouse.charts_root
    )
    return report


def backfill_history(
    warehouse: Warehouse, feed: Entities, start: date, end: date, run_date: date
) -> silver.LoadReport:
    """Land and load a date range, then rebuild the monthly KPIs. Missing or rejected dates are reported and skipped."""
    bronze.land_range(feed, warehouse.bronze_root, start, end)
    report = silver.load_landed(warehouse, warehouse.bronze_root, start, end, run_date)
    warehouse.prepare(KPI_MONTHLY)
    warehouse.replace(KPI_MONTHLY, kpis_by_month(warehouse.read(ORDERS), run_date))
    return report


def analyse_documents(
    warehouse: Warehouse, documents: DataFrame, start: date, end: date, run_date: date
) -> dict[date, str]:
    """Load each date in order and write its daily Gold tables from the resulting Silver snapshot.

    Returns each date's outcome: 'analysed', 'missing' or 'refused'. Analysed dates get a completion marker and are
    never reloaded, so a resumed run does not revise their Gold rows. The next date's load runs concurrently with the
    current analysis, but commits to Silver only after that analysis has written its marker.
    """
    spark = warehouse.spark
    marker_dir = f"{warehouse.root}/_analysed"
    completed_dates = files.list_names(spark, marker_dir)
    landed_dates = distinct_values(documents, "dt")
    pending = [
        day
        for day in landed_dates
        if start <= day <= end and str(day) not in completed_dates
    ]

    def analyse(day: date) -> None:
        run_daily_gold(warehouse, day)
        files.create_text(spark, f"{marker_dir}/{day}", "")
        log.info("%s: analysed", day)

    outcomes = {}
    with ExitStack() as stack, ThreadPoolExecutor(1) as pool:
        parsed = {
            day: stack.enter_context(
                silver.parse_documents_between(documents, day, day)
            )
            for day in pending
        }
        load_target, run_daily_gold = _isolate_unaffected_history(warehouse, parsed)
        for day in dates_between(start, end):
            if str(day) in completed_dates:
                outcomes[day] = "analysed"
            elif day not in landed_dates:
                outcomes[day] = "missing"
            elif silver.load_documents(
                load_target, parsed[day], day, day, run_date
            ).refused:
                outcomes[day] = "refused"
            else:
                load_target = replace(
                    load_target,
                    after=pool.submit(inheritable_thread_target(spark)(analyse), day),
                )
                outcomes[day] = "analysed"
                continue
            log.info("%s: %s", day, outcomes[day])
    if load_target.after is not None:
        load_target.after.result()
    return outcomes


def apply_corrections(warehouse: Warehouse, feed: Entities, run_date: date) -> None:
    """Upsert the feed's orders and recompute the affected revenue drops.

    Gold is updated first because, after the Silver merge, a retry could no longer identify the affected sellers.
    """
    warehouse.prepare(ORDERS)
    accepted_orders = silver.get_accepted_orders(feed, run_date)
    gold_daily.refresh_revenue_drops(
        warehouse, warehouse.read(ORDERS), latest_versions(accepted_orders)
    )
    silver.upsert_orders(warehouse, accepted_orders)


def _isolate_unaffected_history(
    warehouse: Warehouse, documents_by_date: dict[date, DataFrame]
) -> tuple[Warehouse, Callable[[Warehouse, date], None]]:
    """Return the warehouse to load the documents into and the analysis function to run after each load.

    Partitions unaffected by the incoming records stay unchanged for the whole run. Loads therefore skip them when
    looking up existing orders, and their baseline inputs are computed once and reused for every date.
    """
    if len(documents_by_date) < 2 or not warehouse.exists(ORDERS):
        return warehouse, gold_daily.run_evening
    incoming = materialize(
        records(union_all(list(documents_by_date.values())), "orders").select(
            "order_id", "seller_id", "dt"
        )
    )
    stored_dates = set(map(date.fromisoformat, warehouse.editions(ORDERS)))
    unaffected_dates = (
        stored_dates
        - documents_by_date.keys()
        - find_affected_dates(incoming, warehouse.read(ORDERS))
    )
    run_daily_gold = gold_daily.run_evening
    first_date = min(documents_by_date)
    if prior_dates := {day for day in unaffected_dates if day < first_date}:
        # A load overwrites its date partition, so every seller active on that date appears in its incoming records.
        run_daily_gold = partial(
            run_daily_gold,
            settled=gold_daily.FrozenSalesHistory.of(
                warehouse, prior_dates, sellers=incoming
            ),
        )
    return warehouse.skipping(ORDERS, unaffected_dates), run_daily_gold
