"""Ingest raw source records into Bronze without modification."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from stallbook.errors import NoDataError
from stallbook.functions.dates import validate_date_range
from stallbook.operators.frames import union_all
from stallbook.runtime import collect_bounded
from stallbook.sources import landing
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import DIMENSIONS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """The dates that were landed, and the number of records per entity."""

    dates: list[date]
    records: dict[str, int]


def land_day(feed: Entities, bronze_root: str, day: date) -> LandingReport:
    """Land orders and the three dimension snapshots in the `day` partition. Raise NoDataError if it has no orders."""
    report = land_range(feed, bronze_root, day, day)
    if not report.dates:
        raise NoDataError(f"the source has no orders for {day}")
    return report


def land_range(
    feed: Entities, bronze_root: str, start: date, end: date
) -> LandingReport:
    """Land each batch from `start` to `end`, overwriting its date partition.

    The source only provides current dimension snapshots, so they are landed once, with the last batch.
    """
    validate_date_range(start, end)
    orders = feed["orders"].filter(F.col("batch_date").between(start, end))
    entity_dfs = [orders.selectExpr("'orders' AS entity", "batch_date")]
    entity_dfs += [
        feed[d.name].selectExpr(f"'{d.name}' AS entity", "date(NULL) AS batch_date")
        for d in DIMENSIONS
    ]
    batch_counts = collect_bounded(
        union_all(entity_dfs).groupBy("entity", "batch_date").count()
    )
    dates = sorted(day for _, day, _ in batch_counts if day is not None)
    if not dates:
        return LandingReport([], dict.fromkeys(feed, 0))
    entity_counts = {
        entity: sum(n for name, _, n in batch_counts if name == entity)
        for entity in feed
    }

    dimension_snapshots = {
        d.name: feed[d.name].withColumn("batch_date", F.lit(dates[-1]))
        for d in DIMENSIONS
    }
    landing.write_records({"orders": orders, **dimension_snapshots}, bronze_root)
    for entity in dimension_snapshots:
        if entity_counts[entity] == 0:
            landing.write_empty_partition(
                orders.sparkSession, bronze_root, entity, dates[-1]
            )
    log.info("landed %d date(s) up to %s: %s", len(dates), dates[-1], entity_counts)
    return LandingReport(dates, entity_counts)
