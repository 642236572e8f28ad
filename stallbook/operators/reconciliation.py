"""Reconciliation of incoming data against stored data, and consistency checks between tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import month_start, is_in_dates, year_month
from stallbook.functions.money import TOTAL_TYPE, total
from stallbook.functions.parsing import parse_date
from stallbook.functions.status import is_cancelled, is_completed
from stallbook.operators.cleaning import loadable_orders
from stallbook.operators.frames import first_match, bloom_filter_by_keys, union_all
from stallbook.runtime import distinct_values, collect_bounded, materialize
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import DIMENSIONS, ORDERS


def latest_versions(batches: DataFrame) -> DataFrame:
    """Return each order's record from its latest batch. The result can be joined on id without another shuffle."""
    latest = F.max_by(F.struct(*batches.drop("order_id").columns), "batch_date").alias(
        "_latest"
    )
    return (
        batches.groupBy("order_id")
        .agg(latest)
        .select("order_id", "_latest.*")
        .select(*batches.columns)
    )


def compare_with_stored(
    changes: DataFrame, stored: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Add each change's `stored` version as a struct, and its `action`: 'inserted', 'updated' or 'unchanged'.

    Stored orders are scanned once and pre-filtered with a Bloom filter, so only the matches are shuffled. The
    filter is built from `ids`, a checkpointed DataFrame containing every order id in `changes`. If `ids` is
    omitted, `changes` is checkpointed and used instead. The result is checkpointed.
    """
    if ids is None:
        ids = changes = materialize(changes)
    values = f"struct({', '.join(ORDERS.names[1:])})"
    versions = bloom_filter_by_keys(stored, ids, "order_id").selectExpr(
        "order_id", f"{values} AS stored"
    )
    actions = {
        "inserted": "stored IS NULL",
        "unchanged": f"stored = {values}",
        "updated": "true",
    }
    return materialize(
        changes.join(versions, "order_id", "left").withColumn(
            "action", first_match(actions)
        )
    )


def find_affected_dates(raw_orders: DataFrame, stored: DataFrame) -> set[date]:
    """Return the dates a load could affect: those of the incoming records and of stored orders with the same ids.

    A join removes the Bloom filter's false positives, which would otherwise select every date of a large history.
    """
    date_counts = dict(
        collect_bounded(raw_orders.groupBy(parse_date(F.col("dt"))).count())
    )
    ids = materialize(raw_orders.select("order_id").distinct())
    matched = bloom_filter_by_keys(
        stored, ids, "order_id", sum(date_counts.values())
    ).join(ids, "order_id", "left_semi")
    return {*date_counts, *distinct_values(matched, "order_date")} - {None}


def compare_replay(feed: Entities, stored: DataFrame, run_date: date) -> DataFrame:
    """Compare the stored orders of each replayed date with its batch's orders for that date.

    The replayed dates are collected first to avoid cleaning other batches or reading other stored dates.
    """
    replayed = stored.filter(
        is_in_dates("order_date", distinct_values(feed["orders"], "batch_date"))
    )
    batches = feed["orders"].filter(
        is_in_dates("batch_date", distinct_values(replayed, "order_date"))
    )
    loadable = loadable_orders({**feed, "orders": batches}, run_date).filter(
        "batch_date = order_date"
    )

    keys = ["order_date", "order_id"]
    values = f"struct({', '.join(name for name in ORDERS.names if name not in keys)})"
    target = replayed.selectExpr(*keys, f"{values} AS held")
    source = loadable.selectExpr(*keys, f"{values} AS sent")
    return (
        target.join(source, keys, "full")
        .groupBy("order_date")
        .agg(
            F.expr("count_if(held = sent) AS n_same"),
            F.expr("count_if(held != sent) AS n_changed"),
            F.expr("count_if(sent IS NULL) AS n_only_stored"),
            F.expr("count_if(held IS NULL) AS n_only_sent"),
            (total("sent.total_amount") - total("held.total_amount"))
            .cast(TOTAL_TYPE)
            .alias("amount_difference"),
        )
    )


def dimension_changes(old: Entities, new: Entities) -> DataFrame:
    """Return the added, removed and changed dimension members, listing the differing columns of changed ones."""
    reports = []
    for dimension in DIMENSIONS:
        key, *attributes = dimension.names
        values = f"struct({', '.join(attributes)})"
        diff_exprs = ", ".join(
            f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in attributes
        )
        before = old[dimension.name].selectExpr(
            f"{key} AS member_id", f"{values} AS old"
        )
        after = new[dimension.name].selectExpr(
            f"{key} AS member_id", f"{values} AS new"
        )
        reports.append(
            before.join(after, "member_id", "full")
            .filter("old IS DISTINCT FROM new")
            .selectExpr(
                f"'{dimension.name}' AS entity",
                "member_id",
                "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
                f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
            )
        )
    return union_all(reports)


def find_orphaned_keys(orders: DataFrame, dimensions: Entities) -> DataFrame:
    """Find foreign keys missing from their dimension. Orders are aggregated to one row per key in a single scan."""
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key[0]}" for dimension in DIMENSIONS
    )
    referenced_keys = (
        orders.selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (entity, member_id)",
            "total_amount",
            "order_date",
        )
        .groupBy("entity", "member_id")
        .agg(
            F.count("*").alias("n_orders"),
            total("total_amount").alias("total_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dimension_keys = [
        dimensions[dimension.name].selectExpr(
            f"'{dimension.name}' AS entity", f"{dimension.key[0]} AS member_id"
        )
        for dimension in DIMENSIONS
    ]
    return referenced_keys.join(
        union_all(dimension_keys), ["entity", "member_id"], "left_anti"
    )


def revenue_by_scope(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Break down monthly revenue by order status and missing seller country to reconcile the reports.

    The monthly KPIs include every status, the daily tables only completed orders, and the country KPIs only
    sellers with a country.
    """
    scope = (
        F.when(is_completed(), "completed")
        .when(is_cancelled(), "cancelled")
        .otherwise("other")
    )
    per_seller = (
        orders.groupBy(
            "seller_id", month_start("order_date").alias("month"), scope.alias("scope")
        )
        .agg(total("total_amount").alias("amount"))
        .join(sellers.select("seller_id", "country"), "seller_id", "left")
    )
    revenue_conditions = {
        "all_revenue": "true",
        "completed_revenue": "scope = 'completed'",
        "cancelled_revenue": "scope = 'cancelled'",
        "other_revenue": "scope = 'other'",
        "no_country_revenue": "country IS NULL",
    }
    return per_seller.groupBy(year_month("month").alias("year_month")).agg(
        *(
            total(f"if({condition}, amount, NULL)").alias(name)
            for name, condition in revenue_conditions.items()
        )
    )
