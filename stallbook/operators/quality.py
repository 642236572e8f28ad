"""Data quality reports on the raw feed and the results of cleaning it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.cleaning import (
    BATCH_KEY,
    clean_orders,
    deduplicate_by_key,
    get_reference_dimensions,
    flag_unknown_members,
    parse_members,
    parse_orders,
)
from stallbook.operators.frames import first_match, fill_missing_dates, union_all
from stallbook.sources.documents import parse_documents
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import DIMENSIONS, RECORD_FIELDS, SILVER_TABLES

_FOREIGN_KEYS = ("seller_id", "product_id", "customer_id")


def rejected_orders(feed: Entities, run_date: date) -> DataFrame:
    """Return the raw order records excluded from Silver, unchanged, with the first failed rule as `reason`.

    Invalid records and each order's first valid record per batch get an outcome; the rest are duplicates.
    Outcomes are joined back on `seq`, which is unique, so a heavily duplicated order doesn't skew the join.
    """
    parsed = parse_orders(feed["orders"], run_date).selectExpr(
        "*", "if(flaw IS NULL, NULL, seq) AS own_group"
    )
    candidates = deduplicate_by_key(
        parsed, [*BATCH_KEY, "own_group"], ["seq", "flaw", "batch_date", *_FOREIGN_KEYS]
    )
    flagged = flag_unknown_members(candidates, get_reference_dimensions(feed))
    outcomes = flagged.selectExpr("seq", "coalesce(flaw, unknown, 'kept') AS reason")
    return (
        feed["orders"]
        .join(outcomes, "seq", "left")
        .fillna("duplicate", subset="reason")
        .filter("reason != 'kept'")
    )


def count_record_outcomes(feed: Entities, run_date: date) -> DataFrame:
    """Count the raw records that were accepted and those rejected by each rule, in one pass per entity."""
    orders = (
        parse_orders(feed["orders"], run_date)
        .groupBy(*BATCH_KEY, "flaw")
        .agg(
            F.count("*").alias("copies"),
            F.min_by(F.struct(*_FOREIGN_KEYS), "seq").alias("first"),
        )
        .select("batch_date", "flaw", "copies", "first.*")
    )
    flagged = flag_unknown_members(orders, get_reference_dimensions(feed))
    key_counts = [flagged.selectExpr("'orders' AS entity", "flaw", "copies", "unknown")]
    for dimension in DIMENSIONS:
        members = (
            parse_members(feed[dimension.name], dimension)
            .groupBy(*dimension.key, "flaw")
            .count()
        )
        key_counts.append(
            members.selectExpr(
                f"'{dimension.name}' AS entity",
                "flaw",
                "count AS copies",
                "NULL AS unknown",
            )
        )

    outcome_stack_expr = "stack(2, coalesce(flaw, unknown, 'kept'), 1L, nvl(flaw, 'duplicate'), copies - 1)"
    return (
        union_all(key_counts)
        .selectExpr("entity", f"{outcome_stack_expr} AS (outcome, n_rows)")
        .filter("n_rows > 0")
        .groupBy("entity", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "pct",
            F.col("n_rows") * 100 / F.sum("n_rows").over(Window.partitionBy("entity")),
        )
    )


def validate_batches(
    raw_orders: DataFrame, dimensions: Entities, run_date: date
) -> DataFrame:
    """Report the first failed strict-load check, or 'ok', for each date from the first batch to the last."""
    # A normal load drops these records individually. A strict load retains them so it can reject the whole batch.
    cleaned = clean_orders(
        raw_orders, run_date, waived=("missing_status", "future_date")
    )
    count_conditions = {
        "n_clean": "true",
        "n_future": f"order_date > DATE'{run_date}'",
        "n_loadable": "unknown IS NULL",
        "n_null_status": "unknown IS NULL AND status IS NULL",
        "n_other_date": "unknown IS NULL AND order_date != batch_date",
    }
    checks = {
        "no_data": "n_raw = 0",
        "no_valid_orders": "n_clean = 0",
        "future_dates": "n_future > 0",
        "no_known_references": "n_loadable = 0",
        "null_status": "n_null_status > 0",
        "ok": "true",
    }
    raw_counts = raw_orders.groupBy("batch_date").agg(F.count("*").alias("n_raw"))
    clean_counts = (
        flag_unknown_members(cleaned, dimensions)
        .groupBy("batch_date")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    batches = fill_missing_dates(
        raw_counts.join(clean_counts, "batch_date", "left"), "batch_date"
    )
    return batches.fillna(0).withColumn("verdict", first_match(checks))


def key_violations(feed: Entities) -> DataFrame:
    """Find null and duplicate keys in the raw feed. `n_versions` > 1 indicates conflicting records."""
    versions = [
        feed[table.name]
        .groupBy(*RECORD_FIELDS[table.name])
        .count()
        .selectExpr(
            f"'{table.name}' AS entity", f"{table.key[0]} AS key_value", "count"
        )
        for table in SILVER_TABLES
    ]
    return (
        union_all(versions)
        .groupBy("entity", "key_value")
        .agg(
            F.expr("if(key_value IS NULL, 'null_key', 'repeated_key') AS violation"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
        )
        .filter("key_value IS NULL OR n_rows > 1")
    )


def audit_documents(documents: DataFrame) -> DataFrame:
    """Count documents, document errors and records for each date from the first landing date to the last."""
    count_columns = [f"n_{entity}" for entity in RECORD_FIELDS]
    # Hash the body to avoid shuffling it, as it may be hundreds of kilobytes.
    per_document = parse_documents(documents, entities=()).selectExpr(
        "dt",
        "readable",
        "if(readable, sha2(body, 256), NULL) AS digest",
        "readable AND date IS DISTINCT FROM string(dt) AS wrong_date",
        *(f"nvl(array_size({entity}), 0) AS n_{entity}" for entity in RECORD_FIELDS),
    )
    per_date = per_document.groupBy("dt").agg(
        F.expr("count(*) AS n_documents"),
        F.expr("count_if(NOT readable) AS n_unreadable"),
        F.expr("count_if(readable) - count(DISTINCT digest) AS n_repeated"),
        F.expr("count_if(wrong_date) AS n_wrong_date"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    return fill_missing_dates(per_date, "dt").fillna(0)
