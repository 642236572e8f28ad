"""Tests for daily load scaling: parallel parsing, upsert shuffles and overlap with the previous date's analysis."""

import threading

import pytest
from pyspark.sql import functions as F

from stallbook.jobs import chains, gold_daily, silver
from stallbook.sources import warehouse as storage
from stallbook.sources.schemas import ORDERS, SILVER_TABLES
from tests.samples import (
    RUN_DATE,
    day,
    make_document,
    frame,
    master_lists,
    order,
    make_order_record,
)
from tests.support import collect_values, measure_io


def make_documents(spark, *days):
    rows = [
        make_document(i, n, [make_order_record(str(i), n)], **master_lists())
        for i, n in enumerate(days)
    ]
    return frame(spark, "bronze_documents", rows)


def test_single_partition_input_is_parsed_in_parallel(
    spark, warehouse, many_tasks, monkeypatch
):
    original_parse = silver.parsed_once
    partition_ids = set()

    def parse_spy(documents):
        partition_ids.update(documents.select(F.spark_partition_id()).collect())
        return original_parse(documents)

    monkeypatch.setattr(silver, "parsed_once", parse_spy)
    silver.load_day(
        warehouse, make_documents(spark, *[1] * 40).coalesce(1), day(1), RUN_DATE
    )
    assert len(partition_ids) > 4
    assert warehouse.read(ORDERS).count() == 40


@pytest.mark.parametrize("few, shuffles", [(1, 1), (0, 2)])
def test_stored_orders_are_shuffled_by_id_only_for_many_corrections(
    warehouse, configure, monkeypatch, few, shuffles
):
    spark = warehouse.spark
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(storage, "MAX_SUMMARY_ROWS", few)
    warehouse.import_rows(
        ORDERS, frame(spark, "silver_orders", [order(n, 1) for n in range(1000)])
    )
    batch = frame(
        spark, "silver_orders", [order(7, 1, "11"), order("new", 2)]
    ).withColumn("batch_date", F.lit(day(2)))
    assert (
        measure_io(spark, lambda: silver.upsert_orders(warehouse, batch))["shuffled"]
        // 1000
        == shuffles
    )
    assert warehouse.read(ORDERS).selectExpr(
        "count(*)", "sum(total_amount)"
    ).first() == (1001, 10_011)


def test_next_load_overlaps_analysis_and_does_not_commit_if_analysis_fails(
    spark, warehouse, monkeypatch
):
    original_upsert = silver.upsert_orders
    load_started = threading.Event()
    expected_versions = []

    def upsert_spy(target, batches, cleared):
        if cleared == [day(2)]:
            load_started.set()
        return original_upsert(target, batches, cleared)

    def fail_analysis(target, _day):
        expected_versions.extend(map(target.editions, SILVER_TABLES))
        assert load_started.wait(60)
        raise InterruptedError

    monkeypatch.setattr(silver, "upsert_orders", upsert_spy)
    monkeypatch.setattr(gold_daily, "run_evening", fail_analysis)
    for end in (day(2), day(1)):
        expected_versions.clear()
        with pytest.raises(InterruptedError):
            chains.analyse_documents(
                warehouse, make_documents(spark, 1, 2), day(1), end, RUN_DATE
            )
        assert list(map(warehouse.editions, SILVER_TABLES)) == expected_versions
