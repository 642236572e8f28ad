"""Tests that analysing a date range shares order history scans across dates. All records are synthetic."""

from stallbook.jobs import chains
from stallbook.operators.reconciliation import find_affected_dates
from stallbook.sources.schemas import DAILY_GOLD_TABLES, ORDERS
from stallbook.sources.warehouse import Warehouse
from tests.samples import (
    RUN_DATE,
    day,
    make_document,
    feed,
    frame,
    master_lists,
    order,
    make_order_record,
)
from tests.support import assert_rows_equal, measure_io


def old_orders(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "concat('old', id) AS order_id",
        *(
            f"'{entity[0]}' AS {entity}_id"
            for entity in ("seller", "customer", "product")
        ),
        f"DATE'{day(-60)}' + int(id % 10) AS order_date",
        "1 AS quantity",
        "10 AS total_amount",
        "'completed' AS status",
    )


def test_history_is_scanned_once_each_for_ids_baselines_and_sums(spark, warehouse):
    warehouse.import_rows(ORDERS, old_orders(spark, 10_000))
    docs = [
        make_document(on, on, [make_order_record(str(on), on)], **master_lists())
        for on in (1, 2, 3)
    ]
    job_args = (
        warehouse,
        frame(spark, "bronze_documents", docs),
        day(1),
        day(3),
        RUN_DATE,
    )
    assert (
        measure_io(spark, lambda: chains.analyse_documents(*job_args))["read"] // 10_000
        == 3
    )


def test_affected_dates_have_no_false_positives(spark):
    records = [
        *(make_order_record(f"new{n}", 1) for n in range(200)),
        make_order_record("old3", 2),
        make_order_record(None, 1),
        make_order_record("x", 1, dt=None),
    ]
    assert find_affected_dates(
        feed(spark, records * 2)["orders"], old_orders(spark, 10_000)
    ) == {day(-57), day(1), day(2)}


def test_range_run_matches_daily_runs_when_loads_update_history(spark, tmp_path):
    existing_orders = [
        order(f"s{on}", on, str(200 - on)) for on in (*range(-70, -60), -5, -4, 1, 2, 9)
    ]
    existing_orders += [order("t", -90, "70", seller_id="t")] * 2
    invalid_records = [
        make_order_record(None, 1),
        make_order_record("a", 1, seller_id=None),
        make_order_record("b", 1, dt=None),
        make_order_record("s-65", 1, quantity="x"),
    ]
    batches = {
        1: [
            make_order_record("s-61", 1),
            make_order_record("s-4", -4, status="cancelled"),
            make_order_record("late", -40),
            make_order_record("early", 4),
            *invalid_records,
        ],
        3: [
            make_order_record("late", 3),
            make_order_record("s9", -62),
            make_order_record("s-63", 3, seller_id="t"),
        ]
        * 2,
        4: [],
    }
    docs = [
        make_document(on, on, orders, **master_lists(["s", "t"]))
        for on, orders in batches.items()
    ]
    bronze_df = frame(
        spark, "bronze_documents", [*docs, {"doc_id": 9, "dt": day(3), "body": None}]
    )
    range_warehouse, daily_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("whole", "single")
    )
    for warehouse, ranges in (
        (range_warehouse, [(1, 4)]),
        (daily_warehouse, [(on, on) for on in batches]),
    ):
        warehouse.import_rows(
            ORDERS, frame(spark, "silver_orders", existing_orders), unique=True
        )
        for start, end in ranges:
            chains.analyse_documents(
                warehouse, bronze_df, day(start), day(end), RUN_DATE
            )
    for table in (ORDERS, *DAILY_GOLD_TABLES):
        assert not range_warehouse.read(table).isEmpty()
        assert_rows_equal(range_warehouse.read(table), daily_warehouse.read(table))
