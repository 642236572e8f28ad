"""Tests for job idempotency, rejected loads, chunked backfills and failure recovery. All records are synthetic."""

import json
from pathlib import Path

import pytest

from stallbook.errors import LoadRejectedError, NoDataError
from stallbook.jobs import (
    bronze,
    chains,
    dashboard,
    gold_customers,
    gold_daily,
    member_history,
    silver,
)
from stallbook.operators import drops, revenue
from stallbook.operators.cleaning import loadable_orders
from stallbook.operators.dashboard import Selection
from stallbook.runtime import create_local_dataframe
from stallbook.sources import landing, schemas
from stallbook.sources.inputs import InputFolder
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
    write_edge_case_shop,
)
from tests.support import (
    assert_rows_equal,
    data_files,
    collect_rows,
    stop_at,
    collect_values,
)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse seeded with one order per day for days 1 to 4."""
    orders = [order(f"old{n}", n) for n in range(1, 5)]
    warehouse.import_rows(schemas.ORDERS, frame(spark, "silver_orders", orders))
    return warehouse


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return InputFolder(
        spark, str(write_edge_case_shop(tmp_path_factory.mktemp("shop")))
    )


def order_days(warehouse):
    return {
        row.order_id: row.order_date.day
        for row in warehouse.read(schemas.ORDERS).collect()
    }


def rewritten_days(warehouse, table, before):
    return sorted(
        {
            int(name[-2:])
            for name, _ in warehouse.folders(table).items() ^ before.items()
        }
    )


def test_landing_rerun_overwrites_only_its_date(spark, warehouse):
    root = warehouse.bronze_root
    source = feed(
        spark,
        [
            make_order_record("a", 1, status="é\n"),
            make_order_record("b", 2),
            make_order_record("c", 2),
        ],
    )
    bronze.land_day(source, root, day(1))
    report = bronze.land_day(source, root, day(2))
    assert report.records == {"orders": 2, "sellers": 1, "products": 1, "customers": 1}
    bronze.land_day(feed(spark, [make_order_record("d", 2)], sellers=[]), root, day(2))

    assert collect_values(
        landing.read_records(spark, root, "orders", [day(1), day(2)]), "order_id"
    ) == ["a", "d"]
    assert collect_values(
        landing.read_records(spark, root, "sellers", [day(1), day(2)]), "batch_date"
    ) == [day(1)]
    (file,) = Path(root, f"dt={day(1)}", "entity=orders").glob("*.json")
    assert json.loads(file.read_text(encoding="utf-8"))["record"]["status"] == "é\n"
    with pytest.raises(NoDataError):
        bronze.land_day(source, root, day(3))


def test_load_is_idempotent_and_rewrites_only_affected_partitions(spark, stocked):
    orders = [
        make_order_record(order_id, n)
        for order_id, n in {"new": 4, "late": 3, "old1": 4, "old2": 2}.items()
    ]
    docs = [
        make_document(1, 4, orders * 2),
        make_document(
            2, 4, [make_order_record("x", 4, seller_id="?")], **master_lists()
        ),
    ]
    before = stocked.folders(schemas.ORDERS)
    for _ in range(2):
        report = silver.load_day(
            stocked, frame(spark, "bronze_documents", docs), day(4), RUN_DATE
        )
        assert order_days(stocked) == {
            "old1": 4,
            "old2": 2,
            "old3": 3,
            "late": 3,
            "new": 4,
        }
        assert stocked.read(schemas.ORDERS).count() == 5
    assert (
        report.read["orders"],
        report.cleaned["orders"],
        report.unknown_members,
    ) == (9, 5, 1)
    assert rewritten_days(stocked, schemas.ORDERS, before) == [1, 3, 4]


@pytest.mark.parametrize(
    "on, orders, strict, error",
    [
        (3, [make_order_record("a", 3)], False, NoDataError),
        (4, [make_order_record("a", 4, product_id="?")], False, LoadRejectedError),
        (
            4,
            [make_order_record("a", 4), make_order_record("b", 400)],
            True,
            LoadRejectedError,
        ),
        (
            4,
            [make_order_record("a", 4), make_order_record("b", 4, status=None)],
            True,
            LoadRejectedError,
        ),
    ],
)
def test_rejected_load_leaves_warehouse_unchanged(
    spark, stocked, on, orders, strict, error
):
    before = data_files(stocked.root)
    documents_df = frame(
        spark, "bronze_documents", [make_document(1, on, orders, **master_lists())]
    )
    with pytest.raises(error):
        silver.load_day(stocked, documents_df, day(4), RUN_DATE, strict)
    assert data_files(stocked.root) == before


def test_backfill_validates_each_date_against_its_own_dimensions(spark, stocked):
    docs = [
        make_document(
            1,
            1,
            [
                make_order_record("a", 1),
                make_order_record("early", 3),
                make_order_record("b", 1, seller_id="t"),
            ],
            **master_lists(),
        ),
        make_document(
            2,
            3,
            [
                make_order_record("c", 3, seller_id="t"),
                make_order_record("d", 1, seller_id="t"),
            ],
            **master_lists(["t"]),
        ),
        make_document(3, 4, [make_order_record("e", 4)], **master_lists(["u"])),
    ]
    report = silver.load_documents(
        stocked, frame(spark, "bronze_documents", docs), day(1), day(4), RUN_DATE
    )
    assert (report.loaded, report.missing, report.refused) == (
        [day(1), day(3)],
        [day(2)],
        [day(4)],
    )
    assert order_days(stocked) == {"a": 1, "d": 1, "old2": 2, "c": 3, "old4": 4}
    assert collect_values(stocked.read(schemas.SELLERS), "seller_id") == ["t"]


def test_upsert_preserves_other_orders_and_rerun_is_noop(spark, stocked):
    records = [
        make_order_record("old1", 3, batch=5),
        make_order_record("old2", 2),
        make_order_record("new", 3),
        make_order_record("old1", 6, quantity="0"),
    ]
    batches = loadable_orders(feed(spark, records), RUN_DATE)
    for expected_days, expected_actions in (
        ([1, 3], ["inserted", "unchanged", "updated"]),
        ([], ["unchanged"] * 3),
    ):
        before = stocked.folders(schemas.ORDERS)
        assert (
            collect_values(silver.upsert_orders(stocked, batches), "action")
            == expected_actions
        )
        assert rewritten_days(stocked, schemas.ORDERS, before) == expected_days
        assert order_days(stocked) == {
            "old1": 3,
            "old2": 2,
            "old3": 3,
            "old4": 4,
            "new": 3,
        }


def test_quarantine_rerun_overwrites_rejected_rows_for_its_batches(spark, warehouse):
    initial_records = [make_order_record("a", n, quantity="two") for n in (1, 2, 3)]
    for records in (
        initial_records,
        [make_order_record("a", 2, quantity="0"), make_order_record("a", 3)],
    ):
        silver.quarantine_orders(warehouse, feed(spark, records), RUN_DATE)
    assert collect_values(
        warehouse.read(schemas.QUARANTINED_ORDERS), "batch_date", "quantity", "reason"
    ) == [
        (day(1), "two", "missing_field"),
        (day(2), "0", "out_of_range"),
    ]


def test_chunked_backfill_matches_full_backfill(spark, shop, tmp_path):
    results = []
    for name, ranges in {
        "whole": [(34, 49)],
        "pieces": [(34, 44), (36, 40), (45, 49), (45, 49)],
    }.items():
        warehouse = Warehouse(spark, str(tmp_path / name))
        warehouse.import_rows(schemas.ORDERS, shop.orders)
        reports = [
            chains.backfill_history(warehouse, shop.feed, day(a), day(b), RUN_DATE)
            for a, b in ranges
        ]
        assert {dt for report in reports for dt in report.refused} == {day(34), day(47)}
        assert {dt for report in reports for dt in report.missing} == set(
            map(day, [*range(36, 44), 48])
        )
        results.append(
            [
                collect_rows(warehouse.read(t))
                for t in (*schemas.SILVER_TABLES, schemas.KPI_MONTHLY)
            ]
        )
    for full_rows, chunked_rows in zip(*results):
        assert_rows_equal(chunked_rows, full_rows)


def test_daily_run_overwrites_only_its_date_even_with_no_rows(spark, warehouse):
    dimensions = frame(spark, "silver_sellers", []), frame(spark, "silver_products", [])
    orders = [order(1, 1, "100"), order(2, 2, "1"), order(3, 3, "1")]
    gold_daily.run_range(
        warehouse, frame(spark, "silver_orders", orders), *dimensions, day(1), day(3)
    )
    report = gold_daily.run_day(
        warehouse, frame(spark, "silver_orders", orders), *dimensions, day(2)
    )
    assert (report.anomalies, report.quantity_test.n_low) == (1, 2)

    gold_daily.run_day(
        warehouse, frame(spark, "silver_orders", orders[:1]), *dimensions, day(2)
    )
    assert collect_values(
        warehouse.read(schemas.REVENUE_ANALYSIS), "total_revenue"
    ) == [0, 1, 100]
    assert warehouse.read(schemas.REGRESSION_RESULTS).count() == 6
    for table in (
        schemas.SELLER_ANALYSIS,
        schemas.CATEGORY_ANALYSIS,
        schemas.ANOMALY_RESULTS,
    ):
        assert collect_values(warehouse.read(table), "order_date") == [day(1), day(3)]
    with pytest.raises(NoDataError):
        gold_daily.run_day(
            warehouse, frame(spark, "silver_orders", []), *dimensions, day(2)
        )


def test_correction_recomputes_only_previous_seller_and_later_baselines(spark, stocked):
    def recompute_anomalies():
        return drops.detect_revenue_drops(
            revenue.seller_days(stocked.read(schemas.ORDERS))
        )

    stocked.import_rows(schemas.ANOMALY_RESULTS, recompute_anomalies())
    late_order = make_order_record("late", 3, batch=9, total_amount="99")
    reassigned_order = make_order_record("old2", 2, batch=9, seller_id="t")
    for correction, expected_days in (
        (late_order, [3, 4]),
        (reassigned_order, [2, 4]),
        (reassigned_order, []),
    ):
        before = stocked.folders(schemas.ANOMALY_RESULTS)
        chains.apply_corrections(
            stocked, feed(spark, [correction], **master_lists(["s", "t"])), RUN_DATE
        )
        assert rewritten_days(stocked, schemas.ANOMALY_RESULTS, before) == expected_days
        assert_rows_equal(stocked.read(schemas.ANOMALY_RESULTS), recompute_anomalies())


def test_empty_model_run_clears_only_its_date(spark, warehouse):
    def make_results(*days):
        runs = [(model, day(n)) for model in ("linear", "logistic") for n in days]
        coefficients = [(model, "term", 1.0, 1.0, 1.0, 0.3, dt) for model, dt in runs]
        return gold_customers.ModelResults(
            create_local_dataframe(
                spark, coefficients, schemas.MODEL_COEFFICIENTS.schema
            ),
            create_local_dataframe(
                spark,
                [(model, "metric", None, dt) for model, dt in runs],
                schemas.MODEL_METRICS.schema,
            ),
        )

    make_results(1, 2).store(warehouse, [day(1), day(2)])
    make_results().store(warehouse, [day(2)])
    for table in (schemas.MODEL_COEFFICIENTS, schemas.MODEL_METRICS):
        runs = collect_values(warehouse.read(table), "model_name", "run_date")
        assert runs == [("linear", day(1)), ("logistic", day(1))]


def test_rejected_load_aborts_daily_pipeline_before_gold(shop, stocked):
    with pytest.raises(LoadRejectedError):
        chains.run_daily(stocked, shop.feed, day(47), RUN_DATE)
    assert not Path(stocked.root, "gold").exists()


@pytest.mark.filterwarnings("ignore::stallbook.errors.ModelWarning")
def test_daily_pipeline_rerun_after_failure_matches_uninterrupted_run(
    spark, shop, tmp_path
):
    baseline, interrupted = (
        Warehouse(spark, str(tmp_path / name)) for name in ("smooth", "stopped")
    )
    for warehouse in (baseline, interrupted):
        warehouse.import_rows(schemas.ORDERS, shop.orders)
    for failing_table in (schemas.ORDERS, schemas.MODEL_METRICS):
        with stop_at(failing_table), pytest.raises(InterruptedError):
            chains.run_daily(interrupted, shop.feed, day(45), RUN_DATE)

    for warehouse in (baseline, interrupted):
        chains.run_daily(warehouse, shop.feed, day(45), RUN_DATE)
    for table in (*schemas.SILVER_TABLES, *schemas.CUSTOMER_GOLD_TABLES):
        assert_rows_equal(
            interrupted.read(table).drop("detected_at"),
            baseline.read(table).drop("detected_at"),
        )
    latest_charts = max(Path(interrupted.charts_root).glob(f"run_date={RUN_DATE}/*"))
    assert {name.split("/")[0] for name in data_files(latest_charts)} == {
        *("histograms_linear", "histograms_log", "top_countries", "correlation_matrix"),
        *(
            "spend_residuals",
            "spend_qq",
            "high_value_roc_curve",
            "high_value_confusion",
        ),
    }


def test_dashboard_stores_each_selection_separately(spark, warehouse):
    orders = frame(
        spark, "silver_orders", [order(n, n, customer_id=f"c{n}") for n in (1, 2, 3)]
    )
    products = frame(spark, "silver_products", [])
    anomalies = create_local_dataframe(
        spark,
        [("c1", "spend", 9.0, 1.0), ("c3", "spend", 9.0, 1.0)],
        "customer_id string, anomaly_type string, metric_value double, threshold_value double",
    )
    dashboard.refresh(
        warehouse, orders, products, anomalies, "early", Selection(end=day(1))
    )
    dashboard.refresh(warehouse, orders, products, anomalies, "late")
    dashboard.refresh(
        warehouse, orders, products, anomalies, "late", Selection(start=day(2))
    )
    latest = collect_values(
        warehouse.read(dashboard.LATEST_TRANSACTIONS),
        "selection",
        "position",
        "invoice",
    )
    assert latest == [("early", 1, "1"), ("late", 1, "3"), ("late", 2, "2")]
    stored_anomalies = collect_values(
        warehouse.read(dashboard.ANOMALIES), "selection", "customer_id"
    )
    assert stored_anomalies == [("early", "c1"), ("late", "c3")]

    for invalid_orders in (orders.limit(0), orders.drop("order_date")):
        with pytest.raises(NoDataError):
            dashboard.refresh(warehouse, invalid_orders, products, anomalies)
    with pytest.raises(ValueError, match="name"):
        dashboard.refresh(warehouse, orders, products, anomalies, "../elsewhere")


def test_daily_run_looks_back_months_for_baselines(spark, warehouse):
    sale_days = {
        "rare": [-200, -90, 9],
        "mixed": [*range(-120, -110), 3, 5, 9],
        "busy": range(-40, 10),
        "new": [9],
    }
    order_rows = [
        order(0, n, str(500 - n), seller_id=seller)
        for seller, days in sale_days.items()
        for n in days
    ]
    orders = frame(spark, "silver_orders", order_rows)
    dimensions = frame(spark, "silver_sellers", []), frame(spark, "silver_products", [])
    gold_daily.run_day(warehouse, orders, *dimensions, day(9))
    expected = drops.detect_revenue_drops(revenue.seller_days(orders)).filter(
        f"order_date = '{day(9)}'"
    )
    assert_rows_equal(warehouse.read(schemas.ANOMALY_RESULTS), expected)
    assert collect_values(expected.filter("seller_id = 'rare'"), "expected_value") == [
        645
    ]


def test_analysis_pipeline_reports_each_date_and_resumes_without_restating_results(
    spark, stocked
):
    docs = [
        make_document(
            1,
            2,
            [make_order_record("a", 2, quantity="2", total_amount="30")],
            **master_lists(),
        ),
        make_document(
            2, 3, [make_order_record("x", 3, seller_id="?")], **master_lists()
        ),
        make_document(
            3,
            5,
            [make_order_record("a", 2, seller_id="t", quantity="2", total_amount="50")],
            **master_lists(["t"]),
        ),
    ]
    run_args = stocked, frame(spark, "bronze_documents", docs), day(2), day(5), RUN_DATE
    with stop_at(schemas.SELLER_ANALYSIS, after=1), pytest.raises(InterruptedError):
        chains.analyse_documents(*run_args)
    assert list(chains.analyse_documents(*run_args).values()) == [
        "analysed",
        "refused",
        "missing",
        "analysed",
    ]

    revenues = collect_values(
        stocked.read(schemas.REVENUE_ANALYSIS), "order_date", "total_revenue"
    )
    assert revenues == [(day(2), 30), (day(5), 0)]
    assert collect_values(
        stocked.read(schemas.SELLER_ANALYSIS), "order_date", "seller_name"
    ) == [(day(2), "Stall s")]
    assert collect_values(
        stocked.read(schemas.ANOMALY_RESULTS), "value", "expected_value"
    ) == [(30, 10)]
    slopes = stocked.read(schemas.REGRESSION_RESULTS).filter("variable = 'quantity'")
    assert collect_values(slopes, "analysis_date", "coefficient") == [
        (day(2), 20),
        (day(5), 40),
    ]


def test_dimension_history_matches_across_incremental_repeated_and_full_updates(
    spark, warehouse
):
    names = {
        1: {"a": "A", "b": "B"},
        2: {"a": " A ", "c": "C"},
        3: {"a": ""},
        5: {"a": "a", "b": "B"},
        6: {"a": "A"},
    }
    docs = [
        make_document(
            n, n, sellers=[{"seller_id": k, "name": v} for k, v in names[n].items()]
        )
        for n in names
    ]
    documents_df = frame(
        spark,
        "bronze_documents",
        [*docs, {"doc_id": 9, "dt": day(4), "body": "<html>"}],
    )
    versions = [("a", 1, 5, "A"), ("a", 5, 6, "a"), ("a", 6, None, "A")]
    versions += [("b", 1, 2, "B"), ("b", 5, 6, "B"), ("c", 2, 5, "C")]
    expected = [
        (member_id, day(start), end and day(end), name)
        for member_id, start, end, name in versions
    ]

    def read_history():
        history_df = warehouse.read(member_history.DIMENSION_HISTORY)
        return collect_values(history_df, "member_id", "valid_from", "valid_to", "name")

    for n in (1, 2, 3, 5, 5, 6):
        member_history.update(
            warehouse, documents_df.filter(f"dt <= '{day(n)}'"), day(n)
        )
    assert read_history() == expected
    member_history.update(warehouse, documents_df)
    assert read_history() == expected
