"""Tests for the cleaning rules and their precedence. The records and malformed documents are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from stallbook.operators import cleaning, quality
from stallbook.sources import documents
from stallbook.sources.schemas import PRODUCTS, SELLERS
from tests.samples import RUN_DATE, day, make_document, feed, frame, make_order_record
from tests.support import collect_values


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (make_order_record("a", quantity="0", status=None, dt="soon"), "missing_field"),
        (make_order_record("a", quantity="0", status=None), "missing_status"),
        (
            make_order_record("a", total_amount="-0.001", dt="2062-01-01"),
            "out_of_range",
        ),
        (make_order_record("a", dt="2026-08-06"), "future_date"),
        (make_order_record("a", dt="2026-08-05", total_amount="0"), None),
        (make_order_record("a"), "duplicate"),
        (make_order_record("a", batch=2), None),
        (make_order_record(""), None),
        (make_order_record("b", seller_id="S", product_id="gone"), "unknown_seller"),
        (make_order_record("b"), "duplicate"),
        (
            make_order_record("c", product_id=" p", customer_id="gone"),
            "unknown_product",
        ),
        (make_order_record("d", customer_id=""), "unknown_customer"),
    ]
    raw_feed = feed(spark, [row for row, _ in cases])
    expected_rejections = [
        (seq, reason) for seq, (_, reason) in enumerate(cases) if reason
    ]
    assert (
        collect_values(quality.rejected_orders(raw_feed, RUN_DATE), "seq", "reason")
        == expected_rejections
    )
    accepted = collect_values(
        cleaning.loadable_orders(raw_feed, RUN_DATE),
        "order_id",
        "batch_date",
        "total_amount",
    )
    assert accepted == [("", day(1), 10), ("a", day(1), 0), ("a", day(2), 10)]


def test_future_date_cutoff_defaults_to_today(spark):
    records = [
        make_order_record(str(days), dt=str(date.today() + timedelta(days)))
        for days in (-2, 2)
    ]
    assert collect_values(
        cleaning.clean_orders(frame(spark, "raw_orders", records), None), "order_id"
    ) == ["-2"]


def test_blank_names_are_filtered_before_deduplication(spark):
    records = [
        {"seller_id": "s", "name": name} for name in ("\t ", " First\n", "Second")
    ] + [{"name": "No id"}]
    assert collect_values(
        cleaning.clean_members(frame(spark, "raw_sellers", records), SELLERS), "name"
    ) == ["First"]


def test_price_check_drops_only_products_with_negative_parsed_price(spark):
    prices = [None, "0", "ask", "12.345", "-1e13", "-0.001", "-1"]
    records = [
        {"product_id": str(price), "name": "Pot", "base_price": price}
        for price in prices
    ]
    products_df = cleaning.clean_members(
        frame(spark, "raw_products", records), PRODUCTS
    )
    prices_by_id = dict(collect_values(products_df, "product_id", "base_price"))
    assert prices_by_id == {
        "None": None,
        "0": 0,
        "ask": None,
        "12.345": Decimal("12.35"),
        "-1e13": None,
    }


def test_batch_validation_reports_verdict_for_each_check(spark):
    batches = {
        "ok": [make_order_record("a", on=1)],
        "no_data": [],
        "no_valid_orders": [make_order_record("a", on=3, quantity="none")],
        "future_dates": [
            make_order_record("a", batch=4, dt="2062-01-01", seller_id="gone")
        ],
        "no_known_references": [make_order_record("a", on=5, seller_id="gone")],
        "null_status": [
            make_order_record("a", on=6, status=None),
            make_order_record("a", on=6),
        ],
    }
    raw_feed = feed(spark, [row for batch in batches.values() for row in batch])
    verdicts_df = quality.validate_batches(
        raw_feed["orders"], cleaning.clean_dimensions(raw_feed), RUN_DATE
    )
    assert [
        verdict for _, verdict in collect_values(verdicts_df, "batch_date", "verdict")
    ] == list(batches)


def test_readable_document_requires_single_json_object_with_arrays_of_objects(spark):
    readable = [
        "{}",
        ' {"orders": null}\n',
        '{"Orders": 3, "date": 7}',
        '{"sellers": [{"name": {"a": []}}]}',
    ]
    unreadable = [
        *(
            None,
            "",
            "null",
            "3",
            "[{}]",
            "{}{}",
            "{},{}",
            "{} tail",
            "{}]",
            '{"orders": [{}]',
            "{'x': []}",
        ),
        *(
            '{"orders": ""}',
            '{"orders": {}}',
            '{"products": [1]}',
            '{"customers": [{}, null]}',
        ),
        *(
            '{"sellers": [[]]}',
            '{"x": NaN}',
            '{"x": 01}',
            '{"x": [1,]}',
            '{"x": "line\nbreak"}',
        ),
    ]
    bronze_df = frame(
        spark, "bronze_documents", [{"body": body} for body in readable + unreadable]
    )
    expected = dict.fromkeys(readable, True) | dict.fromkeys(unreadable, False)
    assert (
        dict(collect_values(documents.parse_documents(bronze_df), "body", "readable"))
        == expected
    )
    assert (
        dict(
            collect_values(
                documents.parse_documents(bronze_df, entities=()), "body", "readable"
            )
        )
        == expected
    )


def test_flatten_preserves_all_elements_and_reads_json_values_as_strings(spark):
    orders = [
        {"order_id": 17, "status": True, "quantity": " 2.5 "},
        {"extra": 1},
        {"order_id": 'é"'},
    ]
    flattened_df = documents.flatten_orders(
        frame(spark, "bronze_documents", [make_document(1, 1, orders)])
    )
    assert collect_values(
        flattened_df, "position", "order_id", "status", "quantity"
    ) == [
        (0, "17", "true", 2.5),
        (1, None, None, None),
        (2, 'é"', None, None),
    ]
