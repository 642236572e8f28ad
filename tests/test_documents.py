"""Tests that the Bronze parser preserves numeric literals and rejects malformed JSON. All payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from stallbook.jobs import silver
from stallbook.sources.documents import flatten_orders, parse_documents
from stallbook.sources.inputs import InputFolder
from stallbook.sources.schemas import DIMENSIONS, ORDERS
from stallbook.streaming import orders
from stallbook.streaming.sinks import await_all
from tests.samples import RUN_DATE, day, frame, master_lists, write_table
from tests.support import collect_values


def order_text(order_id, quantity="1", amount="10"):
    fixed_fields = (
        '"seller_id": "s", "customer_id": "c", "product_id": "p", "status": "completed"'
    )
    numeric_fields = f'"quantity": {quantity},\n"total_amount": {amount} '
    return f'{{"order_id": {order_id}, {fixed_fields}, "dt": "{day(1)}", {numeric_fields}}}'


def make_body(*records):
    return f'{{"orders": [{", ".join(records)}]}}'


VALID_BODY = make_body(
    *map(
        order_text,
        (
            "12345678.0",
            "1e2",
            "1.50",
            "1.5",
            "-0",
            "7",
            "true",
            r'"a\\"',
            r'"b\": 1.50, "',
        ),
    ),
    order_text('"cents"', amount="2.67499999999999999"),
    order_text('"too few"', quantity="0.99999999999999999"),
)
EXPECTED_ORDERS = [
    (order_id, 10)
    for order_id in (
        "-0",
        "1.5",
        "1.50",
        "12345678.0",
        "1e2",
        "7",
        "a\\",
        'b": 1.50, ',
        "true",
    )
]
INJECTED_BODY = make_body(order_text('"intruder"'))
MALFORMED_BODIES = [
    *(
        INJECTED_BODY + suffix
        for suffix in (
            ",null]} <html>",
            ',null],"x":[1',
            ",{}]} <html>",
            f'],"items":[{{}},{INJECTED_BODY}',
        )
    ),
    *(
        make_body(order_text(number))
        for number in ("01.5", "1.", ".5", "+1.5", "1.5.5", "1e", "--1.5")
    ),
    '{1.5: "key", "orders": []}',
    '{"orders": [1.5]}',
    '{"orders": 1.5}',
]
BODIES = [VALID_BODY, json.dumps(master_lists()), *MALFORMED_BODIES]
PAGES = [{"doc_id": n, "dt": day(1), "body": body} for n, body in enumerate(BODIES)]


def test_body_is_readable_only_if_it_is_a_single_well_formed_object(spark):
    assert collect_values(
        parse_documents(frame(spark, "bronze_documents", PAGES)).filter("readable"),
        "doc_id",
    ) == [0, 1]


@pytest.mark.parametrize("streamed", [False, True])
def test_load_uses_original_text_of_numeric_literals(
    spark, warehouse, tmp_path, streamed
):
    write_table(tmp_path / "bronze_documents.parquet", "bronze_documents", PAGES)
    source = InputFolder(spark, str(tmp_path))
    if streamed:
        dimensions = {
            table.name: frame(spark, f"silver_{table.name}", []) for table in DIMENSIONS
        }
        await_all(
            orders.start_document_orders(
                warehouse, source.stream("bronze_documents"), dimensions, RUN_DATE
            )
        )
    else:
        silver.load_day(warehouse, source.read("bronze_documents"), day(1), RUN_DATE)
    orders_df = warehouse.read(orders.DOCUMENT_ORDERS if streamed else ORDERS)
    assert collect_values(orders_df, "order_id", "total_amount") == sorted(
        [*EXPECTED_ORDERS, ("cents", Decimal("2.67"))]
    )


def test_numeric_literals_are_matched_after_any_key_format_but_not_inside_strings(
    spark,
):
    records = [
        '{"order_id" \n:\t1.50\r\n}',
        r'{"order_i\u0064":-0.10}',
        r'{"order_id":": 1.50, "}',
        r'{"order_id":"{\"a\": 1.50}"}',
        r'{"x\\":2.50,"y":[1.50,{"z":": 2.0}"}],"order_id":1E+2}',
        r'{"order_id":123456789012345678901234567890}',
    ]
    expected_ids = [
        json.loads(record, parse_float=str, parse_int=str)["order_id"]
        for record in records
    ]
    flattened = flatten_orders(
        frame(
            spark,
            "bronze_documents",
            [{"doc_id": 1, "dt": day(1), "body": make_body(*records)}],
        )
    )
    assert collect_values(flattened, "position", "order_id") == list(
        enumerate(expected_ids)
    )


def test_parses_very_large_document(spark):
    body = make_body(
        order_text('"' + r"\n" * 200_000 + '"'),
        *(order_text(n) for n in range(20_000)),
        order_text("1.0"),
    )
    flattened = flatten_orders(
        frame(spark, "bronze_documents", [{"doc_id": 1, "dt": day(1), "body": body}])
    )
    assert collect_values(flattened.filter("position = 20001"), "order_id") == ["1.0"]
