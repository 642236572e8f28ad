"""Paged reads of a file match parsing it as one document. All payloads, including malformed ones, are synthetic."""

import json
from functools import partial

import pytest

from stallbook.jobs import silver
from stallbook.sources import pages
from stallbook.sources.documents import parse_documents, parsed_files
from stallbook.sources.schemas import ORDERS, RECORD_FIELDS
from tests.samples import RUN_DATE, day, frame, master_lists, make_order_record
from tests.support import collect_values

dumps = partial(json.dumps, default=str)

EDGE_CASE_STRINGS = (
    "plain",
    "}, {",
    '"}, {"',
    "\\",
    '\\"}]',
    "[{",
    "é}\U0001f600",
    '], "sellers": [',
)
RECORDS = [
    make_order_record(f"{n}{text}", 1) for n in range(4) for text in EDGE_CASE_STRINGS
]
PAGE_CONTENT = {"date": "é}", "orders": RECORDS, **master_lists(EDGE_CASE_STRINGS)}
PAGE_JSON = dumps(PAGE_CONTENT)
VALID_PAGES = [
    PAGE_JSON,
    f" {dumps(PAGE_CONTENT, indent=2, ensure_ascii=False)}\n".replace("\n", "\r\n"),
    dumps(PAGE_CONTENT, separators=(",", ":"), sort_keys=True),
    dumps(
        {
            "note": {"a": {}, "b": RECORDS},
            "orders": [{"x": [{}, {}], **order} for order in RECORDS],
        }
    ),
    dumps({"note": "x" * 500, **PAGE_CONTENT, "other": RECORDS}),
    PAGE_JSON.replace('"orders"', r'"order\u0073"'),
    f'{PAGE_JSON[:-1]}, "orders": {dumps(RECORDS[:9])}, "sellers": null}}',
    "{}",
]
MIDDLE_RECORD_JSON = f", {dumps(RECORDS[16])}"
MALFORMED_PAGES = [
    *(PAGE_JSON[:end] for end in (-1, -2, len(PAGE_JSON) // 2)),
    *(PAGE_JSON + suffix for suffix in ("}", " x", ",", PAGE_JSON)),
    *(
        PAGE_JSON.replace(MIDDLE_RECORD_JSON, fragment + MIDDLE_RECORD_JSON)
        for fragment in (",", ", null", ", 5", '"', ', {"a"}', "}{", "][")
    ),
    PAGE_JSON.replace(MIDDLE_RECORD_JSON, MIDDLE_RECORD_JSON[1:]),
    PAGE_JSON.replace('}], "', '},], "'),
    f"[{dumps(RECORDS)}]",
    "\ufeff" + PAGE_JSON,
    "<html>",
]


def write_file(root, day_number, body, name="data.json"):
    (root / f"dt={day(day_number)}").mkdir(exist_ok=True)
    (root / f"dt={day(day_number)}" / name).write_bytes(body.encode())


def collect_lists_by_date(parsed_df):
    records_by_key = {}
    for page in parsed_df.orderBy("doc_id").collect():
        for entity in RECORD_FIELDS:
            records_by_key.setdefault(
                (page.dt, page.readable, page.date, entity), []
            ).extend(page[entity] or [])
    return records_by_key


@pytest.mark.parametrize("page_bytes", [100, 700])
def test_paged_read_matches_whole_document_parse_for_any_layout(
    spark, tmp_path, configure, monkeypatch, page_bytes
):
    monkeypatch.setattr(pages, "PAGE_BYTES", page_bytes)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    bodies = dict(enumerate([*VALID_PAGES, *MALFORMED_PAGES]))
    for day_number, body in bodies.items():
        write_file(tmp_path, day_number, body)
    documents_df = frame(
        spark,
        "bronze_documents",
        [{"doc_id": n, "dt": day(n), "body": bodies[n]} for n in bodies],
    )
    with parsed_files(spark, str(tmp_path), day(0), day(len(bodies))) as parsed_df:
        assert collect_lists_by_date(parsed_df) == collect_lists_by_date(
            parse_documents(documents_df)
        )
        assert set(collect_values(parsed_df.filter("readable"), "dt")) == {
            day(n) for n in range(len(VALID_PAGES))
        }
        assert parsed_df.filter("readable").count() > 5 * len(VALID_PAGES)


def test_large_file_is_split_into_bounded_pages(spark, tmp_path):
    write_file(
        tmp_path,
        1,
        dumps({"orders": [make_order_record(str(n), 1) for n in range(10_000)]}),
    )
    with pages.read_pages(
        spark, str(tmp_path), [f"{tmp_path}/dt={day(1)}"]
    ) as pages_df:
        bodies = [body for _, body in collect_values(pages_df, "doc_id", "body")]
    assert max(map(len, bodies)) < 2 * pages.PAGE_BYTES
    assert [
        int(order["order_id"])
        for body in bodies
        for order in json.loads(body)["orders"]
    ] == list(range(10_000))


def test_files_load_in_name_order_and_malformed_files_are_skipped(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(pages, "PAGE_BYTES", 200)
    first, second = (
        dumps({"orders": [make_order_record("a", 1, total_amount=n)], **master_lists()})
        for n in "12"
    )
    malformed = dumps({"orders": [*RECORDS, None], **master_lists()})
    for day_number, body, name in (
        (1, malformed, "a"),
        (1, first, "b"),
        (1, second, "c"),
        (2, malformed, "data"),
    ):
        write_file(tmp_path, day_number, body, f"{name}.json")
    (tmp_path / f"dt={day(3)}").mkdir()
    report = silver.load_files(warehouse, str(tmp_path), day(1), day(4), RUN_DATE)
    assert (report.loaded, report.refused, report.missing) == (
        [day(1)],
        [day(2)],
        [day(3), day(4)],
    )
    for missing_date in report.missing:
        assert silver.load_files(
            warehouse, str(tmp_path), missing_date, missing_date, RUN_DATE
        ).missing == [missing_date]
    assert collect_values(warehouse.read(ORDERS), "order_id", "total_amount") == [
        ("a", 1)
    ]
