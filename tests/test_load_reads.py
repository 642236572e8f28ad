"""The silver load reads each landed record once and counts all of them in its report. All records are synthetic."""

from stallbook.jobs import bronze, silver
from stallbook.sources.schemas import CUSTOMERS, ORDERS, SELLERS
from tests.samples import RUN_DATE, day, feed, master_lists, make_order_record
from tests.support import collect_values, measure_io


def test_landed_records_are_read_once(spark, warehouse):
    orders = [make_order_record(str(n), 1 + n % 2) for n in range(1000)]
    bronze.land_range(
        feed(spark, orders, **master_lists(["s"] * 1000)),
        warehouse.bronze_root,
        day(1),
        day(2),
    )
    io_metrics = measure_io(
        spark,
        lambda: silver.load_landed(
            warehouse, warehouse.bronze_root, day(1), day(2), RUN_DATE
        ),
    )
    assert io_metrics["read"] // 1000 == 2


def test_invalid_and_duplicate_records_are_counted_but_not_stored(spark, warehouse):
    initial_orders = [
        make_order_record("a", quantity="x"),
        make_order_record("a"),
        make_order_record("a", total_amount="7"),
        make_order_record(""),
        make_order_record(None),
    ]
    orders = [
        *initial_orders,
        make_order_record("b", seller_id="nameless"),
        make_order_record("c", seller_id=None),
        make_order_record(None, 2),
        make_order_record("a", 3),
    ]
    sellers = [
        {"seller_id": "nameless"},
        {"name": "No id"},
        *({"seller_id": "s", "name": name} for name in " AB"),
    ]
    bronze.land_range(
        feed(spark, orders, sellers=sellers), warehouse.bronze_root, day(1), day(4)
    )
    report = silver.load_landed(
        warehouse, warehouse.bronze_root, day(1), day(4), RUN_DATE
    )

    assert (report.loaded, report.refused, report.missing) == (
        [day(1), day(3)],
        [day(2)],
        [day(4)],
    )
    assert {row[:2]: row[2:] for row in report.batches} == {
        (day(1), "orders"): (7, 3, 2, 20),
        (day(2), "orders"): (1, 0, 0, 0),
        (day(3), "orders"): (1, 1, 1, 10),
        (None, "sellers"): (5, 1, 1, 0),
        (None, "products"): (1, 1, 1, 0),
        (None, "customers"): (1, 1, 1, 0),
    }
    assert collect_values(warehouse.read(ORDERS), "order_id", "order_date") == [
        ("", day(1)),
        ("a", day(3)),
    ]
    assert collect_values(warehouse.read(SELLERS), "seller_id", "name") == [("s", "A")]
    assert collect_values(warehouse.read(CUSTOMERS), "customer_id", "email") == [
        ("c", None)
    ]
