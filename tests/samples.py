"""Builders for small test inputs. All shops, people, addresses and malformed documents are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.runtime import create_local_dataframe
from stallbook.sources.inputs import INPUT_SCHEMAS
from stallbook.sources.schemas import RECORD_FIELDS

RUN_DATE = date(2026, 8, 5)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def day(number):
    """Return the given day of April 2026. Values outside 1-30 roll over into earlier or later months."""
    return date(2026, 3, 31) + timedelta(number)


def order(order_id, on=1, amount="10", **other):
    """Build a Silver order row."""
    return {
        "order_id": str(order_id),
        "seller_id": "s",
        "customer_id": "c",
        "product_id": "p",
        "order_date": day(on),
        "quantity": 1,
        "total_amount": Decimal(amount),
        "status": "completed",
        **other,
    }


def make_order_record(order_id, on=1, batch=None, **other):
    """Build a raw order record. The batch date is the order date unless `batch` is given."""
    return {
        "batch_date": day(on if batch is None else batch),
        "order_id": order_id,
        "seller_id": "s",
        "customer_id": "c",
        "product_id": "p",
        "quantity": "1",
        "total_amount": "10",
        "status": "completed",
        "dt": str(day(on)),
        **other,
    }


def master_lists(seller_ids=("s",)):
    """Build dimension records for the default foreign keys in `make_order_record`."""
    return {
        "sellers": [
            {"seller_id": seller, "name": f"Stall {seller}", "country": "NL"}
            for seller in seller_ids
        ],
        "products": [{"product_id": "p", "name": "Pot", "category": "Garden"}],
        "customers": [{"customer_id": "c", "signup_date": "2026-01-01"}],
    }


def make_document(doc_id, on, orders=(), **dimensions):
    """Build a Bronze document from the given order and dimension records."""
    records = [
        {name: value for name, value in row.items() if name != "batch_date"}
        for row in orders
    ]
    return {
        "doc_id": doc_id,
        "dt": day(on),
        "body": json.dumps({"date": str(day(on)), "orders": records, **dimensions}),
    }


def frame(spark, table, rows):
    """Create a DataFrame with an input table's schema. `seq` defaults to the row index, other columns to null."""
    return create_local_dataframe(
        spark,
        [tuple(row.values()) for row in _fill_missing_columns(table, rows)],
        INPUT_SCHEMAS[table],
    )


def feed(spark, orders, **dimensions):
    entities = {"orders": orders, **master_lists(), **dimensions}
    return {
        entity: frame(spark, f"raw_{entity}", rows) for entity, rows in entities.items()
    }


def write_table(path, table, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in _columns(table)]
    )
    pq.write_table(
        pa.Table.from_pylist(_fill_missing_columns(table, rows), schema), path
    )


def write_edge_case_shop(folder, seed=7):
    """Write all input tables for a small shop with ties, gaps, nulls, skewed keys and edge-case strings."""
    shop = _EdgeCaseShop(random.Random(seed))
    for table in INPUT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, getattr(shop, table)())
    return folder


def _columns(table):
    return [column.split() for column in INPUT_SCHEMAS[table].split(", ")]


def _fill_missing_columns(table, rows):
    numbered_rows = ({"seq": seq, **row} for seq, row in enumerate(rows))
    return [
        {name: row.get(name) for name, _ in _columns(table)} for row in numbered_rows
    ]


class _EdgeCaseShop:
    # The last two seller IDs sort in opposite orders by code point and by UTF-16 code unit.
    SELLERS = [
        "S00000001",
        "",
        "S2",
        "s2",
        " S2",
        "S3",
        "S4",
        "S5",
        "\uff21",
        "\U0001f600",
    ]
    PRODUCTS = ["P0", "", *(f"P{n}" for n in range(1, 14))]
    CUSTOMERS = ["C0", "", "é", *(f"C{n}" for n in range(1, 220))]
    COUNTRIES = ["NL", "IT", "", "nl", None, "IT", "NL", "IT", "nl", ""]
    CATEGORIES = ["Garden", "garden", "", "Autres", None]
    STATUSES = ["completed"] * 14 + [
        "pending",
        "Completed",
        "completed ",
        "",
        "\u00a0ANNULÉE\t",
        "refunded",
    ]
    AMOUNTS = [
        "0",
        "0.01",
        "0.10",
        "0.35",
        "7",
        "10",
        "10",
        "10",
        "14.29",
        "-3.33",
        "250",
    ]
    DAYS = [24, 25, 26, 27, 29, 30, 31, 32, 33, 34, 35, 44, 45]
    BAD_NUMBERS = [
        None,
        "",
        "two",
        "-1",
        "0",
        "3.7",
        " 2 ",
        "NaN",
        "1,5",
        "1.2e1",
        "2.675",
        "-0.001",
        "4e13",
    ]
    BAD_DATES = [
        None,
        "",
        "2026-02-30",
        "05/05/2026",
        "2062-07-01",
        "2026-05-04T21:40:00",
        " 2026-05-04",
    ]
    NAMES = ["Ada's", "Ada's", " padded\t", "\u00a0", "two\nlines", "", " \r\n", None]

    def __init__(self, rng):
        self.rng = rng

    def pick(self, values):
        """Sample with skew: return the first value with probability 1/3, otherwise choose uniformly."""
        return values[0] if self.rng.random() < 1 / 3 else self.rng.choice(values)

    def rarely(self, edge_cases, default):
        return self.rng.choice(edge_cases) if self.rng.random() < 0.07 else default

    def amount(self):
        return self.rng.choice(
            [self.rng.choice(self.AMOUNTS), f"{self.rng.lognormvariate(3, 1):.2f}"]
        )

    def members(self):
        return {
            "seller_id": self.pick(self.SELLERS),
            "customer_id": self.pick(self.CUSTOMERS[:-8]),
            "product_id": self.pick(self.PRODUCTS),
            "status": self.rng.choice(self.STATUSES),
        }

    def silver_orders(self):
        return [
            order(
                f"O{n}",
                self.rng.choice(self.DAYS),
                self.amount(),
                quantity=self.pick([1, 2, 3, 9]),
            )
            | self.members()
            for n in range(1500)
        ]

    def silver_sellers(self):
        seller_countries = zip(self.SELLERS, self.COUNTRIES)
        return [
            {"seller_id": seller, "name": "Ada's", "country": c}
            for seller, c in seller_countries
            if seller != "S5"
        ]

    def silver_products(self):
        return [
            {
                "product_id": product,
                "name": "Ada's",
                "category": self.CATEGORIES[n % 5],
                "base_price": Decimal(7),
            }
            for n, product in enumerate(self.PRODUCTS[:-1])
        ]

    def silver_customers(self):
        return [
            {
                "customer_id": customer,
                "signup_date": self.rarely(
                    [None, day(90)], day(-self.rng.randrange(58))
                ),
            }
            for customer in self.CUSTOMERS
            if customer != "C7"
        ]

    def order_record(self, batch):
        fields = {
            name: self.rarely([None, value, value], value)
            for name, value in self.members().items()
        }
        return make_order_record(
            self.rarely([None, "", "O1"], f"O{self.rng.randrange(1400, 1700)}"),
            batch=batch,
            quantity=self.rarely(self.BAD_NUMBERS, "2"),
            total_amount=self.rarely(self.BAD_NUMBERS, self.amount()),
            dt=self.rarely(
                self.BAD_DATES,
                str(day(batch + self.rng.choice([0, 0, 0, 0, -1, -11, 1]))),
            ),
            **fields,
        )

    def raw_orders(self):
        records = [
            self.order_record(self.rng.choice([35, 44, 45, 46, 49])) for _ in range(500)
        ]
        return [
            *records,
            make_order_record("unreadable", on=47, dt="soon"),
            make_order_record("unknown", on=34, product_id="gone"),
        ]

    def listed(self, key_column, ids, **choices):
        keys = [*ids, *self.rng.sample(ids, len(ids)), None]
        return [
            {
                key_column: key,
                **{name: self.pick(values) for name, values in choices.items()},
            }
            for key in keys
        ]

    def raw_sellers(self):
        dates = ["2025-01-01", *self.BAD_DATES]
        return self.listed(
            "seller_id",
            self.SELLERS[:-1],
            name=self.NAMES,
            country=self.COUNTRIES,
            joined_date=dates,
        )

    def raw_products(self):
        prices = ["7", *self.BAD_NUMBERS]
        return self.listed(
            "product_id",
            self.PRODUCTS,
            name=self.NAMES,
            category=self.CATEGORIES,
            base_price=prices,
        )

    def raw_customers(self):
        dates = [*(str(day(-n)) for n in range(40)), *self.BAD_DATES]
        emails = [None, " a@example.test ", ""]
        return self.listed(
            "customer_id",
            self.CUSTOMERS[:-20],
            email=emails,
            city=self.NAMES,
            signup_date=dates,
        )

    def bronze_documents(self):
        docs = []
        for on in (44, 45, 47):
            dimensions = {
                entity: getattr(self, f"raw_{entity}")()
                for entity in list(RECORD_FIELDS)[1:]
            }
            docs += [
                make_document(0, on, [self.order_record(on) for _ in range(40)])
                for _ in range(3)
            ]
            docs += [
                make_document(0, on, **dimensions),
                docs[-1],
                make_document(0, on, [make_order_record(5, on, total_amount=2.675)]),
            ]
        docs.append(make_document(0, 48, [make_order_record("without lists", 48)]))
        malformed_bodies = [
            None,
            "",
            "<html>",
            '{"orders": "later"}',
            '{"orders": [null]}',
            "{} tail",
            "[{}]",
            '{"busy": 1}',
        ]
        docs += [
            {"dt": day(44 + n % 2), "body": body}
            for n, body in enumerate([*malformed_bodies, docs[0]["body"][:-9]])
        ]
        return [
            {**doc, "doc_id": 3 * n}
            for n, doc in enumerate(self.rng.sample(docs, len(docs)))
        ]

    def invoice_lines(self):
        lines = []
        for _ in range(600):
            quantity = self.rarely([-1, -4], self.rng.randint(1, 4))
            price = abs(Decimal(self.amount()))
            lines.append(
                {
                    "invoice": f"I{self.pick(range(150))}",
                    "stock_code": self.pick(self.PRODUCTS),
                    "quantity": quantity,
                    "invoice_date": datetime(2026, 3, 31, 23, 59)
                    + timedelta(minutes=self.pick(range(0, 99_999, 7))),
                    "price": price,
                    "customer_id": self.pick(self.CUSTOMERS[:40]),
                    "country": self.rng.choice(self.COUNTRIES),
                    "transaction_amount": quantity * price,
                }
            )
        return lines + lines[:9]
