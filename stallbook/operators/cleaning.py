"""Clean raw records into Silver rows: type parsing, validation, deduplication and referential integrity checks.

The order of these steps affects the result. An invalid record never displaces a later valid duplicate, but a valid
record that references an unknown seller does. Raw DataFrames have a unique, sortable `seq` that gives the send order.

With `counted`, the result accounts for every raw record, which avoids a second scan to count them. `n_records` is the
number of raw records each row represents, and one extra row per batch, with a null id, counts the invalid records.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.parsing import (
    is_below_zero,
    parse_count,
    parse_date,
    parse_money,
    strip_padding,
)
from stallbook.operators.frames import evaluate_once, first_match
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import (
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Table,
)

BATCH_KEY = ("order_id", "batch_date")
BATCH_COLUMNS = ("batch_date", *ORDERS.names)


def parse_orders(
    raw_df: DataFrame, run_date: date | None, waived: Collection[str] = ()
) -> DataFrame:
    """Parse order records and set `flaw` to the first validation rule each one fails, skipping `waived` rules.

    An order may not be dated after `run_date`. None means the current date, which advances while a stream runs.
    """
    amount = F.col("total_amount")
    parsed_df = evaluate_once(
        raw_df,
        [
            "seq",
            "batch_date",
            "order_id",
            "seller_id",
            "customer_id",
            "product_id",
            "status",
        ],
        {
            "order_date": parse_date(F.col("dt")),
            "quantity": parse_count(F.col("quantity")),
            "total_amount": parse_money(amount),
            "_negative": is_below_zero(amount),
        },
    )
    rules = {
        "missing_field": " OR ".join(
            f"{name} IS NULL" for name in ORDERS.names if name != "status"
        ),
        "missing_status": "status IS NULL",
        "out_of_range": "quantity < 1 OR _negative",
        "future_date": (
            f"order_date > DATE'{run_date}'"
            if run_date
            else "order_date > current_date()"
        ),
    }
    failed_rule = first_match(
        {name: condition for name, condition in rules.items() if name not in waived}
    )
    return parsed_df.select("seq", *BATCH_COLUMNS, failed_rule.alias("flaw"))


def clean_orders(
    raw_df: DataFrame,
    run_date: date | None,
    waived: Collection[str] = (),
    counted: bool = False,
) -> DataFrame:
    """Return the first valid record for each order in each batch."""
    return _first_valid_records(
        parse_orders(raw_df, run_date, waived), BATCH_KEY, BATCH_COLUMNS, counted
    )


def parse_members(raw_df: DataFrame, dimension: Table) -> DataFrame:
    """Parse dimension records and set `flaw` to the first validation rule each one fails."""
    parsers = {
        "string": strip_padding,
        "date": parse_date,
        "decimal(12,2)": parse_money,
    }
    (key,) = dimension.key
    columns = {
        name: parsers[dtype](F.col(name))
        for name, dtype in dimension.types.items()
        if name != key
    }
    rules = {"missing_key": f"{key} IS NULL"}
    if dimension in (SELLERS, PRODUCTS):
        rules["missing_name"] = "name IS NULL OR name = ''"
    if dimension == PRODUCTS:
        columns["_negative"] = is_below_zero(F.col("base_price"))
        rules["negative_price"] = "_negative AND base_price IS NOT NULL"
    return (
        raw_df.withColumns(columns)
        .withColumn("flaw", first_match(rules))
        .drop("_negative")
    )


def clean_members(
    raw_df: DataFrame,
    dimension: Table,
    columns: Sequence[str] | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return the first valid record for each dimension key, per batch if the input has a `batch_date`."""
    batch_key = _batch_key_columns(raw_df)
    parsed_df = parse_members(raw_df, dimension)
    return _first_valid_records(
        parsed_df,
        [*batch_key, *dimension.key],
        [*batch_key, *(columns or dimension.names)],
        counted,
    )


def clean_dimensions(feed: Entities) -> Entities:
    """Return the feed's three cleaned dimension tables."""
    return {
        dimension.name: clean_members(feed[dimension.name], dimension)
        for dimension in DIMENSIONS
    }


def get_reference_dimensions(
    feed: Entities, whole: bool = False, counted: bool = False
) -> Entities:
    """Return cleaned dimensions for foreign key checks. Only their keys are read and shuffled unless `whole` is set."""
    return {
        d.name: clean_members(feed[d.name], d, d.names if whole else d.key, counted)
        for d in DIMENSIONS
    }


def flag_unknown_members(orders: DataFrame, dimensions: Entities) -> DataFrame:
    """Add `unknown`: the first of seller, product and customer missing from its dimension, or null if all match.

    The dimensions can grow large, so Spark is left to pick each join strategy by size and split skewed partitions.
    """
    joined_df = orders
    rules = {}
    for dimension, entity in (
        (SELLERS, "seller"),
        (PRODUCTS, "product"),
        (CUSTOMERS, "customer"),
    ):
        dimension_df = dimensions[dimension.name]
        join_key = [*_batch_key_columns(dimension_df), *dimension.key]
        joined_df = joined_df.join(
            dimension_df.selectExpr(*join_key, f"true AS _has_{entity}"),
            join_key,
            "left",
        )
        rules[f"unknown_{entity}"] = f"_has_{entity} IS NULL"
    return joined_df.select(*orders.columns, first_match(rules).alias("unknown"))


def loadable_orders(feed: Entities, run_date: date) -> DataFrame:
    """Return the cleaned orders whose seller, product and customer all exist in the cleaned dimensions."""
    flagged_df = flag_unknown_members(
        clean_orders(feed["orders"], run_date), get_reference_dimensions(feed)
    )
    return flagged_df.filter("unknown IS NULL").drop("unknown")


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return `columns` from the row with the smallest `seq` per key, plus `aggregates` over all rows with that key.

    Partial aggregation reduces duplicates of a hot key within each task before the shuffle. The key is also taken
    from the selected row, which forces a later join to reshuffle; Spark only splits a skewed join in that case.
    """
    first_row = F.min_by(F.struct(*columns), "seq").alias("_first")
    grouped_df = df.groupBy(*key).agg(
        first_row, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return grouped_df.select("_first.*", *aggregates)


def _first_valid_records(
    parsed_df: DataFrame, key: Sequence[str], columns: Sequence[str], counted: bool
) -> DataFrame:
    if not counted:
        return deduplicate_by_key(parsed_df.filter("flaw IS NULL"), key, columns)
    valid_ids = {
        name: F.expr(f"if(flaw IS NULL, {name}, NULL)")
        for name in key
        if name != "batch_date"
    }
    return deduplicate_by_key(
        parsed_df.withColumns(valid_ids), key, columns, n_records=F.count("*")
    )


def _batch_key_columns(df: DataFrame) -> list[str]:
    return ["batch_date"] if "batch_date" in df.columns else []
