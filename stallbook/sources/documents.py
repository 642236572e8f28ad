"""Bronze documents: JSON objects containing a date and arrays of orders, sellers, products and customers.

A documents DataFrame has the columns `doc_id` (ingestion order), `dt` (partition date) and `body`.
A date may span any number of documents.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import dates_between
from stallbook.functions.parsing import parse_double
from stallbook.operators.frames import join_summary, evaluate_once
from stallbook.runtime import create_local_dataframe, shared_folder
from stallbook.sources import files
from stallbook.sources.pages import read_pages
from stallbook.sources.schemas import RECORD_FIELDS, record_schema

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Spark's parser preserves the text of plain integers but converts other numbers through a double. These patterns match
# the next such number outside a string so that it can be quoted. Matching stops at malformed input.
_NUMBER_PREFIX_PATTERN = (
    r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]*+)(?![.eE0-9]))*+)"""
)
_NUMBER_VALUE_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,}\]])"
)


def parse_documents(
    documents: DataFrame, entities: Collection[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Add a `readable` flag, plus the document's `date` and four entity arrays, which are null if it is unreadable.

    A body is readable if it is a single well-formed JSON object in which each entity is absent, null or an array of
    objects. Leaf values are read as raw strings, so a bad value invalidates only its record, not the document.
    Arrays not in `entities` are validated and can be counted, but their fields are skipped.
    """
    hashed = evaluate_once(documents, documents.columns, {"_seal": F.md5("body")})
    parsed = evaluate_once(hashed, hashed.columns, {"_json": _parse_body(entities)})
    no_null_elements = (
        f"forall(_json.items[1].{entity}, r -> r IS NOT NULL) IS NOT FALSE"
        for entity in RECORD_FIELDS
    )
    is_single_object = (
        "_json.malformed IS NULL AND size(_json.items) = 3 AND get(_json.items, 1) IS NOT NULL"
        " AND get(_json.items, 0).date = _seal AND get(_json.items, 2).date = _seal"
    )
    validated = parsed.selectExpr(
        "*",
        f"if({is_single_object}, {' AND '.join(no_null_elements)}, false) AS readable",
    )
    payload_exprs = (
        f"if(readable, _json.items[1].{field}, NULL) AS {field}"
        for field in ("date", *RECORD_FIELDS)
    )
    return validated.selectExpr(*documents.columns, "readable", *payload_exprs)


@contextmanager
def parsed_once(
    documents: DataFrame, entities: Collection[str] = tuple(RECORD_FIELDS)
) -> Iterator[DataFrame]:
    """Yield parsed documents without `body`, staged as temporary Parquet so each step reads only the array it needs."""
    spark = documents.sparkSession
    parsed = parse_documents(documents, entities).drop("body")
    with files.work_folder(spark, shared_folder(spark)) as staging_dir:
        parsed.write.parquet(f"{staging_dir}/documents")
        yield spark.read.schema(parsed.schema).parquet(f"{staging_dir}/documents")


@contextmanager
def parsed_files(
    spark: SparkSession, root: str, start: date, end: date
) -> Iterator[DataFrame]:
    """Apply `parsed_once` to `<root>/dt=<date>/*.json`, page by page. A file is readable only if all its pages are."""
    partition_dirs = [f"{root}/dt={day}" for day in dates_between(start, end)]
    populated_dirs = [
        path for path in partition_dirs if files.glob_paths(spark, path, "*.json")
    ]
    if not populated_dirs:
        yield parse_documents(
            create_local_dataframe(spark, [], "doc_id bigint, dt date, body string")
        ).drop("body")
        return
    with read_pages(spark, root, populated_dirs) as pages, parsed_once(pages) as parsed:
        file_validity = parsed.groupBy("dt", "file").agg(
            F.bool_and("readable").alias("readable")
        )
        payload_exprs = (
            f"if(readable, {field}, NULL) AS {field}"
            for field in ("date", *RECORD_FIELDS)
        )
        yield join_summary(
            parsed.drop("readable"), file_validity, ["dt", "file"]
        ).selectExpr("doc_id", "dt", "readable", *payload_exprs)


def records(parsed: DataFrame, entity: str) -> DataFrame:
    """Explode an entity array into raw records with `dt` as `batch_date`. `seq` orders by document, then position."""
    exploded = parsed.select(
        "doc_id", "dt", F.posexplode(entity).alias("position", "record")
    )
    return exploded.selectExpr(
        "struct(doc_id, position) AS seq", "dt AS batch_date", "record.*"
    )


def flatten_orders(documents: DataFrame) -> DataFrame:
    """Return all orders in readable documents, with lineage columns. Numbers are parsed but nothing is validated."""
    return records(parse_documents(documents, ["orders"]), "orders").select(
        "seq.doc_id",
        F.col("batch_date").alias("dt"),
        "seq.position",
        "order_id",
        "seller_id",
        "customer_id",
        "product_id",
        *(
            parse_double(F.col(name)).alias(name)
            for name in ("quantity", "unit_price", "total_amount")
        ),
        "status",
        F.col("dt").alias("order_dt"),
    )


def _parse_body(entities: Collection[str]) -> Column:
    entities_ddl = ", ".join(
        f"{entity} array<struct<{record_schema(entity) if entity in entities else '_skipped string'}>>"
        for entity in RECORD_FIELDS
    )
    # The parser ignores trailing content after the first object. Wrapping the body in an array makes it a syntax error.
    # Sentinels on both sides hold the body's hash, which it can't contain, so closing the array early is detected.
    body = F.regexp_replace(
        "body", _NUMBER_PREFIX_PATTERN + _NUMBER_VALUE_PATTERN, '$1"$2"'
    )
    sentinel = F.format_string('{"date":"%s"}', "_seal")
    wrapped_body = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped_body,
        f"items array<struct<date string, {entities_ddl}>>, malformed string",
        _STRICT_JSON,
    )
