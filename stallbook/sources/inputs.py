"""Input tables: a directory containing one Parquet file or dataset per table, named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.files import escape_glob
from stallbook.sources.schemas import DIMENSIONS, SILVER_TABLES, record_schema

# DataFrames keyed by entity: 'orders', 'sellers', 'products' and 'customers', or only the three master lists.
Entities = dict[str, DataFrame]

INPUT_SCHEMAS = {
    "raw_orders": f"seq bigint, batch_date date, {record_schema('orders')}",
    **{
        f"raw_{table.name}": f"seq bigint, {record_schema(table.name)}"
        for table in DIMENSIONS
    },
    **{f"silver_{table.name}": table.schema for table in SILVER_TABLES},
    "bronze_documents": "doc_id bigint, dt date, body string",
    "invoice_lines": (
        "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
        "price decimal(12,2), customer_id string, country string, transaction_amount decimal(14,2)"
    ),
}


@dataclass(frozen=True)
class InputFolder:
    """Reads tables from a directory using their declared schemas. Only the requested tables need to exist."""

    spark: SparkSession
    root: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self.root}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up newly added files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a directory or a glob, and only a glob also matches a single file.
        return reader.parquet(f"{escape_glob(self.root)}/{{{table}.parquet}}")

    @cached_property
    def feed(self) -> Entities:
        """The raw source records, keyed by entity."""
        return {"orders": self.read("raw_orders"), **self.master_lists}

    @cached_property
    def master_lists(self) -> Entities:
        """The raw seller, product and customer master data."""
        return {table.name: self.read(f"raw_{table.name}") for table in DIMENSIONS}

    @cached_property
    def dimensions(self) -> Entities:
        """The Silver seller, product and customer dimension tables."""
        return {table.name: self.read(f"silver_{table.name}") for table in DIMENSIONS}

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("silver_orders")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.read("silver_sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("silver_products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("silver_customers")
