"""Create a warehouse, import existing Silver data, and describe its tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.frames import union_all
from stallbook.runtime import run_concurrently, create_local_dataframe
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import CORE_TABLES, SILVER_TABLES, Table
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse) -> list[Table]:
    """Create the four Silver and ten Gold tables if they do not exist. Existing data is preserved."""
    created = warehouse.prepare(*CORE_TABLES)
    log.info("created %d table(s) in %s", len(created), warehouse.root)
    return created


def import_silver(warehouse: Warehouse, silver: Entities) -> None:
    """Overwrite Silver tables with the given DataFrames after validating their keys and constraints."""
    tables = [table for table in SILVER_TABLES if table.name in silver]
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.import_rows, table, silver[table.name])
            for table in tables
        ),
    )


def register_views(warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES) -> None:
    """Register each existing table's current snapshot as a temporary view, such as `gold_kpi_monthly`."""
    for table in tables:
        if warehouse.exists(table):
            warehouse.read(table).createOrReplaceTempView(f"{table.layer}_{table.name}")


def describe_tables(
    warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return one row per table with its schema, key columns, partition column and row count."""
    table_metadata = create_local_dataframe(
        warehouse.spark,
        [
            (
                table.layer,
                table.name,
                table.schema,
                ", ".join(table.key),
                table.partition_by,
            )
            for table in tables
        ],
        "layer string, table_name string, columns string, key_columns string, partition_column string",
    )
    tagged_dfs = [
        warehouse.read(t).selectExpr(
            f"'{t.layer}' AS layer", f"'{t.name}' AS table_name"
        )
        for t in tables
    ]
    row_counts = (
        union_all(tagged_dfs)
        .groupBy("layer", "table_name")
        .agg(F.count("*").alias("n_rows"))
    )
    return table_metadata.join(row_counts, ["layer", "table_name"], "left").fillna(0)
