"""Sinks and helpers for streaming updates into warehouse tables.

Each job aggregates in Spark's state store without a watermark, so late data is never dropped. Aggregations run
in update mode and emit the full new value of every changed key. Writing those values is idempotent, so a
micro-batch that is replayed after a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.runtime import distinct_values, materialize
from stallbook.sources.schemas import Table
from stallbook.sources.warehouse import Warehouse

# Number of salt values used to spread a hot key's duplicates across tasks.
_SALT_BUCKETS = 256


def start_sink(
    updates: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its ID, resuming from the checkpoint `name`.

    With a trigger `interval` such as '5 minutes', the query runs until it is stopped. Otherwise it processes all
    available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch's session has adaptive query execution (AQE) disabled. Union it onto an empty DataFrame from
        # the caller's session to restore runtime size checks and skew handling for the joins in `write_batch`.
        write_batch(
            warehouse.spark.range(0)
            .drop("id")
            .unionByName(materialize(batch), allowMissingColumns=True),
            batch_id,
        )

    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()


def upsert(warehouse: Warehouse, table: Table, rows: DataFrame, _batch_id: int) -> None:
    """Upsert rows by key. Assumes that a row never moves to another partition."""
    warehouse.merge(table, rows, distinct_values(rows, table.partition_by))


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, when it first arrives. Counting the output gives an exact distinct count.

    Streaming deduplication shuffles every row, so a salted first stage spreads a hot key's duplicates across tasks.
    """
    salted = stream.select(
        *key_columns, (F.spark_partition_id() % _SALT_BUCKETS).alias("_lane")
    )
    return salted.dropDuplicates().drop("_lane").dropDuplicates()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
