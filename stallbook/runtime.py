"""Runtime helpers for checkpointing to shared storage, bounded collects and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.errors import TooManyGroupsError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of rows this library collects to the driver or explicitly broadcasts.
MAX_SUMMARY_ROWS = 100_000


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="stallbook-")
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and store the result in a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def collect_bounded(summary: DataFrame) -> list[Row]:
    """Collect a small summary, such as one row per date, raising if it exceeds `MAX_SUMMARY_ROWS`."""
    rows = summary.take(MAX_SUMMARY_ROWS + 1)
    if len(rows) > MAX_SUMMARY_ROWS:
        raise TooManyGroupsError(
            f"the summary of {summary.columns} has more than {MAX_SUMMARY_ROWS} rows"
        )
    return rows


def distinct_values(rows: DataFrame, column: str) -> list[Any]:
    """Return the sorted, distinct non-null values of a low-cardinality column, such as a date."""
    return sorted(
        value
        for (value,) in collect_bounded(rows.select(column).distinct())
        if value is not None
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small stages don't leave the cluster idle.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
