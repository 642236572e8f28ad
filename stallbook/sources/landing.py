"""The Bronze landing zone: raw records stored as JSON Lines, partitioned as `dt=<date>/entity=<entity>`.

Each line is `{"seq": ..., "record": {...}}`. Nothing is cast, trimmed or filtered, and null fields are omitted.
Unlike a single document per date, JSON Lines can be read and written by any number of tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.frames import union_all
from stallbook.runtime import create_local_dataframe
from stallbook.sources import files
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import RECORD_FIELDS, record_schema

_ALL_FIELDS = list(
    dict.fromkeys(field for fields in RECORD_FIELDS.values() for field in fields)
)


def write_records(feed: Entities, root: str) -> None:
    """Write records partitioned by `batch_date` and entity, in one commit using dynamic partition overwrite."""
    df = union_all(
        [_to_landing_rows(entity, raw_df) for entity, raw_df in feed.items()]
    ).hint("rebalance", "dt", "entity")
    writer = df.write.partitionBy("dt", "entity").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").json(root, encoding="UTF-8", ignoreNullFields=True)


def write_empty_partition(
    spark: SparkSession, root: str, entity: str, day: date
) -> None:
    """Write an empty partition for the entity and date, overwriting any existing data."""
    create_local_dataframe(spark, [], "seq bigint").write.mode("overwrite").json(
        _folder(root, entity, day)
    )


def landed_dates(spark: SparkSession, root: str, dates: Iterable[date]) -> list[date]:
    """Filter `dates` to those that have a partition directory."""
    partition_names = set(files.list_names(spark, root))
    return [day for day in dates if f"dt={day}" in partition_names]


def read_master_list(
    spark: SparkSession, root: str, entity: str, day: date
) -> DataFrame:
    """Read the first master list snapshot on or after `day`. A date range stores its snapshot under its end date."""
    partition_values = (
        name.removeprefix("dt=")
        for name in files.list_names(spark, root)
        if name.startswith("dt=")
    )
    candidate_dates = (
        dt for dt in map(date.fromisoformat, partition_values) if dt >= day
    )
    snapshot_dates = (
        dt for dt in candidate_dates if files.exists(spark, _folder(root, entity, dt))
    )
    return read_records(spark, root, entity, islice(snapshot_dates, 1)).drop(
        "batch_date"
    )


def read_records(
    spark: SparkSession, root: str, entity: str, dates: Iterable[date]
) -> DataFrame:
    """Read the records for `dates`, with `seq` and `batch_date`. Fails on a missing partition or malformed line."""
    schema = f"seq bigint, record struct<{record_schema(entity)}>, dt date"
    partition_dirs = [_folder(root, entity, day) for day in dates]
    if partition_dirs:
        df = (
            spark.read.schema(schema)
            .option("basePath", root)
            .json(partition_dirs, mode="FAILFAST")
        )
    else:
        df = create_local_dataframe(spark, [], schema)
    return df.selectExpr("seq", "dt AS batch_date", "record.*")


def _to_landing_rows(entity: str, raw_df: DataFrame) -> DataFrame:
    field_exprs = (
        field if field in RECORD_FIELDS[entity] else f"string(NULL) AS {field}"
        for field in _ALL_FIELDS
    )
    return raw_df.selectExpr(
        "seq",
        f"struct({', '.join(field_exprs)}) AS record",
        "batch_date AS dt",
        f"'{entity}' AS entity",
    )


def _folder(root: str, entity: str, day: date) -> str:
    return f"{root}/dt={day}/entity={entity}"
