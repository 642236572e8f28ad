"""Tests for warehouse write guarantees: constraint validation, partition isolation and atomic commits."""

from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallbook.errors import ConstraintViolationError, NoDataError
from stallbook.runtime import run_concurrently, create_local_dataframe
from stallbook.sources import files
from stallbook.sources import warehouse as storage
from stallbook.sources.schemas import Table
from tests.samples import day
from tests.support import data_files, collect_values

COLUMNS = ("id string", "day date", "amount decimal(12,2) NULL")
PARTITIONED_TABLE = Table(
    "trial",
    "by_date",
    COLUMNS,
    key=("id",),
    partition_by="day",
    checks=("amount >= 0",),
)
UNPARTITIONED_TABLE = Table(
    "trial", "whole", COLUMNS, key=("id",), checks=("amount >= 0",)
)


@pytest.fixture
def rows(spark):
    def create_df(*id_day_pairs, amount=1.0):
        values = [
            (key, None if day_number is None else day(day_number), amount)
            for key, day_number in id_day_pairs
        ]
        return create_local_dataframe(
            spark, values, "id string, day date, amount double"
        )

    return create_df


@pytest.fixture
def filled(warehouse, rows):
    for table in (PARTITIONED_TABLE, UNPARTITIONED_TABLE):
        warehouse.import_rows(table, rows(("a", 1), ("b", 1), ("c", 2), ("d", 3)))
    return warehouse


def ids(warehouse, table):
    return "".join(collect_values(warehouse.read(table), "id"))


def test_prepare_creates_missing_tables_and_preserves_existing_tables(warehouse, rows):
    with pytest.raises(NoDataError):
        warehouse.read(PARTITIONED_TABLE)
    assert warehouse.prepare(PARTITIONED_TABLE) == [PARTITIONED_TABLE]
    assert warehouse.read(PARTITIONED_TABLE).dtypes == [
        ("id", "string"),
        ("day", "date"),
        ("amount", "decimal(12,2)"),
    ]
    warehouse.replace(PARTITIONED_TABLE, rows(("a", 1), amount=2.675))
    assert warehouse.prepare(PARTITIONED_TABLE, UNPARTITIONED_TABLE) == [
        UNPARTITIONED_TABLE
    ]
    assert warehouse.read(PARTITIONED_TABLE).collect() == [
        ("a", day(1), Decimal("2.68"))
    ]


def test_prepare_rejects_mismatched_table_definition(filled):
    with pytest.raises(ConstraintViolationError, match="declared differently"):
        filled.prepare(replace(PARTITIONED_TABLE, key=("id", "day")))


def test_partition_overwrite_clears_targets_without_new_rows_and_preserves_others(
    filled, rows
):
    files_before = data_files(filled.folders(PARTITIONED_TABLE)[str(day(3))])
    assert (
        filled.replace(PARTITIONED_TABLE, rows(("e", 1)), [day(1), day(2), day(9)]) == 1
    )
    assert ids(filled, PARTITIONED_TABLE) == "de"
    assert data_files(filled.folders(PARTITIONED_TABLE)[str(day(3))]) == files_before
    filled.replace(PARTITIONED_TABLE, rows(), [day(1)])
    assert ids(filled, PARTITIONED_TABLE) == "d"


@pytest.mark.parametrize("table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=str)
def test_full_overwrite_removes_all_existing_rows(filled, rows, table):
    filled.replace(table, rows(("e", 4)))
    assert ids(filled, table) == "e"
    filled.replace(table, rows())
    assert ids(filled, table) == ""


@pytest.mark.parametrize("table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=str)
def test_rows_violating_constraints_are_not_committed(filled, rows, table):
    invalid_dfs = {
        "share one key": rows(("e", 1), ("e", 2)),
        "id IS NOT NULL": rows((None, 1)),
        "day IS NOT NULL": rows(("e", None)),
        "amount >= 0": rows(("e", 1), amount=-1.0),
    }
    for message, invalid_df in invalid_dfs.items():
        with pytest.raises(ConstraintViolationError, match=message):
            filled.replace(table, invalid_df)
        with pytest.raises(ConstraintViolationError, match=message):
            filled.merge(PARTITIONED_TABLE, invalid_df, [day(1), day(2)])
    assert ids(filled, table) == "abcd"


def test_rejects_path_traversal_in_partition_value(filled, rows):
    with pytest.raises(ValueError, match="name"):
        filled.replace(
            PARTITIONED_TABLE, rows(), [f"{day(1)}/../../{UNPARTITIONED_TABLE.name}"]
        )
    assert ids(filled, UNPARTITIONED_TABLE) == "abcd"


def test_rejects_rows_outside_target_partitions(filled, rows):
    with pytest.raises(ConstraintViolationError, match="not being replaced"):
        filled.replace(PARTITIONED_TABLE, rows(("e", 2)), [day(1)])


@pytest.mark.parametrize("table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=str)
def test_write_task_failure_preserves_existing_data(filled, rows, table, monkeypatch):
    def inject_task_failure(_table, df):
        return df.filter(F.assert_true(F.col("id") != "f").isNull())

    monkeypatch.setattr(storage, "_into_files", inject_task_failure)
    with pytest.raises(PySparkException):
        filled.replace(table, rows(("e", 1), ("f", 2)))
    assert ids(filled, table) == "abcd"


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    row_count = 100_000
    ids_df = spark.range(0, row_count, numPartitions=16)
    warehouse.import_rows(
        PARTITIONED_TABLE,
        ids_df.selectExpr("id", f"DATE'{day(1)}' + int(id = 0) AS day", "1 AS amount"),
    )
    assert len(data_files(warehouse.folders(PARTITIONED_TABLE)[str(day(1))])) >= 10
    assert warehouse.read(PARTITIONED_TABLE).count() == row_count


def test_merge_moves_row_and_writes_each_affected_partition_once(filled, rows):
    files_before = data_files(filled.path(PARTITIONED_TABLE))
    filled.merge(PARTITIONED_TABLE, rows(("c", 1)), [day(1), day(2)])
    assert collect_values(filled.read(PARTITIONED_TABLE), "day") == [
        day(1),
        day(1),
        day(1),
        day(3),
    ]
    assert [
        path.split("/")[1]
        for path in data_files(filled.path(PARTITIONED_TABLE)) - files_before
    ] == [f"day={day(1)}"]


@pytest.mark.parametrize(
    "table, write, result",
    [
        (
            UNPARTITIONED_TABLE,
            lambda warehouse, rows: warehouse.replace(UNPARTITIONED_TABLE, rows),
            "e",
        ),
        (
            PARTITIONED_TABLE,
            lambda warehouse, rows: warehouse.replace(PARTITIONED_TABLE, rows),
            "e",
        ),
        (
            PARTITIONED_TABLE,
            lambda warehouse, rows: warehouse.replace(
                PARTITIONED_TABLE, rows, [day(1), day(2)]
            ),
            "de",
        ),
        (
            PARTITIONED_TABLE,
            lambda warehouse, rows: warehouse.merge(
                PARTITIONED_TABLE, rows, [day(1)], cleared=[day(2)]
            ),
            "abde",
        ),
    ],
)
def test_failed_commit_leaves_table_unchanged(
    filled, rows, monkeypatch, table, write, result
):
    def fail_before_rename(spark, path, text):
        files.write_temp_file(spark, path, text)
        raise OSError("the file system went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(files, "create_text", fail_before_rename)
        write(filled, rows(("e", 1)))
    assert ids(filled, table) == "abcd"
    assert len(filled.unused_folders(table)) == 1
    write(filled, rows(("e", 1)))
    assert ids(filled, table) == result


def test_reader_keeps_snapshot_and_only_replaced_folders_are_unused(filled, rows):
    snapshot_df = filled.read(PARTITIONED_TABLE)
    folders = filled.folders(PARTITIONED_TABLE)
    filled.replace(PARTITIONED_TABLE, rows(("e", 1)), [day(1), day(2)])
    assert collect_values(snapshot_df, "id") == list("abcd")
    assert filled.unused_folders(PARTITIONED_TABLE) == [
        folders[str(day(n))] for n in (1, 2)
    ]
    assert filled.tables() == [PARTITIONED_TABLE, UNPARTITIONED_TABLE]


def test_concurrent_writes_to_different_partitions_are_all_committed(
    spark, filled, rows
):
    run_concurrently(
        spark,
        *(
            partial(filled.replace, PARTITIONED_TABLE, rows((str(n), n)), [day(n)])
            for n in range(4, 9)
        ),
    )
    assert ids(filled, PARTITIONED_TABLE) == "45678abcd"
