"""Test helpers for comparing DataFrames with independently computed rows."""

import math
import os
from contextlib import contextmanager
from itertools import count

import duckdb
import pytest

from stallbook.plans import sql
from stallbook.sources.inputs import INPUT_SCHEMAS
from stallbook.sources.warehouse import Warehouse


class Tables:
    """DuckDB views over a folder of input tables."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.db = duckdb.connect()
        for name in INPUT_SCHEMAS:
            path = f"{self.folder}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                self.db.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )

    def query(self, statement):
        result = self.db.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]

    def stated(self, name):
        """Run the library's named SQL statement in DuckDB and return its rows."""
        return self.query(sql.render_statement(name))


def sample_folder(name):
    """Return the path to a sample dataset under TEST_DATA_DIR, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def collect_rows(df):
    return [row.asDict() for row in df.collect()]


def collect_values(df, *columns):
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_rows_equal(actual, expected, rel=1e-9, absolute=1e-9):
    """Assert that the rows match, ignoring order. Tolerances apply only to floating-point columns."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not expected:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    column_names = sorted(expected[0], key=lambda name: name in float_columns)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in column_names)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name in column_names:
            a, b = actual_row[name], expected_row[name]
            is_close = (
                name in float_columns
                and None not in (a, b)
                and math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
            )
            assert (
                is_close or a == b
            ), f"{name} differs: got {actual_row}, expected {expected_row}"


def data_files(folder):
    """Return relative data file paths. Spark uses new file names on each write, so equal names mean no rewrite."""
    return {
        os.path.relpath(os.path.join(parent, name), folder)
        for parent, _, names in os.walk(folder)
        for name in names
        if name.startswith("part-")
    }


@contextmanager
def stop_at(table, after=0, published=False):
    """Allow `after` writes to the table, then interrupt the next just before commit (just after if `published`)."""
    original_place_marker = Warehouse.place_marker
    write_counter = count()

    def place_marker_or_fail(warehouse, path, content):
        should_fail = (
            path.startswith(f"{warehouse.path(table)}/")
            and next(write_counter) >= after
        )
        if published or not should_fail:
            original_place_marker(warehouse, path, content)
        if should_fail:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "place_marker", place_marker_or_fail)
        yield


def measure_io(spark, action):
    """Run an action and return its input (`read`) and shuffle write (`shuffled`) record counts."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = [
        context.statusStore().lastStageAttempt(n)
        for n in range(first_stage_id, context.dagScheduler().nextStageId())
    ]
    return {
        "read": sum(s.inputRecords() for s in stages),
        "shuffled": sum(s.shuffleWriteRecords() for s in stages),
    }


def _sort_key(values):
    return [(value is not None, value if value is not None else 0) for value in values]
