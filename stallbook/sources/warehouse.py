"""Warehouse tables, stored as plain partitioned Parquet under `<root>/<layer>/<table>`.

Every write is staged in a new version folder (`edition=<id>`) and validated against the table definition. It is then
committed by writing a small manifest to `_markers`: the latest manifest maps each partition to its current version.
Nothing is overwritten or deleted, so writes are atomic even if interrupted, and readers get snapshot isolation.
Only one process may write to a table at a time.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.errors import ConstraintViolationError, NoDataError
from stallbook.runtime import (
    MAX_SUMMARY_ROWS,
    run_concurrently,
    collect_bounded,
    create_local_dataframe,
    scratch_path,
)
from stallbook.sources import files
from stallbook.sources.schemas import Table

log = logging.getLogger(__name__)

# Partitions are identified by their values, which are usually dates.
Partitions = Collection[object]

_TABLE_METADATA_FILE = "_table.json"
_MARKERS_DIR = "_markers"
# Placeholder partition name used in the manifest of an unpartitioned table.
_UNPARTITIONED = "all"

# Threads may write different partitions of a table concurrently, but manifest updates must be serialized.
_marker_lock = threading.Lock()


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root folder. If `after` is set, writes are committed only once that future succeeds."""

    spark: SparkSession
    root: str
    after: Future | None = None
    skipped: frozenset[tuple[Table, str]] = frozenset()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, for dry runs."""
        return cls(spark, scratch_path(spark, "warehouse"))

    @property
    def bronze_root(self) -> str:
        """The landing path for raw source records."""
        return f"{self.root}/bronze"

    @property
    def charts_root(self) -> str:
        """The output path for exploratory chart data."""
        return f"{self.root}/charts"

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, f"{self.path(table)}/{_TABLE_METADATA_FILE}")

    def tables(self) -> list[Table]:
        """Load the definitions of all stored tables."""
        tables = []
        for path in files.glob_paths(
            self.spark, self.root, f"*/*/{_TABLE_METADATA_FILE}"
        ):
            metadata = json.loads(files.read_text(self.spark, path))
            fields = {
                name: tuple(metadata[name]) for name in ("columns", "key", "checks")
            }
            tables.append(
                Table(
                    metadata["layer"],
                    metadata["name"],
                    partition_by=metadata["partition_by"],
                    **fields,
                )
            )
        return tables

    def prepare(self, *tables: Table) -> list[Table]:
        """Create any missing tables and return those created.

        Raises if an existing table has a different definition, because its files would be read as nulls.
        """
        created = []
        for table in tables:
            path = f"{self.path(table)}/{_TABLE_METADATA_FILE}"
            metadata_json = json.dumps(
                {**asdict(table), "layout": "editions"}, indent=2
            )
            if not self.exists(table):
                files.create_text(self.spark, path, metadata_json)
                created.append(table)
            elif files.read_text(self.spark, path) != metadata_json:
                raise ConstraintViolationError(
                    f"{table} is declared differently in {path}"
                )
        return created

    def editions(self, table: Table) -> dict[str, str]:
        """Map each partition to its current version, which changes on every write to that partition."""
        if not self.exists(table):
            raise NoDataError(f"{self.root} has no table {table}")
        return self._marker(table)[1]

    def folders(self, table: Table) -> dict[str, str]:
        """Map each partition to its current folder. External readers should use these instead of the table root."""
        return {
            name: self._folder(table, version, name)
            for name, version in self.editions(table).items()
        }

    def unused_folders(self, table: Table) -> list[str]:
        """List folders orphaned by superseded or failed writes. They can be deleted once no running job uses them."""
        versions = (
            name
            for name in files.list_names(self.spark, self.path(table))
            if name.startswith("edition=")
        )
        written = {
            self._folder(table, version, name)
            for version in versions
            for name in self._written(table, version)
        }
        return sorted(written - set(self.folders(table).values()))

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table. If `partitions` is given, all other partitions are pruned before file listing."""
        folders = self.folders(table)
        selected = (
            folders
            if partitions is None
            else _partition_names(partitions) & folders.keys()
        )
        return self._scan(table, sorted(folders[name] for name in selected))

    def skipping(self, table: Table, partitions: Partitions) -> Warehouse:
        """Return a copy of this warehouse whose `read_rest` also excludes the given partitions."""
        return replace(
            self,
            skipped=self.skipped
            | {(table, name) for name in _partition_names(partitions)},
        )

    def read_rest(self, table: Table) -> DataFrame:
        """Read all partitions except those excluded by `skipping`."""
        return self.read(
            table,
            [
                name
                for name in self.editions(table)
                if (table, name) not in self.skipped
            ],
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions | None = None,
        unique: bool = False,
    ) -> int:
        """Overwrite the given partitions, or the whole table, with `df` and return the row count.

        A listed partition with no rows in `df` is emptied. Unlisted partitions are unchanged. Set `unique` if keys
        are unique by construction, e.g. after grouping by the key, to skip the uniqueness check and its shuffle.
        """
        replaced = None if partitions is None else _partition_names(partitions)
        version = self._write(table, conform_to_schema(df, table))
        row_counts = _validate_and_count(
            table, self._scan(table, [f"{self.path(table)}/{version}"]), unique
        )
        self._publish(table, version, row_counts, replaced)
        return sum(row_counts.values())

    def replace_each(
        self,
        queries: Mapping[Table, Callable[[], DataFrame]],
        partitions: Partitions | None = None,
        unique: bool = False,
    ) -> None:
        """Build and `replace` several tables concurrently."""

        def build_table(table: Table) -> None:
            self.replace(table, queries[table](), partitions, unique)

        run_concurrently(
            self.spark, *(partial(build_table, table) for table in queries)
        )

    def import_rows(self, table: Table, df: DataFrame, unique: bool = False) -> int:
        """Overwrite the whole table with rows read directly from files, validating them concurrently with the write."""
        self.prepare(table)
        df = conform_to_schema(df, table)
        version, row_counts = run_concurrently(
            self.spark,
            lambda: self._write(table, df),
            lambda: _validate_and_count(table, df, unique),
        )
        self._publish(table, version, row_counts, None)
        return sum(row_counts.values())

    def merge(
        self,
        table: Table,
        updates: DataFrame,
        partitions: Partitions,
        outdated: DataFrame | None = None,
        cleared: Partitions = (),
    ) -> None:
        """Upsert checkpointed `updates` into the given partitions, deleting existing rows whose key is in `outdated`.

        `outdated` defaults to `updates` and must include every key of `updates` that is already stored. Partitions in
        `cleared` are truncated. Each partition is written once, and is not shuffled by key to delete only a few rows.
        """
        affected = _partition_names(partitions) | _partition_names(cleared)
        if not affected:
            return
        keys = (updates if outdated is None else outdated).select(*table.key)
        if keys.count() <= MAX_SUMMARY_ROWS:
            keys = F.broadcast(keys)
        retained = self.read(table, affected - _partition_names(cleared)).join(
            keys, list(table.key), "left_anti"
        )
        incoming = conform_to_schema(updates, table)
        version, _ = run_concurrently(
            self.spark,
            lambda: self._write(table, retained.unionByName(incoming)),
            lambda: _validate_and_count(table, incoming, unique=False),
        )
        self._publish(table, version, self._written(table, version), affected)

    def place_marker(self, path: str, content: str) -> None:
        """Commit a write by creating its manifest. This is the only step that changes what readers see."""
        files.create_text(self.spark, path, content)

    def _write(self, table: Table, df: DataFrame) -> str:
        version = f"edition=e{uuid.uuid4().hex}"
        _into_files(table, df).write.parquet(
            f"{self.path(table)}/{version}", partitionBy=table.partition_by
        )
        return version

    def _publish(
        self, table: Table, version: str, written: Partitions, replaced: set[str] | None
    ) -> None:
        written = _partition_names(written)
        if replaced is not None and not written <= replaced:
            unexpected = min(written - replaced)
            raise ConstraintViolationError(
                f"{table}: there are rows for {unexpected}, which is not being replaced"
            )
        if self.after is not None:
            self.after.result()
        with _marker_lock:
            sequence, current = self._marker(table)
            retained = (
                {}
                if replaced is None
                else {
                    name: ver for name, ver in current.items() if name not in replaced
                }
            )
            content = json.dumps(
                retained | dict.fromkeys(written, version), indent=0, sort_keys=True
            )
            self.place_marker(
                f"{self.path(table)}/{_MARKERS_DIR}/{sequence + 1:012d}.json", content
            )
        log.info("%s: stored %d partition(s)", table, len(written))

    def _marker(self, table: Table) -> tuple[int, dict[str, str]]:
        """Return the latest manifest's sequence number and its partition-to-version mapping."""
        folder = f"{self.path(table)}/{_MARKERS_DIR}"
        names = [
            name
            for name in files.list_names(self.spark, folder)
            if re.fullmatch(r"\d+\.json", name)
        ]
        if not names:
            return 0, {}
        return int(names[-1].removesuffix(".json")), json.loads(
            files.read_text(self.spark, f"{folder}/{names[-1]}")
        )

    def _written(self, table: Table, version: str) -> list[str]:
        if not table.partition_by:
            return [_UNPARTITIONED]
        names = (
            name.partition("=")
            for name in files.list_names(self.spark, f"{self.path(table)}/{version}")
        )
        return [value for column, _, value in names if column == table.partition_by]

    def _folder(self, table: Table, version: str, name: str) -> str:
        return f"{self.path(table)}/{version}" + (
            f"/{table.partition_by}={name}" if table.partition_by else ""
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*folders).selectExpr(*table.names)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and cast them to their declared types. Decimals are rounded half away from zero."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
    )


def _partition_names(partitions: Partitions) -> set[str]:
    """Format partition values as they appear in folder names, rejecting any that could resolve to another path."""
    names = set(map(str, partitions))
    for name in names:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"a partition's name may hold letters, digits, '_' and '-', unlike {name!r}"
            )
    return names


def _validate_and_count(table: Table, df: DataFrame, unique: bool) -> dict[str, int]:
    """Count rows per partition, validating constraints and (unless `unique`) key uniqueness in the same pass."""
    violation_cases = " ".join(
        f"WHEN NOT ({rule}) THEN {index}" for index, rule in enumerate(table.rules)
    )
    checked = df.selectExpr(
        *table.key,
        f"{table.partition_by or repr(_UNPARTITIONED)} AS part",
        "1 AS copies",
        f"CASE {violation_cases} END AS broken",
    )
    if not unique:
        checked = checked.groupBy(*table.key).agg(
            F.min("part").alias("part"),
            F.count("*").alias("copies"),
            F.min("broken").alias("broken"),
        )
    partition_stats = checked.groupBy("part").agg(
        F.sum("copies"), F.max("copies"), F.min("broken")
    )

    row_counts = {}
    for partition, row_count, max_rows_per_key, violation_index in collect_bounded(
        partition_stats
    ):
        if violation_index is not None:
            raise ConstraintViolationError(
                f"{table}: a row breaks the rule {table.rules[violation_index]}"
            )
        if max_rows_per_key > 1:
            raise ConstraintViolationError(
                f"{table}: {max_rows_per_key} rows share one key ({', '.join(table.key)})"
            )
        row_counts[str(partition)] = row_count
    return row_counts


def _into_files(table: Table, df: DataFrame) -> DataFrame:
    """Repartition for writing, so that a small partition produces one file and a large one produces many."""
    if table.key == (table.partition_by,):
        # File creation dominates the cost of single-row partitions, and a rebalance would do it all in one task.
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, table.partition_by
        )
    return df.hint("rebalance", *filter(None, [table.partition_by]))
