"""Bronze-to-Silver job: clean and store batches of orders and master lists.

Loading a batch deletes the stored orders for the batch date, then upserts the batch's orders by ID regardless of
their order date. Multiple batches are loaded in a single merge, equivalent to loading them sequentially in date
order. Only date partitions whose contents change are rewritten.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stallbook.errors import LoadRejectedError, NoDataError
from stallbook.functions.dates import dates_between, is_in_dates
from stallbook.functions.money import total
from stallbook.operators import quality, reconciliation
from stallbook.operators.cleaning import (
    clean_dimensions,
    clean_members,
    clean_orders,
    get_reference_dimensions,
    flag_unknown_members,
)
from stallbook.operators.frames import union_all
from stallbook.runtime import (
    run_concurrently,
    distinct_values,
    collect_bounded,
    create_local_dataframe,
    materialize,
)
from stallbook.sources import landing
from stallbook.sources.documents import parsed_files, parsed_once, records
from stallbook.sources.inputs import Entities
from stallbook.sources.schemas import (
    DIMENSIONS,
    ORDERS,
    QUARANTINED_ORDERS,
    RECORD_FIELDS,
    SILVER_TABLES,
    Table,
)
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. A date is `missing` if no data landed for it, and `refused` if it has no valid orders.

    `batches` has a row per non-empty `batch_date` and `entity`: `n_read`, `n_clean`, and the count (`n_known`) and
    `amount` of clean records that reference no unknown member. Master lists shared by all batches have a null date.
    """

    loaded: list[date]
    refused: list[date]
    missing: list[date]
    batches: list[Row]

    @property
    def read(self) -> dict[str, int]:
        return self._per_entity("n_read")

    @property
    def cleaned(self) -> dict[str, int]:
        return self._per_entity("n_clean")

    @property
    def unknown_members(self) -> int:
        return self.cleaned["orders"] - self._per_entity("n_known")["orders"]

    def _per_entity(self, count_column: str) -> dict[str, int]:
        return {
            entity: sum(
                row[count_column] for row in self.batches if row.entity == entity
            )
            for entity in RECORD_FIELDS
        }


def load_day(
    warehouse: Warehouse,
    documents: DataFrame,
    day: date,
    run_date: date,
    strict: bool = False,
) -> LoadReport:
    """Load one date's documents. Raise without changing any data if there are no documents or no valid orders."""
    return require_loaded(
        load_documents(warehouse, documents, day, day, run_date, strict)
    )


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    start: date,
    end: date,
    run_date: date,
    strict: bool = False,
) -> LoadReport:
    """Load the documents in a date range, validating each date against its own master lists.

    The master lists of the last loaded date become the dimensions. Orders dated after `run_date` or without a
    status are dropped; with `strict`, they abort the load before it writes.
    """
    requested_dates = dates_between(start, end)
    with parse_documents_between(documents, start, end) as parsed_documents:
        return _load_parsed_documents(
            warehouse, parsed_documents, requested_dates, run_date, strict
        )


def parse_documents_between(
    documents: DataFrame, start: date, end: date
) -> AbstractContextManager[DataFrame]:
    """Filter documents to a date range and parse them with `parsed_once`, unless they are already parsed."""
    documents_in_range = documents.filter(F.col("dt").between(start, end))
    if "body" not in documents_in_range.columns:
        return nullcontext(documents_in_range)
    # Rebalance: a date's documents may span very few input splits, limiting parallelism for parsing and cleaning.
    return parsed_once(documents_in_range.hint("rebalance", "doc_id"))


def load_files(
    warehouse: Warehouse,
    root: str,
    start: date,
    end: date,
    run_date: date,
    strict: bool = False,
) -> LoadReport:
    """Like `load_documents`, but read `dt=<date>/data.json` files. Dates with unreadable files are marked `refused`."""
    with parsed_files(warehouse.spark, root, start, end) as parsed_documents:
        return _load_parsed_documents(
            warehouse, parsed_documents, dates_between(start, end), run_date, strict
        )


def load_landed(
    warehouse: Warehouse,
    bronze_root: str,
    start: date,
    end: date,
    run_date: date,
    strict: bool = False,
) -> LoadReport:
    """Like `load_documents`, but read the landing folder. All batches use the last landed date's master lists."""
    spark = warehouse.spark
    requested_dates = dates_between(start, end)
    available_dates = landing.landed_dates(spark, bronze_root, requested_dates)
    feed = {
        "orders": landing.read_records(spark, bronze_root, "orders", available_dates)
    }
    for dimension in DIMENSIONS:
        feed[dimension.name] = landing.read_master_list(
            spark, bronze_root, dimension.name, max(available_dates, default=end)
        )
    return _load_feed(
        warehouse, feed, requested_dates, available_dates, run_date, strict
    )


def require_loaded(report: LoadReport) -> LoadReport:
    """Return the report, or raise if any of its dates was not loaded."""
    if report.missing:
        raise NoDataError(f"nothing has landed for {_format_dates(report.missing)}")
    if report.refused:
        raise LoadRejectedError(
            f"no order of {_format_dates(report.refused)} survives cleaning"
        )
    return report


def build_load_audit(spark: SparkSession, report: LoadReport) -> DataFrame:
    """Return one audit row per date and entity of a document load: read, cleaned and loaded counts, and order amount."""
    batch_stats = {(row.batch_date, row.entity): row[2:] for row in report.batches}
    rows = []
    for day in (*report.loaded, *report.refused):
        for entity in RECORD_FIELDS:
            n_read, n_clean, n_known, amount = batch_stats.get(
                (day, entity), (0, 0, 0, 0)
            )
            n_loaded = n_known if day in report.loaded else 0
            rows.append(
                (
                    day,
                    entity,
                    n_read,
                    n_clean,
                    n_loaded,
                    amount if entity == "orders" else None,
                )
            )
    schema = "dt date, entity string, n_read bigint, n_clean bigint, n_loaded bigint, amount decimal(18,2)"
    return create_local_dataframe(spark, rows, schema)


def get_accepted_orders(feed: Entities, run_date: date) -> DataFrame:
    """Return the feed's valid orders, checkpointed, and log how many were excluded for referencing unknown members."""
    flagged_orders = materialize(
        flag_unknown_members(
            clean_orders(feed["orders"], run_date), get_reference_dimensions(feed)
        )
    )
    log.info(
        "%d orders name an unknown member and are excluded",
        flagged_orders.filter("unknown IS NOT NULL").count(),
    )
    return flagged_orders.filter("unknown IS NULL").drop("unknown")


def upsert_orders(
    warehouse: Warehouse, batches: DataFrame, cleared: Sequence[date] = ()
) -> DataFrame:
    """Upsert the latest version of each order by ID and return those versions with their `action`.

    An order whose date changes moves to the new partition. Deletes apply only to dates in `cleared`, which drop
    their stored orders and any orders from earlier-dated batches. `batches` is read twice, so checkpoint it.
    """
    warehouse.prepare(ORDERS)
    stored_orders = warehouse.skipping(ORDERS, cleared).read_rest(ORDERS)
    changes = reconciliation.compare_with_stored(
        reconciliation.latest_versions(batches), stored_orders, ids=batches
    )
    changed_dates = changes.filter("action != 'unchanged'").selectExpr(
        "explode(array(order_date, stored.order_date)) AS day"
    )
    affected_dates = {*distinct_values(changed_dates, "day"), *cleared}
    is_superseded = is_in_dates("order_date", cleared) & F.expr(
        "batch_date < order_date"
    )
    upserts = changes.filter(is_in_dates("order_date", affected_dates) & ~is_superseded)
    warehouse.merge(
        ORDERS,
        upserts,
        affected_dates,
        outdated=changes.filter("stored IS NOT NULL"),
        cleared=cleared,
    )
    return changes


def refresh_dimensions(warehouse: Warehouse, feed: Entities) -> DataFrame:
    """Overwrite the dimensions with the feed's cleaned master lists and return the changes."""
    warehouse.prepare(*DIMENSIONS)
    new_dimensions = _checkpoint_all(warehouse.spark, clean_dimensions(feed))
    old_dimensions = {
        dimension.name: warehouse.read(dimension) for dimension in DIMENSIONS
    }
    changes = materialize(
        reconciliation.dimension_changes(old_dimensions, new_dimensions)
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.replace, table, new_dimensions[table.name])
            for table in DIMENSIONS
        ),
    )
    return changes


def quarantine_orders(warehouse: Warehouse, feed: Entities, run_date: date) -> int:
    """Quarantine the feed's rejected orders, overwriting earlier records for the same batches, and return the count."""
    warehouse.prepare(QUARANTINED_ORDERS)
    batch_dates = distinct_values(feed["orders"], "batch_date")
    rejected_count = warehouse.replace(
        QUARANTINED_ORDERS, quality.rejected_orders(feed, run_date), batch_dates
    )
    log.info(
        "quarantined %d order records of %d batches", rejected_count, len(batch_dates)
    )
    return rejected_count


def _load_parsed_documents(
    warehouse: Warehouse,
    parsed_documents: DataFrame,
    requested_dates: list[date],
    run_date: date,
    strict: bool,
) -> LoadReport:
    feed = {entity: records(parsed_documents, entity) for entity in RECORD_FIELDS}
    return _load_feed(
        warehouse,
        feed,
        requested_dates,
        distinct_values(parsed_documents, "dt"),
        run_date,
        strict,
    )


def _load_feed(
    warehouse: Warehouse,
    feed: Entities,
    requested_dates: list[date],
    available_dates: list[date],
    run_date: date,
    strict: bool,
) -> LoadReport:
    warehouse.prepare(*SILVER_TABLES)
    # Only the last loaded date's master lists become the dimensions, so skip full cleaning for the other dates.
    has_single_snapshot = (
        len(available_dates) == 1 or "batch_date" not in feed["sellers"].columns
    )
    dimensions = _checkpoint_all(
        warehouse.spark,
        get_reference_dimensions(feed, whole=has_single_snapshot, counted=True),
    )
    if strict:
        _enforce_guards(feed["orders"], dimensions, run_date)
    orders = materialize(
        flag_unknown_members(
            clean_orders(feed["orders"], run_date, counted=True), dimensions
        )
    )
    valid_orders = orders.filter("order_id IS NOT NULL AND unknown IS NULL").drop(
        "unknown", "n_records"
    )
    counts = _count_records({"orders": orders, **dimensions})
    loaded_dates = sorted(
        row.batch_date for row in counts if row.entity == "orders" and row.n_known
    )

    def replace_dimension(table: Table) -> None:
        if has_single_snapshot:
            cleaned = dimensions[table.name].dropna(subset=table.key)
        else:
            cleaned = clean_members(
                feed[table.name].filter(F.col("batch_date") == loaded_dates[-1]), table
            )
        warehouse.replace(table, cleaned, unique=True)

    if loaded_dates:
        merge_orders = partial(
            upsert_orders, warehouse, valid_orders, cleared=loaded_dates
        )
        run_concurrently(
            warehouse.spark,
            merge_orders,
            *(partial(replace_dimension, table) for table in DIMENSIONS),
        )

    report = LoadReport(
        loaded=loaded_dates,
        refused=sorted(set(available_dates) - set(loaded_dates)),
        missing=sorted(set(requested_dates) - set(available_dates)),
        batches=counts,
    )
    log.info(
        "loaded %d date(s): read %s, cleaned %s, excluded %d orders for unknown members",
        len(loaded_dates),
        report.read,
        report.cleaned,
        report.unknown_members,
    )
    if report.missing or report.refused:
        log.warning(
            "missing dates: %s; refused dates: %s",
            _format_dates(report.missing),
            _format_dates(report.refused),
        )
    return report


def _checkpoint_all(spark: SparkSession, frames: Entities) -> Entities:
    return dict(
        zip(
            frames,
            run_concurrently(
                spark, *(partial(materialize, df) for df in frames.values())
            ),
        )
    )


def _enforce_guards(
    raw_orders: DataFrame, dimensions: Entities, run_date: date
) -> None:
    validation_results = quality.validate_batches(raw_orders, dimensions, run_date)
    first_failure = (
        validation_results.filter("verdict IN ('future_dates', 'null_status')")
        .orderBy("batch_date")
        .first()
    )
    if first_failure is not None:
        raise LoadRejectedError(
            f"the batch of {first_failure.batch_date} fails the guard {first_failure.verdict}"
        )


def _count_records(counted: Entities) -> list[Row]:
    def select_audit_columns(table: Table) -> DataFrame:
        df = counted[table.name]
        return df.selectExpr(
            "batch_date" if "batch_date" in df.columns else "date(NULL) AS batch_date",
            f"'{table.name}' AS entity",
            "n_records",
            f"{table.key[0]} IS NOT NULL AS is_clean",
            f"{table.key[0]} IS NOT NULL AND {'unknown IS NULL' if table == ORDERS else 'true'} AS is_known",
            f"{'total_amount' if table == ORDERS else 'NULL'} AS amount",
        )

    audit_records = union_all([select_audit_columns(table) for table in SILVER_TABLES])
    count_exprs = (
        "sum(n_records) AS n_read",
        "count_if(is_clean) AS n_clean",
        "count_if(is_known) AS n_known",
    )
    amount = total("if(is_known, amount, NULL)").alias("amount")
    return collect_bounded(
        audit_records.groupBy("batch_date", "entity").agg(
            *map(F.expr, count_exprs), amount
        )
    )


def _format_dates(dates: Sequence[date]) -> str:
    return ", ".join(map(str, dates)) or "none"
