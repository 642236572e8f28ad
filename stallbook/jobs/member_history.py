"""Build SCD Type 2 history for sellers, products and customers from the daily master lists in Bronze.

Silver fully overwrites its dimensions, so it keeps no history. Here an entity has a *snapshot* on each date on which
its cleaned list is non-empty. A version is a run of consecutive snapshots containing a member with the same
attributes. It is valid from its first snapshot (inclusive) to the first snapshot after the run (exclusive).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.cleaning import clean_members
from stallbook.operators.frames import join_summary, union_all
from stallbook.runtime import materialize
from stallbook.sources.documents import parsed_once, records
from stallbook.sources.schemas import DIMENSIONS, Table
from stallbook.sources.warehouse import Warehouse

_ATTRIBUTES = {
    name: dtype
    for table in DIMENSIONS
    for name, dtype in table.types.items()
    if name not in table.key
}

DIMENSION_HISTORY = Table(
    "silver",
    "dimension_history",
    (
        "entity string",
        "member_id string",
        "valid_from date",
        "valid_to date NULL",
        *(f"{name} {dtype} NULL" for name, dtype in _ATTRIBUTES.items()),
    ),
    key=("entity", "member_id", "valid_from"),
    partition_by="entity",
)


def update(
    warehouse: Warehouse, documents: DataFrame, since: date | None = None
) -> None:
    """Rebuild the history from all documents, or incrementally from `since` onward, keeping earlier stored history.

    Loading dates one at a time, or reloading a date, produces the same table as a full rebuild.
    """
    warehouse.prepare(DIMENSION_HISTORY)
    cutoff = F.lit(str(since or date.min)).cast("date")
    with parsed_once(
        documents.filter(F.col("dt") >= cutoff), [table.name for table in DIMENSIONS]
    ) as parsed_documents:
        snapshots = materialize(
            union_all(
                [
                    _build_dimension_snapshots(parsed_documents, table)
                    for table in DIMENSIONS
                ]
            )
        )

    entity_window = Window.partitionBy("entity").orderBy("valid_from")
    snapshot_dates = snapshots.select("entity", "valid_from").distinct()
    intervals = join_summary(
        snapshots,
        snapshot_dates.withColumn("valid_to", F.lead("valid_from").over(entity_window)),
        snapshot_dates.columns,
    )

    # A stored version still open at the cutoff remains valid until the next snapshot, which may extend it.
    stored_versions = warehouse.read(DIMENSION_HISTORY).filter(
        F.col("valid_from") < cutoff
    )
    is_closed = (F.col("valid_to") < cutoff).eqNullSafe(True)
    next_snapshot = snapshot_dates.groupBy("entity").agg(
        F.min("valid_from").alias("valid_to")
    )
    open_versions = join_summary(
        stored_versions.filter(~is_closed).drop("valid_to"), next_snapshot, ["entity"]
    )
    merged_versions = _merge_adjacent_intervals(intervals.unionByName(open_versions))
    warehouse.replace(
        DIMENSION_HISTORY,
        stored_versions.filter(is_closed).unionByName(merged_versions),
        unique=True,
    )


def _build_dimension_snapshots(
    parsed_documents: DataFrame, dimension: Table
) -> DataFrame:
    return clean_members(
        records(parsed_documents, dimension.name), dimension
    ).selectExpr(
        f"'{dimension.name}' AS entity",
        f"{dimension.key[0]} AS member_id",
        "batch_date AS valid_from",
        *(
            name if name in dimension.names else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _ATTRIBUTES.items()
        ),
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each member's adjacent intervals with equal attributes. Assumes at most one interval per member and date."""
    member_window = Window.partitionBy("entity", "member_id").orderBy("valid_from")
    attributes = F.struct(*_ATTRIBUTES)
    extends_previous = (
        F.lag("valid_to").over(member_window) == F.col("valid_from")
    ) & (F.lag(attributes).over(member_window) == attributes)
    flagged_intervals = intervals.withColumn(
        "start", F.when(~extends_previous.eqNullSafe(True), F.col("valid_from"))
    )
    is_last = F.lead(F.col("start").isNotNull(), default=True).over(member_window)
    last_intervals = flagged_intervals.withColumns(
        {"start": F.max("start").over(member_window), "is_last": is_last}
    ).filter("is_last")
    return last_intervals.withColumn("valid_from", F.col("start")).select(
        *intervals.columns
    )
