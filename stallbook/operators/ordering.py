"""Distributed row numbers and running totals over groups of any size.

A plain window would process each group in a single task. Instead, rows are range-partitioned evenly, each
partition is processed independently, and a small table of partition totals supplies the offsets. The partitioned
data is checkpointed because range boundaries are sampled and must be identical for every downstream read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.frames import join_summary
from stallbook.runtime import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group sorted by `order_by`, and `group_size`.

    End `order_by` with a unique column to break ties and let a skewed value span multiple partitions.
    """
    ordered = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    partitioned = materialize(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *by,
            "_slice",
            (preceding_count + 1 - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    with_offsets = join_summary(partitioned, offsets, [*by, "_slice"])
    return with_offsets.selectExpr(
        *df.columns, "_serial + _shift AS position", "group_size"
    )


def running_totals(
    df: DataFrame,
    order_by: Column | str,
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total `<weight>_so_far` and the group total `<weight>_total` for each weight.

    The input must be pre-aggregated to one row per group and `order_by` value.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keys = [*by, "_slice"]

    group_window = Window.partitionBy(*by)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        f"_{weight}_start": F.zeroifnull(F.sum(weight).over(preceding_partitions))
        for weight in weights
    }
    totals = {f"{weight}_total": F.sum(weight).over(group_window) for weight in weights}
    partition_sums = partitioned.groupBy(*keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    with_offsets = join_summary(
        partitioned, partition_sums.withColumns(offsets | totals).drop(*weights), keys
    )

    local_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsums = {
        f"{weight}_so_far": F.col(f"_{weight}_start") + F.sum(weight).over(local_window)
        for weight in weights
    }
    return with_offsets.withColumns(cumsums).select(*df.columns, *cumsums, *totals)
