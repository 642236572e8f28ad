"""Helpers for intermediate results in corpus jobs: reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.runtime import materialize

# Assumes a few numeric values per row, which keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and have Spark clean up its upstream shuffle files.

    The files would otherwise stay on disk until the next garbage collection and accumulate over the steps of a job.
    """
    conf = df.sparkSession.conf
    # A query captures the setting when it is created, so the session's value can be restored immediately.
    with _setting_lock:
        original_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            query = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, original_value)
    return materialize(query)


def stage_for_join(df: DataFrame, items_per_row: Column | None = None) -> DataFrame:
    """Checkpoint a narrow DataFrame and hint a broadcast join if it is small, or a sort-merge join otherwise.

    For rows that contain arrays, `items_per_row` is how much each row counts towards the broadcast limit. A
    checkpoint is reshuffled for each join, which lets Spark split a partition skewed by a hot key.
    """
    staged_df = stage(df)
    (size,) = staged_df.agg(
        F.count("*") if items_per_row is None else F.zeroifnull(F.sum(items_per_row))
    ).first()
    return with_join_hint(staged_df, size)


def with_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast or sort-merge join hint to a narrow DataFrame known to have at most `size` rows."""
    return F.broadcast(df) if size <= MAX_BROADCAST_ROWS else df.hint("merge")
