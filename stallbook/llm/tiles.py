"""Pairwise comparisons within arbitrarily large buckets, split into tiles that each fit in one task.

A bucket's members are hash-partitioned into chunks, and each tile contains one or two chunks. Members already known
to be in the same group are not compared. For a bucket dominated by one group of duplicates, the cost is therefore
the bucket size times the number of members outside that group, rather than quadratic in the bucket size.

Input rows have a `bucket`, an `id` and a `load`: the fraction of a chunk's capacity that the member uses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.staging import stage_for_join

TILE_KEY = ("bucket", "low", "high")


def assign_cross_group_tiles(members: DataFrame) -> DataFrame:
    """Replicate members so that each pair in a bucket with different `group` values is compared in exactly one tile."""
    group_loads = members.groupBy("bucket", "group").agg(F.sum("load").alias("load"))
    bucket_layouts = (
        group_loads.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "group")).alias("main"),
            F.sum("load").alias("load"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
        .selectExpr(
            "bucket",
            "if(load > 1, main.group, NULL) AS main_group",
            "if(load > 1, ceil(main.load), 0) AS main_chunks",
            "if(load > 1, greatest(ceil(load - main.load), 1), 1) AS open_chunks",
        )
    )
    chunked_members = members.join(stage_for_join(bucket_layouts), "bucket").selectExpr(
        "*",
        "group <=> main_group AS in_main",
        "xxhash64(id, bucket) AS draw",
        "if(in_main, open_chunks + pmod(draw, main_chunks), pmod(draw, open_chunks)) AS chunk",
    )
    replicated_members = chunked_members.selectExpr(
        "*",
        "explode(sequence(0, open_chunks + if(in_main, 0, main_chunks) - 1)) AS partner",
    )
    return replicated_members.selectExpr(
        *members.columns,
        "chunk",
        "least(chunk, partner) AS low",
        "greatest(chunk, partner) AS high",
    )


def assign_single_chunk_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one of its bucket's `chunks` tiles. With a single chunk, all pairs share a tile."""
    return members.selectExpr(
        "*",
        "pmod(xxhash64(id, bucket), chunks) AS chunk",
        "chunk AS low",
        "chunk AS high",
    )


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a square mask over the tile's rows that selects each pair to compare exactly once."""
    chunks = tile["chunk"].to_numpy()
    groups = tile["group"].to_numpy()
    order = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else chunks
    return (order[:, None] < order) & (groups[:, None] != groups)
