"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the plane spill into both children.
Vectors that share a leaf are verified by exact cosine similarity, and the resulting links form connected components.

The planes pass through the origin, so leaf assignment needs no shuffle and the probability of separating a pair depends
only on its angle. This determines how many trees a label needs at its depth. Each pair is counted only in its first
shared leaf, so leaves emit counts and spanning forests instead of pairs.

Hyperplanes cannot split a large group of duplicates. In an oversized leaf, vectors within half the threshold angle of
the centroid are all linked to each other, so they are counted as a clique and compared only with vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.components import connected_components, with_component
from stallbook.llm.staging import stage_for_join, stage
from stallbook.llm.tiles import TILE_KEY, tile_pair_mask, assign_cross_group_tiles
from stallbook.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from stallbook.llm.words import lengths_to_offsets

# Nodes on the same level share a pool of hyperplanes, because a deep tree has more nodes than a task has rows.
_PLANES_PER_LEVEL = 251
_NODE_BITS = 48
_LEAF_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpillForestConfig:
    """Links vectors with similarity >= `cosine`. A pair at the threshold is missed with probability <= `miss_rate`.

    `spill` is the half-width of the overlap, in standard deviations of a projection. Tree depth targets an average of
    `leaf_rows` rows per leaf, and leaves with more than `chunk_rows` rows are compared in tiles.
    """

    cosine: float = 0.95
    miss_rate: float = 1e-4
    spill: float = 0.1
    leaf_rows: int = 256
    chunk_rows: int = 512
    seed: int = 0

    @property
    def share_per_child(self) -> float:
        return NormalDist().cdf(self.spill)

    def trees(self, depth: int) -> int:
        """Return the number of trees of this depth needed to stay within `miss_rate`."""
        # A plane separates a pair if its projected |half-difference| > |half-sum| + spill; the two are independent.
        half_sum, half_difference = (
            NormalDist(0, math.sqrt((1 + sign * self.cosine) / 2)) for sign in (1, -1)
        )
        split_prob = np.mean(
            [
                2 * half_difference.cdf(-abs(value) - self.spill)
                for value in half_sum.quantiles(1000)
            ]
        )
        tree_miss_prob = 1 - (1 - split_prob) ** depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_prob))
            if tree_miss_prob > self.miss_rate
            else 1
        )


def find_embedding_duplicates(
    vectors: DataFrame, config: SpillForestConfig = SpillForestConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest reachable id) and `kept` for each input row.

    Reads `vec_id`, `embedding` and `label`, and ignores other columns. Only vectors with the same label and dimension
    are compared. A row has no links if its id or label is null, or its vector is null, zero or has a non-finite value.
    Identical vectors with different ids are linked. Rows that share an id are deduplicated to the smallest
    (label, embedding), and all receive that vector's result.
    """
    if not 0 < config.cosine < 1:
        raise ValueError("the cosine must be strictly between 0 and 1")
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    leaf_members = stage(_with_leaves(df, config)).selectExpr(
        "*", "explode(leaves) AS leaf"
    )
    leaf_members = leaf_members.selectExpr(
        "struct(space, leaf) AS bucket", "id", "unit", "leaves"
    )
    cliques = stage_for_join(_find_cliques(leaf_members, config))
    grouped = leaf_members.join(cliques, "id", "left").selectExpr(
        *leaf_members.columns,
        "coalesce(clique, id) AS group",
        f"1 / {config.chunk_rows} AS load",
    )
    tile_links = (
        assign_cross_group_tiles(grouped)
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _compare_tile(tile, config.cosine),
            "a long, b long, n_links long",
        )
    )
    links = stage(tile_links.union(cliques.selectExpr("id", "clique", "members - 1")))
    link_counts = links.groupBy(F.col("a").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    with_counts = (
        df.select("vec_id")
        .join(link_counts, "vec_id", "left")
        .withColumn("n_links", F.zeroifnull("n_links"))
    )
    clustered = with_component(
        with_counts, connected_components(links), "vec_id", "component_id"
    )
    return clustered.selectExpr("*", "vec_id <=> component_id AS kept")


def assign_leaves(
    unit_vectors: np.ndarray, depth: int, config: SpillForestConfig
) -> pa.ListArray:
    """Return each unit vector's leaf ids across all trees."""
    row_indexes, leaves = [], []
    for tree in range(config.trees(depth)):
        rng = np.random.default_rng([config.seed, tree])
        rows = np.arange(len(unit_vectors))
        nodes = np.zeros(len(unit_vectors), np.int64)
        for level in range(depth):
            planes = rng.standard_normal(
                (min(1 << level, _PLANES_PER_LEVEL), unit_vectors.shape[1])
            )
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], planes[nodes % len(planes)]
            )
            left = projections <= config.spill
            right = projections > -config.spill
            rows = np.append(rows[left], rows[right])
            nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
        row_indexes.append(rows)
        leaves.append(tree << _NODE_BITS | nodes)
    row_indexes = np.concatenate(row_indexes)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indexes)),
        np.concatenate(leaves)[np.argsort(row_indexes)],
    )


def _with_leaves(df: DataFrame, config: SpillForestConfig) -> DataFrame:
    """Return each valid vector's `id`, `unit` vector and `leaves`, with one forest per `space` (label, dimension)."""
    valid_vectors = stage(
        df.filter(
            F.col("vec_id").isNotNull()
            & F.col("label").isNotNull()
            & is_valid_vector(F.col("embedding"))
        )
        .groupBy(F.col("vec_id").alias("id"))
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .selectExpr(
            "id",
            "struct(row.label, size(row.embedding) AS length) AS space",
            "row.embedding",
        )
    )
    depth = F.greatest(
        F.ceil(
            F.log(config.leaf_rows / F.count("*")) / math.log(config.share_per_child)
        ),
        F.lit(0),
    )
    with_depth = valid_vectors.join(
        stage_for_join(valid_vectors.groupBy("space").agg(depth.alias("depth"))),
        "space",
    )

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["depth"], batch["space"].field("length")])
            for shape in np.unique(shapes, axis=0):
                group = batch.filter((shapes == shape).all(axis=1))
                unit_vectors = normalize_rows(as_matrix(group["embedding"]))
                unit_array = pa.ListArray.from_arrays(
                    np.arange(len(unit_vectors) + 1) * shape[1], unit_vectors.ravel()
                )
                leaves = assign_leaves(unit_vectors, int(shape[0]), config)
                yield pa.record_batch(
                    {
                        "id": group["id"],
                        "space": group["space"],
                        "unit": unit_array,
                        "leaves": leaves,
                    }
                )

    space_type = valid_vectors.schema["space"].dataType.simpleString()
    return with_depth.mapInArrow(
        route_to_leaves,
        f"id long, space {space_type}, unit array<double>, leaves array<long>",
    )


def _find_cliques(leaf_members: DataFrame, config: SpillForestConfig) -> DataFrame:
    """Return each `id` near an oversized leaf's centroid, its `clique` (smallest id) and clique size (`members`)."""
    oversized_leaves = stage_for_join(
        leaf_members.groupBy("bucket")
        .count()
        .filter(F.col("count") > config.chunk_rows)
    )
    dimension_sums = (
        leaf_members.join(oversized_leaves, "bucket")
        .select("bucket", "count", F.posexplode("unit"))
        .groupBy("bucket", "count", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = dimension_sums.groupBy("bucket", "count").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centroid"),
        F.sqrt(F.sum(F.col("sum") ** 2)).alias("length"),
    )
    half_angle_cosine = math.sqrt((1 + config.cosine) / 2) + 1e-9
    dot_product = F.aggregate(
        F.zip_with("unit", "centroid", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    assignments = stage(
        leaf_members.join(stage_for_join(centroids, F.size("centroid")), "bucket")
        .filter(dot_product > half_angle_cosine * F.col("length"))
        .groupBy("id")
        .agg(F.max(F.struct("count", "bucket"))["bucket"].alias("bucket"))
    )
    clique_sizes = stage_for_join(
        assignments.groupBy("bucket").agg(
            F.min("id").alias("clique"), F.count("*").alias("members")
        )
    )
    return assignments.join(clique_sizes, "bucket").drop("bucket")


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and smallest reachable id `b` for each vector `a` with links attributed to this tile."""
    unit_vectors = as_matrix(tile["unit"])
    ids = tile["id"].to_numpy()
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & tile_pair_mask(tile)
    adjacency |= adjacency.T
    rows = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(rows, rows)] & ~_shares_earlier_leaf(
        tile["leaves"].take(rows), tile["bucket"][0]["leaf"].as_py()
    )

    min_ids, previous_ids = ids[rows], None
    while not np.array_equal(min_ids, previous_ids):
        previous_ids = min_ids
        min_ids = np.where(adjacency, min_ids, min_ids[:, None]).min(
            axis=1, initial=np.iinfo(np.int64).max
        )
    n_links = adjacency.sum(axis=1)
    return pa.table({"a": ids[rows], "b": min_ids, "n_links": n_links}).filter(
        n_links > 0
    )


def _shares_earlier_leaf(leaves: pa.ChunkedArray, current_leaf: int) -> np.ndarray:
    """Return a boolean matrix of the row pairs that share a leaf with an id below `current_leaf`."""
    leaf_lists = leaves.combine_chunks()
    leaf_ids = leaf_lists.flatten().to_numpy()
    row_indexes = pc.list_parent_indices(leaf_lists).to_numpy()[leaf_ids < current_leaf]
    earlier_leaves, col_indexes = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    shares_leaf = np.zeros((len(leaf_lists), len(leaf_lists)), bool)
    for start in range(0, len(earlier_leaves), _LEAF_BATCH_SIZE):
        in_batch = (col_indexes >= start) & (col_indexes < start + _LEAF_BATCH_SIZE)
        membership = np.zeros(
            (len(leaf_lists), min(_LEAF_BATCH_SIZE, len(earlier_leaves) - start)),
            np.float32,
        )
        membership[row_indexes[in_batch], col_indexes[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf
