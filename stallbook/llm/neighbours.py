"""Approximate maximum inner product search (MIPS) using stable random projections and a kd-tree (Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, reducing MIPS to nearest neighbour search. A low-dimensional
Gaussian projection turns a squared distance d into d times a chi-square variable. Each query traverses a kd-tree of
the projections in order of distance and scores each candidate on the original vectors. The search stops early once
the projected distance is large enough that, with the given confidence, any point closer than the k-th best result
would already have been visited.

Vectors are hash-partitioned into shards with one tree each, and every query block is searched against every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.staging import stage
from stallbook.llm.vectors import as_matrix, is_valid_vector, normalize_rows

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each true neighbour is found with probability >= `confidence`. `projections` must be even."""

    projections: int = 12
    confidence: float = 0.98
    seed: int = 0
    leaf_rows: int = 64
    shard_rows: int = 16_384
    block_queries: int = 2_048


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top `k` neighbours of each query, excluding its own id.

    Both inputs have `vec_id` and `embedding`; other columns are ignored. The output has `query_id`, `rank`, `vec_id`
    and `score`. The score is the exact inner product in double precision, and ties are broken by the smaller id. If a
    query has fewer than `k` candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain non-finite values. Duplicate
    ids are resolved by keeping the lexicographically smallest vector. Vectors of different dimensions are never
    compared.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    stop_ratio = chi_square_quantile(config.confidence, config.projections)
    valid_vectors = stage(_get_valid_vectors(vectors))
    valid_queries = stage(_get_valid_vectors(queries))
    n_shards = max(1, math.ceil(valid_vectors.count() / config.shard_rows))
    n_blocks = max(1, math.ceil(valid_queries.count() / config.block_queries))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            f"int(pmod(xxhash64(vec_id), {n_partitions})) AS {partition_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )

    group_keys = ("dimensions", "shard", "block")
    candidates = (
        partition_and_replicate(valid_vectors, "shard", n_shards, "block", n_blocks)
        .groupBy(*group_keys)
        .cogroup(
            partition_and_replicate(
                valid_queries, "block", n_blocks, "shard", n_shards
            ).groupBy(*group_keys)
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, stop_ratio, config),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class KdTree:
    """A kd-tree that splits at the median of the widest dimension until each leaf has at most `leaf_rows` points."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        leaves = [np.arange(len(points))]
        while len(leaves[0]) > max(leaf_rows, 2):
            leaves = [
                half for indices in leaves for half in self._halves(points, indices)
            ]
        self._low = np.array([points[indices].min(axis=0) for indices in leaves])
        self._high = np.array([points[indices].max(axis=0) for indices in leaves])
        # Leaf sizes differ by at most one row. Pad the shorter leaves with a sentinel point at infinity.
        self._rows = np.full((len(leaves), len(leaves[0])), len(points))
        for padded, indices in zip(self._rows, leaves):
            padded[: len(indices)] = indices
        self._points = np.vstack([points, np.full(points.shape[1], np.inf)])[self._rows]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances in ascending distance order, scanning leaves lazily."""
        lower_bounds = _squared_norms(np.clip(query, self._low, self._high) - query)
        leaves = np.argsort(lower_bounds)
        indices = np.empty(0, np.int64)
        distances = np.empty(0)
        n_scanned = 0
        while n_scanned < len(leaves):
            batch = leaves[n_scanned : 4 * n_scanned + 4]
            n_scanned += len(batch)
            indices = np.append(indices, self._rows[batch])
            distances = np.append(
                distances, _squared_norms(self._points[batch] - query)
            )
            # No point in an unscanned leaf can be closer than that leaf's bounding box.
            is_ready = distances < (
                lower_bounds[leaves[n_scanned]] if n_scanned < len(leaves) else np.inf
            )
            ready = np.flatnonzero(is_ready)
            if len(ready):
                ready = ready[np.argsort(distances[ready])]
                yield indices[ready], distances[ready]
                indices = indices[~is_ready]
                distances = distances[~is_ready]

    @staticmethod
    def _halves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
        split_axis = np.ptp(points[indices], axis=0).argmax()
        return np.array_split(
            indices[np.argsort(points[indices, split_axis], kind="stable")], 2
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection. Degrees of freedom must be even, so the tail is a finite sum."""
    if dof < 2 or dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "the degrees of freedom must be even, and the probability strictly between 0 and 1"
        )
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum(
            (middle / 2) ** i / math.factorial(i) for i in range(dof // 2)
        )
        low, high = (middle, high) if 1 - tail < probability else (low, middle)
    return high


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, stop_ratio: float, config: SearchConfig
) -> pa.Table:
    if not len(shard) or not len(block):
        return _NEIGHBOURS_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    queries = as_matrix(block["embedding"])

    # Scale by the largest norm, then append a coordinate that gives every vector unit norm.
    scaled = vectors / np.abs(vectors).max()
    scaled /= math.sqrt(_squared_norms(scaled).max())
    augmented = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - _squared_norms(scaled), 0))]
    )
    projection = np.random.default_rng(config.seed).standard_normal(
        (augmented.shape[1], config.projections)
    )
    tree = KdTree(augmented @ projection, config.leaf_rows)

    def search_query(
        query_id: int, query: np.ndarray, unit_query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        max_distance = np.inf
        batch_size = 8 * k
        for indices, distances in tree.nearest_first(unit_query @ projection):
            while len(indices):
                n_rows = min(
                    np.searchsorted(distances, max_distance, "right"), batch_size
                )
                if not n_rows:
                    return ids[top_indices], scores
                candidates = indices[:n_rows][ids[indices[:n_rows]] != query_id]
                # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
                exact_scores = np.einsum(
                    "ij,j->i", vectors.take(candidates, axis=0), query
                )
                top_indices, scores = _top_k(
                    np.append(top_indices, candidates),
                    np.append(scores, exact_scores),
                    k,
                )
                if len(top_indices) == k:
                    max_distance = (
                        stop_ratio
                        * _squared_norms(augmented[top_indices[-1]] - unit_query)
                        + 1e-12
                    )
                indices = indices[n_rows:]
                distances = distances[n_rows:]
                batch_size = 2 * batch_size if n_rows == batch_size else batch_size
        return ids[top_indices], scores

    query_ids = block["vec_id"].to_numpy()
    unit_queries = np.pad(normalize_rows(queries), ((0, 0), (0, 1)))
    neighbours, scores = zip(*map(search_query, query_ids, queries, unit_queries))
    repeated_ids = np.repeat(query_ids, list(map(len, neighbours)))
    return pa.table(
        [repeated_ids, np.concatenate(neighbours), np.concatenate(scores)],
        schema=_NEIGHBOURS_SCHEMA,
    )


def _top_k(
    indices: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(indices) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        indices = indices[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((indices, -scores))[:k]
    return indices[order], scores[order]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
