"""Tests for nearest-neighbour search and embedding near-duplicate detection against brute-force results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from stallbook.llm import queries
from stallbook.llm.embedding_dedup import (
    SpillForestConfig,
    find_embedding_duplicates,
    assign_leaves,
)
from stallbook.llm.neighbours import (
    KdTree,
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)
from stallbook.llm.vectors import normalize_rows
from stallbook.runtime import create_local_dataframe
from tests.llm.support import (
    VECTOR_SCHEMA,
    collect_by_id,
    components_of,
    with_conflicting_columns,
)
from tests.support import collect_values

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [1.0, float("-inf")],
]


def table(spark, vectors, ids=None, labels=None):
    rows = zip(ids or range(len(vectors)), vectors, labels or [0] * len(vectors))
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    ).repartition(3)


def single_precision(matrix):
    return matrix.astype(np.float32).astype(np.float64)


def recall(neighbours, matrix, query_ids, k):
    hits = 0
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores[[row.vec_id for row in rows]])[::-1]
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores)[:k].tolist())
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("shard_rows", [700, 5000])
def test_inner_product_search_meets_recall_target_with_varying_norms(spark, shard_rows):
    rng = np.random.default_rng(0)
    matrix = single_precision(
        rng.standard_normal((3000, 32)) * rng.uniform(0.2, 3, (3000, 1))
    )
    vectors_df = table(spark, matrix.tolist())
    config = SearchConfig(shard_rows=shard_rows, block_queries=25)
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, config
    ).collect()
    assert recall(neighbours, matrix, range(0, 3000, 50), 10) >= 0.95


def test_search_skips_invalid_rows_and_breaks_ties_by_id(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 1.0],
        [2.0, 1.0],
        [2.0, 1.0],
        [-1.0, 0.0],
        [9.0, 9.0],
        [9.0, 9.0, 9.0],
        *INVALID_VECTORS,
    ]
    vectors_df = table(spark, vectors, [0, 2, 1, 1, 3, None, *range(4, 12)])
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"),
        5,
        SearchConfig(shard_rows=2),
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_search_returns_lowest_ids_among_identical_vectors(spark):
    vectors_df = table(spark, [[0.3, 0.7, 0.1]] * 900)
    assert collect_values(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 1"), 3),
        "vec_id",
    ) == [0, 2, 3]


def test_search_meets_recall_target_on_sample_embeddings(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(embeddings["embedding"].to_pylist())
    neighbours = queries.inner_product_neighbours(spark, corpus_dir).collect()
    assert recall(neighbours, matrix, range(0, len(matrix), 20), 20) >= 0.95


@pytest.mark.parametrize("size", [1, 5, 1000])
def test_kd_tree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(1).standard_normal((size, 3))
    batches = [indices for indices, _ in KdTree(points, 4).nearest_first(np.zeros(3))]
    assert (
        np.concatenate(batches).tolist() == np.argsort((points**2).sum(axis=1)).tolist()
    )
    assert len(batches[0]) <= 16


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.95, dof) for dof in (2, 12)] == pytest.approx(
        [5.9915, 21.0261], abs=1e-4
    )


@pytest.mark.parametrize("chunk_rows", [24, 512])
def test_degrees_and_connected_components_match_brute_force(spark, chunk_rows):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.standard_normal((3, 16)))
    clusters = (
        centre + stddev * rng.standard_normal((90, 16))
        for centre, stddev in zip(centres, (0, 0.04, 0.08))
    )
    matrix = single_precision(
        np.vstack([*clusters, rng.standard_normal((300, 16))])
        * rng.uniform(1, 5, (570, 1))
    )
    labels = rng.choice(2, 570, p=[0.8, 0.2])
    config = SpillForestConfig(
        cosine=0.93, miss_rate=1e-7, leaf_rows=32, chunk_rows=chunk_rows
    )
    rows_by_id = collect_by_id(
        find_embedding_duplicates(
            table(spark, matrix.tolist(), labels=labels.tolist()), config
        ),
        "vec_id",
    )

    adjacency = (
        (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(570, dtype=bool)
    )
    expected = components_of(range(570), np.argwhere(adjacency).tolist())
    assert rows_by_id == {
        i: (i, adjacency[i].sum(), expected[i], expected[i] == i) for i in range(570)
    }


def test_spill_forest_miss_rate_is_bounded_at_cosine_threshold():
    rng = np.random.default_rng(3)
    anchors, directions = (
        normalize_rows(rng.standard_normal((3000, 64))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    config = SpillForestConfig(cosine=0.93, miss_rate=0.02)
    left_leaves, right_leaves = (
        assign_leaves(vectors, 12, config).to_pylist()
        for vectors in (anchors, 0.93 * anchors + 0.36756 * orthogonal)
    )
    assert (
        np.mean([set(a).isdisjoint(b) for a, b in zip(left_leaves, right_leaves)])
        < 0.025
    )


def test_invalid_rows_are_preserved_as_singletons(spark):
    vectors = [*INVALID_VECTORS * 2, *[[1.0, 1.0]] * 6, [1.0, 1.0, 0.0]]
    vectors_df = table(
        spark,
        vectors,
        [*range(14), 20, 21, 21, 22, 23, None, 24],
        [0] * 17 + [None, None, 0, 0],
    )
    singletons = [(i, 0, i, True) for i in (*range(14), 22, 23, 24)]
    expected = [
        (None, 0, None, True),
        *sorted([*singletons, (20, 1, 20, True), *[(21, 1, 20, False)] * 2]),
    ]
    result_df = find_embedding_duplicates(vectors_df)
    assert collect_values(result_df, *result_df.columns) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert (
        find_embedding_duplicates(empty_df).collect()
        == find_nearest_neighbours(empty_df, empty_df, 3).collect()
        == []
    )
