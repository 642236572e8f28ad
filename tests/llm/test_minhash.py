"""Test MinHash near-duplicate detection against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from stallbook.llm import queries, staging
from stallbook.llm.components import connected_components
from stallbook.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from stallbook.llm.tiles import TILE_KEY, assign_cross_group_tiles
from stallbook.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    components_of,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)
from tests.support import collect_values


def assert_components(actual, texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def are_near_duplicates(a, b):
        small, large = sorted((shingles[a], shingles[b]), key=len)
        return (
            small
            and 5 * len(small) >= 4 * len(large)
            and 9 * len(small & large) >= 4 * (len(small) + len(large))
        )

    expected = components_of(
        texts, (pair for pair in combinations(texts, 2) if are_near_duplicates(*pair))
    )
    assert actual == {
        i: (i, len(shingles[i]), expected[i], expected[i] == i) for i in texts
    }


@pytest.mark.parametrize("chunk_rows", [2, 128])
def test_components_match_brute_force_regardless_of_chunk_size(spark, chunk_rows):
    base = random_text(1, 120)
    boilerplate = random_text(2, 60)
    long_text = random_text(3, 30_000)
    edit_chain = [random_text(4, 100)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    at_threshold = random_text(5, 103).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *(apply_random_edits(base, n, 1 + n % 4) for n in range(30)),
        *(f"{boilerplate} {random_text(100 + n, 4 + n)}" for n in range(12)),
        *edit_chain,
        *(
            " ".join(words)
            for words in (at_threshold, at_threshold[:83], at_threshold[21:])
        ),
        *(long_text, apply_random_edits(long_text, 0, 50), long_text.upper()),
    ]
    random.Random(0).shuffle(texts)
    actual = collect_by_id(
        find_near_duplicates(
            documents(spark, texts),
            MinHashConfig(shingle_words=4, chunk_rows=chunk_rows),
        )
    )
    assert_components(actual, dict(enumerate(texts)), 4)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = random_text(1, 100)
    docs = documents(
        spark,
        [text, text, apply_random_edits(text, 1, 1), text, None, None, "x", "x y"],
        [1, 1, 2, None, 3, 4, 5, 5],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_values(deduplicated, "doc_id", "text") == [
        (None, text),
        (1, text),
        (3, None),
        (4, None),
        (5, "x y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    assert_components(
        collect_by_id(queries.minhash_duplicates(spark, corpus_dir)), corpus, 4
    )


@pytest.mark.parametrize("broadcast_rows", [0, staging.MAX_BROADCAST_ROWS])
def test_connected_components_handles_long_path_and_high_degree_node(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    path = random.Random(2).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    actual = connected_components(
        create_local_dataframe(spark, [*edges, (700, None)], "a long, b long")
    ).collect()
    expected = components_of({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_cover_cross_group_pairs_once_and_skip_pairs_within_largest_group(spark):
    members = spark.range(300).selectExpr(
        "0 AS bucket", "id", "if(id < 20, id, -1) AS group", "0.1D AS load"
    )
    tiles = {}
    for row in assign_cross_group_tiles(members).collect():
        tiles.setdefault(tuple(row[name] for name in TILE_KEY), []).append(row)
    candidate_pairs = [
        tuple(sorted((a.id, b.id)))
        for (_, low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if low == high or a.chunk != b.chunk
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a, b in combinations(range(300), 2) if a < 20
    ]
    assert max(map(len, tiles.values())) < 40
