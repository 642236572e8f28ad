"""Test that source mixing meets its targets and is unbiased and deterministic."""

import random
from collections import Counter, defaultdict

import pytest

from stallbook.llm import queries
from stallbook.llm.mixing import mix, plan_mix, assign_weights_round_robin
from stallbook.runtime import create_local_dataframe
from tests.llm.support import collect_by_id, documents, split_words
from tests.support import collect_values


def weights(spark, *pairs):
    return create_local_dataframe(spark, pairs, "source string, weight double")


def expected_targets(sizes, source_weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            source_weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source
            for source in sizes
            if scale * source_weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(scale * source_weights[source], 3 * size)
                for source, size in sizes.items()
            }
        capped |= over_cap


def assert_meets_targets(rows, source_weights):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes, source_weights).items():
        source_rows = by_source[source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.size * row.copies
            assert (
                row.copies <= 3 and abs(row.copies - target / max(sizes[source], 1)) < 1
            )


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900
        + ["small"] * 5
        + ["medium"] * 100
        + [None] * 200
        + ["blank"] * 2
        + ["hot"]
    )
    texts = [*("w " * rng.randrange(60) for _ in sources[3:]), None, "", "w " * 3000]
    source_weights = {"hot": 1.0, "small": 9.0, "medium": 2.0, None: 1.0, "blank": 5.0}
    first, second = (
        collect_by_id(
            plan_mix(
                documents(spark, texts, None, sources, partitions),
                weights(spark, *source_weights.items()),
                fan_in=8,
            )
        )
        for partitions in (2, 7)
    )
    assert first == second
    assert [first[doc_id].size for doc_id in range(len(texts))] == [
        len(split_words(text)) for text in texts
    ]
    assert_meets_targets(first.values(), source_weights)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = documents(spark, ["w " * size for size in (1, 10, 100)] * 3000)
    mix_plan = plan_mix(docs, weights(spark, ("web", 1.0)), share=0.3)
    assert collect_values(
        mix_plan.groupBy("size").avg("copies"), "avg(copies)"
    ) == pytest.approx([0.3] * 3, abs=0.03)


def test_mix_replicates_rows_as_planned_including_duplicates(spark):
    ids = [1, 1, None, 2, *range(10, 31)]
    docs = documents(
        spark, ["a b"] * 25, ids, ["rare"] * 4 + ["common"] * 20 + ["unweighted"]
    )
    weights_df = weights(
        spark,
        ("rare", 1.0),
        ("rare", 1.0),
        ("common", 3.0),
        ("absent", 9.0),
        ("unweighted", None),
    )
    mixed = mix(docs, weights_df)
    mix_plan = plan_mix(docs, weights_df).collect()
    assert mixed.columns == docs.columns
    assert len(mix_plan) == 25
    assert Counter(collect_values(mixed, "doc_id")) == Counter(
        row.doc_id for row in mix_plan for _ in range(row.copies)
    )
    assert Counter(collect_values(mixed, "source")) == {"rare": 10, "common": 15}


def test_assigns_weights_round_robin_in_code_point_order_across_partitions(
    spark, many_tasks
):
    sources = [
        *sorted(["", "Z", "é", "\uffee", "😀", *(f"host{n}" for n in range(200))]),
        None,
    ]
    docs = documents(spark, ["w"] * 2 * len(sources), None, sources[::-1] * 2)
    assert dict(assign_weights_round_robin(docs, (5, 2, 1)).collect()) == {
        name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)
    }
    assert assign_weights_round_robin(docs.limit(0), (5, 2, 1)).collect() == []


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    mix_plan = plan_mix(documents(spark, texts), weights(spark, ("web", 1.0)))
    assert collect_values(mix_plan, "size", "target", "taken") == [(0, 0, 0)] * len(
        texts
    )


def test_sample_corpus_mix_meets_targets(spark, corpus_dir, corpus):
    actual = collect_by_id(queries.source_mix(spark, corpus_dir))
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        i: len(split_words(text)) for i, text in corpus.items()
    }
    sources = sorted({row.source for row in actual.values()})
    assert_meets_targets(
        actual.values(), {name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)}
    )
