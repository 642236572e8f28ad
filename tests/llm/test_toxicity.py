"""Tests for the string kernel and for toxicity classification of unseen texts. The toxic examples are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallbook.llm import queries, toxicity
from stallbook.llm.string_kernel import Landmarks
from stallbook.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tests.support import sample_folder, collect_values

INSULTS = ("idiot", "stupid", "moron", "worthless")


def labels(spark, *pairs):
    return create_local_dataframe(spark, pairs, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    harmless = ("idea", "studio", "morning", "worth", "patriot", "rapid")
    texts = [
        f"{random_text(n, 5)} {rng.choice(harmless if n % 3 else INSULTS)}, {random_text(-n, 4)}."
        for n in range(600)
    ]
    labels_df = labels(
        spark,
        *((n, int(n % 3 == 0)) for n in range(600)),
        (None, 1),
        (1, None),
        (3, 0),
        (999, 1),
    )
    return toxicity.train(documents(spark, texts), labels_df)


def test_kernel_matches_brute_force_subsequence_sum():
    def subsequence_weights(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += 0.5 ** (k - i - 2)
        return weights

    def raw_kernel(a, b):
        return sum(
            weight * subsequence_weights(b)[triple]
            for triple, weight in subsequence_weights(a).items()
        )

    landmark_words = ["banana", "cart", "é"]
    words = ["cat", "bandana", "zzzz", "é", "日本語"]
    landmarks = Landmarks(landmark_words, 0.5)
    expected = np.array(
        [
            [
                raw_kernel(a, b) / (raw_kernel(a, a) * raw_kernel(b, b)) ** 0.5
                for b in landmark_words
            ]
            for a in words
        ]
    )
    assert landmarks.kernel(words) == pytest.approx(expected, abs=1e-6)
    assert landmarks.features(words) @ landmarks.features(
        landmark_words
    ).T == pytest.approx(expected, abs=1e-5)
    coefficients = np.array([1.0, -2.0, 0.5])
    decision_values = landmarks.function(coefficients, 3.0)(words)
    assert decision_values == pytest.approx(
        landmarks.features(words) @ coefficients + 3, abs=1e-5
    )


def test_linear_svm_maximizes_margin():
    features = np.array([[-5.0], [0.0], [4.0], [9.0]])
    coefficients, intercept = toxicity.fit_linear_svm(
        features, np.array([-1e4, -1e4, 1e4, 1e4])
    )
    assert (coefficients[0], intercept) == pytest.approx((0.5, -1), abs=1e-2)


def test_flags_obfuscated_insults_but_not_similar_harmless_words(model):
    obfuscated = [
        "IDIOT!",
        "you st*upid",
        "stuupid",
        "idxiot",
        "m o r o n",
        "i.d.i.o.t",
        "worth-less",
        "worthles",
    ]
    harmless = ["a good idea", "studio morning", "rapid patriot", "a b c", "worth it"]
    assert model.score_texts(pa.array(obfuscated)).min() > 0.5
    assert model.score_texts(pa.array(harmless)).max() < 0.1


def test_scores_full_text_and_does_not_flag_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "...",
        "b" * 100_000,
        random_text(1, 50_000),
        f"{random_text(1, 50_000)} moron",
    ]
    docs_df = documents(spark, texts)
    rows_by_id = collect_by_id(toxicity.score_toxicity(docs_df, model))
    assert [rows_by_id[doc_id].score for doc_id in range(3)] == [0, 0, 0]
    assert [doc_id for doc_id, row in rows_by_id.items() if row.score >= 0.3] == [
        len(texts) - 1
    ]
    assert toxicity.score_toxicity(docs_df.limit(0), model).collect() == []


def test_drop_toxic_preserves_duplicates_null_ids_and_columns(spark, model):
    docs_df = documents(spark, ["idea", "idea", "idiot", None], [1, 1, 2, None])
    filtered_df = toxicity.drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert collect_values(filtered_df, "doc_id", "score") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]


@pytest.mark.parametrize(
    "marks, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(1, 1)], 0)]
)
def test_training_on_fewer_than_two_classes_returns_constant_model(spark, marks, score):
    constant_model = toxicity.train(
        documents(spark, ["some words", None]), labels(spark, *marks)
    )
    assert constant_model.score_texts(pa.array(["anything", ""])).tolist() == [score, 0]


def test_held_out_sample_meets_recall_and_specificity_targets(spark):
    # The smaller samples have too few labels to cover the insults of every language in training.
    folder = sample_folder("sf0.1")
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, folder))
    assert len(rows_by_id) == pq.read_metadata(f"{folder}/documents.parquet").num_rows
    label_rows = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    confusion = Counter(
        (row["toxic"], rows_by_id[row["doc_id"]].predicted)
        for row in label_rows
        if rows_by_id[row["doc_id"]].held_out
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 0] >= 0.97 * (confusion[0, 0] + confusion[0, 1])
