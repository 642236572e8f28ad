"""Test that the interpolated n-gram model matches a dictionary-based reference and that its probabilities sum to one."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook.llm import queries
from stallbook.llm.language_model import fit_mixture_weights, score_texts
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, split_words
from tests.support import collect_values

START, END = 0, 1


def tokenize(text):
    return [*split_words(text, lower=True), END]


def extract_trigrams(text):
    padded = [START, START, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def build_estimator(texts, vocab_size):
    """Return a function mapping a trigram to its bucket and estimates, from uniform to the longest observed context."""
    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_trigrams(text)
        for start in range(3)
    )
    context_counts = Counter(
        ngram[start:2]
        for text in texts
        for ngram in extract_trigrams(text)
        for start in range(3)
    )

    def estimate(ngram):
        starts = [start for start in (2, 1, 0) if context_counts[ngram[start:2]]]
        bucket = len(starts), context_counts[ngram[starts[-1] : 2]].bit_length()
        return bucket, [
            1 / (vocab_size + 1),
            *(
                ngram_counts[ngram[start:]] / context_counts[ngram[start:2]]
                for start in starts
            ),
        ]

    return estimate


def markov_text(seed, length):
    """Generate second-order Markov text, where most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(length):
        words.append(
            (3 * words[-1] + words[-2] + 1) % 23
            if rng.random() < 0.7
            else rng.randrange(30)
        )
    return " ".join(f"W{word}" for word in words[2:])


def assert_base_columns(actual, texts, is_training):
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if is_training(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        assert actual[doc_id][1:5] == (
            not is_training(doc_id),
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        expected_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert actual[doc_id].base_score == pytest.approx(expected_score, rel=1e-11)


def test_scores_match_deleted_interpolation_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(markov_text(n, 150) for n in range(80)),
        markov_text(99, 30_000),
        "never seen words",
    ]
    training = F.col("doc_id") % 4 != 0
    tuning = F.col("doc_id") % 4 == 1
    actual = collect_by_id(
        score_texts(documents(spark, texts), training, tuning=tuning, block_bytes=5000)
    )
    assert_base_columns(actual, dict(enumerate(texts)), lambda doc_id: doc_id % 4 != 0)

    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    vocab_size = len({token for text in train_texts for token in tokenize(text)})
    subset_model = build_estimator(texts[2::4] + texts[3::4], vocab_size)
    full_model = build_estimator(train_texts, vocab_size)
    held_out = defaultdict(list)
    for bucket, estimates in (
        subset_model(ngram) for text in texts[1::4] for ngram in extract_trigrams(text)
    ):
        held_out[bucket].append(estimates)
    weights = {
        bucket: fit_mixture_weights(np.array(rows).T, np.ones(len(rows)))
        for bucket, rows in held_out.items()
    }

    def probability(ngram):
        (num_orders, level), estimates = full_model(ngram)
        nearest = min(
            sorted(other for other in weights if other[0] == num_orders),
            key=lambda other: abs(other[1] - level),
        )
        return weights[nearest] @ estimates

    for doc_id, text in enumerate(texts):
        # The tolerance allows for rounding in the estimates used to fit the weights.
        assert actual[doc_id].score == pytest.approx(
            np.log10(list(map(probability, extract_trigrams(text)))).sum(), rel=0.01
        )
    test_rows = [row for row in actual.values() if row.held_out and row.n_tokens > 100]
    assert sum(row.score for row in test_rows) > 0.6 * sum(
        row.base_score for row in test_rows
    )


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.5, 0.5, 0], [0, 0.2, 0.8]])
    assert fit_mixture_weights(
        estimates, 1e6 * np.array([0.3, 0.7]) @ estimates
    ) == pytest.approx([0.3, 0.7], abs=1e-4)


def test_known_and_unknown_token_probabilities_sum_to_one(spark):
    docs = documents(spark, ["a b a", "b b", "a", "", "a", "b", "unknown"])
    actual = collect_by_id(
        score_texts(docs, F.col("doc_id") < 3, order=1, tuning=F.col("doc_id") == 0)
    )
    end_prob = 10 ** actual[3].score
    assert end_prob + sum(
        10 ** actual[doc_id].score / end_prob for doc_id in (4, 5, 6)
    ) == pytest.approx(1)


def test_counts_duplicate_rows_and_holds_out_rows_with_null_condition(spark):
    scored = score_texts(
        documents(spark, ["a", "a", "b"], [1, 1, None]), F.col("doc_id") == 1, order=2
    )
    expected = [(None, True, 1, 4), (1, False, 2, 4), (1, False, 2, 4)]
    assert (
        collect_values(scored, "doc_id", "held_out", "n_known", "train_tokens")
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "some words"]])
def test_scores_are_zero_without_training_documents(spark, texts):
    scored = score_texts(documents(spark, texts), F.lit(False))
    assert collect_values(scored, "train_tokens", "base_score", "score") == [
        (0, 0, 0)
    ] * len(texts)


def test_outperforms_unigram_baseline_on_sample_corpus(spark, corpus_dir, corpus):
    actual = collect_by_id(queries.language_model_scores(spark, corpus_dir))
    assert_base_columns(
        actual, corpus, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
